"""Word sequences of a whole corpus, dealt out by variable-length prefixes.

Words become 64-bit codes, so a task handles the sequences that start at every
word of its documents as arrays.  Sequences that begin alike must meet in one
task, but no task may get more than fits its memory: a sequence goes by its
first word, or by its first two, three, ... words where too many sequences
share the shorter prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prefixes of each length are counted in this many cells.
CELL_BITS = 16
# Words that a task turns into arrays at a time.
BLOCK_WORDS = 1_000_000
_FACTOR, _SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


class WordCodes(dict):
    """64-bit codes of words given as bytes; forgets them when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def blocks(frames: Iterable[pd.DataFrame], words_of: Callable[[str], list[bytes]],
           size: int = BLOCK_WORDS) -> Iterator[tuple[list[tuple], list[np.ndarray]]]:
    """Rows (``text`` first) in blocks of about ``size`` words: their other columns and their word codes."""
    codes, rows, words, n = WordCodes(), [], [], 0
    for frame in frames:
        for text, *row in frame.itertuples(index=False, name=None):
            rows.append(row)
            words.append(codes.of(words_of(text or "")))
            n += len(words[-1])
            if n >= size:
                yield rows, words
                rows, words, n = [], [], 0
    if rows:
        yield rows, words


def rolled(codes: np.ndarray, width: int) -> np.ndarray:
    """One code for every run of ``width`` words; run i starts at word i."""
    out, done = codes, 1
    for bit in bin(width)[3:]:
        power = np.uint64(pow(_FACTOR, done, 1 << 64))
        out, done = out[:max(0, len(out) - done)] * power + out[done:], done * 2
        if bit == "1":
            out, done = out[:-1] * np.uint64(_FACTOR) + codes[done:], done + 1
    return out


def joined(codes: list[np.ndarray]) -> np.ndarray:
    """The codes of word runs whose words are given one array for each place, as ``rolled`` makes them."""
    out = codes[0]
    for more in codes[1:]:
        out = out * np.uint64(_FACTOR) + more
    return out


def _cells(codes: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    return (codes * _SPREAD >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(codes), np.int64)


class PrefixGroups:
    """Deals out sequences so that about ``most`` at the most share a group.

    ``counts`` holds, for each prefix length, how many sequences fall into each
    cell of prefix codes.  A sequence belongs to the cell of its shortest prefix
    that is not crowded.  The longest length covers whole sequences, which are
    merged before they leave a task, so its cells stay small in any case.
    """

    def __init__(self, counts: np.ndarray, lengths: tuple[int, ...], most: int):
        self.lengths = lengths
        self.bits = min(CELL_BITS, int(np.ceil(np.log2(max(1.0, 2 * counts[0].sum() / most)))))
        self.crowded = counts.reshape(len(lengths), 1 << self.bits, -1).sum(axis=2) > most

    def of(self, prefix: Callable[[int], np.ndarray]) -> np.ndarray:
        """The group of each sequence; ``prefix(n)`` gives the codes of their first n words."""
        for i, length in enumerate(self.lengths):
            cell = _cells(prefix(length), self.bits)
            if i == 0:
                group = np.full(len(cell), -1)
            here = (group < 0) & ~self.crowded[i][cell] if i < len(self.lengths) - 1 else group < 0
            group[here] = (i << self.bits) + cell[here]
        return group

    def prefix_length(self, group: int) -> int:
        """How many first words all sequences of a group share, up to colliding cells."""
        return self.lengths[group >> self.bits]


def prefix_groups(texts: DataFrame, words_of: Callable[[str], list[bytes]], lengths: tuple[int, ...],
                  most: int) -> PrefixGroups:
    """Count the prefixes of all texts (column ``text``) and split them into groups of about ``most`` sequences.

    Only the counts of a fixed number of cells come to the driver.  Runs that
    reach over the end of a text count too, which only makes groups smaller.
    """
    def count(frames):
        n = np.zeros((len(lengths), 1 << CELL_BITS), np.int64)
        for _, words in blocks(frames, words_of):
            codes = np.concatenate(words)
            for i, length in enumerate(lengths):
                n[i] += np.bincount(_cells(rolled(codes, length)), minlength=1 << CELL_BITS)
        at = np.flatnonzero(n)
        yield pd.DataFrame({"at": at, "n": n.ravel()[at]})

    found = texts.select("text").mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(lengths) << CELL_BITS, np.int64)
    cells = found.toPandas()
    counts[cells["at"]] = cells["n"]
    return PrefixGroups(counts.reshape(len(lengths), -1), lengths, most)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first, so that the even higher ones compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()
