"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Each task counts the word sequences of a block of documents under a shallow
trie of their first words.  Whole subtrees leave it as sorted runs, packed with
a dictionary of their own; a subtree too large for one task bursts into those
of longer prefixes.  The runs of a subtree are merged in one task, which reads
off how often every phrase in it occurs.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import long_texts, pinned, table
from churnkit.llm.word_runs import PrefixGroups, WordCodes, blocks, joined, packed, prefix_groups, unpacked

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# Sequences that a task merges at once, and distinct words that a task counts before it sends them on.
GROUP_SIZE = 4_000_000
MAX_COUNTED = 500_000
# Frequent words are marked in a table of this many bits, so its size does not depend on the corpus.
MARK_BITS = 24

END = b"."
PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
_ENDS = bytes.maketrans(PUNCTUATION, END * len(PUNCTUATION))
_END_CODE = np.uint64(WordCodes()[END])


def words_of(text: str) -> list[bytes]:
    """Words with A-Z in lower case, and an ``END`` wherever punctuation or a line end parts them."""
    return text.encode("utf-8", "replace").lower().translate(_ENDS).replace(END, b" . ").split()


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every word by language: ``lang``, ``word``, its 64-bit ``code`` and ``n``."""
    def count(frames):
        found, codes = defaultdict(Counter), WordCodes()

        def counted():
            for lang, words in found.items():
                words.pop(END, None)
                if words:
                    yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in words],
                                        "code": codes.of(list(words)).view(np.int64), "n": list(words.values())})
            found.clear()

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                found[lang].update(words_of(text or ""))
            if sum(map(len, found.values())) > MAX_COUNTED:
                yield from counted()
        yield from counted()

    return texts.mapInPandas(count, "lang string, word string, code long, n long") \
        .groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def _sorted_runs(columns: list[np.ndarray], counts: np.ndarray, n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort sequences by their words and merge equal ones, adding up their counts."""
    bits = max(1, int(n_words).bit_length())
    keys = []
    for i in range(0, len(columns), 64 // bits):
        key = np.zeros(len(counts), np.uint64)
        for column in columns[i:i + 64 // bits]:
            key = key << np.uint64(bits) | column.astype(np.uint64)
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(k[order]) != 0 for k in keys], axis=0)
    return [c[order[new]] for c in columns], np.add.reduceat(counts[order], np.flatnonzero(new))


def _runs(groups: PrefixGroups, frequent: np.ndarray, length: int):
    """Map side: the sequences of up to ``length`` words that start at each word, by language and group."""
    def subtrees(codes: np.ndarray):
        known = frequent[(codes & np.uint64(len(frequent) - 1)).astype(np.int64)] & (codes != _END_CODE)
        names, ids = np.unique(codes[known], return_inverse=True)
        at = np.zeros(len(codes) + length, np.uint32)
        at[:len(codes)][known] = ids + 1
        columns = [at[:len(codes)]]
        for i in range(1, length):
            columns.append(np.where(columns[-1] > 0, at[i:i + len(codes)], 0).astype(np.uint32))
        phrase = columns[1] > 0
        if not phrase.any():
            return
        columns, counts = _sorted_runs([c[phrase] for c in columns], np.ones(phrase.sum(), np.int32), len(names))
        names = np.append(np.uint64(0), names)
        group = groups.of(lambda n: joined([names[c] for c in columns[:n]]))
        order = np.argsort(group, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            used = np.zeros(len(names), bool)
            used[0] = True
            for column in columns:
                used[column[part]] = True
            new = (np.cumsum(used) - 1).astype(np.uint32)
            yield {"group": group[part[0]], "names": packed(names[used]), "counts": packed(counts[part].astype(np.int32)),
                   "words": packed(np.concatenate([new[c[part]] for c in columns]))}

    def send(frames):
        for langs, words in blocks(frames, words_of):
            by_lang = defaultdict(list)
            for (lang,), codes in zip(langs, words, strict=True):
                by_lang[lang] += [codes, np.array([_END_CODE])]
            for lang, parts in by_lang.items():
                runs = pd.DataFrame(subtrees(np.concatenate(parts)))
                if len(runs):
                    yield runs.assign(lang=lang)[["lang", "group", "names", "counts", "words"]]
    return send


def _merged(groups: PrefixGroups, length: int, min_count: int):
    """Reduce side: merge the runs of one subtree and count all phrases in it."""
    def merge(part: pd.DataFrame) -> pd.DataFrame:
        own = [unpacked(n, np.uint64) for n in part["names"]]
        names, ids = np.unique(np.concatenate(own), return_inverse=True)
        ids = np.split(ids.astype(np.uint32), np.cumsum([len(n) for n in own])[:-1])
        runs = [i[unpacked(w, np.uint32)].reshape(length, -1) for i, w in zip(ids, part["words"], strict=True)]
        counts = np.concatenate([unpacked(c, np.int32) for c in part["counts"]]).astype(np.int64)
        columns, counts = _sorted_runs(list(np.concatenate(runs, axis=1)), counts, len(names))
        # Phrases shorter than the prefix that led here have further occurrences in other groups.
        whole = groups.prefix_length(int(part["group"].iloc[0]))
        new, found = np.zeros(len(counts), bool), [pd.DataFrame(columns=["words", "a"], dtype=object)]
        new[0] = True
        new[1:] |= np.diff(columns[0]) != 0
        for n in range(2, length + 1):
            new[1:] |= np.diff(columns[n - 1]) != 0
            starts = np.flatnonzero(new)
            total = np.add.reduceat(counts, starts)
            keep = columns[n - 1][starts] > 0
            if whole <= n:
                keep &= total >= min_count
            phrases = np.stack([names[c[starts[keep]]] for c in columns[:n]], axis=1).view(np.int64)
            found.append(pd.DataFrame({"words": pd.Series(list(phrases), dtype=object), "a": total[keep]}))
        return pd.concat(found).assign(lang=part["lang"].iloc[0])[["lang", "words", "a"]]
    return merge


def phrase_counts(texts: DataFrame, words: DataFrame, length: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  group_size: int = GROUP_SIZE) -> DataFrame:
    """Phrases of two to ``length`` words that occur ``min_count`` times: ``lang``, ``words`` (codes) and ``a``.

    ``texts`` has ``text`` and ``lang``, ``words`` is what ``word_counts`` finds
    in it.  A phrase with a rarer word can't be frequent, so sequences end there.
    """
    cell = F.col("code").bitwiseAND((1 << MARK_BITS) - 1)
    marks = words.where(F.col("n") >= min_count).select(cell.alias("cell")).distinct().toPandas()
    frequent = np.zeros(1 << MARK_BITS, bool)
    frequent[marks["cell"]] = True
    groups = prefix_groups(texts, words_of, tuple(n for n in (1, 2, 3) if n < length) + (length,), group_size)
    runs = texts.select("text", "lang").mapInPandas(
        _runs(groups, frequent, length), "lang string, group long, names binary, counts binary, words binary")
    counts = runs.groupBy("lang", "group").applyInPandas(
        _merged(groups, length, min_count), "lang string, words array<long>, a long")
    return counts.groupBy("lang", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", length: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int | None = TOP, group_size: int = GROUP_SIZE) -> DataFrame:
    """The strongest phrases of each language.

    A phrase that occurs ``a`` times is cut in two where that explains it best:
    its parts occur ``l`` and ``r`` times, the language has ``n`` words, and the
    score is 1000 * a * n / (l * r), rounded down.  Phrases that only occur as
    part of a longer one are left out.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``; all phrases if ``top`` is None.

    Null texts are empty, a null language is 'und'.  Repeated rows count each
    time.  An empty table gives an empty result.
    """
    texts = long_texts(docs).select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"))
    words = pinned(word_counts(texts))
    phrases = pinned(phrase_counts(texts, words, length, min_count, group_size))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= min_count)
    known = phrases.union(words.select("lang", F.array("code"), "n"))
    size = F.size("words")
    cuts = phrases.join(F.broadcast(sizes), "lang").select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("first"), F.expr("slice(words, k + 1, size(words))").alias("rest"))
    cuts = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr(
        "CAST(1000 * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) AS DECIMAL(38,0))"
        " DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"))
    best = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # If a phrase always stands inside a longer one, it also does so inside one that is a word longer.
    inside = phrases.where(size > 2).select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"))
    inside = inside.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    best = best.join(inside, ["lang", "words"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    spelt = best.select("lang", "words", F.posexplode("words").alias("at", "code")) \
        .join(words.select("lang", "code", "word"), ["lang", "code"]).groupBy("lang", "words") \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    out = best.join(spelt, ["lang", "words"]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(order))
    out = out if top is None else out.where(F.col("rank") <= top)
    return out.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(table(spark, root, "documents"))
