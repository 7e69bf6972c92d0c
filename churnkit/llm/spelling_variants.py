"""Spelling variants: rare words that are one letter away from a frequent one.

All words share a trie, read forwards, and a second one, read backwards.  A
word with one letter skipped is a pair of trie nodes: the node of what stands
before the gap and the node of what stands behind it.  Words that meet in a
pair differ in that one place only, so joining the pairs finds exactly the
words one replaced, inserted or deleted letter apart.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import long_texts, pinned, table

# Letters a-z and U+00C0 to U+00FF, as UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")
# One occurrence in this many, picked by its checksum, has a letter taken out: misspellings with a known origin.
TYPO_RATE = 199
MIN_LENGTH = 6
MIN_COUNT = 5
# How much more frequent a word has to be than its variant.
RATIO = 5
# A task sends its counts on when it holds this many words.
MAX_COUNTED = 500_000


def _typed(word: bytes, check: int) -> bytes:
    """The word without the letter that its checksum points at."""
    letters = word.decode()
    at = check % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def _count_words(typo_rate: int | None):
    def count(frames):
        n = Counter()

        def counted():
            frame = pd.DataFrame({"word": [w.decode() for w in n], "n": list(n.values())})
            n.clear()
            return frame

        for frame in frames:
            for key, text in zip(frame["id"], frame["text"], strict=True):
                words = LETTERS.findall((text or "").encode("utf-8", "replace").lower())
                if not typo_rate:
                    n.update(words)
                    continue
                start = crc32(f"{key}:".encode())
                for word, times in Counter(words).items():
                    check = crc32(word, start)
                    n[word if check % typo_rate else _typed(word, check)] += times
                if len(n) > MAX_COUNTED:
                    yield counted()
        if n:
            yield counted()
    return count


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", typo_rate: int | None = TYPO_RATE,
                min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words long and frequent enough, A-Z in lower case.

    With ``typo_rate`` one occurrence in so many loses a letter first, by the
    checksum of id and word.  Null texts hold no words; a null id reads as an
    empty one.
    """
    rows = long_texts(docs).select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                                   F.col(text_col).alias("text"))
    counts = rows.mapInPandas(_count_words(typo_rate), "word string, n long")
    return counts.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= min_count)


def _pairs_of_nodes(words: DataFrame) -> DataFrame:
    """Every word at its pairs of trie nodes: with the letter at a position skipped, and with a gap there.

    A node has the hash of the letters on its path as its number, so tasks agree
    on all numbers without building a trie together.  ``first`` marks the first
    of equal neighbouring letters: skipping any of them gives the same word.
    """
    places = F.explode(F.sequence(F.lit(0), F.char_length("word")))
    rows = words.select("word", "n", places.alias("at"))
    behind = lambda skip: F.xxhash64(F.expr(f"substring(word, at + 1 + {int(skip)})"))
    letter = lambda at: F.expr(f"substring(word, {at}, 1)")
    ways = F.array(
        F.struct(F.lit(True).alias("skipped"), behind(True).alias("after")),
        F.struct(F.lit(False).alias("skipped"), behind(False).alias("after")))
    rows = rows.select("word", "n", "at", F.xxhash64(F.expr("left(word, at)")).alias("before"),
                       ((F.col("at") == 0) | (letter("at") != letter("at + 1"))).alias("first"), F.inline(ways))
    return rows.where(~F.col("skipped") | (F.col("at") < F.char_length("word")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words exactly one letter apart, both ways: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` has the columns ``word``, without repeats or nulls, and ``n``.  At
    a pair of nodes meet at most one word with a gap and one for every letter of
    the alphabet, so no pair is crowded, however many words there are.
    """
    places = _pairs_of_nodes(words)
    a, b = places.where("skipped").alias("a"), places.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("before", "after", "at")]
    # Numbers may collide, so the letters themselves decide.
    rest = F.when(F.col("b.skipped"), F.expr("substring(b.word, b.at + 2)")).otherwise(F.expr("substring(b.word, b.at + 1)"))
    equal = (F.expr("left(a.word, a.at) = left(b.word, b.at)")) & (F.expr("substring(a.word, a.at + 2)") == rest)
    met = a.join(b, same).where(equal & F.when(F.col("b.skipped"), F.col("a.word") != F.col("b.word"))
                                .otherwise(F.col("a.first")))
    one_way = F.struct(F.col("a.word").alias("word"), F.col("a.n").alias("n"),
                       F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    other_way = F.struct(F.col("b.word").alias("word"), F.col("b.n").alias("n"),
                         F.col("a.word").alias("near"), F.col("a.n").alias("near_n"))
    return met.select(F.inline(F.when(F.col("b.skipped"), F.array(one_way)).otherwise(F.array(one_way, other_way))))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to the last word: ``word``, ``root``.

    Each step doubles the distance.  A form is several times as frequent as its
    variant, so chains are short and never close.
    """
    roots = pinned(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = pinned(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word with its more frequent spelling, if one is a letter away.

    Takes ``word`` and ``n``; returns them with ``n_near`` (words one letter
    away), ``form`` and ``form_n`` (the most frequent of them, the smallest of
    equals, if ``ratio`` times as frequent as the word; else null) and ``root``
    (the last word when forms are followed; the word itself without a form).
    An empty table gives an empty result.
    """
    words = pinned(words)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    better = -F.col("best.n") >= ratio * F.col("n")
    near = pinned(near.select("word", "n_near", F.when(better, F.col("best.near")).alias("form"),
                              F.when(better, -F.col("best.n")).alias("form_n")))
    return words.join(near, "word", "left").join(_roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n")


def spelling_report(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among all words of the documents."""
    return spelling_variants(word_counts(table(spark, root, "documents")))
