"""Benchmark decontamination: training text that repeats test items.

The distinct word windows of the test items are broadcast as a hash set;
every window of every document is looked up in it, and a hit counts only once
the words themselves agree.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import ascii_lower, between, pinned, table
from churnkit.operators.joins import attach

# Words are runs of digits, letters a-z and characters beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
# Test windows that are looked up in one pass over the documents: some 250 bytes each when broadcast.
WINDOWS_AT_ONCE = 500_000


def words_of(text: Column) -> Column:
    return between(ascii_lower(text), NO_WORD)


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of the items (``gram``, a word array) with the sorted ``items`` that hold them.

    An item shorter than a window, but not empty, is one window.  ``holders``
    names the list of items: windows of one shared passage have it in common.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    grams = items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at")) \
        .select("item", F.slice("words", F.col("at"), window).alias("gram"))
    return grams.groupBy("gram").agg(F.array_sort(F.collect_set("item")).alias("items")) \
        .withColumn("holders", F.sha2(F.to_json("items"), 256))


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
          at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """One row per document that repeats a test window.

    Returns the id, ``text_key`` (a hash that tells apart rows with one id),
    ``hit_words`` (positions of the words inside windows, from 0) and
    ``items``.  Null texts and texts without words never match.
    """
    grams = pinned(item_windows(benchmark, item_col, item_text_col, window))
    holders = grams.groupBy("holders").agg(F.first("items").alias("items"))
    by_length = {r.length: r.n for r in grams.groupBy(F.size("gram").alias("length"))
                 .agg(F.count(F.lit(1)).alias("n")).collect()}
    grams = grams.groupBy(F.xxhash64(F.transform("gram", lambda w: F.xxhash64(w))).alias("hash")) \
        .agg(F.collect_list(F.struct("gram", "holders")).alias("grams"))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        words_of(F.col(text_col)).alias("words"))
    words = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    lengths = F.array(*[F.lit(n) for n in sorted(by_length)]) if by_length else F.array().cast("array<int>")
    windows = words.select("*", F.explode(lengths).alias("span")).where(F.size("hashes") >= F.col("span"))
    # The hashes are a column of their own before they become rows, so that rows do not carry copies of the text.
    windows = windows.withColumn("seen", F.transform(
        F.sequence(F.lit(1), F.size("hashes") - F.col("span") + 1),
        lambda at: F.xxhash64(F.slice("hashes", at, F.col("span")))))
    windows = windows.select("id", "text_key", "words", "span", F.posexplode("seen").alias("at", "hash"))
    # A set too large to broadcast is looked up in parts of a proven size.
    parts = -(-sum(by_length.values()) // at_once)
    hits = None
    for part in range(max(1, parts)):
        some = grams.where(F.pmod("hash", F.lit(max(1, parts))) == part) if parts > 1 else grams
        same = F.filter("grams", lambda g: g["gram"] == F.slice("words", F.col("at") + 1, F.col("span")))
        found = windows.join(F.broadcast(some), "hash").select("id", "text_key", "at", "span", F.explode(same).alias("g"))
        found = found.select("id", "text_key", "at", "span", "g.holders")
        hits = found if hits is None else hits.unionByName(found)
    inside = F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("span") - 1)))
    # Lists of items, which may be long, are joined once to a document and not to each of its windows.
    found = hits.groupBy("id", "text_key").agg(
        F.array_distinct(inside).alias("hit_words"), F.collect_set("holders").alias("all_holders"))
    found = found.select("id", "text_key", "hit_words", F.explode("all_holders").alias("holders")).join(holders, "holders")
    return found.groupBy("id", "text_key").agg(
        F.first("hit_words").alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")) \
        .withColumnRenamed("id", id_col)


def without_leaks(docs: DataFrame, benchmark: DataFrame, cut: bool = False) -> DataFrame:
    """The documents without those that repeat a test item, or with ``cut`` only without the repeated words.

    Few documents do, so they are found first and the others stay in place.
    """
    found = pinned(leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_key"), "hit_words"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("leaked_id")) & (F.col("own_key") == F.col("leaked_key"))
    if not cut:
        return attach(rows, found.drop("hit_words"), same, "left_anti", side_rows=found.count()).select("document.*")
    old = F.col("document.text")
    gaps, words = F.split(old, ANY_CASE_WORD, -1), between(old, ANY_CASE_NO_WORD)
    # Word i stands between gaps i and i + 1; a removed word takes the gap before it along.
    kept = F.transform(F.arrays_zip(gaps.alias("gap"), F.concat(words, F.array(F.lit(""))).alias("word")),
                       lambda p, i: F.when(F.array_contains("hit_words", i), "").otherwise(F.concat(p["gap"], p["word"])))
    text = F.when(F.col("hit_words").isNull(), old).otherwise(F.array_join(kept, ""))
    return rows.join(found, same, "left").select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in test windows, and which items they come from."""
    docs = table(spark, root, "documents")
    found = leaks(docs, table(spark, root, "benchmark")).withColumnRenamed("doc_id", "leaked_id")
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"),
                       F.size(between(F.col("text"), ANY_CASE_NO_WORD)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("leaked_id")) & (F.col("key") == F.col("text_key"))
    count = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    listed = F.coalesce(F.array_join("items", ","), F.lit(""))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", count(F.col("hit_words")).alias("n_hit"), count(F.col("items")).alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), F.col("hit_words").isNotNull().alias("contaminated"))
