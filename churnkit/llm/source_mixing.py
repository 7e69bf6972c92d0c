"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue, up to ``max_passes`` times
over.  A copy's virtual finish time is the number of words its source has
served up to and including it, divided by the source's target.  All copies,
ordered by finish time and cut at the word budget, are the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import between, pinned, table
from churnkit.operators.joins import attach
from churnkit.operators.ordinal import ordinal

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
# Queues and finish times are cut into this many slices, whose totals place
# every row without sending a source, or the whole order, to one task.
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    return F.size(between(text, r"[\x20\x09-\x0D]+")).cast("long")


def queue_position(id_col: str, text_col: str, seed: int = 0) -> Column:
    """Where a document stands in its source's shuffled queue; the same on every run."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def _fair_share(sources: DataFrame, budget: int, max_passes: int) -> float:
    """Words per unit of weight such that targets, capped at ``max_passes`` sizes, fill the budget."""
    share, capped = 0.0, -1
    while True:
        over = F.col("weight") * share > F.col("source_size") * max_passes
        row = sources.agg(
            F.sum(F.when(over, 1).otherwise(0)).alias("n"),
            F.sum(F.when(over, F.col("source_size") * max_passes).otherwise(0)).alias("fixed"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if row.n == capped or not row.weight:
            return share
        share, capped = (budget - row.fixed) / row.weight, row.n


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and ``last``.

    ``docs`` has ``source``, ``size`` (words) and ``position`` (from
    :func:`queue_position`).  Sources in code point order, null last, take the
    weights in turn; the budget is the size of all documents.  ``last`` holds,
    for each pass over the queue, the position of the last document taken.
    Documents at one position (repeated rows) are taken or left together.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = ordinal(sources, [], [F.col("source").asc_nulls_last()], "no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("no") - 1) % len(weights) + 1)
    sources = pinned(sources.withColumn("weight", weight))
    n_sources, budget = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    share = _fair_share(sources, budget, max_passes)
    sources = sources.withColumn("target", F.least(F.col("weight") * share, F.col("source_size") * float(max_passes)))

    queue = with_source(docs, sources.select("source", "no", "source_size", "target"), n_sources)
    queue = queue.where("size > 0").select(
        "no", "source_size", "target", "size", "position",
        F.shiftright("position", 64 - SLICE_BITS).alias("slice"))
    slices = queue.groupBy("no", "slice").agg(F.sum("size").alias("in_slice"))
    earlier = Window.partitionBy("no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("no", "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"))
    served = F.col("before") + F.sum("size").over(Window.partitionBy("no", "slice").orderBy("position"))
    served = attach(queue, slices, ["no", "slice"], "inner", side_rows=n_sources << SLICE_BITS) \
        .select("no", "source_size", "target", "size", "position", served.alias("served"))
    finish = ((F.col("pass") - 1) * F.col("source_size") + F.col("served")) / F.col("target")
    copies = served.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(max_passes)))) \
        .select("no", "pass", "position", "size", finish.alias("finish"))
    moment = F.least(F.floor(F.col("finish") * (1 << SLICE_BITS)), F.lit(4 << SLICE_BITS))
    copies = pinned(copies.withColumn("moment", moment))

    # The budget runs out within one moment; only its copies need an exact order.
    so_far = Window.orderBy("moment")
    moments = copies.groupBy("moment").agg(F.sum("size").alias("words"))
    edge = (moments.select("moment", "words", F.sum("words").over(so_far).alias("through"))
            .where(F.col("through") > budget).orderBy("moment").first())
    if edge is None:
        taken = copies
    else:
        order = Window.orderBy("finish", "no", "pass", "position")
        last = (copies.where(F.col("moment") == edge.moment)
                .withColumn("through", F.sum("size").over(order) + edge.through - edge.words)
                .where(F.col("through") <= budget))
        taken = copies.where(F.col("moment") < edge.moment).unionByName(last.drop("through"))
    lasts = (taken.groupBy("no", "pass").agg(F.max("position").alias("position"))
             .groupBy("no").agg(F.collect_list("position").alias("last")))
    return pinned(sources.join(lasts, "no", "left").select(
        "source", "source_size", "target",
        F.coalesce("last", F.array().cast("array<bigint>")).alias("last")))


def with_source(docs: DataFrame, sources: DataFrame, n_sources: int | None = None) -> DataFrame:
    """Join per-source columns onto documents, a null source included."""
    n_sources = sources.count() if n_sources is None else n_sources
    side = sources.withColumnRenamed("source", "of_source")
    return attach(docs, side, F.col("source").eqNullSafe(F.col("of_source")), "inner", side_rows=n_sources) \
        .drop("of_source")


def times_taken(last: Column, position: Column) -> Column:
    """How often the mix takes the document at a queue position."""
    return F.size(F.filter(last, lambda end: position <= end))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 0) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` and ``copies`` taken by the mix.

    Texts are counted in words between white space, a null text as none; a
    document without words is never taken.  Repeated rows keep one result row
    each.  An empty table gives an empty result.
    """
    sized = pinned(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        queue_position(id_col, text_col, seed).alias("position")))
    mixed = with_source(sized, plan_mix(sized, weights, max_passes))
    copies = F.when(F.col("size") > 0, times_taken(F.col("last"), F.col("position"))).otherwise(0)
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each taken document with all its columns once per copy, ``copy`` counting from 1.

    Only one row per source travels to the documents; their texts stay in place.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"), queue_position("doc_id", "text").alias("position"))
    mix = plan_mix(pinned(sized)).select("source", "last")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("document"), "source",
                       word_count(F.col("text")).alias("size"), queue_position("doc_id", "text").alias("position"))
    copies = F.when(F.col("size") > 0, times_taken(F.col("last"), F.col("position"))).otherwise(0)
    taken = with_source(rows, mix).withColumn("copies", copies).where("copies > 0")
    return taken.select("document.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words the mix takes from it."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
