"""Cleaning sheets of any layout: fill values, category levels and the label.

Every sheet has its own columns, so a fitted sheet is one row that lists its
features: where each is read from, what fills a gap, and the level an
indicator stands for.  All sheets are fitted and applied together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import churn_label
from churnkit.operators.joins import MAX_BROADCAST_ROWS

COLUMN = ["sheet_id", "col_no"]


def fit_sheets(typed: DataFrame, stats: DataFrame, targets: DataFrame, roles: DataFrame, columns: int | None = None) -> DataFrame:
    """One row per sheet: ``target_no`` (the label's column, null without one) and ``inputs``.

    Each input has ``name``, ``col_no``, ``level`` (null for a number) and its
    fill value.  Numbers fill with the exact median, texts with the most
    frequent one, the smallest of equals.  The first level in code-point order
    gets no indicator.  Of inputs with one name the leftmost counts.
    ``columns`` is the number of columns of all sheets, where it is known.
    """
    inputs = roles.where("role <> 'ignored'").select(*COLUMN, "column_name", "role")
    # Cells take little room in files but much in memory: only the list of columns may be broadcast.
    listed = inputs.select(*COLUMN, "role")
    listed = F.broadcast(listed) if columns is not None and columns <= MAX_BROADCAST_ROWS else listed.hint("merge")
    cells = typed.select(*COLUMN, "exact_text", "value_num").join(listed, COLUMN)
    medians = cells.where("role = 'numeric'").groupBy(*COLUMN).agg(F.percentile("value_num", F.lit(0.5)).alias("number"))
    texts = cells.where("role = 'categorical' AND exact_text IS NOT NULL").groupBy(*COLUMN, "exact_text") \
        .agg(F.count(F.lit(1)).alias("n")).groupBy(*COLUMN).agg(
            F.min(F.struct(-F.col("n"), "exact_text"))["exact_text"].alias("text"),
            F.array_sort(F.collect_list("exact_text")).alias("levels"))
    number = F.array(F.struct(F.col("column_name").alias("name"), F.lit(None).cast("string").alias("level")))
    levels = F.transform(F.slice("levels", 2, F.greatest(F.size("levels"), F.lit(1))),
                         lambda v: F.struct(F.concat("column_name", F.lit("_"), v).alias("name"), v.alias("level")))
    found = inputs.join(medians, COLUMN, "left").join(texts, COLUMN, "left").select(
        *COLUMN, "number", "text", F.inline(F.when(F.col("role") == "numeric", number).otherwise(levels)))
    found = found.groupBy("sheet_id", "name").agg(F.min(F.struct("col_no", "level", "number", "text")).alias("i"))
    one = F.struct("i.col_no", "i.level", "name", "i.number", "i.text")
    found = found.groupBy("sheet_id").agg(F.array_sort(F.collect_list(one)).alias("inputs"))
    labels = stats.join(targets.select("sheet_id", "target"), "sheet_id").where(F.col("column_name") == F.col("target")) \
        .groupBy("sheet_id").agg(F.min("col_no").alias("target_no"))
    return targets.select("sheet_id", "account_email").join(labels, "sheet_id", "left").join(found, "sheet_id", "left") \
        .withColumn("inputs", F.coalesce("inputs", F.array().cast(found.schema["inputs"].dataType)))


def sheet_lines(typed: DataFrame, fitted: DataFrame) -> DataFrame:
    """Every line of every sheet: ``cells`` by column number, ``label`` and the map ``features``, without gaps.

    A fitted sheet lists all its inputs, so many of them together are too large
    to pass through the driver: they meet their lines by a shuffle.
    """
    cell = F.struct("col_no", F.struct(F.col("exact_text").alias("text"), F.col("value_num").alias("number")))
    lines = typed.groupBy("sheet_id", "row_no").agg(F.map_from_entries(F.collect_list(cell)).alias("cells"))
    lines = lines.join(fitted.hint("merge"), "sheet_id")
    held = lambda i: F.try_element_at("cells", i["col_no"])
    value = lambda i: F.when(i["level"].isNull(), F.coalesce(held(i)["number"], i["number"])).otherwise(
        (F.coalesce(held(i)["text"], i["text"]) == i["level"]).cast("double"))
    features = F.map_from_entries(F.transform("inputs", lambda i: F.struct(i["name"], value(i))))
    label = churn_label(F.try_element_at("cells", "target_no")["text"])
    return lines.select("sheet_id", "account_email", "row_no", "cells", "target_no", label.alias("label"),
                        features.alias("features"))


def sheet_audit(fitted: DataFrame, roles: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sheet: dropped columns, fill values by feature, and lines dropped for want of a label."""
    dropped = roles.where("role = 'ignored'").groupBy("sheet_id").agg(F.array_sort(F.collect_list("column_name")).alias("dropped_columns"))
    counts = lines.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n_lines"), F.count(
        F.when(F.col("label").isNull() & F.col("target_no").isNotNull(), 1)).alias("n_dropped"))
    fills = F.transform("inputs", lambda i: F.struct(i["name"].alias("feature"), i["number"].alias("number"), i["text"].alias("text")))
    return fitted.select("sheet_id", fills.alias("fills")).join(counts, "sheet_id", "left").join(dropped, "sheet_id", "left")
