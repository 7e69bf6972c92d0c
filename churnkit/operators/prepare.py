"""Cleaning and feature preparation: coercion, imputation, encodings, scaling.

Fitting steps compute one small per-account table of statistics in a single
aggregate and join it back; no step collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import churn_label, nan_to_null, parse_decimal
from churnkit.operators.joins import attach
from churnkit.operators.ordinal import ordinal


def encode_label(df: DataFrame, target: str = "Churn", name: str = "Churn") -> DataFrame:
    """Replace the raw label text with a 0/1 int and drop rows that map to nothing."""
    out = df.withColumn(name, churn_label(F.col(target)))
    return out.filter(F.col(name).isNotNull())


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse text columns as numbers (comma or dot decimals); failures become null."""
    return df.withColumns({c: parse_decimal(F.col(c)) for c in columns})


def median_fill_values(df: DataFrame, columns: list[str], by: str = "account_email") -> DataFrame:
    """Per group, the exact interpolated median of each column's non-null values."""
    return df.groupBy(by).agg(*[
        F.percentile(nan_to_null(F.col(c).cast("double")), F.lit(0.5)).alias(f"_fill_{c}")
        for c in columns])


def impute_median(df: DataFrame, columns: list[str], by: str = "account_email",
                  group_rows: int | None = None) -> DataFrame:
    """Fill nulls with the group's exact median; values come out as double."""
    fills = median_fill_values(df, columns, by)
    rows = attach(df, fills, by, "left", side_rows=group_rows)
    return rows.select(*[c for c in df.columns if c not in columns],
                       *[F.coalesce(nan_to_null(F.col(c).cast("double")), F.col(f"_fill_{c}")).alias(c)
                         for c in columns])


def mode_fill_values(df: DataFrame, columns: list[str], by: str = "account_email") -> DataFrame:
    """Per group, each column's most frequent non-null value; ties go to the smallest."""
    return df.groupBy(by).agg(*[F.mode(F.col(c), True).alias(f"_fill_{c}") for c in columns])


def impute_mode(df: DataFrame, columns: list[str], by: str = "account_email",
                group_rows: int | None = None) -> DataFrame:
    fills = mode_fill_values(df, columns, by)
    rows = attach(df, fills, by, "left", side_rows=group_rows)
    return rows.select(*[c for c in df.columns if c not in columns],
                       *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) for c in columns])


def category_levels(df: DataFrame, column: str, by: str = "account_email", drop_first: bool = True) -> DataFrame:
    """Per group, the sorted distinct non-null values of a column, first one dropped.

    The level table has one row per group and level; levels of a category
    are few, so the window over it is small.
    """
    levels = df.filter(F.col(column).isNotNull()).select(by, F.col(column).alias("level")).distinct()
    w = Window.partitionBy(by).orderBy("level")
    levels = levels.withColumn("_i", F.row_number().over(w))
    if drop_first:
        levels = levels.filter(F.col("_i") > 1)
    return levels.drop("_i")


def one_hot_long(df: DataFrame, column: str, key: list[str], by: str = "account_email") -> DataFrame:
    """Indicator rows ``(key..., dummy, value)`` for each row and each kept level."""
    levels = category_levels(df, column, by)
    pairs = df.select(by, *[k for k in key if k != by], column).join(levels, by, "inner")
    return pairs.select(
        by, *[k for k in key if k != by],
        F.concat(F.lit(f"{column}_"), F.col("level")).alias("dummy"),
        F.coalesce((F.col(column) == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def standardize(df: DataFrame, columns: list[str], by: str = "account_email",
                group_rows: int | None = None, prefix: str = "z_") -> DataFrame:
    """Z-scores with the group's mean and population standard deviation.

    Null when the value is null or the deviation is 0 or undefined.
    """
    stats = df.groupBy(by).agg(*[
        x for c in columns for x in (
            F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"_mean_{c}"),
            F.stddev_pop(nan_to_null(F.col(c).cast("double"))).alias(f"_sd_{c}"))])
    rows = attach(df, stats, by, "left", side_rows=group_rows)
    z = {f"{prefix}{c}": (nan_to_null(F.col(c).cast("double")) - F.col(f"_mean_{c}"))
         / F.when(F.col(f"_sd_{c}") != 0, F.col(f"_sd_{c}")) for c in columns}
    return rows.withColumns(z).drop(*[f"_mean_{c}" for c in columns], *[f"_sd_{c}" for c in columns])


def aligned_feature(name: str, numeric: list[str], text: list[str]) -> Column:
    """Value of one trained feature for a row.

    A numeric column's own value; ``X_v`` for a text column ``X`` is 1 when
    ``X`` equals ``v`` exactly, else 0; any other name is 0.
    """
    if name in numeric:
        return nan_to_null(F.col(name).cast("double"))
    for i, ch in enumerate(name):
        if ch == "_" and name[:i] in text:
            return F.coalesce((F.col(name[:i]) == F.lit(name[i + 1:])).cast("double"), F.lit(0.0))
    return F.lit(0.0)


def align_features(df: DataFrame, features: list[str], numeric: list[str], text: list[str],
                   name: str = "features") -> DataFrame:
    """Array of feature values in the trained order; extra columns are dropped."""
    return df.withColumn(name, F.array(*[aligned_feature(f, numeric, text) for f in features]))


def split_counts(labelled: DataFrame, test_share_fifths: int = 1, by: str = "account_email") -> DataFrame:
    """Per group and label, how many rows go to the test split.

    The group takes ``ceil(share × n)`` test rows; each label gets the floor
    of its share and the remainder goes to the labels with the largest
    fractional parts, so every label is within one row of its exact share.
    The share is given in fifths (1 = 20%) so the arithmetic is exact.
    """
    counts = labelled.groupBy(by, "label").agg(F.count(F.lit(1)).alias("n_label"))
    k = test_share_fifths
    counts = counts.withColumn("_base", F.floor(F.col("n_label") * k / 5)) \
        .withColumn("_frac", (F.col("n_label") * k) % 5)
    w_all = Window.partitionBy(by)
    w_order = Window.partitionBy(by).orderBy(F.col("_frac").desc(), F.col("label").desc())
    counts = counts.withColumn("_n", F.sum("n_label").over(w_all)) \
        .withColumn("_target", F.floor((F.col("_n") * k + 4) / 5)) \
        .withColumn("_rest", F.col("_target") - F.sum("_base").over(w_all)) \
        .withColumn("_i", F.row_number().over(w_order))
    counts = counts.withColumn(
        "n_test", (F.col("_base") + F.when((F.col("_i") <= F.col("_rest")) & (F.col("_frac") > 0), 1)
                   .otherwise(0)).cast("long"))
    return counts.select(by, "label", "n_label", "n_test")


def stratified_split(labelled: DataFrame, seed: int = 42, test_share_fifths: int = 1,
                     key: str = "customer_id", by: str = "account_email",
                     group_rows: int | None = None) -> DataFrame:
    """Reproducible stratified train/test split.

    Rows are ordered within (group, label) by a seeded hash of the key, and
    the first ``n_test`` go to test.  The order depends only on the seed and
    the key, so the split is the same whatever the partitioning.
    """
    counts = split_counts(labelled, test_share_fifths, by)
    h = labelled.withColumn("_h", F.xxhash64(F.lit(seed), F.col(by), F.col(key)))
    ranked = ordinal(h, [by, "label"], ["_h", key], "_r",
                     group_rows=None if group_rows is None else 2 * group_rows)
    rows = attach(ranked, counts.select(by, "label", "n_test"), [by, "label"], "left",
                  side_rows=None if group_rows is None else 2 * group_rows)
    return rows.withColumn("split", F.when(F.col("_r") <= F.col("n_test"), "test").otherwise("train")) \
        .drop("_h", "_r", "n_test")
