"""Free-layout sheets: typed cells, label detection and column roles.

Sheets arrive one cell per row, so column statistics are plain aggregates
keyed by (sheet, column).  Distinct counts de-duplicate (sheet, column,
value) first and count afterwards, so a huge column is spread over many
tasks instead of being counted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import is_decimal_text, is_missing_cell, parse_decimal

# Column names (lower-cased, whole name) that hold the churn label.
TARGET_NAMES = ["churn", "resiliation", "résiliation", "exited", "status", "churn_label", "depart",
                "départ", "departed", "attrition", "churned", "inactif", "desinscription", "désinscription"]

# Label values accepted when a two-valued column is taken as the label.
BINARY_VALUES = ["0", "1", "yes", "no", "true", "false", "oui", "non"]

# Name fragments (lower-cased) of columns that are never model inputs.
IGNORED_KEYWORDS = ["id", "date", "nom", "name", "email", "mail", "courriel", "phone", "tel", "mobile",
                    "telephone", "prenom"]

# Name fragments (lower-cased) of customer identity columns kept beside the data.
IDENTITY_KEYWORDS = ["email", "mail", "courriel", "telephone", "phone", "tel", "mobile", "nom", "prenom",
                     "customerid", "client_id", "customer_id", "id_client"]

NUMERIC_SHARE = 80.0
MAX_LEVELS = 20


def typed_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells with trimmed names, missing markers as null and parsed numbers.

    ``exact_text`` keeps the blanks round a text that ``value_text`` trims.
    """
    d = cells.dropDuplicates(["sheet_id", "row_no", "column_name"])
    missing = is_missing_cell(F.col("cell"))
    return d.select(
        "sheet_id", "account_email", "row_no", "col_no", F.trim("column_name").alias("column_name"),
        F.when(~missing, F.col("cell")).alias("exact_text"), F.when(~missing, F.trim("cell")).alias("value_text"),
        F.when(~missing & is_decimal_text(F.col("cell")), parse_decimal(F.col("cell"))).alias("value_num"))


def _contains_any(name, words):
    low = F.lower(name)
    out = F.lit(False)
    for w in words:
        out = out | low.contains(w)
    return out


def column_stats(typed: DataFrame) -> DataFrame:
    """Per sheet and column: non-missing cells, numeric cells, distinct values and binary flag."""
    keys = ["sheet_id", "col_no", "column_name"]
    present = typed.filter(F.col("value_text").isNotNull())
    counts = typed.groupBy(*keys).agg(
        F.first("account_email").alias("account_email"),
        F.count("value_text").alias("n_present"), F.count("value_num").alias("n_numeric"))
    values = present.select(*keys, "value_text").distinct()
    distinct = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.bool_and(F.lower("value_text").isin(BINARY_VALUES)).alias("_all_binary"))
    s = counts.join(distinct, keys, "left")
    return s.withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0))) \
        .withColumn("two_valued", F.col("n_distinct") == 2) \
        .withColumn("binary_label", F.col("two_valued") & F.coalesce("_all_binary", F.lit(False))) \
        .drop("_all_binary")


def detect_target(stats: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Per sheet: label column by name, else by yes/no content, else none; plus candidates.

    ``overrides`` (sheet_id, target) names the label column of some sheets
    explicitly; those sheets report method 'override'.
    """
    if overrides is not None:
        found = detect_target(stats)
        chosen = overrides.select("sheet_id", F.trim("target").alias("_o"))
        out = found.join(chosen, "sheet_id", "left")
        return out.select("sheet_id", "account_email", F.coalesce("_o", "target").alias("target"),
                          F.when(F.col("_o").isNotNull(), "override").otherwise(F.col("method")).alias("method"),
                          "candidates")
    by_name = F.lower("column_name").isin(TARGET_NAMES)
    per = stats.groupBy("sheet_id").agg(
        F.first("account_email").alias("account_email"),
        F.min(F.when(by_name, F.struct("col_no", "column_name"))).alias("_n"),
        F.min(F.when(F.col("binary_label"), F.struct("col_no", "column_name"))).alias("_v"),
        F.array_sort(F.collect_list(F.when(F.col("two_valued"), F.struct("col_no", "column_name")))).alias("_c"))
    return per.select(
        "sheet_id", "account_email",
        F.coalesce(F.col("_n.column_name"), F.col("_v.column_name")).alias("target"),
        F.when(F.col("_n").isNotNull(), "name").when(F.col("_v").isNotNull(), "values").otherwise("none").alias("method"),
        F.transform("_c", lambda s: s["column_name"]).alias("candidates"))


def classify_columns(stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Role of every non-target column: ignored, numeric or categorical, with the reason."""
    s = stats.join(targets.select("sheet_id", "target"), "sheet_id", "left")
    s = s.filter(F.col("target").isNull() | (F.col("column_name") != F.col("target")))
    parse_pct = F.when(F.col("n_present") > 0, F.lit(100.0) * F.col("n_numeric") / F.col("n_present"))
    keyword = _contains_any(F.col("column_name"), IGNORED_KEYWORDS)
    numeric = F.coalesce(parse_pct >= NUMERIC_SHARE, F.lit(False))
    reason = (F.when(keyword, "keyword").when(numeric, "parsed")
              .when(F.col("n_distinct") <= MAX_LEVELS, "levels").otherwise("too_many_levels"))
    role = (F.when(reason == "parsed", "numeric").when(reason == "levels", "categorical").otherwise("ignored"))
    return s.select("sheet_id", "col_no", "column_name", role.alias("role"), reason.alias("reason"),
                    "n_distinct", parse_pct.alias("parse_pct"))


def identity_columns(stats: DataFrame, targets: DataFrame, roles: DataFrame) -> DataFrame:
    """Kind of every column: identity, target, dropped or feature."""
    s = stats.select("sheet_id", "col_no", "column_name") \
        .join(targets.select("sheet_id", "target"), "sheet_id", "left") \
        .join(roles.select("sheet_id", "col_no", "role"), ["sheet_id", "col_no"], "left")
    identity = _contains_any(F.trim("column_name"), IDENTITY_KEYWORDS)
    kind = (F.when(identity, "identity")
            .when(F.coalesce(F.col("column_name") == F.col("target"), F.lit(False)), "target")
            .when(F.col("role") == "ignored", "dropped").otherwise("feature"))
    return s.select("sheet_id", "column_name", kind.alias("kind"))


def approx_cardinality(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct count of non-missing values per sheet and column."""
    return typed.groupBy("sheet_id", "column_name").agg(
        F.approx_count_distinct("exact_text", rsd).alias("approx_distinct"))
