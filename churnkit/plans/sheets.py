"""Free-layout sheet jobs: typed cells, label detection, column roles,
cardinality estimates, cleaning, and models for sheets of any layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.columns import risk_level
from churnkit.operators import model, sheet_cleaner, sheets, trees
from churnkit.plans.common import materialize
from churnkit.session import output_path
from churnkit.sources.tables import Tables


def _stats(spark: SparkSession, root: str):
    typed = sheets.typed_cells(Tables(spark, root).upload_cells)
    stats = sheets.column_stats(typed)
    return typed, stats


def sheet_cells_typed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells with trimmed names, missing markers as null and parsed numbers."""
    typed = sheets.typed_cells(Tables(spark, root).upload_cells)
    return typed.select("sheet_id", "row_no", "col_no", "column_name", "value_text", "value_num")


def detect_target(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: the churn label column by name, else by yes/no content, else none."""
    _, stats = _stats(spark, root)
    return sheets.detect_target(stats)


def classify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: role of every non-target column by name keywords and content."""
    _, stats = _stats(spark, root)
    roles = sheets.classify_columns(stats, sheets.detect_target(stats))
    return roles.select("sheet_id", "column_name", "role", "reason", "n_distinct", "parse_pct")


def identity_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: which columns are identity, target, dropped or model inputs."""
    _, stats = _stats(spark, root)
    targets = sheets.detect_target(stats)
    return sheets.identity_columns(stats, targets, sheets.classify_columns(stats, targets))


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet column, a sketch estimate of distinct non-missing values."""
    typed = sheets.typed_cells(Tables(spark, root).upload_cells)
    return sheets.approx_cardinality(typed)


@dataclass
class CleanedSheets:
    """Sheets with their column kinds, fitted features and cleaned lines."""
    kinds: DataFrame
    fitted: DataFrame
    lines: DataFrame


def _cleaned(spark: SparkSession, root: str, cells: DataFrame | None = None) -> CleanedSheets:
    """Clean all sheets, or those of the given cells, and write the audit."""
    typed = materialize(sheets.typed_cells(Tables(spark, root).upload_cells if cells is None else cells))
    stats = materialize(sheets.column_stats(typed))
    targets = sheets.detect_target(stats)
    roles = sheets.classify_columns(stats, targets)
    fitted = materialize(sheet_cleaner.fit_sheets(typed, stats, targets, roles, stats.count()))
    lines = materialize(sheet_cleaner.sheet_lines(typed, fitted))
    sheet_cleaner.sheet_audit(fitted, roles, lines).write.mode("overwrite").parquet(
        output_path(spark, root, "tables", "sheet_audit"))
    kinds = sheets.identity_columns(stats, targets, roles).join(stats.select("sheet_id", "column_name", "col_no"),
                                                                ["sheet_id", "column_name"])
    return CleanedSheets(kinds, fitted, lines)


def clean_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet as model inputs in long form: gaps filled, categories and label encoded.

    Lines without a usable label are dropped, unless their sheet has no label
    column.  The audit lists dropped columns, fill values and dropped lines.
    """
    lines = _cleaned(spark, root).lines.where("label IS NOT NULL OR target_no IS NULL")
    return lines.select("sheet_id", "row_no", F.explode("features").alias("feature", "value"), F.col("label").alias("churn"))


def score_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Train a churn model on every account's newest sheet and score all its lines.

    Sheets with too few labelled lines, a single label or no features are
    refused; the table ``refused_sheets`` gives the reason.  Models are kept
    with their features, fill values, levels and holdout figures.
    """
    t = Tables(spark, root)
    held = t.upload_cells.select("sheet_id").distinct()
    newest = t.sheet_uploads.join(held, "sheet_id").groupBy("account_email").agg(
        F.max(F.struct("uploaded_at", "sheet_id"))["sheet_id"].alias("sheet_id"))
    newest = materialize(newest).toDF("owner", "sheet_id")
    cleaned = _cleaned(spark, root, t.upload_cells.join(newest.select("sheet_id"), "sheet_id", "left_semi"))
    n_sheets = newest.count()

    store = model.Store(spark, output_path(spark, root, "models", model.STORE_FORMAT, "sheets"))
    store.write(cleaned.fitted, "cleaner")
    rows = cleaned.lines.withColumn("customer_id", F.col("row_no").cast("string"))
    names = cleaned.fitted.select("sheet_id", F.col("inputs.name").alias("feature_names"))
    model.prepare_rows(rows, names, store, "sheet_id", n_sheets)
    catalog = model.train(store, "boosted", "sheet_id", n_sheets)

    reason = (F.when(F.col("eligible"), None).when(F.coalesce(F.size("feature_names"), F.lit(0)) == 0, "no features")
              .when(F.coalesce("n_labelled", F.lit(0)) < model.MIN_LABELLED, "too few labelled lines").otherwise("one label only"))
    refused = cleaned.fitted.select("sheet_id", "account_email").join(
        catalog.select("sheet_id", "eligible", "feature_names", "n_labelled"), "sheet_id", "left")
    refused.select("sheet_id", "account_email", reason.alias("reason")).where("reason IS NOT NULL") \
        .write.mode("overwrite").parquet(output_path(spark, root, "tables", "refused_sheets"))

    scored = trees.score_rows(rows, store.table("boosted", "models"), "sheet_id", n_sheets, keep=("sheet_id", "row_no", "label", "cells"))
    identity = cleaned.kinds.where("kind = 'identity'").groupBy("sheet_id").agg(
        F.array_sort(F.collect_list(F.struct("col_no", "column_name"))).alias("columns"))
    named = F.transform(F.coalesce("columns", F.array().cast(identity.schema["columns"].dataType)), lambda c: F.struct(
        c["column_name"].alias("name"), F.trim(F.try_element_at("cells", c["col_no"])["text"]).alias("value")))
    return scored.join(identity, "sheet_id", "left").select(
        "sheet_id", "row_no", "account_email", named.alias("identity"), F.col("label").cast("int").alias("churn"),
        "churn_proba", risk_level("churn_proba").alias("risk_level"))


def _in_list(words):
    return "(" + ", ".join(f"'{w}'" for w in words) + ")"


def _contains_sql(expr, words):
    return "(" + " OR ".join(f"contains(lower({expr}), '{w}')" for w in words) + ")"


# DuckDB: typed distinct cells and per-column statistics.
SHEET_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (sheet_id, row_no, column_name) * FROM upload_cells),
typed AS (
  SELECT sheet_id, account_email, row_no, col_no, trim(column_name) AS column_name,
    CASE WHEN cell IS NULL OR trim(cell) = '' OR trim(cell) = 'N/A' THEN NULL ELSE trim(cell) END AS value_text,
    CASE WHEN cell IS NULL OR trim(cell) = '' OR trim(cell) = 'N/A' THEN NULL
         WHEN regexp_full_match(replace(trim(cell), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(replace(trim(cell), ',', '.') AS DOUBLE) END AS value_num,
    CASE WHEN trim(cell) NOT IN ('', 'N/A') THEN cell END AS exact_text
  FROM d),
stats AS (
  SELECT sheet_id, col_no, column_name, any_value(account_email) AS account_email,
    count(value_text) AS n_present, count(value_num) AS n_numeric, count(DISTINCT value_text) AS n_distinct,
    count(DISTINCT value_text) = 2 AS two_valued,
    count(DISTINCT value_text) = 2 AND bool_and(lower(value_text) IN BINARY OR value_text IS NULL) AS binary_label
  FROM typed GROUP BY sheet_id, col_no, column_name),
targets AS (
  SELECT sheet_id, any_value(account_email) AS account_email,
    coalesce(arg_min(column_name, col_no) FILTER (WHERE lower(column_name) IN TARGETS),
             arg_min(column_name, col_no) FILTER (WHERE binary_label)) AS target,
    CASE WHEN count(*) FILTER (WHERE lower(column_name) IN TARGETS) > 0 THEN 'name'
         WHEN count(*) FILTER (WHERE binary_label) > 0 THEN 'values' ELSE 'none' END AS method,
    coalesce(list(column_name ORDER BY col_no) FILTER (WHERE two_valued), []) AS candidates
  FROM stats GROUP BY sheet_id),
roles AS (
  SELECT s.sheet_id, s.col_no, s.column_name, s.n_distinct,
    CASE WHEN n_present > 0 THEN 100.0 * n_numeric / n_present END AS parse_pct,
    CASE WHEN IGNORED THEN 'keyword'
         WHEN n_present > 0 AND 100.0 * n_numeric / n_present >= 80 THEN 'parsed'
         WHEN n_distinct <= 20 THEN 'levels' ELSE 'too_many_levels' END AS reason
  FROM stats s JOIN targets t USING (sheet_id)
  WHERE t.target IS NULL OR s.column_name <> t.target)
""".replace("BINARY", _in_list(sheets.BINARY_VALUES)).replace("TARGETS", _in_list(sheets.TARGET_NAMES)) \
    .replace("IGNORED", _contains_sql("s.column_name", sheets.IGNORED_KEYWORDS))

SHEET_CELLS_TYPED_SQL = SHEET_STATS_SQL + """
SELECT sheet_id, row_no, col_no, column_name, value_text, value_num FROM typed
"""

DETECT_TARGET_SQL = SHEET_STATS_SQL + """
SELECT sheet_id, account_email, target, method, candidates FROM targets
"""

CLASSIFY_COLUMNS_SQL = SHEET_STATS_SQL + """
SELECT sheet_id, column_name,
  CASE reason WHEN 'parsed' THEN 'numeric' WHEN 'levels' THEN 'categorical' ELSE 'ignored' END AS role,
  reason, n_distinct, parse_pct FROM roles
"""

IDENTITY_COLUMNS_SQL = SHEET_STATS_SQL + """
SELECT s.sheet_id, s.column_name,
  CASE WHEN IDENTITY THEN 'identity'
       WHEN coalesce(s.column_name = t.target, false) THEN 'target'
       WHEN r.reason IN ('keyword', 'too_many_levels') THEN 'dropped' ELSE 'feature' END AS kind
FROM stats s JOIN targets t USING (sheet_id) LEFT JOIN roles r ON r.sheet_id = s.sheet_id AND r.col_no = s.col_no
""".replace("IDENTITY", _contains_sql("trim(s.column_name)", sheets.IDENTITY_KEYWORDS))

# DuckDB: every sheet cleaned, one row per kept line and feature.
CLEAN_SHEETS_SQL = SHEET_STATS_SQL + """,
lines AS (SELECT DISTINCT sheet_id, row_no FROM typed),
labels AS (
  SELECT l.sheet_id, l.row_no, g.target,
    CASE WHEN lower(t.exact_text) IN ('yes','oui','true','1','churned') THEN 1
         WHEN lower(t.exact_text) IN ('no','non','false','0','active','actif') THEN 0 END AS churn
  FROM lines l JOIN targets g USING (sheet_id)
  LEFT JOIN typed t ON t.sheet_id = l.sheet_id AND t.row_no = l.row_no AND t.column_name = g.target),
grid AS (
  SELECT r.sheet_id, l.row_no, r.column_name, r.reason, t.value_num, t.exact_text
  FROM roles r JOIN lines l USING (sheet_id)
  LEFT JOIN typed t ON t.sheet_id = r.sheet_id AND t.row_no = l.row_no AND t.column_name = r.column_name
  WHERE r.reason IN ('parsed', 'levels')),
counts AS (SELECT sheet_id, column_name, exact_text, count(*) AS n FROM grid
           WHERE reason = 'levels' AND exact_text IS NOT NULL GROUP BY ALL),
levels AS (SELECT *, row_number() OVER (PARTITION BY sheet_id, column_name ORDER BY exact_text) AS i,
             first(exact_text) OVER (PARTITION BY sheet_id, column_name ORDER BY n DESC, exact_text) AS fill FROM counts),
features AS (
  SELECT sheet_id, row_no, column_name AS feature,
    coalesce(value_num, median(value_num) OVER (PARTITION BY sheet_id, column_name)) AS value
  FROM grid WHERE reason = 'parsed'
  UNION ALL
  SELECT g.sheet_id, g.row_no, g.column_name || '_' || v.exact_text,
    CAST(coalesce(g.exact_text, v.fill) = v.exact_text AS DOUBLE)
  FROM grid g JOIN levels v USING (sheet_id, column_name) WHERE g.reason = 'levels' AND v.i > 1)
SELECT f.sheet_id, f.row_no, f.feature, f.value, b.churn FROM features f JOIN labels b USING (sheet_id, row_no)
WHERE b.churn IS NOT NULL OR b.target IS NULL
"""
