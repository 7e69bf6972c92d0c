"""How far the columns of an account's newest file have moved from its older files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import count_if
from churnkit.operators.joins import attach
from churnkit.operators.state import distinct_records

NUMBERS = ["tenure", "MonthlyCharges", "tickets_reclamation", "SeniorCitizen", "ChurnProba"]
TEXTS = ["gender", "Partner", "Dependents", "PhoneService", "InternetService", "OnlineSecurity", "TechSupport",
         "Contract", "PaperlessBilling", "PaymentMethod"]
FEATURE = ["account_email", "feature"]
# Numbers are put in order range by range, so that no task orders all values of a large account.
RANGES = 1 << 12


def with_age(records: DataFrame, uploads: DataFrame, uploads_rows: int | None = None) -> DataFrame:
    """Distinct records with ``newest``: whether they are from the account's newest file that has records."""
    files = records.select("account_email", "upload_id").distinct()
    files = attach(files, uploads.select("upload_id", "uploaded_at"), "upload_id", "inner", side_rows=uploads_rows)
    order = F.struct("uploaded_at", "upload_id")
    files = files.withColumn("newest", order == F.max(order).over(Window.partitionBy("account_email")))
    rows = distinct_records(records.select("upload_id", "row_no", "account_email", *NUMBERS, *TEXTS))
    return attach(rows, files.drop("uploaded_at"), ["account_email", "upload_id"], "inner", side_rows=uploads_rows)


def feature_drift(rows: DataFrame, account_rows: int | None = None) -> DataFrame:
    """Per account and feature: values and missing shares on both sides, and ``drift`` from 0 to 1.

    Numbers: the largest difference between the two shares of values up to any
    point.  Texts: half the sum of the differences between the shares of each
    value.  Null without values on one side.
    """
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    text = lambda c: F.nullif(F.lower(F.trim(c)), F.lit(""))
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    cell = lambda name, **v: F.struct(F.lit(name).alias("feature"), *[v.get(k, n).alias(k) for k, n in none.items()])
    cells = F.array(*[cell(c, number=number(c)) for c in NUMBERS], *[cell(c, text=text(c)) for c in TEXTS])
    counts = rows.select("account_email", "newest", F.inline(cells)) \
        .groupBy(*FEATURE, "number", "text").agg(count_if(~F.col("newest")).alias("older"), count_if(F.col("newest")).alias("newer"))
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    side = lambda c: [F.sum(c).alias(f"all_{c}"), F.sum(F.when(has_value, F.col(c)).otherwise(0)).alias(f"n_{c}")]
    totals = counts.groupBy(*FEATURE).agg(*side("older"), *side("newer"), F.min("number").alias("low"), F.max("number").alias("high"))
    totals = totals.where("all_older > 0")
    n_features = len(NUMBERS) + len(TEXTS)
    shares = attach(counts.where(has_value), totals.where("n_older > 0 AND n_newer > 0"), FEATURE, "inner",
                    side_rows=account_rows and account_rows * n_features)
    shares = shares.withColumn("gap", F.col("older") / F.col("n_older") - F.col("newer") / F.col("n_newer"))
    texts = shares.where("text IS NOT NULL").groupBy(*FEATURE).agg((F.sum(F.abs("gap")) / 2).alias("drift"))
    place = F.when(F.col("high") > F.col("low"), F.floor((F.col("number") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES))
    ordered = shares.where("number IS NOT NULL").withColumn("range", F.coalesce(place, F.lit(0)))
    within = ordered.withColumn("sum", F.sum("gap").over(Window.partitionBy(*FEATURE, "range").orderBy("number")))
    ranges = within.groupBy(*FEATURE, "range").agg(F.min("sum").alias("least"), F.max("sum").alias("most"), F.sum("gap").alias("gap"))
    before = F.sum("gap").over(Window.partitionBy(*FEATURE).orderBy("range")) - F.col("gap")
    numbers = ranges.withColumn("before", before).groupBy(*FEATURE).agg(
        F.max(F.greatest(F.abs(F.col("before") + F.col("least")), F.abs(F.col("before") + F.col("most")))).alias("drift"))
    missing = lambda c: F.lit(100.0) * (F.col(f"all_{c}") - F.col(f"n_{c}")) / F.col(f"all_{c}")
    return totals.join(numbers.unionByName(texts), FEATURE, "left").select(
        *FEATURE, F.col("n_older"), F.col("n_newer").alias("n_newest"), missing("older").alias("missing_older_pct"),
        missing("newer").alias("missing_newest_pct"), F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"))
