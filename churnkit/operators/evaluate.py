"""Model evaluation from score and label columns: confusion figures, exact
ROC AUC and per-class reports, per group (account, model, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import count_if

# Score buckets for the exact AUC: pairs in different buckets are ordered by
# their buckets; only pairs inside one bucket need a finer comparison.
AUC_BUCKETS = 1 << 16


def confusion(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        count_if((y == 1) & (p == 1)).alias("tp"),
        count_if((y == 0) & (p == 1)).alias("fp"),
        count_if((y == 1) & (p == 0)).alias("fn"),
        count_if((y == 0) & (p == 0)).alias("tn"))


def auc(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group: P(positive scores higher) + ½ P(tie).

    Counts are first combined per distinct score.  A coarse bucket of the
    score splits the work: positives in a bucket beat every negative of
    lower buckets (a running sum over at most ``AUC_BUCKETS`` rows per
    group) and are compared score by score with negatives of their own
    bucket (a running sum within a bucket).  No window spans a whole group
    of rows.  Null when a group lacks one of the classes.
    """
    if not group:
        return auc(df.withColumn("_all", F.lit(0)), ["_all"], label, score).drop("_all")
    s = F.col(score).cast("double")
    stats = df.groupBy(*group).agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    rows = df.join(stats, group, "inner")
    width = F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / AUC_BUCKETS)
    bucket = F.coalesce(F.least(F.floor((s - F.col("_lo")) / width), F.lit(AUC_BUCKETS - 1)), F.lit(0))
    per_score = rows.groupBy(*group, bucket.alias("_b"), s.alias("_s")).agg(
        count_if(F.col(label) == 0).alias("_c0"), count_if(F.col(label) == 1).alias("_c1"))
    w_in = Window.partitionBy(*group, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    within = per_score.withColumn("_below0", F.coalesce(F.sum("_c0").over(w_in), F.lit(0)))
    within = within.groupBy(*group, "_b").agg(
        F.sum(F.col("_c1") * (F.col("_below0") + F.col("_c0") * 0.5)).alias("_win"),
        F.sum("_c0").alias("_b0"), F.sum("_c1").alias("_b1"))
    w_b = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    across = within.withColumn("_lower0", F.coalesce(F.sum("_b0").over(w_b), F.lit(0)))
    out = across.groupBy(*group).agg(
        F.sum(F.col("_win") + F.col("_b1") * F.col("_lower0")).alias("_num"),
        F.sum("_b0").alias("n_neg"), F.sum("_b1").alias("n_pos"))
    return out.select(*group, "n_neg", "n_pos",
                      F.when((F.col("n_neg") > 0) & (F.col("n_pos") > 0),
                             F.col("_num") / (F.col("n_neg") * F.col("n_pos"))).alias("auc"))


def f1_of(tp, fp, fn):
    """Positive-class F1, 0 when undefined."""
    den = 2 * tp + fp + fn
    return F.when(den > 0, 2 * tp / den).otherwise(F.lit(0.0))


def metrics(df: DataFrame, group: list[str], label: str = "label", score: str = "score",
            threshold: float = 0.5, pred: str | None = None) -> DataFrame:
    """n, accuracy, positive-class F1 and AUC (fractions) per group."""
    if not group:
        return metrics(df.withColumn("_all", F.lit(0)), ["_all"], label, score, threshold, pred).drop("_all")
    scored = df if pred else df.withColumn("_pred", (F.col(score) > threshold).cast("int"))
    c = confusion(scored, group, label, pred or "_pred")
    a = auc(df, group, label, score)
    joined = c.join(a.select(*group, "auc"), group, "left")
    return joined.select(
        *group, "n", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        f1_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"), "auc",
        ((F.col("tp") + F.col("fn")) / F.col("n")).alias("positive_share"))


def class_report(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages."""
    c = confusion(df, group, label, pred)

    def safe(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    def cls(name, tp, fp, fn, support):
        prec, rec = safe(tp, tp + fp), safe(tp, tp + fn)
        return F.struct(F.lit(name).alias("class"), prec.alias("precision"), rec.alias("recall"),
                        safe(2 * prec * rec, prec + rec).alias("f1"), support.cast("long").alias("support"))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    per = c.select(*group, "n", cls("1", tp, fp, fn, tp + fn).alias("c1"), cls("0", tn, fn, fp, tn + fp).alias("c0"))

    def avg_row(name, weighted):
        def mix(field):
            if weighted:
                return F.when(F.col("n") > 0, (F.col(f"c0.{field}") * F.col("c0.support")
                                               + F.col(f"c1.{field}") * F.col("c1.support")) / F.col("n")
                              ).otherwise(F.lit(0.0))
            return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2
        return F.struct(F.lit(name).alias("class"), mix("precision").alias("precision"),
                        mix("recall").alias("recall"), mix("f1").alias("f1"),
                        F.col("n").cast("long").alias("support"))

    rows = per.select(*group, F.explode(F.array(
        F.col("c0"), F.col("c1"), avg_row("macro avg", False), avg_row("weighted avg", True))).alias("r"))
    return rows.select(*group, "r.class", "r.precision", "r.recall", "r.f1", "r.support")
