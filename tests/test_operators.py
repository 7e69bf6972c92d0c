"""Operators against brute-force versions on small made-up inputs with a hot group."""

import random
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnkit.operators.evaluate import auc, class_report
from churnkit.operators.ordinal import ordinal
from churnkit.operators.state import current_customers, distinct_records


def test_ordinal_matches_row_number_with_hot_group(spark):
    rng = random.Random(7)
    # One group holds a third of the rows.
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", f"k{rng.randrange(10 ** 6):07d}-{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string").repartition(7)
    got = ordinal(df, ["g"], ["k"], "n").select("g", "k", "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(3)
    rows = [("a" if i % 4 else "b", rng.choice([0.1, 0.2, 0.2, 0.5, 0.7, 0.9, rng.random()]), int(rng.random() < 0.4))
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r.auc for r in auc(df, ["g"]).collect()}
    for g in ("a", "b"):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got[g] - wins / (len(pos) * len(neg))) < 1e-12
    one_class = spark.createDataFrame([("c", 0.3, 1), ("c", 0.4, 1)], "g string, score double, label int")
    assert auc(one_class, ["g"]).first().auc is None


def test_class_report_averages(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame([("a", y, p) for y, p in rows], "g string, label int, prediction int")
    r = {x["class"]: x for x in class_report(df, ["g"]).collect()}
    assert r["1"].precision == 0.5 and r["1"].recall == 0.5 and r["1"].support == 2
    assert abs(r["0"].precision - 2 / 3) < 1e-12 and abs(r["0"].recall - 2 / 3) < 1e-12
    assert abs(r["macro avg"].f1 - (0.5 + 2 / 3) / 2) < 1e-12 and r["macro avg"].support == 5
    assert abs(r["weighted avg"].recall - (0.5 * 2 + 2 / 3 * 3) / 5) < 1e-12


def test_current_state_is_order_free_and_idempotent(spark):
    # Made-up versions of one customer: newest upload wins, ties go to the larger upload id and line.
    ups = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-02-01"), (3, "2025-02-01")],
                                "upload_id long, d string").select("upload_id", F.to_timestamp("d").cast("timestamp_ntz").alias("uploaded_at"))
    recs = [(1, 1, "a", " c1 ", 5), (2, 4, "a", "c1", 6), (3, 2, "a", "c1", 7), (3, 2, "a", "c1", 7),
            (3, 9, "a", "C1", 8), (2, 5, "a", None, 9), (9, 1, "a", "c9", 1)]
    df = spark.createDataFrame(recs, "upload_id long, row_no long, account_email string, customerID string, tenure long")
    a = current_customers(df, ups, ["tenure"], versions=True)
    b = current_customers(df.union(df).repartition(5), ups, ["tenure"], versions=True)
    got = {r.customer_id: (r.upload_id, r.row_no, r.tenure, r.n_versions) for r in a.collect()}
    assert got == {"c1": (3, 2, 7, 3), "C1": (3, 9, 8, 1)}
    assert sorted(a.collect()) == sorted(b.collect())


def _before_shuffle(df):
    """The steps of a plan that run before its first shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_copies_of_records_meet_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, None), (2, 1, "b")], "upload_id long, row_no long, notes string")
    found = distinct_records(rows)
    assert "Aggregate" not in _before_shuffle(found)
    assert sorted((r.upload_id, r.row_no, r.notes or "") for r in found.collect()) == [(1, 1, "a"), (1, 2, ""), (2, 1, "b")]


def test_records_without_copies_are_shuffled_once(spark):
    records = spark.createDataFrame([(1, 1, "a@x.example", "c1", 3), (1, 2, "a@x.example", "c1", 4)],
                                    "upload_id long, row_no long, account_email string, customerID string, tenure long")
    uploads = spark.createDataFrame([(1, datetime(2026, 1, 1))], "upload_id long, uploaded_at timestamp")
    current = current_customers(records, uploads, ["tenure"], versions=True, uploads_rows=1, copies=False)
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.tenure, r.n_versions) for r in current.collect()] == [(4, 2)]
