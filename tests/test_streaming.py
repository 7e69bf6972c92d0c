"""Streaming jobs: results equal the batch definitions, across restarts,
replays and late rows."""

import datetime as dt
import os

import pytest
from churnkit.streaming import deliveries


def _records(spark, rows):
    schema = ("upload_id long, row_no long, account_email string, customerID string, tenure long, "
              "MonthlyCharges double, TotalCharges string, Contract string, Churn string, ChurnProba double, "
              "ingested_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_daily_counts_accept_late_rows_and_drop_copies(spark, tmp_path):
    # Made-up delivery log written in logging order: a send logged 40 days late
    # and a send logged twice.
    d = dt.datetime(2025, 3, 1, 9)
    schema = "send_id long, account_email string, sent_at timestamp_ntz, status string"
    batches = [
        [(1, "a", d, "sent"), (2, "a", d, "failed: x")],
        [(3, "a", d + dt.timedelta(days=41), "SENT"), (2, "a", d, "failed: x")],
        [(4, "a", d + dt.timedelta(days=1), "❌ failed")],
    ]
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        log = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
        deliveries.start_daily(spark, log, table, ckpt).awaitTermination()
    got = {(r.day.isoformat(), r.n_sends, r.n_failed) for r in deliveries.read_daily(spark, table).collect()}
    assert got == {("2025-03-01", 2, 1), ("2025-03-02", 1, 1), ("2025-04-11", 1, 0)}
