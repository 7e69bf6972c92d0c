"""Streaming daily delivery counts from the delivery log.

Rows arrive in logging order, up to about 40 days after they were sent,
and some are logged twice.  The query de-duplicates on ``send_id`` within
a 45-day event-time watermark on ``sent_at`` and counts sends and failures
per account and day of sending.  Both the de-duplication and the daily
counts keep state only until the watermark passes, so state stays bounded
while any row up to 45 days late is still counted.  Updated counts are
written per micro-batch (idempotently, by batch id); the current value of a
day is its row from the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.functions.columns import count_if
from churnkit.streaming.sinks import read_before, write_batch

LATENESS = "45 days"


def daily_counts(log: DataFrame) -> DataFrame:
    """Streaming (or batch) daily sends and failures per account, replays dropped."""
    # Watermarks need a zoned timestamp and day windows start at midnight UTC, so the
    # wall-clock time is read as if it were UTC, and back again for the day's date.
    zone = log.sparkSession.conf.get("spark.sql.session.timeZone")
    d = log.withColumn("_sent", F.from_utc_timestamp(F.col("sent_at").cast("timestamp"), zone))
    d = d.withWatermark("_sent", LATENESS).dropDuplicatesWithinWatermark(["send_id"])
    failed = F.coalesce(F.lower("status").contains("fail"), F.lit(False))
    agg = d.groupBy("account_email", F.window("_sent", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_sends"), count_if(failed).alias("n_failed"))
    return agg.select("account_email", F.to_date(F.to_utc_timestamp("w.start", zone)).alias("day"), "n_sends", "n_failed")


def start_daily(spark: SparkSession, log: DataFrame, table: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    writer = (daily_counts(log).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, table, bid))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: for each account and day, the row of the latest batch."""
    rows = read_before(spark, table)
    w = Window.partitionBy("account_email", "day").orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch")
