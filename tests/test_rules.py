"""Rules at their edges, on small made-up rows."""

import math
from churnkit.streaming.deliveries import daily_counts


def test_delivery_day_does_not_depend_on_the_session_zone(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.sql("SELECT 1L AS send_id, 'a' AS account_email, 'sent' AS status, "
              "TIMESTAMP_NTZ'2024-03-01 10:00:00' AS sent_at").write.parquet(path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for i, other in enumerate(("America/New_York", "Asia/Tokyo")):
            spark.conf.set("spark.sql.session.timeZone", other)
            log = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
            daily_counts(log).writeStream.format("memory").queryName(f"days_{i}").outputMode("update") \
                .trigger(availableNow=True).start().awaitTermination()
            assert [str(r.day) for r in spark.table(f"days_{i}").collect()] == ["2024-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
