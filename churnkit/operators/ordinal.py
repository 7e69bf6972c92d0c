"""Exact 1-based ordinals within groups, without sending a group to one task.

``row_number()`` over a window partitioned by account puts a whole account
in one task; one large account can hold a tenth of all rows or more.  Here a
global sort range-partitions the rows (sampling balances even one huge
group across many tasks), every task numbers its rows locally, and a tiny
table of per-(group, task) counts turns the local numbers into exact group
ordinals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.joins import attach
from churnkit.session import work_dir


def ordinal(df: DataFrame, group: list[str], order: list, name: str = "ordinal",
            group_rows: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in ``order``.

    ``order`` must make the order total within a group (end it with a key),
    so ordinals are the same on every run whatever the partitioning.
    ``group_rows`` bounds the number of groups; the per-(group, task) table
    then holds at most that many rows plus one per task and is broadcast.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.orderBy(*[F.col(g) for g in group], *order_cols)
    tagged = (sorted_df
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()))
    # Positions restart at (partition << 33) in every task.
    tagged = tagged.withColumn("__pos", F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), 33))
    # Task numbers and positions depend on the sampled range boundaries, so
    # the tagged rows are written once to the shared checkpoint folder; both
    # the counts and the numbering then read the same copy, even after a
    # lost executor.
    work_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    pieces = tagged.groupBy(*group, "__pid").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    w = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    # Sorted tasks cover contiguous runs of groups: at most groups + tasks rows.
    bound = None
    if group_rows is not None:
        bound = group_rows + sorted_df.sparkSession.sparkContext.defaultParallelism + int(
            sorted_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = attach(tagged, pieces.select(*group, "__pid", "__first", "__before"),
                 [*group, "__pid"], "inner", side_rows=bound)
    return out.withColumn(name, (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("int")) \
        .drop("__pid", "__pos", "__first", "__before")
