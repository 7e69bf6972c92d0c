"""Join helpers with an explicit, checked broadcast decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a narrow side table (a few numbers or short
# texts per row) we broadcast to every task: about a hundred megabytes at
# most.  Wide side tables pass a lower cap.  Above the cap the join is left
# to a shuffle, where adaptive execution splits a skewed account's partition.
MAX_BROADCAST_ROWS = 1_000_000
# Cap for wide per-account tables such as a fitted cleaner (dozens of values per row).
MAX_WIDE_BROADCAST_ROWS = 100_000


def account_count(uploads: DataFrame) -> int:
    """Upper bound on the accounts any customer-row job can see.

    Customer rows only survive when their upload is known, so the distinct
    owners of ``uploads`` bound every per-account side table.  ``uploads``
    holds one row per file, so this is a cheap scan.
    """
    return uploads.select("account_email").distinct().count()


def attach(rows: DataFrame, side: DataFrame, on, how: str = "left",
           side_rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a small side table onto ``rows``.

    The side is broadcast only when ``side_rows`` proves it small; without a
    bound the join strategy is left to the optimizer and to adaptive
    execution, which broadcasts at run time from measured sizes and splits
    skewed partitions otherwise.
    """
    if side_rows is not None and side_rows <= max_rows:
        side = F.broadcast(side)
    return rows.join(side, on, how)
