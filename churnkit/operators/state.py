"""Current customer state: one row per account and customer, newest upload wins.

Accounts upload the same customers again and again; every per-customer job
works on the newest version.  The reduction is an aggregate with a
``max(struct(...))`` so Spark combines map-side before the shuffle: a
customer (or an account) that holds a large share of all rows collapses to
one partial row per task instead of landing whole in one task, which a
``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import FLOAT_COLUMNS, nan_to_null
from churnkit.operators.joins import attach
from churnkit.sources.keyed_table import KeyedTable

# Columns the current-state table carries by default, besides its keys.
STATE_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges", "Contract", "Churn", "ChurnProba"]

# Version order: newest upload first, then the larger upload id, then the
# later line of the file.
ORDER_FIELDS = ["uploaded_at", "upload_id", "row_no"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop replayed deliveries: copies share ``(upload_id, row_no)`` and every column.

    Copies are few, so looking for them before the shuffle would sort whole
    input files, which are much larger in memory than on disk, for nothing.
    """
    key = ["upload_id", "row_no"]
    return records.repartition(*key).dropDuplicates(key)


def customer_id(c="customerID"):
    return F.trim(F.col(c))


def current_customers(records: DataFrame, uploads: DataFrame,
                      columns: list[str] | None = None, versions: bool = False,
                      uploads_rows: int | None = None, copies: bool = True) -> DataFrame:
    """Newest record of every (account_email, customer_id).

    ``columns`` picks the customer columns to carry (all others are pruned at
    the scan).  Records with a null or blank customer code are left out;
    records of unknown uploads too.  With ``versions`` the result also holds
    ``n_versions``, the number of distinct records of the pair, which needs
    one more shuffle to remove replayed copies first, unless the records are
    known to hold no ``copies``.  ``MonthlyCharges`` and ``ChurnProba`` come out
    with NaN as null.
    """
    cols = list(dict.fromkeys(columns if columns is not None else STATE_COLUMNS))
    recs = records.select("upload_id", "row_no", "account_email", "customerID",
                          *[c for c in cols if c != "customerID"])
    if versions and copies:
        recs = distinct_records(recs)
    recs = recs.withColumn("customer_id", customer_id()).filter(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    if "customerID" not in cols:
        recs = recs.drop("customerID")
    ups = uploads.select("upload_id", "uploaded_at")
    if uploads_rows is None:
        uploads_rows = ups.count()
    joined = attach(recs, ups, "upload_id", "inner", side_rows=uploads_rows)
    newest = F.max(F.struct(*[F.col(c) for c in ORDER_FIELDS + cols])).alias("v")
    aggs = [newest]
    if versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    state = joined.groupBy("account_email", "customer_id").agg(*aggs)
    out = state.select(
        "account_email", "customer_id",
        *[F.col(f"v.{c}").alias(c) for c in ORDER_FIELDS + cols],
        *(["n_versions"] if versions else []),
    )
    for c in FLOAT_COLUMNS:
        if c in cols:
            out = out.withColumn(c, nan_to_null(c))
    return out


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of current rows into a current-state table.

    Both inputs have the layout of ``current_customers(..., versions=True)``
    and hold disjoint sets of records (replays are removed when landing), so
    version counts add up and the newest version wins.  A batch must be merged
    into the state from before it, also when it is repeated after a failure.
    """
    payload = [c for c in state.columns if c not in ("account_email", "customer_id", "n_versions")]
    both = state.unionByName(batch)
    merged = both.groupBy("account_email", "customer_id").agg(
        F.max(F.struct(*[F.col(c) for c in payload])).alias("v"),
        F.sum("n_versions").alias("n_versions"),
    )
    return merged.select("account_email", "customer_id",
                         *[F.col(f"v.{c}").alias(c) for c in payload], "n_versions")


def refresh_table(table: KeyedTable, records: DataFrame, uploads: DataFrame, columns: list[str], uploads_rows: int,
                  build: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Bring a table made from customer records up to date with all ``records``; returns the parts it rewrote.

    ``build`` makes the rows of some customers from all their records, of
    which it uses ``columns``.  One pass over the records gives a mark for each
    part: their number and two sums of hashes, which any new, changed or
    removed record alters.  Only parts whose mark differs from the one in the
    table are built anew, so a new file costs the parts of its account, and a
    rerun writes nothing.
    """
    known = attach(records, uploads.select("upload_id", "uploaded_at"), "upload_id", "inner", side_rows=uploads_rows)
    known = known.withColumn("customer_id", customer_id()).where("customer_id <> ''")
    record = [*ORDER_FIELDS, "account_email", "customer_id", *columns]
    sums = known.groupBy(table.part().alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*record)).alias("mixed"),
        F.sum(F.hash(*record).cast("long")).alias("total")).collect()
    new = {r.part: f"{r.n} {r.mixed} {r.total}" for r in sums}
    index = table.index()
    old = {r.part: r.mark for r in index if r.mark}
    changed = [p for p in range(table.parts) if new.get(p) != old.get(p)]
    if changed or not index:
        own = records
        if len(changed) < table.parts:
            own = records.withColumn("customer_id", customer_id()).where(table.part().isin(changed)).drop("customer_id")
        last = table.last_version()
        table.replace(build(own), changed, 0 if last is None else last + 1, {p: new.get(p, "") for p in changed})
    return changed


def refresh_state(table: KeyedTable, records: DataFrame, uploads: DataFrame, columns: list[str],
                  uploads_rows: int) -> list[int]:
    """Bring a current-state table up to date with all ``records``; returns the parts it rewrote."""
    return refresh_table(table, records, uploads, columns, uploads_rows, lambda own: current_customers(
        own, uploads, columns, versions=True, uploads_rows=uploads_rows))


def scored(current: DataFrame) -> DataFrame:
    """Current rows carrying a usable churn score (not null, not NaN)."""
    return current.filter(F.col("ChurnProba").isNotNull())
