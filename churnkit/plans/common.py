"""Shared pieces of the jobs: current customer rows and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.functions.columns import churn_label
from churnkit.operators.joins import account_count
from churnkit.operators.state import current_customers, scored
from churnkit.session import work_dir
from churnkit.sources.tables import Tables


class Context:
    """Tables of one folder plus bounds learned from its small tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self._accounts = None
        self._uploads = None
        # Marks the tables' content once a job has needed it.
        self.content: str | None = None
        # Customer rows that the models of a job share.
        self.customers: DataFrame | None = None

    @property
    def account_rows(self) -> int:
        """Bound on per-account side tables (distinct upload owners)."""
        if self._accounts is None:
            self._accounts = account_count(self.t.uploads)
        return self._accounts

    @property
    def upload_rows(self) -> int:
        if self._uploads is None:
            self._uploads = self.t.uploads.count()
        return self._uploads

    def current(self, columns: list[str] | None = None, versions: bool = False, reuse: bool = False) -> DataFrame:
        """Current customer rows with the given columns.

        With ``reuse`` the rows are computed once and checkpointed to the
        shared folder: jobs that read them twice (rows plus per-account
        statistics of the same rows) then reduce the records only once, and
        a lost executor re-reads the checkpoint instead of recomputing.
        """
        cur = current_customers(self.t.subscriber_records, self.t.uploads, columns,
                                versions=versions, uploads_rows=self.upload_rows)
        if reuse:
            work_dir(self.spark)
            cur = cur.checkpoint(eager=True)
        return cur

    def scored(self, columns: list[str] | None = None, reuse: bool = False) -> DataFrame:
        return scored(self.current(columns, reuse=reuse))

    def labelled(self, columns: list[str] | None = None, reuse: bool = False) -> DataFrame:
        cur = self.current(columns, reuse=reuse)
        return cur.withColumn("label", churn_label("Churn")).filter("label IS NOT NULL")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a job's result once, into the shared checkpoint folder.

    Jobs that both write their result somewhere and return it use this, so
    the plan runs once rather than once per use.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# DuckDB: current customer rows (newest upload wins), NaN as null.
CURRENT_ROWS_SQL = """
WITH distinct_recs_ AS (SELECT DISTINCT * FROM subscriber_records),
cur_src_ AS (
  SELECT r.*, trim(r.customerID) AS customer_id, u.uploaded_at
  FROM distinct_recs_ r JOIN uploads u ON r.upload_id = u.upload_id
  WHERE r.customerID IS NOT NULL AND trim(r.customerID) <> ''
),
versions_ AS (
  SELECT *,
    row_number() OVER (PARTITION BY account_email, customer_id
                       ORDER BY uploaded_at DESC, upload_id DESC, row_no DESC) AS rn_,
    count(*) OVER (PARTITION BY account_email, customer_id) AS n_versions
  FROM cur_src_
),
cur AS (
  SELECT * EXCLUDE (rn_, MonthlyCharges, ChurnProba),
    CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
    CASE WHEN isnan(ChurnProba) THEN NULL ELSE ChurnProba END AS ChurnProba
  FROM versions_ WHERE rn_ = 1
),
scored AS (SELECT * FROM cur WHERE ChurnProba IS NOT NULL)
"""

# DuckDB: 0/1 label of the raw churn text.
LABEL_SQL = """(CASE WHEN lower(Churn) IN ('yes','oui','true','1','churned') THEN 1
      WHEN lower(Churn) IN ('no','non','false','0','active','actif') THEN 0 END)"""

# DuckDB: per-account 75th percentile of charges over scored rows, and triage.
TRIAGE_CTE_SQL = """,
q AS (SELECT account_email, quantile_cont(MonthlyCharges, 0.75) AS q75
      FROM scored WHERE MonthlyCharges IS NOT NULL GROUP BY account_email),
tri AS (
  SELECT s.*,
    CASE WHEN coalesce(tenure <= 6, false) AND coalesce(MonthlyCharges > q.q75, false) THEN 'new_price_pressure'
         WHEN coalesce(contains(lower(Contract), 'month'), false) THEN 'no_commitment'
         WHEN coalesce(MonthlyCharges > q.q75, false) THEN 'price_pressure'
         WHEN coalesce(tenure <= 6, false) THEN 'new_customer'
         ELSE 'general_dissatisfaction' END AS reason_code
  FROM scored s LEFT JOIN q USING (account_email)
),
triaged AS (
  SELECT *, CASE reason_code WHEN 'new_price_pressure' THEN 'welcome_offer'
                             WHEN 'no_commitment' THEN 'long_term_offer'
                             WHEN 'price_pressure' THEN 'cost_audit'
                             WHEN 'new_customer' THEN 'onboarding'
                             ELSE 'survey_and_call' END AS action_code
  FROM tri
)
"""
