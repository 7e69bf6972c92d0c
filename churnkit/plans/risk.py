"""Risk jobs: tiers, triage, recommendations, alerts, bands and cohorts.

All read the current customer rows (newest upload per account and
customer) that carry a usable churn score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import risk
from churnkit.operators.ordinal import ordinal
from churnkit.plans.common import CURRENT_ROWS_SQL, TRIAGE_CTE_SQL, Context, materialize
from churnkit.sources.exports import write_per_account

TRIAGE_INPUT = ["tenure", "MonthlyCharges", "Contract", "ChurnProba"]


def risk_tier(spark: SparkSession, root: str, high: float = 0.6, medium: float = 0.35) -> DataFrame:
    """Tier of every scored customer: high above 0.6, medium above 0.35, else low."""
    ctx = Context(spark, root)
    s = ctx.scored(["ChurnProba"])
    return risk.with_risk_level(s, high, medium).select(
        "account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"), "risk_level")


RISK_TIER_SQL = CURRENT_ROWS_SQL + """
SELECT account_email, customer_id, ChurnProba AS churn_proba,
  CASE WHEN ChurnProba > 0.6 THEN 'high' WHEN ChurnProba > 0.35 THEN 'medium' ELSE 'low' END AS risk_level
FROM scored
"""


def triaged_rows(ctx: Context, extra: list[str] = (), approx: bool = False) -> DataFrame:
    s = ctx.scored(TRIAGE_INPUT + list(extra), reuse=True)
    return risk.triage(s, approx=approx, account_rows=ctx.account_rows)


def triage_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Reason and action for each scored customer by the first matching rule.

    Price pressure means charges above the account's exact 75th percentile.
    """
    t = triaged_rows(Context(spark, root))
    return t.select("account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"),
                    "reason_code", "action_code")


TRIAGE_REASONS_SQL = CURRENT_ROWS_SQL + TRIAGE_CTE_SQL + """
SELECT account_email, customer_id, ChurnProba AS churn_proba, reason_code, action_code FROM triaged
"""


def triage_encoded_customers(spark: SparkSession, root: str) -> DataFrame:
    """Triage of scored customers from a table that keeps the contract as indicators only."""
    ctx = Context(spark, root)
    current = ctx.current(["tenure", "MonthlyCharges", "Contract", "ChurnProba"], reuse=True)
    encoded = risk.encode_contracts(current, ctx.account_rows).where("ChurnProba IS NOT NULL")
    return risk.triage_encoded(materialize(encoded), ctx.account_rows).select(
        "account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"), "reason_code", "action_code")


# DuckDB: the same with the contract rules spelt out on the filled texts.
TRIAGE_ENCODED_CUSTOMERS_SQL = CURRENT_ROWS_SQL + """,
texts AS (SELECT *, nullif(lower(trim(Contract)), '') AS c FROM cur),
counts AS (SELECT account_email, c, count(*) AS n FROM texts WHERE c IS NOT NULL GROUP BY ALL),
fits AS (SELECT account_email, arg_min(c, (-n, c)) AS fill,
    bool_or(c = 'one year') AND bool_or(c = 'two year') AND min(c) < 'one year' AS tells FROM counts GROUP BY 1),
q AS (SELECT account_email, quantile_cont(MonthlyCharges, 0.75) AS q75 FROM scored GROUP BY 1),
tests AS (
  SELECT t.account_email, t.customer_id, t.ChurnProba AS churn_proba, coalesce(t.tenure <= 6, false) AS new,
    coalesce(t.MonthlyCharges > q.q75, false) AS pressure,
    coalesce(f.tells AND coalesce(t.c, f.fill) NOT IN ('one year', 'two year'), false) AS monthly
  FROM texts t LEFT JOIN fits f USING (account_email) LEFT JOIN q USING (account_email) WHERE t.ChurnProba IS NOT NULL)
SELECT account_email, customer_id, churn_proba,
  CASE WHEN new AND pressure THEN 'new_price_pressure' WHEN monthly THEN 'no_commitment' WHEN pressure THEN 'price_pressure'
       WHEN new THEN 'new_customer' ELSE 'general_dissatisfaction' END AS reason_code,
  CASE WHEN new AND pressure THEN 'welcome_offer' WHEN monthly THEN 'long_term_offer' WHEN pressure THEN 'cost_audit'
       WHEN new THEN 'onboarding' ELSE 'survey_and_call' END AS action_code
FROM tests
"""


def approx_charge_quartile(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per account, a sketch-based 75th percentile of charges, for very large accounts."""
    s = Context(spark, root).scored(["MonthlyCharges", "ChurnProba"])
    v = s.filter(F.col("MonthlyCharges").isNotNull())
    return v.groupBy("account_email").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("MonthlyCharges", 0.75, accuracy).cast("double").alias("q75_approx"))


def approx_triage_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Triage with a sketch percentile: one pass, bounded memory per account."""
    t = triaged_rows(Context(spark, root), approx=True)
    return t.select("account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"),
                    "reason_code", "action_code")


def recommend_actions(spark: SparkSession, root: str) -> DataFrame:
    """Three recommended action codes per scored customer."""
    s = Context(spark, root).scored(["tenure", "MonthlyCharges", "ChurnProba"])
    return s.select("account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"),
                    risk.recommendations(F.col("ChurnProba"), F.col("tenure"),
                                         F.col("MonthlyCharges")).alias("actions"))


RECOMMEND_ACTIONS_SQL = CURRENT_ROWS_SQL + """
SELECT account_email, customer_id, ChurnProba AS churn_proba,
  CASE WHEN ChurnProba > 0.6 THEN
         list_slice(list_filter(['discount', 'retention_call',
            CASE WHEN coalesce(tenure, 24) < 12 THEN 'annual_contract' END,
            CASE WHEN coalesce(MonthlyCharges, 65) > 80 THEN 'cheaper_plan' END,
            'incident_check'], lambda x: x IS NOT NULL), 1, 3)
       WHEN ChurnProba > 0.35 THEN ['survey', 'add_on_services', 'monitor_30_days']
       ELSE ['keep_quality', 'premium_upsell', 'loyalty_invite'] END AS actions
FROM scored
"""


def alert_summary(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """Per account: alerts above the threshold, mean score, revenue at risk, reasons present."""
    t = triaged_rows(Context(spark, root))
    return risk.alert_summary(t, threshold)


ALERT_SUMMARY_SQL = CURRENT_ROWS_SQL + TRIAGE_CTE_SQL + """
SELECT account_email, count(*) AS n_alerts, avg(ChurnProba) AS mean_score,
  sum(MonthlyCharges) AS revenue_at_risk, list_sort(list_distinct(list(reason_code))) AS reasons
FROM triaged WHERE ChurnProba > 0.6 GROUP BY account_email
"""


def risk_alerts(ctx: Context, threshold: float = 0.6, limit: int = 50) -> DataFrame:
    t = triaged_rows(ctx)
    a = risk.alerts(t, threshold, limit)
    return a.select("account_email", F.col("rank").cast("int").alias("rank"), "customer_id",
                    F.col("ChurnProba").alias("churn_proba"), "tenure",
                    F.col("MonthlyCharges").alias("monthly_charges"), "reason_code", "action_code")


def risk_alerts_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per account, the 50 riskiest customers above 0.6 with triage, exported as CSV.

    The export leaves score and tier out; the returned rows keep the score.
    """
    from churnkit.session import output_path
    rows = materialize(risk_alerts(Context(spark, root)))
    target = out_dir or output_path(spark, root, "exports", "risk_alerts")
    write_per_account(rows.drop("churn_proba"), target)
    return rows


RISK_ALERTS_JOB_SQL = CURRENT_ROWS_SQL + TRIAGE_CTE_SQL + """
SELECT * FROM (
  SELECT account_email,
    CAST(row_number() OVER (PARTITION BY account_email ORDER BY ChurnProba DESC, customer_id) AS INTEGER) AS rank,
    customer_id, ChurnProba AS churn_proba, tenure, MonthlyCharges AS monthly_charges, reason_code, action_code
  FROM triaged WHERE ChurnProba > 0.6) WHERE rank <= 50
"""


def priority_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per account and band (critical, urgent, watch) of threatened customers: count and revenue."""
    s = Context(spark, root).scored(["MonthlyCharges", "ChurnProba"])
    return risk.priority_bands(s)


PRIORITY_BANDS_SQL = CURRENT_ROWS_SQL + """
SELECT account_email,
  CASE WHEN ChurnProba > 0.8 THEN 'critical' WHEN ChurnProba > 0.6 THEN 'urgent' ELSE 'watch' END AS band,
  count(*) AS n_customers, sum(MonthlyCharges) AS revenue
FROM scored WHERE ChurnProba > 0.4 GROUP BY ALL
"""


def loyalty_targets(spark: SparkSession, root: str, band: str = "all", reason: str = "all",
                    limit: int = 100) -> DataFrame:
    """Per account, the riskiest threatened customers for a rescue campaign."""
    t = triaged_rows(Context(spark, root))
    th = risk.threatened(t)
    if band != "all":
        th = th.filter(F.col("band") == band)
    if reason != "all":
        th = th.filter(F.col("reason_code") == reason)
    top = risk.top_per_account(th, [F.col("ChurnProba").desc(), F.col("customer_id")], limit)
    return top.select("account_email", F.col("rank").cast("int").alias("rank"), "customer_id",
                      F.col("ChurnProba").alias("churn_proba"), "band", "reason_code")


LOYALTY_TARGETS_SQL = CURRENT_ROWS_SQL + TRIAGE_CTE_SQL + """
SELECT * FROM (
  SELECT account_email,
    CAST(row_number() OVER (PARTITION BY account_email ORDER BY ChurnProba DESC, customer_id) AS INTEGER) AS rank,
    customer_id, ChurnProba AS churn_proba,
    CASE WHEN ChurnProba > 0.8 THEN 'critical' WHEN ChurnProba > 0.6 THEN 'urgent' ELSE 'watch' END AS band,
    reason_code
  FROM triaged WHERE ChurnProba > 0.4) WHERE rank <= 100
"""


def rescue_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Customers above 0.50, graded critical (> 0.80), urgent (> 0.65) or watch."""
    s = Context(spark, root).scored(["ChurnProba"])
    return risk.rescue_cohort(s).select("account_email", "customer_id",
                                        F.col("ChurnProba").alias("churn_proba"), "medal")


RESCUE_COHORT_SQL = CURRENT_ROWS_SQL + """
SELECT account_email, customer_id, ChurnProba AS churn_proba,
  CASE WHEN ChurnProba > 0.8 THEN 'critical' WHEN ChurnProba > 0.65 THEN 'urgent' ELSE 'watch' END AS medal
FROM scored WHERE ChurnProba > 0.5
"""


def loyal_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Low-risk customers at or above the account's 75th tenure percentile, with medals."""
    ctx = Context(spark, root)
    s = ctx.scored(["tenure", "ChurnProba"], reuse=True)
    return risk.loyal_cohort(s, account_rows=ctx.account_rows).select(
        "account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"), "tenure", "medal")


LOYAL_COHORT_SQL = CURRENT_ROWS_SQL + """,
t AS (SELECT account_email, quantile_cont(tenure, 0.75) AS t75 FROM scored WHERE tenure IS NOT NULL GROUP BY 1)
SELECT account_email, customer_id, ChurnProba AS churn_proba, tenure,
  CASE WHEN tenure >= 60 THEN 'legend' WHEN tenure >= 36 THEN 'veteran' ELSE 'loyal' END AS medal
FROM scored JOIN t USING (account_email) WHERE ChurnProba < 0.35 AND tenure >= t75
"""


def campaign_audience(spark: SparkSession, root: str, score_range=(0.6, 1.0),
                      tenure_range=(None, None), contracts="all") -> DataFrame:
    """Audience by score range, tenure range and contract, range ends inclusive."""
    s = Context(spark, root).scored(["tenure", "Contract", "ChurnProba"])
    a = risk.audience(s, score_range, tenure_range, contracts)
    return a.select("account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"),
                    "tenure", "Contract")


CAMPAIGN_AUDIENCE_SQL = CURRENT_ROWS_SQL + """
SELECT account_email, customer_id, ChurnProba AS churn_proba, tenure, Contract
FROM scored WHERE ChurnProba BETWEEN 0.6 AND 1.0
"""


def mailing_list(spark: SparkSession, root: str) -> DataFrame:
    """Per account and segment (all, high, medium, loyal): addresses and counts."""
    s = Context(spark, root).scored(["email", "ChurnProba"], reuse=True)
    return risk.mailing_list(s).select("account_email", "segment", "customer_id", "email",
                                       "n_customers", "n_addresses")


MAILING_LIST_SQL = CURRENT_ROWS_SQL + """,
seg AS (
  SELECT account_email, customer_id, nullif(trim(email), '') AS email, s.segment
  FROM scored, (VALUES ('all'), ('high'), ('medium'), ('loyal')) s(segment)
  WHERE s.segment = 'all' OR (s.segment = 'high' AND ChurnProba > 0.6)
     OR (s.segment = 'medium' AND ChurnProba > 0.35 AND ChurnProba <= 0.6)
     OR (s.segment = 'loyal' AND ChurnProba <= 0.35)
),
c AS (SELECT account_email, segment, count(*) AS n_customers, count(email) AS n_addresses FROM seg GROUP BY ALL)
SELECT account_email, segment, customer_id, email, n_customers, n_addresses
FROM seg JOIN c USING (account_email, segment) WHERE email IS NOT NULL
"""


def contact_sheet(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """Numbered call list of high-risk customers per account."""
    ctx = Context(spark, root)
    s = ctx.scored(["email", "telephone", "tenure", "MonthlyCharges", "ChurnProba"])
    hot = s.filter(F.col("ChurnProba") > threshold)
    numbered = ordinal(hot, ["account_email"], ["customer_id"], "ordinal", group_rows=ctx.account_rows)
    email = F.trim("email")
    phone = F.trim("telephone")
    return numbered.select(
        "account_email", "ordinal", "customer_id",
        F.when(email != "", email).otherwise(
            F.concat(F.lit("customer #"), F.col("ordinal").cast("string"))).alias("identifier"),
        F.bround(F.col("ChurnProba") * 100, 0).cast("int").alias("score_pct"),
        F.when(phone != "", phone).alias("phone"),
        "tenure", F.col("MonthlyCharges").alias("monthly_charges"))


CONTACT_SHEET_SQL = CURRENT_ROWS_SQL + """,
h AS (SELECT *, CAST(row_number() OVER (PARTITION BY account_email ORDER BY customer_id) AS INTEGER) AS ordinal
      FROM scored WHERE ChurnProba > 0.6)
SELECT account_email, ordinal, customer_id,
  CASE WHEN trim(email) <> '' THEN trim(email) ELSE 'customer #' || ordinal END AS identifier,
  CAST(round_even(ChurnProba * 100, 0) AS INTEGER) AS score_pct,
  nullif(trim(telephone), '') AS phone, tenure, MonthlyCharges AS monthly_charges
FROM h
"""


def champions(spark: SparkSession, root: str) -> DataFrame:
    """Loyal champions: score below 0.20 and at least a year of tenure; may overlap the loyal cohort."""
    s = Context(spark, root).scored(["tenure", "ChurnProba"])
    return risk.champions(s).select("account_email", "customer_id", F.col("ChurnProba").alias("churn_proba"), "tenure")


CHAMPIONS_SQL = CURRENT_ROWS_SQL + """
SELECT account_email, customer_id, ChurnProba AS churn_proba, tenure FROM scored WHERE ChurnProba < 0.2 AND tenure >= 12
"""
