"""Risk jobs against their DuckDB statements, plus boundary cases."""

import pytest
from pyspark.sql import functions as F

from churnkit.functions.columns import risk_level
from churnkit.plans import risk as plans
from tests.conftest import assert_same, duck

CASES = [
    (plans.risk_tier, plans.RISK_TIER_SQL),
    (plans.triage_reasons, plans.TRIAGE_REASONS_SQL),
    (plans.recommend_actions, plans.RECOMMEND_ACTIONS_SQL),
    (plans.alert_summary, plans.ALERT_SUMMARY_SQL),
    (plans.risk_alerts_job, plans.RISK_ALERTS_JOB_SQL),
    (plans.priority_bands, plans.PRIORITY_BANDS_SQL),
    (plans.loyalty_targets, plans.LOYALTY_TARGETS_SQL),
    (plans.rescue_cohort, plans.RESCUE_COHORT_SQL),
    (plans.loyal_cohort, plans.LOYAL_COHORT_SQL),
    (plans.campaign_audience, plans.CAMPAIGN_AUDIENCE_SQL),
    (plans.mailing_list, plans.MAILING_LIST_SQL),
    (plans.contact_sheet, plans.CONTACT_SHEET_SQL),
    (plans.champions, plans.CHAMPIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_root", "odd_root"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_tier_boundaries(spark):
    rows = [(0.6,), (0.6000001,), (0.35,), (0.3500001,), (None,), (0.0,), (1.0,)]
    df = spark.createDataFrame(rows, "p double").select("p", risk_level(F.col("p")).alias("t"))
    got = {r.p: r.t for r in df.collect()}
    assert got[0.6] == "medium" and got[0.6000001] == "high"
    assert got[0.35] == "low" and got[0.3500001] == "medium"
    assert got[None] is None and got[0.0] == "low" and got[1.0] == "high"
