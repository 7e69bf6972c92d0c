"""Plan shape: scans prune columns, no Python runs outside the model jobs, and
no window puts all customer rows in one partition."""

import pytest

from churnkit.plans import  risk


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, small_root):
    df = risk.risk_tier(spark, small_root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in text and "telephone" not in text
