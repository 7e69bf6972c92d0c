"""Sketch-based jobs stay within their stated rank tolerance; the split job
keeps its counts on real tables."""

import math

import pytest

from churnkit.plans import risk
from churnkit.plans.common import CURRENT_ROWS_SQL
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf_root", "odd_root"])
def test_approx_quartile_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    values = {}
    for acct, v in duck(root).sql(CURRENT_ROWS_SQL + " SELECT account_email, MonthlyCharges FROM scored "
                                  "WHERE MonthlyCharges IS NOT NULL").fetchall():
        values.setdefault(acct, []).append(v)
    got = {r.account_email: r for r in risk.approx_charge_quartile(spark, root).collect()}
    assert set(got) == set(values)
    for acct, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[acct].n == n
        ok = [k for k in range(1, n + 1) if abs(k - 0.75 * n) <= 0.01 * n + 1]
        assert got[acct].q75_approx in {vs[k - 1] for k in ok}


def test_approx_triage_differs_only_near_quartile(spark, sf_root):
    exact = {(r.account_email, r.customer_id): r for r in risk.triage_reasons(spark, sf_root).collect()}
    approx = {(r.account_email, r.customer_id): r for r in risk.approx_triage_reasons(spark, sf_root).collect()}
    assert set(exact) == set(approx)
    charges = {}
    for acct, cid, v in duck(sf_root).sql(CURRENT_ROWS_SQL + " SELECT account_email, customer_id, MonthlyCharges "
                                          "FROM scored").fetchall():
        charges[(acct, cid)] = v
    by_acct = {}
    for (acct, _), v in charges.items():
        if v is not None:
            by_acct.setdefault(acct, []).append(v)
    for k, r in approx.items():
        if (r.reason_code, r.action_code) != (exact[k].reason_code, exact[k].action_code):
            vs = sorted(by_acct[k[0]])
            n = len(vs)
            lo = vs[max(0, math.floor(0.74 * n - 1) - 1)]
            hi = vs[min(n - 1, math.ceil(0.76 * n + 1) - 1)]
            assert charges[k] is not None and lo <= charges[k] <= hi
