"""Approximate reports stay within their stated error of the exact ones."""

import os

from unitecon import jobs


def test_active_user_estimates(spark, root):
    folder = os.path.join(root, "sf0.01")
    for approx_job, exact_job, period in [
        (jobs.approx_daily_active_users, jobs.daily_active_users, "day"),
        (jobs.approx_monthly_active_users, jobs.monthly_active_users, "month_start"),
    ]:
        exact = {(r.source, r[period]): r.active_users for r in exact_job(spark, folder).collect()}
        approx = {(r.source, r[period]): r.approx_active_users for r in approx_job(spark, folder).collect()}
        assert set(exact) == set(approx)
        errors = [abs(approx[k] - v) / v for k, v in exact.items()]
        assert max(errors) <= 0.10
        assert sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)


def test_cost_quantiles_rank_error(spark, root):
    folder = os.path.join(root, "sf0.01")
    actions = jobs.Tables(spark, folder).actions.where("cost IS NOT NULL").select("action_type", "cost").collect()
    groups = {}
    for r in actions:
        groups.setdefault(r.action_type, []).append(r.cost)
    groups["all"] = [r.cost for r in actions]
    rows = {r.action_type: r for r in jobs.approx_cost_quantiles(spark, folder).collect()}
    assert set(rows) == set(groups)
    for kind, costs in groups.items():
        costs.sort()
        n = len(costs)
        row = rows[kind]
        assert row.priced_actions == n
        for q, value in [(0.5, row.cost_p50), (0.9, row.cost_p90), (0.99, row.cost_p99)]:
            assert value in costs
            lo = sum(c < value for c in costs)
            hi = sum(c <= value for c in costs)
            target = q * n
            rank_gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert rank_gap <= 0.01 * n + 1, (kind, q)
