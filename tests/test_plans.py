"""Plan shape: no cartesian products or Python UDFs, pruned scans, pushed filters."""

import os

from unitecon import jobs
from unitecon.sources.snapshot import write_snapshot

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_product_or_python(spark, root):
    folder = os.path.join(root, "sf0.001")
    for name in ["lifetime_value_report", "source_detail", "subscription_actions", "subscription_overlaps",
                 "paid_renewal_rate", "daily_active_users", "weekly_cohort_retention", "user_unit_economics",
                 "free_period_usage", "campaign_roi", "payer_conversion_by_cohort"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(b in plan for b in BAD), name


def test_report_skips_the_interval_join(spark, root):
    plan = _plan(jobs.lifetime_value_report(spark, os.path.join(root, "sf0.001")))
    assert "user_subscriptions" not in plan


def test_filters_and_columns_reach_the_scan(spark, root):
    plan = _plan(jobs.subscription_actions(spark, os.path.join(root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(withdrawal_type), EqualTo(withdrawal_type,subscription)" in plan
    scan = [line for line in plan.splitlines() if "paid_actions" in line and "ReadSchema" in line][0]
    assert "model" not in scan and "tokens_in" not in scan


def test_report_from_data_reduces_actions_and_payments_once(spark, root, monkeypatch):
    plans = {}

    def noted(df, folder, *args, **options):
        plans[os.path.basename(folder)] = _plan(df)
        return write_snapshot(df, folder, *args, **options)

    monkeypatch.setattr(jobs, "write_snapshot", noted)
    jobs.lifetime_value_from_data(spark, os.path.join(root, "sf0.001"))
    for name in ["profit_margin", "report"]:
        assert "paid_actions" not in plans[name] and "income_ledger" not in plans[name], name
