"""A hand-computed example: every report column and the main intermediate tables."""

import datetime as dt

import pytest

from tests.tables import action, payment, period, ts, user, write_tables
from unitecon import jobs

APPROX = 1e-9


def golden_tables():
    return {
        "user_sources": [user(1, "ads_a"), user(2, "ads_a"), user(3, "ads_a"), user(4, "ads_a"),
                         user(5, "users_referal"), user(6, "users_referal"), user(7, "organic"), user(8, "organic")],
        "user_subscriptions": [
            period(101, 1, "free", ts("01-01"), ts("01-10")),
            period(102, 1, "free", ts("01-10"), ts("01-20")),
            period(103, 2, "free", ts("01-01"), ts("01-31")),
            period(104, 5, "basic", ts("01-01"), ts("01-31")),
        ],
        "paid_actions": [
            action(1, 1, ts("01-02", "12:00"), "text", "subscription", 0.02),
            action(2, 1, ts("01-10"), "text", "subscription", 0.04),
            action(3, 1, ts("01-11", "12:00"), "picture_audio", "subscription", 0.10),
            action(4, 1, ts("01-25", "12:00"), "text", "subscription", None),
            action(5, 2, ts("01-02", "12:00"), "file_video", "package", 0.30),
            action(6, 5, ts("01-03", "12:00"), "text", "subscription", 0.06),
            action(7, 5, ts("01-04", "12:00"), "other", "package", 0.08),
            action(8, 9, ts("01-02", "12:00"), "text", "subscription", 9.00),
        ],
        "income_ledger": [
            payment(1, 1, "package", "Text", 200.0, "RUB"),
            payment(2, 1, "subscription", "basic", 240.0, "XTR"),
            payment(3, 2, None, "small", 50.0, "EUR"),
            payment(4, 5, "package", "Photo&Audio", 100.0, "RUB"),
            payment(5, 9, "package", "Text", 900.0, "RUB"),
        ],
        "ad_campaigns": [(1, "ads_a", dt.date(2024, 1, 1), 6.0, "net"), (2, "ads_a", dt.date(2024, 1, 2), 2.0, "net"),
                         (3, "users_referal", dt.date(2024, 1, 1), 4.0, "net"),
                         (4, "retired", dt.date(2024, 1, 1), 100.0, "net")],
        "referral_program": [(10, 1, ts("01-01"), None), (11, 1, ts("01-01"), None), (12, 2, ts("01-01"), None),
                             (13, 9, ts("01-01"), None)],
        "referral_actions": [(10, ts("01-02"), "success", 5), (10, ts("01-03"), "success", 6),
                             (11, ts("01-02"), "success", 7), (12, ts("01-02"), "pending", None),
                             (13, ts("01-02"), "success", 8)],
        "source_assumptions": [
            ("ads_a", 0.5, 0.8, 0.6, 0.2, 0.5, None, 4.0, 1.75),
            ("users_referal", 0.8, None, None, None, None, None, None, None),
            ("total", 0.4, None, None, None, None, None, None, 1.25),
        ],
    }


EXPECTED = {
    # column: (total, ads_a, organic, users_referal)
    "user_tot_number": (8, 4, 2, 2),
    "total_income_usd": (6, 5, 0, 1),
    "payment_operations": (4, 3, 0, 1),
    "uniq_users_paid": (3, 2, 0, 1),
    "total_spent_api": (0.60, 0.46, 0, 0.14),
    "paid_operations_count": (7, 5, 0, 2),
    "total_spent_acquisition_corrected": (12, 8, 0, 0.0992),
    "profit_margin": (0.4, 0.5, 0, 0.8),
    "cac": (1.25, 1.75, 0, 0),
    "cost_of_free_packages_per_user_usd": (0, 0.1, 0, 0),
    "cost_of_free_gifts_per_user": (0, 0.15, 0, 0),
    "cost_on_api_free_subscription_per_user": (0, 0.05, 0, 0),
    "number_users_created_referral_links": (None, 2, None, None),
    "number_created_referral_links": (None, 3, None, None),
    "users_used_referral": (None, 1, None, None),
    "avg_package_price_usd": (2, 4, 2, 2),
    "cpu": (1.5, 2, 0, 0.0496),
    "cppu": (4, 4, None, 0.0992),
    "conversion_to_payments": (0.375, 0.5, 0, 0.5),
    "cltv": (-0.5, 0.45, 0, 2),
}


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, golden_tables())


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= APPROX


def test_report_columns(spark, golden):
    rows = jobs.lifetime_value(spark, golden).collect()
    assert [r.incoming_type for r in rows] == ["total", "ads_a", "organic", "users_referal"]
    for col, expected in EXPECTED.items():
        got = tuple(r[col] for r in rows)
        assert all(_same(g, e) for g, e in zip(got, expected)), (col, got, expected)


def test_plan_usage_intermediates(spark, golden):
    matched = jobs.subscription_actions(spark, golden).collect()
    assert sorted((r.user_id, r.tier) for r in matched) == [(1, "free")] * 4 + [(5, "basic")]
    freq = {(r.source, r.tier): r for r in jobs.subscription_frequency(spark, golden).collect()}
    assert freq[("ads_a", "free")].num_subscriptions_total == 3
    assert freq[("ads_a", "free")].num_subscriptions_per_user == 1.5
    per_user = {(r.source, r.tier): r for r in jobs.actions_per_user(spark, golden).collect()}
    r = per_user[("ads_a", "free")]
    assert (r.num_actions_per_user_text_web, r.num_actions_per_user_pic_audio, r.num_actions_per_user_file_video) == (3, 1, None)
    per_sub = {(r.source, r.tier): r for r in jobs.actions_per_subscription(spark, golden).collect()}
    r = per_sub[("ads_a", "free")]
    assert _same(r.num_actions_per_subscription_text_web, 2) and _same(r.num_actions_per_subscription_pic_audio, 2 / 3)
    quota = {r.source: r for r in jobs.free_quota_usage(spark, golden).collect()}
    assert set(quota) == {"ads_a", "total"}
    for r in quota.values():
        assert _same(r.ratio_text_web_free, 0.04) and _same(r.ratio_pic_audio_free, 1 / 15)
        assert r.ratio_doc_video_free == 0


def test_costs_revenue_and_referrals(spark, golden):
    costs = {r.source: r for r in jobs.action_costs(spark, golden).collect()}
    a = costs["ads_a"]
    assert _same(a.avg_cost_text_web, 0.03) and a.num_actions_text_web == 3 and _same(a.spent_total_actions_text_web, 0.06)
    revenue = {r.source: r for r in jobs.revenue_by_source(spark, golden).collect()}
    a = revenue["ads_a"]
    assert (a.num_bought_pkg_text_web, a.num_bought_tarif_basic, a.num_bought_tarif_small) == (1, 1, 1)
    assert (a.num_bought_pkg_photo_audio, a.num_bought_tarif_medium) == (0, 0)
    funnel = {r.source: r for r in jobs.referral_funnel(spark, golden).collect()}
    assert tuple(funnel["ads_a"])[1:] == (2, 3, 1)
    assert tuple(funnel["other_user_source"])[1:] == (1, 1, 1)


def test_activity(spark, golden):
    daily = {(r.source, r.day.isoformat()): r.active_users for r in jobs.daily_active_users(spark, golden).collect()}
    assert daily[("total", "2024-01-02")] == 2
    for d in ["01-03", "01-04", "01-10", "01-11", "01-25"]:
        assert daily[("total", f"2024-{d}")] == 1
    weekly = {(r.source, r.week_start.isoformat()): r.active_users
              for r in jobs.weekly_active_users(spark, golden).collect()}
    assert (weekly[("total", "2024-01-01")], weekly[("total", "2024-01-08")], weekly[("total", "2024-01-22")]) == (3, 1, 1)
    monthly = {(r.source, r.month_start.isoformat()): r.active_users
               for r in jobs.monthly_active_users(spark, golden).collect()}
    assert monthly[("total", "2024-01-01")] == 3
    retention = sorted(
        (r.period_offset, r.cohort_size, r.retention_rate)
        for r in jobs.weekly_cohort_retention(spark, golden).collect()
        if r.source == "total" and r.cohort_start.isoformat() == "2024-01-01"
    )
    assert [o for o, _, _ in retention] == [0, 1, 2, 3]
    assert all(size == 3 for _, size, _ in retention)
    assert [rate for _, _, rate in retention] == pytest.approx([1, 1 / 3, 0, 1 / 3])
