"""Cumulative revenue of registration cohorts, on rows built by hand."""

import datetime as dt

import pytest

from tests.tables import payment, ts, user, write_tables
from unitecon import jobs


def _tables():
    return {
        # User 1 registered under two labels in different months; user 3 has no registration time.
        "user_sources": [user(1, "ads", "02-10"), user(1, "organic", "03-05"), user(2, "ads", "02-20"),
                         (3, "ads", None, None, None)],
        "income_ledger": [
            payment(1, 1, "package", "Text", 100.0, "RUB", ts("01-15")),    # before registration: month 0
            payment(2, 1, "package", "Text", 80.0, "XTR", ts("03-03")),
            payment(3, 2, "package", "Text", 200.0, "RUB", ts("04-01")),
            (4, 2, "package", "Text", 100.0, "RUB", None, '{"receipt": "test"}'),  # no time: no month
            payment(5, 9, "package", "Text", 500.0, "RUB", ts("02-01")),    # user missing from the user table
            payment(6, 3, "package", "Text", 100.0, "RUB", ts("02-02")),    # user without a cohort
        ],
    }


def test_cohort_revenue_builds_up_month_by_month(spark):
    rows = jobs.cohort_revenue_by_source(spark, write_tables(spark, _tables())).collect()
    got = {(r.source, r.cohort_month, r.months_since): r for r in rows}
    feb, mar = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    expected = {
        ("ads", feb, 0): (2, 1.0, 1.0, 1), ("ads", feb, 1): (2, 1.0, 2.0, 1), ("ads", feb, 2): (2, 2.0, 4.0, 2),
        ("organic", mar, 0): (1, 2.0, 2.0, 1), ("organic", mar, 1): (1, 0.0, 2.0, 1),
        ("total", feb, 0): (2, 1.0, 1.0, 1), ("total", feb, 1): (2, 1.0, 2.0, 1), ("total", feb, 2): (2, 2.0, 4.0, 2),
    }
    assert set(got) == set(expected)
    for key, (users, month, cumulative, payers) in expected.items():
        r = got[key]
        assert (r.cohort_users, r.cumulative_payers) == (users, payers), key
        assert r.revenue_usd == pytest.approx(month) and r.cumulative_revenue_usd == pytest.approx(cumulative), key
        assert r.cumulative_revenue_per_user == pytest.approx(cumulative / users), key


def test_cohort_revenue_of_empty_tables_is_empty(spark):
    assert jobs.cohort_revenue_by_source(spark, write_tables(spark, {})).count() == 0


def test_payback_pools_only_cohorts_the_data_covers(spark):
    tables = {
        "user_sources": [user(1, "ads", "01-10"), user(2, "ads", "02-10"), user(4, "ads", "03-10"),
                         user(3, "organic", "01-20"), user(5, "tv", "01-25")],
        "ad_campaigns": [(1, "ads", dt.date(2024, 1, 1), 6.0, "net"), (2, "tv", dt.date(2024, 1, 1), 10.0, "net")],
        "income_ledger": [
            payment(1, 1, "package", "Text", 100.0, "RUB", ts("01-15")),
            payment(2, 1, "package", "Text", 200.0, "RUB", ts("03-15")),
            payment(3, 2, "package", "Text", 300.0, "RUB", ts("02-15")),
        ],
    }
    rows = {r.source: r for r in jobs.payback_by_source(spark, write_tables(spark, tables)).collect()}
    assert set(rows) == {"ads", "organic", "tv", "total"}
    # ads: cost 6 over 3 users; month 0 pools all three cohorts (4 / 3 per user),
    # month 1 only January and February (4 / 2), which reaches the cost of 2.
    ads = rows["ads"]
    assert (ads.cac, ads.cohort_users, ads.months_covered, ads.payback_months) == (2.0, 3, 2, 1)
    assert ads.revenue_per_user_to_date == pytest.approx(2.0)
    # No spend: paid back at once, even with no revenue.
    assert (rows["organic"].cac, rows["organic"].payback_months, rows["organic"].revenue_per_user_to_date) == (0.0, 0, 0.0)
    # Spend but no revenue: never paid back.
    assert (rows["tv"].cac, rows["tv"].payback_months) == (10.0, None)
    total = rows["total"]
    assert (total.cac, total.cohort_users, total.months_covered, total.payback_months) == (16.0 / 5, 5, 2, None)
    assert total.revenue_per_user_to_date == pytest.approx(6.0 / 5)
