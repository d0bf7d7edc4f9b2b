"""Costs of new users, free offers and referral rewards, on rows worked out by hand."""

import datetime as dt
from dataclasses import replace

import pytest

from tests.tables import action, payment, ts, user, write_tables
from unitecon import jobs
from unitecon.settings import DEFAULTS
from unitecon.sources.schemas import SchemaDriftError


def _rows(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_cost_per_new_user_by_month(spark):
    folder = write_tables(spark, {
        "user_sources": [user(1, "ads", "01-10"), user(2, "ads", "01-20"), user(2, "organic", "03-01"), user(3, "users_referal", "01-02")],
        "ad_campaigns": [
            (1, "ads", dt.date(2024, 1, 5), 10.0, "net"), (1, "ads", dt.date(2024, 1, 5), 10.0, "net"),
            (2, "ads", dt.date(2024, 2, 5), 6.0, "net"), (3, "retired", dt.date(2024, 2, 6), 99.0, "net"),
            (4, "ads", dt.date(2024, 2, 7), None, "net"),
        ],
    })
    got = _rows(jobs.cac_by_source_month(spark, folder), "source", "month_start")
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert {k: tuple(r)[2:] for k, r in got.items()} == {
        ("ads", jan): (10.0, 2, 5.0), ("ads", feb): (6.0, 0, None), ("organic", mar): (0.0, 1, 0.0),
        ("users_referal", jan): (0.0, 1, 0.0992), ("total", jan): (10.0, 3, pytest.approx(10 / 3)), ("total", feb): (6.0, 0, None),
        ("total", mar): (0.0, 0, None),
    }


def test_free_offers(spark):
    grant = lambda i, u, kind, given, used, cost: (i, u, ts("01-01"), kind, "Text", given, used, cost)
    folder = write_tables(spark, {
        "user_sources": [user(1, "ads"), user(1, "organic"), user(2, "ads")],
        "free_grants": [
            grant(1, 1, "package", 10, 5, 1.0), grant(1, 1, "package", 10, 5, 1.0), grant(2, 2, "package", 10, 10, 3.0),
            grant(3, 2, "gift", 0, 1, None), grant(4, 2, "Gift", 10, 1, 7.0), grant(5, 9, "gift", 10, 1, 7.0),
        ],
    })
    got = _rows(jobs.free_offer_costs(spark, folder), "source")
    assert {k[0]: tuple(r)[1:] for k, r in got.items()} == {
        "ads": (4.0, None, 0.75, None), "organic": (1.0, None, 0.5, None), "total": (5.0, None, pytest.approx(2 / 3), None),
    }
    assert jobs.free_offer_costs(spark, write_tables(spark, {})).count() == 0


def test_referral_rewards(spark):
    reward = lambda i, link, owner, guest, cost, day="02-01": (i, link, owner, ts(day), guest, "balance", cost)
    folder = write_tables(spark, {
        "user_sources": [user(1, "organic"), user(2, "users_referal"), user(3, "users_referal")],
        "referral_program": [(10, 1, ts("01-01"), None)],
        "referral_actions": [(10, ts("01-02"), "success", 2), (10, ts("01-02"), "success", 2), (10, ts("01-03"), "pending", 3)],
        "referral_rewards": [
            reward(1, 10, 1, 2, 0.5), reward(2, 10, 1, 2, 0.25, "02-02"), reward(3, 10, 1, 3, None), reward(4, 10, 8, 2, 1.0, "01-05"),
            reward(5, 10, 2, 2, 2.0), reward(6, 10, 1, None, 4.0),
        ],
    })
    reasons = {r.reward_id: r.reason for r in jobs.unearned_referral_rewards(spark, folder).collect()}
    assert reasons == {2: "repeated", 3: "no_success", 4: "wrong_user", 5: "self_referral", 6: "no_success"}
    assert [tuple(r) for r in jobs.referral_reward_cost(spark, folder).collect()] == [(2, 5, 3.75, 1.875, 4.0)]
    assert [tuple(r) for r in jobs.referral_reward_cost(spark, write_tables(spark, {})).collect()] == [(0, 0, 0.0, None, 0.0)]


def test_report_fails_on_a_drifted_table_it_does_not_plot(spark):
    folder = write_tables(spark, {"user_sources": [user(1, "ads")]})
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/user_subscriptions.parquet")
    with pytest.raises(SchemaDriftError):
        jobs.lifetime_value(spark, folder)


def test_the_report_runs_on_derived_assumptions(spark, tmp_path):
    out = str(tmp_path / "assumptions")
    folder = write_tables(spark, {
        "user_sources": [user(1, "ads"), user(2, "ads"), user(3, "users_referal")],
        "ad_campaigns": [(1, "ads", dt.date(2024, 1, 5), 10.0, "net")],
        "income_ledger": [payment(1, 1, "package", "Text", 400.0, "RUB")],
        "paid_actions": [action(1, 1, ts("01-05"), "text", "package", 1.0)],
        "free_grants": [(1, 2, ts("01-01"), "gift", "Text", 10, 5, 3.0)],
        "referral_rewards": [(1, 10, 1, ts("02-01"), 3, "balance", 0.5)],
        "source_assumptions": [("ads", 0.1, 1.0, 1.0, 1.0, 1.0, 1.0, 9.0, 9.0)],
    })
    written = {r.inkoming_type: tuple(r)[1:] for r in jobs.refresh_source_assumptions(spark, folder, out).collect()}
    assert written["ads"] == (0.75, None, 3.0, None, None, 0.5, 4.0, 5.0)
    assert written["users_referal"] == (None, None, None, None, None, None, None, 0.5)
    assert written["total"][:1] + written["total"][-2:] == (0.75, 4.0, pytest.approx(10 / 3))
    settings = replace(DEFAULTS, loaded={"source_assumptions": out})
    report = {r.incoming_type: r for r in jobs.lifetime_value(spark, folder, settings=settings).collect()}
    assert (report["ads"].profit_margin, report["ads"].avg_package_price_usd, report["ads"].cac) == (0.75, 4.0, 5.0)
    assert jobs.refresh_source_assumptions(spark, write_tables(spark, {})).count() == 0
