"""Payments against periods, monthly subscriber flow and payer propensity, with cases worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.tables import payment, period, ts, user, write_tables
from unitecon import jobs


def test_payments_within_a_day_belong_to_a_period(spark):
    second = dt.timedelta(seconds=1)
    paid = lambda i, u, when, tier="basic", amount=200.0: payment(i, u, None, tier, amount, "RUB", when)
    folder = write_tables(spark, {
        "user_subscriptions": [
            period(1, 1, "basic", ts("03-02"), None), period(1, 1, "basic", ts("03-02"), None),
            period(2, 2, "basic", ts("03-02"), ts("03-01")), period(3, 3, "small", ts("03-02"), None),
            period(4, 4, "free", ts("03-02"), None), period(5, 5, "medium", ts("03-02"), None), period(6, 5, "medium", ts("03-03"), None),
        ],
        "income_ledger": [
            paid(11, 1, ts("03-01")), paid(11, 1, ts("03-01")),  # exactly 24 hours before
            paid(12, 2, ts("03-03")), paid(13, 2, ts("03-02"), amount=None),  # exactly 24 hours after, and a second one
            paid(14, 3, ts("03-03") + second, "small"), paid(15, 3, ts("03-02")),  # just too late, and another tier
            paid(16, 4, ts("03-02"), "Text"), paid(17, 5, ts("03-02", "12:00"), "medium"),  # no tier, and one for both periods
        ],
    })
    found = {(r.finding, r.record_id): (r.user_id, r.tier, r.happened_at, r.matches, r.income_usd) for r in jobs.reconcile_subscription_payments(spark, folder).collect()}
    assert found == {
        ("repeatedly_paid_period", 2): (2, "basic", ts("03-02"), 2, 2.0),
        ("unpaid_period", 3): (3, "small", ts("03-02"), 0, 0.0),
        ("payment_without_period", 14): (3, "small", ts("03-03") + second, 0, 2.0),
        ("payment_without_period", 15): (3, "basic", ts("03-02"), 0, 2.0),
    }


def test_subscribers_come_go_and_return(spark):
    folder = write_tables(spark, {
        "user_sources": [user(1, "ads"), user(1, "organic"), user(2, "ads"), user(3, "ads")],
        "user_subscriptions": [
            period(1, 1, "basic", ts("01-10"), ts("02-09")), period(2, 1, "basic", ts("02-09"), ts("03-01")),  # January to March
            period(3, 1, "small", ts("06-01"), ts("06-02")),  # returns
            period(4, 2, "basic", ts("03-31"), dt.datetime(9999, 12, 31)),  # never ends
            period(5, 3, "free", ts("01-01"), ts("02-01")), period(6, 3, "basic", ts("05-02"), ts("05-01")), period(7, 9, "basic", ts("07-01"), ts("07-02")),
        ],
    })
    found = {(r.source, r.month_start.month): tuple(r)[2:] for r in jobs.paid_subscriber_flow(spark, folder).collect()}
    total = {1: (1, 1, 0, 0, 0, None), 2: (1, 0, 0, 1, 0, 0.0), 3: (2, 1, 0, 1, 0, 0.0), 4: (1, 0, 0, 1, 1, 0.5), 5: (1, 0, 0, 1, 0, 0.0), 6: (2, 0, 1, 1, 0, 0.0), 7: (1, 0, 0, 1, 1, 0.5)}
    organic = {1: (1, 1, 0, 0, 0, None), 2: (1, 0, 0, 1, 0, 0.0), 3: (1, 0, 0, 1, 0, 0.0), 4: (0, 0, 0, 0, 1, 1.0), 6: (1, 0, 1, 0, 0, None), 7: (0, 0, 0, 0, 1, 1.0)}
    assert found == {(s, m): v for s, rows in (("total", total), ("ads", total), ("organic", organic)) for m, v in rows.items()}


@pytest.fixture(scope="module")
def half_year(spark, root, tmp_path_factory):
    """The tables as they are, and with everything from the cut-off on gone but the last payment."""
    folder = os.path.join(root, "sf0.1")
    last = spark.read.parquet(f"{folder}/income_ledger.parquet").agg(F.max("datetime")).first()[0]
    cut = dt.datetime.combine(last.date(), dt.time()) - dt.timedelta(days=30)
    earlier = str(tmp_path_factory.mktemp("earlier"))
    for name, time in (("user_sources", "registered_at"), ("paid_actions", "datetime"), ("user_subscriptions", "start_date"), ("income_ledger", "datetime")):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        keep = (F.col(time) < F.lit(cut)) | (F.col(time) == F.lit(last) if name == "income_ledger" else F.lit(False))
        rows.where(keep).repartition(5).write.parquet(f"{earlier}/{name}.parquet")
    return folder, earlier, cut


def test_likely_payers_pay(spark, half_year, tmp_path):
    folder, earlier, cut = half_year
    scored = jobs.payer_propensity(spark, folder, str(tmp_path / "model"))
    payments = spark.read.parquet(f"{folder}/income_ledger.parquet")
    paid = {r[0] for r in payments.where(F.col("datetime") >= F.lit(cut)).select("source_name_user_id").distinct().collect()}
    rows = sorted((r.pay_probability, r.user_id in paid) for r in scored.collect())
    payers, wins, others = sum(p for _, p in rows), 0.0, 0
    by_score = {}
    for s, p in rows:
        by_score.setdefault(s, [0, 0])[p] += 1
    for s in sorted(by_score):
        no, yes = by_score[s]
        wins += yes * (others + no / 2)
        others += no
    assert payers >= 100 and wins / payers / others >= 0.85
    assert payers / 2 <= sum(s for s, _ in rows) <= payers * 2
    (measured,) = spark.read.parquet(str(tmp_path / "model" / "quality")).collect()
    assert measured.auc > 0.85 and 0.5 < measured.expected_payers / measured.payers < 2

    again = jobs.payer_propensity(spark, earlier)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))  # later rows change nothing


def test_propensity_without_payers(spark):
    assert jobs.payer_propensity(spark, write_tables(spark, {})).count() == 0
    folder = write_tables(spark, {"user_sources": [user(1, "ads"), user(2, None, "05-01")], "income_ledger": [payment(1, 3, None, "Text", 1.0, "RUB", ts("06-05"))]})
    assert {r.user_id for r in jobs.payer_propensity(spark, folder).collect()} == {1, 2}
