"""Single changes to the golden example, and schema drift."""

import pytest
from pyspark.sql import types as T

from tests.tables import action, payment, ts, user, write_tables
from tests.test_golden import golden_tables
from unitecon import jobs
from unitecon.sources.schemas import SchemaDriftError


def _changed(**tables):
    base = golden_tables()
    base.update(tables)
    return base


def test_null_source_is_unknown_and_total_is_unique(spark):
    t = golden_tables()
    t["user_sources"] = t["user_sources"] + [user(10, None)]
    rows = {r.source: r.user_tot_number for r in jobs.users_by_source(spark, write_tables(spark, t)).collect()}
    assert rows["unknown"] == 1 and rows["total"] == 9
    report = jobs.lifetime_value(spark, write_tables(spark, t)).collect()
    assert [r.incoming_type for r in report].count("total") == 1


def test_stored_total_label_fails(spark):
    t = golden_tables()
    t["user_sources"] = t["user_sources"] + [user(11, "total")]
    with pytest.raises(Exception, match="subtotal label"):
        jobs.users_by_source(spark, write_tables(spark, t)).collect()


def test_user_listed_twice(spark):
    t = golden_tables()
    t["user_sources"] = t["user_sources"] + [user(5, "organic")]
    rows = {r.incoming_type: r for r in jobs.lifetime_value(spark, write_tables(spark, t)).collect()}
    total = rows["total"]
    assert (total.user_tot_number, total.uniq_users_paid, total.payment_operations) == (8, 3, 5)
    assert total.total_income_usd == pytest.approx(7)


def test_null_amount_makes_a_payer_without_revenue(spark):
    t = golden_tables()
    t["income_ledger"] = t["income_ledger"] + [payment(6, 7, "package", "Text", None, "RUB")]
    folder = write_tables(spark, t)
    revenue = {r.source: r for r in jobs.revenue_by_source(spark, folder).collect()}
    assert revenue["organic"].num_user_who_pays == 1 and revenue["organic"].total_income is None
    report = {r.incoming_type: r for r in jobs.lifetime_value(spark, folder).collect()}
    assert report["organic"].total_income_usd == 0 and report["organic"].uniq_users_paid == 1


def test_unused_link_gives_zero_not_null(spark):
    t = golden_tables()
    t["referral_program"] = t["referral_program"] + [(14, 7, t["referral_program"][0][2], None)]
    report = {r.incoming_type: r for r in jobs.lifetime_value(spark, write_tables(spark, t)).collect()}
    o = report["organic"]
    assert (o.number_users_created_referral_links, o.number_created_referral_links, o.users_used_referral) == (1, 1, 0)


def test_without_assumptions_cltv_is_zero(spark):
    report = jobs.lifetime_value(spark, write_tables(spark, _changed(source_assumptions=[]))).collect()
    assert all(r.cltv == 0 and r.avg_package_price_usd == 2 for r in report)


def test_empty_payments(spark):
    report = jobs.lifetime_value(spark, write_tables(spark, _changed(income_ledger=[]))).collect()
    assert len(report) == 4
    assert all(r.conversion_to_payments == 0 and r.cppu is None for r in report)


def test_empty_users_gives_empty_report_with_all_columns(spark):
    report = jobs.lifetime_value(spark, write_tables(spark, _changed(user_sources=[])))
    assert report.count() == 0 and len(report.columns) == 21


def test_schema_drift_fails(spark):
    folder = write_tables(spark, golden_tables())
    drifted = T.StructType([T.StructField("entry_id", T.StringType()), T.StructField("campain_name", T.StringType())])
    spark.createDataFrame([("1", "x")], drifted).write.mode("overwrite").parquet(f"{folder}/ad_campaigns.parquet")
    with pytest.raises(SchemaDriftError):
        jobs.scan_tables(spark, folder)


def test_report_from_data_with_copies_and_missing_values(spark):
    folder = write_tables(spark, {
        "user_sources": [user(1, "ads"), user(2, None), user(3, "quiet")],
        "paid_actions": [action(1, 1, ts("01-02"), "text", None, 0.5)] * 2 + [
            action(2, 1, ts("01-02"), "other", None, None), action(3, 2, ts("01-03"), "text", None, 0.25),
            action(4, 9, ts("01-03"), "text", None, 9.0)],
        "income_ledger": [payment(1, 1, "package", "Text", 100.0, "RUB")] * 2 + [payment(2, 9, None, "Text", 100.0, "RUB")],
    })
    shown = ["incoming_type", "total_income_usd", "payment_operations", "total_spent_api", "paid_operations_count", "profit_margin"]
    found = jobs.lifetime_value_from_data(spark, folder).select(shown).collect()
    assert [tuple(r) for r in found] == [
        ("total", 1.0, 1, 0.75, 3, 0.25), ("ads", 1.0, 1, 0.5, 2, 0.5), ("quiet", 0.0, 0, 0.0, 0, 0.0), ("unknown", 0.0, 0, 0.25, 1, 0.0),
    ]
    assert jobs.lifetime_value_from_data(spark, write_tables(spark, {})).count() == 0
