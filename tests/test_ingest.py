"""Loading jobs: reruns change nothing, later versions win, snapshots read back whole."""

import os
import tempfile

import pandas as pd
import pytest

from tests.tables import payment, period, ts, user, write_tables
from tests.test_golden import golden_tables
from unitecon import jobs
from unitecon.sources.schemas import SchemaDriftError
from unitecon.sources.snapshot import committed_versions, read_snapshot


def test_ledger_merge_is_idempotent(spark):
    rows = [payment(1, 1, "package", "Text ", 200.0, "rub"), payment(1, 1, "package", "Text ", 200.0, "rub"),
            payment(2, 2, None, "small", None, None), payment(3, None, "package", "Text", 1.0, "RUB")]
    folder = write_tables(spark, {"income_ledger": rows})
    ledger = tempfile.mkdtemp(prefix="unitecon-ledger-") + "/ledger"
    first = sorted(tuple(r) for r in jobs.ingest_income_ledger(spark, folder, ledger_dir=ledger).collect())
    second = sorted(tuple(r) for r in jobs.ingest_income_ledger(spark, folder, ledger_dir=ledger).collect())
    assert first == second and [r[0] for r in first] == [1, 2]
    overlap = write_tables(spark, {"income_ledger": rows[:1] + [payment(4, 4, "package", "Text", 100.0, "RUB")]})
    before = {f for f in os.listdir(ledger) if f.startswith("part-")}
    merged = jobs.ingest_income_ledger(spark, overlap, ledger_dir=ledger).collect()
    added = {f for f in os.listdir(ledger) if f.startswith("part-")} - before
    assert [i for f in added for i in pd.read_parquet(f"{ledger}/{f}")["payment_id"]] == [4]
    assert sorted(r.payment_id for r in merged) == [1, 2, 4]
    assert [r.reason for r in read_snapshot(spark, f"{ledger}_rejected").collect()] == ["missing payer"]


def test_period_upsert_latest_version_wins(spark):
    older = [period(1, 1, "free", ts("01-01"), ts("01-05"), created=ts("01-01")),
             period(2, 1, "basic", ts("01-05"), None, created=ts("01-05")),
             period(3, 2, "small", ts("01-09"), ts("01-02"), created=ts("01-09"))]
    store = tempfile.mkdtemp(prefix="unitecon-periods-") + "/periods"
    first = {r.subscription_id: r for r in jobs.ingest_user_subscriptions(
        spark, write_tables(spark, {"user_subscriptions": older}), periods_dir=store).collect()}
    assert (first[1].problem, first[2].problem, first[3].problem) == (None, "open", "reversed")
    newer = [period(2, 1, "basic", ts("01-05"), ts("02-04"), created=ts("01-06")),
             period(1, 1, "medium", ts("01-01"), ts("01-05"), created=ts("01-01"))]
    second = {r.subscription_id: r for r in jobs.ingest_user_subscriptions(
        spark, write_tables(spark, {"user_subscriptions": newer}), periods_dir=store).collect()}
    assert second[2].end_date == ts("02-04") and second[2].problem is None
    assert second[1].subscription_type == "free"
    versions = committed_versions(spark, store)
    again = jobs.ingest_user_subscriptions(spark, write_tables(spark, {"user_subscriptions": newer}), periods_dir=store)
    assert {r.subscription_id: r for r in again.collect()} == second
    assert committed_versions(spark, store) == versions  # nothing new, nothing written
    assert {r.subscription_id for r in read_snapshot(spark, f"{store}_problems").collect()} == {3}


def test_snapshot_reads_back_the_report(spark):
    folder = write_tables(spark, golden_tables())
    snap = tempfile.mkdtemp(prefix="unitecon-snap-") + "/ltv"
    first = [tuple(r) for r in jobs.snapshot_metrics(spark, folder, snapshot_dir=snap).collect()]
    second = [tuple(r) for r in jobs.snapshot_metrics(spark, folder, snapshot_dir=snap).collect()]
    report = [tuple(r) for r in jobs.lifetime_value(spark, folder).collect()]
    assert first == second == report
    # Any reader finds one result, and the one before is kept aside.
    assert pd.read_parquet(snap)["incoming_type"].tolist() == [r[0] for r in report]
    assert len(os.listdir(f"{snap}/_earlier")) >= 1


def test_drift_in_one_file_of_a_table_fails(spark, tmp_path):
    folder = write_tables(spark, {"user_sources": [user(1, "ads")]})
    table = f"{folder}/user_sources.parquet"
    rows = spark.read.parquet(table)
    rows.write.mode("append").parquet(table)
    found = {r.table_name: (r.stored_rows, r.distinct_rows) for r in jobs.scan_tables(spark, folder).collect()}
    assert found["user_sources"] == (2, 1)
    rows.drop("inkoming_type").write.mode("append").parquet(table)
    with pytest.raises(SchemaDriftError, match="missing column inkoming_type"):
        jobs.scan_tables(spark, folder)
