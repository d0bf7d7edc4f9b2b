"""The daily table: portions, late rows and reruns lead to the same figures as one load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.tables import action, payment, ts, user, write_tables
from unitecon import jobs
from unitecon.plans import daily_facts
from unitecon.sources.workspace import materialize


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _spend(i, name, day, cost):
    return (i, name, dt.date(2024, 1, day), cost, "net")


def _files(folder):
    return sorted(os.path.join(at, f) for at, _, names in os.walk(folder) for f in names)


def test_late_rows_bring_their_days_up_to_date(spark, tmp_path):
    table = str(tmp_path / "facts")
    first = {
        "user_sources": [user(1, "ads", "01-05")],
        "paid_actions": [action(1, 1, ts("01-05"), "text", "gift", 0.5), action(2, 2, ts("01-05"), "text", "gift", 0.25)],
        "ad_campaigns": [_spend(1, "ads", 5, 3.0), _spend(2, "blog", 7, 9.0)],
    }
    found = _rows(jobs.daily_source_facts(spark, write_tables(spark, first), table))
    jan = lambda d: dt.date(2024, 1, d)
    assert found == [("ads", jan(5), 1, 1, 0.5, 0, 0.0, 3.0)]
    later = {
        # User 1 was first seen earlier than known, and user 2 appears under a source with spend.
        "user_sources": [user(1, "ads", "01-03"), user(2, "blog", "01-06")],
        "paid_actions": [action(2, 2, ts("01-05"), "text", "gift", 0.25), action(3, 1, ts("01-05", "09:00"), "text", "gift", None)],
        "income_ledger": [payment(1, 2, "package", "Text", 100.0, "RUB", ts("01-08"))],
    }
    found = _rows(jobs.daily_source_facts(spark, write_tables(spark, later), table))
    assert found == [
        ("ads", jan(3), 1, 0, 0.0, 0, 0.0, 0.0), ("ads", jan(5), 0, 2, 0.5, 0, 0.0, 3.0), ("blog", jan(5), 0, 1, 0.25, 0, 0.0, 0.0),
        ("blog", jan(6), 1, 0, 0.0, 0, 0.0, 0.0), ("blog", jan(7), 0, 0, 0.0, 0, 0.0, 9.0), ("blog", jan(8), 0, 0, 0.0, 1, 1.0, 0.0),
    ]
    both = {k: first.get(k, []) + later.get(k, []) for k in first | later}
    assert found == _rows(jobs.daily_source_facts(spark, write_tables(spark, both)))


def test_a_day_that_loses_its_figures_disappears(spark, tmp_path):
    table = str(tmp_path / "facts")
    jobs.daily_source_facts(spark, write_tables(spark, {"user_sources": [user(1, "ads", "01-09")]}), table)
    found = jobs.daily_source_facts(spark, write_tables(spark, {"user_sources": [user(1, "ads", "01-02")]}), table)
    assert [(r.day.day, r.new_users) for r in found.collect()] == [(2, 1)]


def test_portions_equal_one_load_and_reruns_write_nothing(spark, root, tmp_path):
    source, table = str(tmp_path / "whole"), str(tmp_path / "facts")
    times = {"user_sources": "registered_at", "paid_actions": "datetime", "income_ledger": "datetime", "ad_campaigns": "spend_date"}
    for name, time in times.items():
        rows = spark.read.parquet(os.path.join(root, "odd", f"{name}.parquet"))
        rows.where(F.col(time) < "2024-02-10").write.parquet(f"{source}/{name}.parquet")
    portions = []
    for k in range(3):
        folder = str(tmp_path / f"part{k}")
        for name in times:
            rows = spark.read.parquet(f"{source}/{name}.parquet")
            # Each row is in one portion, some in two.
            rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(5)).isin(k, k + 2)).write.parquet(f"{folder}/{name}.parquet")
        portions.append(folder)
    for folder in portions:
        found = jobs.daily_source_facts(spark, folder, table)
    assert _rows(found) == _rows(jobs.daily_source_facts(spark, source))
    files = _files(table)
    assert _rows(jobs.daily_source_facts(spark, portions[1], table)) == _rows(found) and _files(table) == files


def test_a_date_range_reads_only_its_days(spark, root, tmp_path):
    table = str(tmp_path / "facts")
    whole = jobs.daily_source_facts(spark, os.path.join(root, "sf0.001"), table)
    since, until = dt.date(2024, 3, 1), dt.date(2024, 3, 8)
    week = daily_facts.read(spark, table, since, until)
    assert _rows(week) == [r for r in _rows(whole) if since <= r[1] < until] != []
    assert all("day=2024-03-0" in f for f in week.inputFiles()) or "PartitionFilters: [isnotnull(day" in week._jdf.queryExecution().toString()


def test_a_first_load_moves_each_fact_once(spark, root, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(daily_facts, "materialize", noted)
    jobs.daily_source_facts(spark, os.path.join(root, "sf0.001"))
    # One shuffle for each table removes its copies, and nothing loaded means nothing to compare.
    assert plans[0].count("Exchange hashpartitioning") == 3
    assert not any("Join" in p for p in plans)


def test_repeated_ids_and_missing_values(spark, tmp_path):
    table = str(tmp_path / "facts")
    rows = {
        "user_sources": [user(1, None, "01-05"), user(1, None, "01-06"), user(1, "ads", "01-06")],
        # The same action at two times of one day is one action; on another day it is another.
        "paid_actions": [action(1, 1, ts("01-05", "08:00"), "text", None, None), action(1, 1, ts("01-05", "09:00"), "text", None, None),
                         action(1, 1, ts("01-07"), "text", None, 0.5), action(2, 1, ts("01-07"), "text", None, 0.5)],
        "income_ledger": [payment(1, 1, None, "Text", None, None, ts("01-07"))] * 2,
        "ad_campaigns": [_spend(1, "ads", 7, None)] * 2,
    }
    jan = lambda d: dt.date(2024, 1, d)
    expected = [
        ("ads", jan(5), 0, 1, 0.0, 0, 0.0, 0.0), ("ads", jan(6), 1, 0, 0.0, 0, 0.0, 0.0), ("ads", jan(7), 0, 2, 1.0, 1, 0.0, 0.0),
        ("unknown", jan(5), 1, 1, 0.0, 0, 0.0, 0.0), ("unknown", jan(7), 0, 2, 1.0, 1, 0.0, 0.0),
    ]
    assert _rows(jobs.daily_source_facts(spark, write_tables(spark, rows), table)) == expected
    files = _files(table)
    assert _rows(jobs.daily_source_facts(spark, write_tables(spark, rows), table)) == expected and _files(table) == files


def test_no_rows_and_a_source_named_total(spark):
    assert jobs.daily_source_facts(spark, write_tables(spark, {})).count() == 0
    with pytest.raises(Exception, match="subtotal label"):
        jobs.daily_source_facts(spark, write_tables(spark, {"user_sources": [user(1, "total")]})).count()
