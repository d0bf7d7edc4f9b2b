"""Reports with other constants, a date range, and tables that a loader wrote."""

import contextlib
import io
import os
from dataclasses import replace
from datetime import datetime

from tests.tables import write_tables
from tests.test_golden import golden_tables
from unitecon import jobs
from unitecon.settings import DEFAULTS
from unitecon.sources.workspace import new_work_dir
from unitecon.streaming.jobs import ingest_paid_actions


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain("formatted")
    return out.getvalue()


def test_a_currency_rate_changes_revenue(spark):
    folder = write_tables(spark, golden_tables())
    halved = replace(DEFAULTS, usd_rates=(("RUB", 200.0), ("XTR", 160.0)))
    income = [{r.source: r.total_income for r in jobs.revenue_by_source(spark, folder, s).collect()} for s in (DEFAULTS, halved)]
    assert income[0]["total"] > 0
    assert income[1] == {source: value / 2 for source, value in income[0].items()}


def test_loaded_actions_need_no_search_for_copies(spark, root):
    folder = f"{root}/sf0.001"
    work = new_work_dir(spark, "loaded")
    ingest_paid_actions(spark, folder, work_dir=work)
    loaded = replace(DEFAULTS, loaded={"paid_actions": f"{work}/actions"})
    assert _rows(jobs.api_cost_by_day(spark, folder, loaded)) == _rows(jobs.api_cost_by_day(spark, folder))
    assert "action_id" in _plan(jobs.api_cost_by_day(spark, folder)).split("ReadSchema")[1].splitlines()[0]
    assert "action_id" not in _plan(jobs.api_cost_by_day(spark, folder, loaded)).split("ReadSchema")[1].splitlines()[0]


def test_a_date_range_reaches_the_scan(spark, root):
    folder = f"{root}/sf0.001"
    every = jobs.api_cost_by_day(spark, folder).collect()
    days = sorted({r.day for r in every if r.day})
    first, last = days[len(days) // 3], days[len(days) // 2]
    dated = replace(DEFAULTS, since=datetime(first.year, first.month, first.day), until=datetime(last.year, last.month, last.day))
    found = jobs.api_cost_by_day(spark, folder, dated)
    assert sorted(map(tuple, found.collect()), key=str) == sorted((tuple(r) for r in every if r.day and first <= r.day < last), key=str)
    assert "GreaterThanOrEqual(datetime" in _plan(found)


def test_cohorts_keep_their_size_with_a_start_date(spark, root):
    folder = os.path.join(root, "sf0.001")
    late = replace(DEFAULTS, since=datetime(2024, 7, 10))
    for job in (jobs.weekly_cohort_retention, jobs.monthly_cohort_retention):
        whole = {tuple(r) for r in job(spark, folder).collect()}
        part = {tuple(r) for r in job(spark, folder, settings=late).collect()}
        first = min(r[1] for r in part)
        assert part == {r for r in whole if r[1] >= first} and (first.month, first.day) in ((7, 1), (7, 8))
