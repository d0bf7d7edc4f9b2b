"""Engagement: daily, weekly and monthly active users, cohort retention, payer
conversion of registration cohorts, and approximate active-user counts.

A user is active in a period when the action log has a row of theirs in it,
whatever the action or payment type; timestamps are taken as stored.  Activity
is first reduced to distinct (user, period) rows, which a heavy user shrinks to
one row per period through map-side aggregation, and only then meets the
user-source pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions import month_start, ratio, week_start
from unitecon.operators import user_count, with_total
from unitecon.plans.sql_base import statement
from unitecon.settings import DEFAULTS, Settings
from unitecon.sources.workspace import materialize

PERIODS = {
    "day": lambda c: F.to_date(c),
    "week_start": week_start,
    "month_start": month_start,
}


def user_periods(actions: DataFrame, period: str) -> DataFrame:
    """Distinct ``(user_id, <period>)`` rows of the action log."""
    return actions.select("user_id", PERIODS[period]("datetime").alias(period)).distinct()


def active_users(actions: DataFrame, pairs: DataFrame, period: str, settings: Settings = DEFAULTS) -> DataFrame:
    """``source, <period>, active_users`` per source and in total."""
    joined = user_periods(actions, period).join(pairs.select("user_id", "source", "primary"), "user_id")
    return with_total(joined, [user_count().alias("active_users")], by=[period], settings=settings)


def approx_active_users(actions: DataFrame, pairs: DataFrame, period: str, settings: Settings = DEFAULTS) -> DataFrame:
    """``source, <period>, approx_active_users``: HyperLogLog++ estimates.

    The estimate depends only on the set of users, never on row order or
    repeats; the last aggregation needs no distinct shuffle.
    """
    joined = user_periods(actions, period).join(pairs.select("user_id", "source"), "user_id")
    est = F.approx_count_distinct("user_id", rsd=settings.approx_distinct_rsd).cast("double")
    return with_total(joined, [est.alias("approx_active_users")], by=[period], settings=settings)


def _offset(period: Column, cohort: Column, unit: str) -> Column:
    if unit == "week":
        return (F.datediff(period, cohort) / 7).cast("int")
    return F.months_between(period, cohort).cast("int")


def cohort_retention(actions: DataFrame, pairs: DataFrame, unit: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of each first-activity cohort active again ``period_offset`` periods later.

    ``unit`` is ``week`` (weeks start on Monday) or ``month``.  Every offset from 0
    up to the last active period of the whole log appears, empty ones with 0.  The
    distinct users of each period are stored, so the log is read once.

    ``actions`` holds the whole history; with ``settings.since``, only cohorts from its
    period on are returned, each as large as in a report on everything.
    """
    period = "week_start" if unit == "week" else "month_start"
    up = materialize(user_periods(actions, period).withColumnRenamed(period, "period"))
    first = up.groupBy("user_id").agg(F.min("period").alias("cohort_start"))
    if settings.since:
        first = first.where(F.col("cohort_start") >= PERIODS[period](F.lit(settings.since).cast("timestamp_ntz")))
    last = up.select(F.max("period")).scalar()
    listed = pairs.select("user_id", "source", "primary")

    sizes = with_total(
        first.join(listed, "user_id"), [user_count().alias("cohort_size")],
        by=["cohort_start"], settings=settings,
    )
    active = up.join(first, "user_id").select(
        "user_id", "cohort_start", _offset(F.col("period"), F.col("cohort_start"), unit).alias("period_offset")
    )
    retained = with_total(
        active.join(listed, "user_id"), [user_count().alias("retained_users")],
        by=["cohort_start", "period_offset"], settings=settings,
    )
    grid = sizes.withColumn(
        "period_offset", F.explode(F.sequence(F.lit(0), _offset(last, F.col("cohort_start"), unit)))
    )
    joined = grid.join(retained, ["source", "cohort_start", "period_offset"], "left")
    kept = F.coalesce(F.col("retained_users"), F.lit(0))
    return joined.select(
        "source", "cohort_start", F.col("period_offset").cast("int").alias("period_offset"), "cohort_size",
        kept.alias("retained_users"), ratio(kept, "cohort_size").alias("retention_rate"),
    )


def payer_conversion_by_cohort(
    user_sources: DataFrame, pairs: DataFrame, payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Share of users paying within the payer window of their start, per
    registration week and source; the subtotal takes each user's earliest start."""
    by_source = pairs.select("user_id", "source", F.col("first_seen").alias("start"))
    overall = user_sources.groupBy("user_id").agg(F.min("registered_at").alias("start")).select(
        "user_id", F.lit(settings.total_label).alias("source"), "start"
    )
    starts = by_source.unionByName(overall)
    # Payments shrink to one row per payer and day with the day's first and last
    # payment time: a window of at least a day holds a payment exactly when some
    # day's last payment is not before the start and its first is before the end.
    paid = payments.groupBy(
        F.col("source_name_user_id").alias("_payer"), F.to_date("datetime").alias("_day")
    ).agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    window_end = F.col("start") + F.make_dt_interval(days=F.lit(settings.payer_window_days))
    cond = (
        (F.col("user_id") == F.col("_payer"))
        & (F.col("_last") >= F.col("start"))
        & (F.col("_first") < window_end)
    )
    converted = starts.join(paid, cond, "left_semi").select("user_id", "source").withColumn("_paid", F.lit(1))
    marked = starts.join(converted, ["user_id", "source"], "left")
    counted = marked.groupBy("source", week_start("start").alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("users"), F.count("_paid").alias("payers_30d")
    )
    return counted.withColumn("conversion_30d", ratio("payers_30d", "users"))


def _active_sql(period_expr: str, period: str) -> str:
    return statement(
        f"""
        up AS (SELECT DISTINCT user_id, {period_expr} AS {period} FROM paid_actions)
        """,
        final=f"""
        SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source, {period},
               count(DISTINCT up.user_id) AS active_users
        FROM up JOIN pairs p USING (user_id)
        GROUP BY GROUPING SETS ((p.source, {period}), ({period}))
        """,
    )


DAILY_ACTIVE_USERS_SQL = _active_sql("CAST(datetime AS DATE)", "day")
WEEKLY_ACTIVE_USERS_SQL = _active_sql("CAST(date_trunc('week', datetime) AS DATE)", "week_start")
MONTHLY_ACTIVE_USERS_SQL = _active_sql("CAST(date_trunc('month', datetime) AS DATE)", "month_start")


def _retention_sql(trunc: str, offset: str) -> str:
    return statement(
        f"""
        up AS (SELECT DISTINCT user_id, CAST(date_trunc('{trunc}', datetime) AS DATE) AS period FROM paid_actions)
        """,
        """
        firsts AS (SELECT user_id, min(period) AS cohort_start FROM up GROUP BY user_id)
        """,
        """
        sizes AS (
            SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source, cohort_start,
                   count(DISTINCT f.user_id) AS cohort_size
            FROM firsts f JOIN pairs p USING (user_id)
            GROUP BY GROUPING SETS ((p.source, cohort_start), (cohort_start))
        )
        """,
        f"""
        retained AS (
            SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source, cohort_start,
                   {offset.format(a="up.period", b="f.cohort_start")} AS period_offset,
                   count(DISTINCT up.user_id) AS retained_users
            FROM up JOIN firsts f USING (user_id) JOIN pairs p USING (user_id)
            GROUP BY GROUPING SETS ((p.source, cohort_start, period_offset), (cohort_start, period_offset))
        )
        """,
        f"""
        grid AS (
            SELECT s.*, CAST(o.period_offset AS INTEGER) AS period_offset
            FROM sizes s,
                 LATERAL (SELECT unnest(range(0, {offset.format(a="(SELECT max(period) FROM up)", b="s.cohort_start")} + 1))
                          AS period_offset) o
        )
        """,
        final="""
        SELECT g.source, g.cohort_start, g.period_offset, g.cohort_size,
               coalesce(r.retained_users, 0) AS retained_users,
               coalesce(r.retained_users, 0) / g.cohort_size AS retention_rate
        FROM grid g LEFT JOIN retained r
          ON r.source = g.source AND r.cohort_start = g.cohort_start AND r.period_offset = g.period_offset
        """,
    )


WEEKLY_COHORT_RETENTION_SQL = _retention_sql("week", "CAST(date_diff('day', {b}, {a}) / 7 AS INTEGER)")
MONTHLY_COHORT_RETENTION_SQL = _retention_sql("month", "CAST(date_diff('month', {b}, {a}) AS INTEGER)")

PAYER_CONVERSION_BY_COHORT_SQL = statement(
    """
    starts AS (
        SELECT user_id, source, first_seen AS start FROM pairs
        UNION ALL
        SELECT user_id, 'total', min(registered_at) FROM user_sources GROUP BY user_id
    )
    """,
    """
    marked AS (
        SELECT s.*, EXISTS (
            SELECT 1 FROM income_ledger l
            WHERE l.source_name_user_id = s.user_id AND l.datetime >= s.start
              AND l.datetime < s.start + INTERVAL 30 DAY) AS paid
        FROM starts s
    )
    """,
    final="""
    SELECT source, CAST(date_trunc('week', start) AS DATE) AS cohort_week, count(*) AS users,
           count(*) FILTER (WHERE paid) AS payers_30d,
           count(*) FILTER (WHERE paid) / count(*) AS conversion_30d
    FROM marked GROUP BY 1, 2
    """,
)
