"""Subscription periods: daily subscribers per tier, overlapping periods, paid
renewals and conversion from the free tier to a paid one.

Comparisons between periods of one user go through time buckets (see
:mod:`unitecon.operators.intervals`), so they never form all pairs of a user's
periods and a heavy user's periods spread over many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions import bucket_index, month_start, ratio
from unitecon.operators import user_count, with_total
from unitecon.operators.intervals import spread_over_buckets
from unitecon.plans.sql_base import statement
from unitecon.settings import DEFAULTS, Settings


def _valid(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))


def active_subscribers_by_day(periods: DataFrame) -> DataFrame:
    """Per day and tier: distinct users holding a period covering that day."""
    days = F.explode(F.sequence(F.to_date("start_date"), F.to_date("end_date")))
    covered = _valid(periods).select("user_id", F.col("subscription_type").alias("tier"), days.alias("day"))
    return covered.groupBy("day", "tier").agg(F.count_distinct("user_id").alias("active_users"))


def subscription_overlaps(periods: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pairs of periods of one user sharing at least one instant, each pair once.

    Both periods are spread over the time buckets they touch and meet on
    (user, bucket); a pair is kept only in the bucket where its overlap starts.
    """
    days = settings.interval_bucket_days
    base = _valid(periods).select("subscription_id", "user_id", "start_date", "end_date")
    spread = spread_over_buckets(base, "start_date", "end_date", days)
    a, b = spread.alias("a"), spread.alias("b")
    start = F.greatest(F.col("a.start_date"), F.col("b.start_date"))
    end = F.least(F.col("a.end_date"), F.col("b.end_date"))
    pairs = a.join(
        b,
        (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a._bucket") == F.col("b._bucket"))
        & (F.col("a.subscription_id") < F.col("b.subscription_id"))
        & (start <= end)
        & (bucket_index(start, days) == F.col("a._bucket")),
    )
    return pairs.select(
        F.col("a.user_id").alias("user_id"),
        F.col("a.subscription_id").alias("first_subscription_id"),
        F.col("b.subscription_id").alias("second_subscription_id"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        (start == end).alias("shared_boundary"),
    )


def paid_renewal_rate(periods: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per paid tier and month of the period's end: share of periods renewed.

    A period is renewed when the same user starts another paid period after its
    start and no later than the grace days after its end.
    """
    days = settings.interval_bucket_days
    paid = _valid(periods).where(F.col("subscription_type") != settings.free_tier).select(
        "subscription_id", "user_id", "subscription_type", "start_date", "end_date"
    )
    grace_end = F.col("end_date") + F.make_dt_interval(days=F.lit(settings.renewal_grace_days))
    windows = spread_over_buckets(
        paid.select("subscription_id", "user_id", "start_date", grace_end.alias("_until")),
        "start_date", "_until", days,
    )
    starts = paid.select(
        F.col("user_id").alias("_user"), F.col("start_date").alias("_next_start"),
        bucket_index("start_date", days).alias("_next_bucket"),
    )
    renewed = windows.join(
        starts,
        (F.col("user_id") == F.col("_user"))
        & (F.col("_bucket") == F.col("_next_bucket"))
        & (F.col("_next_start") > F.col("start_date"))
        & (F.col("_next_start") <= F.col("_until")),
        "left_semi",
    ).select("subscription_id").distinct().withColumn("_renewed", F.lit(1))
    marked = paid.join(renewed, "subscription_id", "left")
    counted = marked.groupBy(F.col("subscription_type").alias("tier"), month_start("end_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("periods_ended"), F.count("_renewed").alias("renewed")
    )
    return counted.withColumn("renewal_rate", ratio("renewed", "periods_ended"))


def free_to_paid_conversion(periods: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per source and total: users with a free period, and those who later started a paid one.

    Per user, a later paid start exists exactly when the latest paid start is at
    or after the earliest free start, so one aggregation per user decides it.
    """
    free = F.col("subscription_type") == settings.free_tier
    per_user = periods.groupBy("user_id").agg(
        F.min(F.when(free, F.col("start_date"))).alias("_first_free"),
        F.max(F.when(~free, F.col("start_date"))).alias("_last_paid"),
    ).where(F.col("_first_free").isNotNull())
    marked = per_user.join(pairs.select("user_id", "source", "primary"), "user_id").withColumn(
        "_converted", F.coalesce(F.col("_last_paid") >= F.col("_first_free"), F.lit(False))
    )
    counted = with_total(
        marked,
        [user_count().alias("free_users"), user_count(where="_converted").alias("converted_users")],
        settings=settings,
    )
    return counted.withColumn("conversion", ratio("converted_users", "free_users"))


ACTIVE_SUBSCRIBERS_BY_DAY_SQL = statement(
    """
    covered AS (
        SELECT user_id, subscription_type AS tier,
               unnest(generate_series(CAST(start_date AS DATE), CAST(end_date AS DATE), INTERVAL 1 DAY)) AS d
        FROM periods WHERE end_date IS NOT NULL AND end_date >= start_date
    )
    """,
    final="""
    SELECT CAST(d AS DATE) AS day, tier, count(DISTINCT user_id) AS active_users FROM covered GROUP BY 1, 2
    """,
)

SUBSCRIPTION_OVERLAPS_SQL = statement(
    """
    v AS (SELECT * FROM periods WHERE end_date IS NOT NULL AND end_date >= start_date)
    """,
    final="""
    SELECT a.user_id, a.subscription_id AS first_subscription_id, b.subscription_id AS second_subscription_id,
           greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
           greatest(a.start_date, b.start_date) = least(a.end_date, b.end_date) AS shared_boundary
    FROM v a JOIN v b ON a.user_id = b.user_id AND a.subscription_id < b.subscription_id
     AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
    """,
)

PAID_RENEWAL_RATE_SQL = statement(
    """
    v AS (
        SELECT * FROM periods
        WHERE end_date IS NOT NULL AND end_date >= start_date AND subscription_type <> 'free'
    )
    """,
    """
    marked AS (
        SELECT a.subscription_type AS tier, CAST(date_trunc('month', a.end_date) AS DATE) AS month_start,
               EXISTS (SELECT 1 FROM v b WHERE b.user_id = a.user_id AND b.start_date > a.start_date
                       AND b.start_date <= a.end_date + INTERVAL 3 DAY) AS renewed
        FROM v a
    )
    """,
    final="""
    SELECT tier, month_start, count(*) AS periods_ended, count(*) FILTER (WHERE renewed) AS renewed,
           count(*) FILTER (WHERE renewed) / count(*) AS renewal_rate
    FROM marked GROUP BY 1, 2
    """,
)

FREE_TO_PAID_CONVERSION_SQL = statement(
    """
    per_user AS (
        SELECT user_id, min(start_date) FILTER (WHERE subscription_type = 'free') AS first_free,
               max(start_date) FILTER (WHERE subscription_type <> 'free') AS last_paid
        FROM periods GROUP BY user_id
    )
    """,
    final="""
    SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source,
           count(DISTINCT u.user_id) AS free_users,
           count(DISTINCT CASE WHEN last_paid >= first_free THEN u.user_id END) AS converted_users,
           count(DISTINCT CASE WHEN last_paid >= first_free THEN u.user_id END) / count(DISTINCT u.user_id)
               AS conversion
    FROM per_user u JOIN pairs p USING (user_id)
    WHERE first_free IS NOT NULL
    GROUP BY GROUPING SETS ((p.source), ())
    """,
)
