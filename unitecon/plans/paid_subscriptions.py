"""Paid subscriptions: whether periods and payments agree, and who joins and leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions import micros_between, ratio
from unitecon.functions.columns import MONEY
from unitecon.operators import user_count, with_total
from unitecon.plans.sql_base import msum, statement
from unitecon.settings import DEFAULTS, Settings

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def reconcile(periods: DataFrame, usd: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Paid periods without a payment or with several, and payments without a period.

    A payment belongs to the periods of its user and tier that start at most 24 hours
    before or after it.  Payments meet periods on user, tier and day, each payment on its
    own day and both neighbours, so a user with very many rows spreads over the days.
    """
    tiers = [tier for tier, _ in settings.tariff_labels]
    opened = periods.where(F.col("subscription_type").isin(tiers)).select(
        "subscription_id", "user_id", F.col("subscription_type").alias("tier"), "start_date", F.to_date("start_date").alias("_day")
    )
    paid = usd.where(F.col("details").isin(tiers)).select("payment_id", "user_id", F.col("details").alias("tier"), "datetime", "income_usd")
    near = F.explode(F.array(*(F.date_add(F.to_date("datetime"), d) for d in (-1, 0, 1))))
    close = F.abs(micros_between("start_date", "datetime")) <= DAY_MICROS
    matches = opened.join(paid.withColumn("_day", near), ["user_id", "tier", "_day"]).where(close)

    by_period = matches.groupBy("subscription_id").agg(F.count("*").alias("matches"), F.sum(F.col("income_usd").cast(MONEY)).cast("double").alias("_paid"))
    kind = F.when(F.col("matches").isNull(), "unpaid_period").when(F.col("matches") > 1, "repeatedly_paid_period")
    found = opened.join(by_period, "subscription_id", "left").select(
        kind.alias("finding"), F.col("subscription_id").alias("record_id"), "user_id", "tier", F.col("start_date").alias("happened_at"),
        F.coalesce("matches", F.lit(0).cast("long")).alias("matches"), F.coalesce("_paid", F.lit(0.0)).alias("income_usd"),
    )
    alone = paid.join(matches.select("payment_id").distinct(), "payment_id", "left_anti").select(
        F.lit("payment_without_period").alias("finding"), F.col("payment_id").alias("record_id"), "user_id", "tier",
        F.col("datetime").alias("happened_at"), F.lit(0).cast("long").alias("matches"), F.coalesce("income_usd", F.lit(0.0)).alias("income_usd"),
    )
    return found.where("finding IS NOT NULL").unionByName(alone)


def subscriber_flow(periods: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Paying subscribers gained, regained, kept and lost by month, per source and in total.

    A user's periods are merged into runs of months without a gap.  Only the first month
    of a run and the month after it count, however long the run is; the subscribers of a
    month follow as a running sum over the few rows of a source.
    """
    month = "year({0}) * 12 + month({0}) - 1".format
    valid = periods.where((F.col("subscription_type") != settings.free_tier) & (F.col("end_date") >= F.col("start_date")))
    spans = valid.selectExpr("user_id", f"{month('start_date')} AS first", f"{month('end_date')} AS last").distinct()
    months = F.sequence(spans.select(F.min("first")).scalar(), spans.select(F.max("first")).scalar())

    earlier = Window.partitionBy("user_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.withColumn("_before", F.max("last").over(earlier)).where("_before IS NULL OR first > _before + 1")
    events = (
        starts.selectExpr("user_id", "first AS month", "if(_before IS NULL, 'new', 'returned') AS what")
        .unionByName(starts.where("_before IS NOT NULL").selectExpr("user_id", "_before + 1 AS month", "'lost' AS what"))
        .unionByName(spans.groupBy("user_id").agg(F.max("last").alias("_last")).selectExpr("user_id", "_last + 1 AS month", "'lost' AS what"))
    )
    # A user has at most one event a month, so the pairs' flag counts each user once in total.
    counts = [user_count(where=f"what = '{w}'").alias(w) for w in ("new", "returned", "lost")]
    changes = with_total(events.join(pairs.select("user_id", "source", "primary"), "user_id"), counts, by=["month"], settings=settings)
    every = changes.select("source").distinct().select("source", F.explode(months).alias("month"))
    filled = every.join(changes, ["source", "month"], "left").fillna(0, ["new", "returned", "lost"])

    so_far = Window.partitionBy("source").orderBy("month")
    rows = filled.withColumn("subscribers", F.sum(F.expr("new + returned - lost")).over(so_far)).where("subscribers > 0 OR lost > 0")
    kept = F.expr("subscribers - new - returned")
    return rows.select(
        "source", F.expr("make_date(month DIV 12, month % 12 + 1, 1)").alias("month_start"), "subscribers", "new", "returned",
        kept.alias("kept"), "lost", ratio("lost", kept + F.col("lost")).alias("churn_rate"),
    )


RECONCILE_SQL = statement(
    """
    opened AS (SELECT * FROM periods WHERE subscription_type IN ('basic', 'text&web', 'small', 'medium'))
    """,
    """
    paid AS (SELECT * FROM usd WHERE details IN ('basic', 'text&web', 'small', 'medium'))
    """,
    """
    matches AS (
        SELECT o.subscription_id, p.payment_id, p.income_usd
        FROM opened o JOIN paid p ON o.user_id = p.user_id AND o.subscription_type = p.details
         AND p.datetime BETWEEN o.start_date - INTERVAL 24 HOUR AND o.start_date + INTERVAL 24 HOUR
    )
    """,
    final=f"""
    SELECT CASE WHEN count(payment_id) = 0 THEN 'unpaid_period' ELSE 'repeatedly_paid_period' END AS finding,
           subscription_id AS record_id, any_value(user_id) AS user_id, any_value(subscription_type) AS tier,
           any_value(start_date) AS happened_at, count(payment_id) AS matches, coalesce({msum('income_usd')}, 0) AS income_usd
    FROM opened LEFT JOIN matches USING (subscription_id) GROUP BY subscription_id HAVING count(payment_id) <> 1
    UNION ALL
    SELECT 'payment_without_period', payment_id, user_id, details, datetime, 0, coalesce(income_usd, 0)
    FROM paid WHERE payment_id NOT IN (SELECT payment_id FROM matches)
    """,
)

SUBSCRIBER_FLOW_SQL = statement(
    """
    valid AS (
        SELECT user_id, date_trunc('month', start_date)::DATE AS a, date_trunc('month', end_date)::DATE AS b
        FROM periods WHERE subscription_type <> 'free' AND end_date >= start_date
    )
    """,
    """
    months AS (
        SELECT unnest(generate_series((SELECT min(a) FROM valid)::TIMESTAMP, (SELECT max(a) FROM valid)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m
    )
    """,
    "active AS (SELECT DISTINCT user_id, m FROM months JOIN valid ON m BETWEEN a AND b)",
    """
    states AS (
        SELECT user_id, m, 1 AS here, (user_id, (m - INTERVAL 1 MONTH)::DATE) IN (SELECT (user_id, m) FROM active) AS prev,
               min(m) OVER (PARTITION BY user_id) = m AS first FROM active
        UNION ALL
        SELECT user_id, (m + INTERVAL 1 MONTH)::DATE, 0, true, false FROM active
        WHERE (user_id, (m + INTERVAL 1 MONTH)::DATE) NOT IN (SELECT (user_id, m) FROM active) AND m < (SELECT max(m) FROM months)
    )
    """,
    """
    labelled AS (
        SELECT source, states.* FROM states JOIN pairs USING (user_id)
        UNION ALL SELECT 'total', states.* FROM states WHERE user_id IN (SELECT user_id FROM pairs)
    )
    """,
    final="""
    SELECT source, m AS month_start, sum(here)::BIGINT AS subscribers, count(*) FILTER (here = 1 AND first) AS new,
           count(*) FILTER (here = 1 AND NOT first AND NOT prev) AS returned, count(*) FILTER (here = 1 AND prev) AS kept,
           count(*) FILTER (here = 0) AS lost,
           count(*) FILTER (here = 0) / nullif(count(*) FILTER (prev), 0) AS churn_rate
    FROM labelled GROUP BY source, m
    """,
)
