"""Plan usage and serving cost: actions matched to subscription periods, per-tier
usage, free-quota use and API cost by action type.

Actions charged to a subscription are matched to every period of the same user
that contains them (both ends inclusive), so an action inside two overlapping
periods, or on a shared boundary, counts once per period.  Counts are reduced
per user before they meet the user-source pairs, which keeps the shuffles small
and spreads a heavy user's rows through map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions import ratio, sql_ratio, sql_string
from unitecon.functions.columns import MONEY
from unitecon.operators import user_count, with_total, within_periods
from unitecon.plans.sql_base import msum, statement
from unitecon.settings import DEFAULTS, Settings


def plan_actions(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Actions charged to a subscription plan."""
    return actions.where(F.col("withdrawal_type") == settings.plan_withdrawal)


def _periods(periods: DataFrame) -> DataFrame:
    return periods.select(
        "subscription_id", "user_id", F.col("subscription_type").alias("tier"), "start_date", "end_date"
    )


def subscription_actions(
    actions: DataFrame, periods: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One row per (plan-charged action, containing period, source of its user)."""
    acts = plan_actions(actions, settings).select("action_id", "user_id", "datetime", "action_type")
    sourced = _periods(periods).join(pairs.select("user_id", "source"), "user_id")
    matched = within_periods(
        acts, sourced, "datetime", "start_date", "end_date", bucket_days=settings.interval_bucket_days
    )
    return matched.select(
        "action_id", "user_id", "source", "datetime", "action_type", "subscription_id", "tier"
    )


def usage_by_user_tier(actions: DataFrame, periods: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per (user, tier): matched (action, period) rows in total and per action type."""
    acts = plan_actions(actions, settings).select("user_id", "datetime", "action_type")
    per = _periods(periods).select("user_id", "tier", "start_date", "end_date")
    matched = within_periods(
        acts, per, "datetime", "start_date", "end_date", bucket_days=settings.interval_bucket_days
    )
    return matched.groupBy("user_id", "tier").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col("action_type") == t).alias(f"_n_{s}") for t, s in settings.action_suffixes],
    )


def subscription_frequency(periods: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per (source, tier) and (total, tier): periods and periods per subscriber."""
    per_user = periods.groupBy("user_id", F.col("subscription_type").alias("tier")).agg(
        F.count(F.lit(1)).alias("_periods")
    )
    joined = per_user.join(pairs.select("user_id", "source", "primary"), "user_id")
    counted = with_total(
        joined,
        [F.sum("_periods").alias("num_subscriptions_total"), user_count().alias("_users")],
        by=["tier"],
        settings=settings,
    )
    return counted.select(
        "source", "tier", "num_subscriptions_total",
        ratio("num_subscriptions_total", "_users").alias("num_subscriptions_per_user"),
    )


def actions_per_user(usage: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per (source, tier) and (total, tier): actions of each type per active user."""
    joined = usage.join(pairs.select("user_id", "source", "primary"), "user_id")
    sums = [F.sum(f"_n_{s}").alias(f"_n_{s}") for _, s in settings.action_suffixes]
    counted = with_total(joined, [*sums, user_count().alias("_users")], by=["tier"], settings=settings)
    return counted.select(
        "source", "tier",
        *[
            F.when(F.col(f"_n_{s}") > 0, ratio(f"_n_{s}", "_users")).alias(f"num_actions_per_user_{s}")
            for _, s in settings.action_suffixes
        ],
    )


def actions_per_subscription(per_user: DataFrame, frequency: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-user usage divided by periods per subscriber (1 where unknown)."""
    joined = per_user.join(frequency, ["source", "tier"], "left")
    per_period = F.coalesce(F.col("num_subscriptions_per_user"), F.lit(1.0))
    return joined.select(
        "source", "tier",
        *[
            (F.col(f"num_actions_per_user_{s}") / per_period).alias(f"num_actions_per_subscription_{s}")
            for _, s in settings.action_suffixes
        ],
    )


def free_quota_usage(per_subscription: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of each free-tier quota used per free subscription, NULL read as 0."""
    quota = dict(settings.free_quotas)
    names = {"text_web": "ratio_text_web_free", "pic_audio": "ratio_pic_audio_free", "file_video": "ratio_doc_video_free"}
    return per_subscription.where(F.col("tier") == settings.free_tier).select(
        "source",
        *[
            F.coalesce(F.col(f"num_actions_per_subscription_{s}") / F.lit(float(quota[t])), F.lit(0.0)).alias(names[s])
            for t, s in settings.action_suffixes
        ],
    )


def cost_by_user(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per user: exact cost sums, priced and total action counts, per type and overall."""
    cost = f"CAST(cost AS {MONEY})"
    per_type = []
    for t, s in settings.action_suffixes:
        is_t = f"action_type = {sql_string(t)}"
        per_type += [
            f"sum(CASE WHEN {is_t} THEN {cost} END) AS _sum_{s}",
            f"count(CASE WHEN {is_t} THEN cost END) AS _priced_{s}",
            f"count_if({is_t}) AS _n_{s}",
        ]
    exprs = [*per_type, f"sum({cost}) AS _sum_all", "count(1) AS _rows"]
    return actions.groupBy("user_id").agg(*[F.expr(e) for e in exprs])


def action_costs(actions: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per source and total: API cost and counts of billable actions by type."""
    joined = cost_by_user(actions, settings).join(pairs.select("user_id", "source"), "user_id")
    parts = [c for _, s in settings.action_suffixes for c in (f"_sum_{s}", f"_priced_{s}", f"_n_{s}")]
    summed = with_total(joined, [F.expr(f"sum({c}) AS {c}") for c in [*parts, "_sum_all", "_rows"]],
                        settings=settings)
    sfx = [s for _, s in settings.action_suffixes]
    return summed.selectExpr(
        "source",
        *[f"{sql_ratio(f'CAST(_sum_{s} AS DOUBLE)', f'_priced_{s}')} AS avg_cost_{s}" for s in sfx],
        *[f"_n_{s} AS num_actions_{s}" for s in sfx],
        *[f"CAST(_sum_{s} AS DOUBLE) AS spent_total_actions_{s}" for s in sfx],
        "CAST(_sum_all AS DOUBLE) AS total_spent_api",
        "_rows AS paid_operations_count",
    )


def free_tier_api_cost(
    actions: DataFrame, periods: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per source and total: API cost of plan-charged actions inside a free period."""
    acts = plan_actions(actions, settings).select("user_id", "datetime", "cost")
    free = periods.where(F.col("subscription_type") == settings.free_tier).select(
        "user_id", F.col("start_date").alias("_start"), F.col("end_date").alias("_end")
    )
    inside = within_periods(acts, free, "datetime", "_start", "_end", how="left_semi",
                            bucket_days=settings.interval_bucket_days)
    per_user = inside.groupBy("user_id").agg(
        F.sum(F.col("cost").cast(MONEY)).alias("_cost"), F.count(F.lit(1)).alias("_n")
    )
    joined = per_user.join(pairs.select("user_id", "source"), "user_id")
    return with_total(
        joined,
        [F.sum("_cost").cast("double").alias("cost_on_api_free_subscription_usd"),
         F.sum("_n").alias("free_tier_actions")],
        settings=settings,
    )


def free_period_usage(actions: DataFrame, periods: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per valid free period: plan-charged actions of each type against the quotas."""
    free = periods.where(
        (F.col("subscription_type") == settings.free_tier)
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    ).select("subscription_id", "user_id", "start_date", "end_date")
    acts = plan_actions(actions, settings).where(F.col("action_type").isin(*settings.action_types)).select(
        "user_id", "datetime", "action_type"
    )
    matched = within_periods(acts, free, "datetime", "start_date", "end_date",
                             bucket_days=settings.interval_bucket_days)
    names = {"text": "text_actions", "picture_audio": "pic_audio_actions", "file_video": "file_video_actions"}
    counts = matched.groupBy("subscription_id").agg(
        *[F.count_if(F.col("action_type") == t).alias(names[t]) for t in settings.action_types]
    )
    quota = dict(settings.free_quotas)
    out = free.select("subscription_id", "user_id").join(counts, "subscription_id", "left")
    filled = [F.coalesce(F.col(names[t]), F.lit(0)).alias(names[t]) for t in settings.action_types]
    out = out.select("subscription_id", "user_id", *filled)
    over = None
    for t in settings.action_types:
        cond = F.col(names[t]) > quota[t]
        over = cond if over is None else over | cond
    return out.withColumn("over_quota", over)


# DuckDB statements of the same reports, over the raw tables.

_MATCHED = """
matched AS (
    SELECT a.action_id, a.user_id, p.source, a.datetime, a.action_type, s.subscription_id,
           s.subscription_type AS tier
    FROM actions a
    JOIN periods s ON a.user_id = s.user_id AND a.datetime BETWEEN s.start_date AND s.end_date
    JOIN pairs p ON a.user_id = p.user_id
    WHERE a.withdrawal_type = 'subscription'
)
"""

_FREQ = """
freq AS (
    SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source,
           s.subscription_type AS tier,
           count(*) AS num_subscriptions_total,
           count(*) / count(DISTINCT s.user_id) AS num_subscriptions_per_user
    FROM periods s JOIN pairs p USING (user_id)
    GROUP BY GROUPING SETS ((p.source, s.subscription_type), (s.subscription_type))
)
"""

_APU = """
apu AS (
    SELECT CASE WHEN grouping(source) = 1 THEN 'total' ELSE source END AS source, tier,
           CASE WHEN count(*) FILTER (WHERE action_type = 'text') > 0
                THEN count(*) FILTER (WHERE action_type = 'text') / count(DISTINCT user_id) END
               AS num_actions_per_user_text_web,
           CASE WHEN count(*) FILTER (WHERE action_type = 'picture_audio') > 0
                THEN count(*) FILTER (WHERE action_type = 'picture_audio') / count(DISTINCT user_id) END
               AS num_actions_per_user_pic_audio,
           CASE WHEN count(*) FILTER (WHERE action_type = 'file_video') > 0
                THEN count(*) FILTER (WHERE action_type = 'file_video') / count(DISTINCT user_id) END
               AS num_actions_per_user_file_video
    FROM matched GROUP BY GROUPING SETS ((source, tier), (tier))
)
"""

_APS = """
aps AS (
    SELECT source, tier,
           num_actions_per_user_text_web / coalesce(num_subscriptions_per_user, 1.0)
               AS num_actions_per_subscription_text_web,
           num_actions_per_user_pic_audio / coalesce(num_subscriptions_per_user, 1.0)
               AS num_actions_per_subscription_pic_audio,
           num_actions_per_user_file_video / coalesce(num_subscriptions_per_user, 1.0)
               AS num_actions_per_subscription_file_video
    FROM apu LEFT JOIN freq USING (source, tier)
)
"""

_FREE_QUOTA = """
free_quota AS (
    SELECT source,
           coalesce(num_actions_per_subscription_text_web / 50.0, 0.0) AS ratio_text_web_free,
           coalesce(num_actions_per_subscription_pic_audio / 10.0, 0.0) AS ratio_pic_audio_free,
           coalesce(num_actions_per_subscription_file_video / 3.0, 0.0) AS ratio_doc_video_free
    FROM aps WHERE tier = 'free'
)
"""

_COSTS = f"""
costs AS (
    SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source,
           {msum("CASE WHEN action_type = 'text' THEN cost END")} / count(CASE WHEN action_type = 'text' THEN cost END) AS avg_cost_text_web,
           {msum("CASE WHEN action_type = 'picture_audio' THEN cost END")} / count(CASE WHEN action_type = 'picture_audio' THEN cost END) AS avg_cost_pic_audio,
           {msum("CASE WHEN action_type = 'file_video' THEN cost END")} / count(CASE WHEN action_type = 'file_video' THEN cost END) AS avg_cost_file_video,
           count(*) FILTER (WHERE action_type = 'text') AS num_actions_text_web,
           count(*) FILTER (WHERE action_type = 'picture_audio') AS num_actions_pic_audio,
           count(*) FILTER (WHERE action_type = 'file_video') AS num_actions_file_video,
           {msum("CASE WHEN action_type = 'text' THEN cost END")} AS spent_total_actions_text_web,
           {msum("CASE WHEN action_type = 'picture_audio' THEN cost END")} AS spent_total_actions_pic_audio,
           {msum("CASE WHEN action_type = 'file_video' THEN cost END")} AS spent_total_actions_file_video,
           {msum("cost")} AS total_spent_api,
           count(*) AS paid_operations_count
    FROM actions a JOIN pairs p USING (user_id)
    GROUP BY GROUPING SETS ((p.source), ())
)
"""

_FREE_TIER_COST = f"""
free_cost AS (
    SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source,
           {msum("a.cost")} AS cost_on_api_free_subscription_usd,
           count(*) AS free_tier_actions
    FROM actions a JOIN pairs p USING (user_id)
    WHERE a.withdrawal_type = 'subscription' AND EXISTS (
        SELECT 1 FROM periods s
        WHERE s.user_id = a.user_id AND s.subscription_type = 'free'
          AND a.datetime BETWEEN s.start_date AND s.end_date)
    GROUP BY GROUPING SETS ((p.source), ())
)
"""

SUBSCRIPTION_ACTIONS_SQL = statement(_MATCHED, final="SELECT * FROM matched")
SUBSCRIPTION_FREQUENCY_SQL = statement(_FREQ, final="SELECT * FROM freq")
ACTIONS_PER_USER_SQL = statement(_MATCHED, _APU, final="SELECT * FROM apu")
ACTIONS_PER_SUBSCRIPTION_SQL = statement(_MATCHED, _FREQ, _APU, _APS, final="SELECT * FROM aps")
FREE_QUOTA_USAGE_SQL = statement(_MATCHED, _FREQ, _APU, _APS, _FREE_QUOTA, final="SELECT * FROM free_quota")
ACTION_COSTS_SQL = statement(_COSTS, final="SELECT * FROM costs")
FREE_TIER_API_COST_SQL = statement(_FREE_TIER_COST, final="SELECT * FROM free_cost")

FREE_PERIOD_USAGE_SQL = statement(
    """
    free AS (
        SELECT subscription_id, user_id, start_date, end_date FROM periods
        WHERE subscription_type = 'free' AND end_date IS NOT NULL AND end_date >= start_date
    )
    """,
    """
    counted AS (
        SELECT f.subscription_id, f.user_id,
               count(a.action_id) FILTER (WHERE a.action_type = 'text') AS text_actions,
               count(a.action_id) FILTER (WHERE a.action_type = 'picture_audio') AS pic_audio_actions,
               count(a.action_id) FILTER (WHERE a.action_type = 'file_video') AS file_video_actions
        FROM free f LEFT JOIN actions a
          ON a.user_id = f.user_id AND a.withdrawal_type = 'subscription'
         AND a.datetime BETWEEN f.start_date AND f.end_date
        GROUP BY 1, 2
    )
    """,
    final="""
    SELECT *, text_actions > 50 OR pic_audio_actions > 10 OR file_video_actions > 3 AS over_quota
    FROM counted
    """,
)
