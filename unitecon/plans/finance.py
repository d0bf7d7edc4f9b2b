"""Serving cost and cash views: API cost per day and type, the daily cash view,
per-user unit economics, the costliest users, cost quantiles and log lateness.

These reports take every user, listed or not, since they watch the business as
a whole rather than splitting it by acquisition source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions import micros_between, ratio
from unitecon.functions.columns import MONEY
from unitecon.operators import with_total
from unitecon.plans.sql_base import msum, statement
from unitecon.settings import DEFAULTS, Settings
from unitecon.sources.workspace import materialize

_HOUR_US = 3_600_000_000


def _money_or_zero(c: str):
    return F.coalesce(F.sum(F.col(c).cast(MONEY)).cast("double"), F.lit(0.0))


def api_cost_by_day(actions: DataFrame) -> DataFrame:
    """Per day and stored action type: actions, exact cost, users, unpriced actions."""
    return actions.groupBy(F.to_date("datetime").alias("day"), "action_type").agg(
        F.count(F.lit(1)).alias("actions"),
        _money_or_zero("cost").alias("cost_usd"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("cost").isNull()).alias("null_cost_actions"),
    )


def daily_finance(actions: DataFrame, usd: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per day with any row: dollar income, API cost, ad spend and what remains."""
    zero = F.lit(None).cast(MONEY)
    income = usd.select(F.to_date("datetime").alias("day"), F.col("income_usd").cast(MONEY).alias("_in"),
                        zero.alias("_api"), zero.alias("_ad"))
    api = actions.select(F.to_date("datetime").alias("day"), zero.alias("_in"),
                         F.col("cost").cast(MONEY).alias("_api"), zero.alias("_ad"))
    ads = campaigns.select(F.col("spend_date").alias("day"), zero.alias("_in"), zero.alias("_api"),
                           F.col("total_cost").cast(MONEY).alias("_ad"))
    daily = income.unionByName(api).unionByName(ads).groupBy("day").agg(
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(n)
          for c, n in (("_in", "income_usd"), ("_api", "api_cost_usd"), ("_ad", "ad_spend_usd"))]
    )
    return daily.withColumn("net_usd", F.col("income_usd") - F.col("api_cost_usd") - F.col("ad_spend_usd"))


def cost_per_user(actions: DataFrame) -> DataFrame:
    """Per user: exact API cost (decimal, 0 if unpriced) and action count."""
    return actions.groupBy("user_id").agg(
        F.coalesce(F.sum(F.col("cost").cast(MONEY)), F.lit(0).cast(MONEY)).alias("_cost"),
        F.count(F.lit(1)).alias("actions"),
    )


def top_cost_users(actions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest API cost and their share of all API cost.

    Spark plans the ordered limit as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition.  The sums per user are stored, so
    the log is read once for both the ranking and the total.
    """
    per_user = materialize(cost_per_user(actions))
    total = per_user.select(F.sum("_cost").cast("double")).scalar()
    top = per_user.orderBy(F.desc("_cost"), F.asc("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("_cost"), F.asc("user_id")))
    return top.select(
        rank.cast("int").alias("cost_rank"),
        "user_id",
        F.col("_cost").cast("double").alias("api_cost_usd"),
        "actions",
        ratio(F.col("_cost").cast("double"), total).alias("cost_share"),
    )


def approx_cost_quantiles(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per action type and over all types: priced actions and approximate cost
    percentiles (values occurring in the data, rank error about 1/accuracy)."""
    priced = actions.where(F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], settings.approx_percentile_accuracy)
    out = with_total(
        priced, [F.count(F.lit(1)).alias("priced_actions"), q.alias("_q")], key="action_type",
        settings=Settings(total_label="all"),
    )
    return out.select(
        "action_type", "priced_actions",
        F.col("_q")[0].alias("cost_p50"), F.col("_q")[1].alias("cost_p90"), F.col("_q")[2].alias("cost_p99"),
    )


def late_action_rows(actions: DataFrame) -> DataFrame:
    """Per day of activity: actions, rows over 1 h and 24 h late, the largest lateness."""
    lateness = micros_between("datetime", "ingested_at")
    return actions.withColumn("_late", lateness).groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("_late") > _HOUR_US).alias("late_1h"),
        F.count_if(F.col("_late") > 24 * _HOUR_US).alias("late_24h"),
        F.floor(F.max("_late") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"),
    )


def user_unit_economics(
    user_sources: DataFrame, actions: DataFrame, periods: DataFrame, usd: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per user seen in any table: income, payments, API cost, actions, first and
    last action, paid periods and net result.  One union and one aggregation."""
    none_l, none_m, none_t = F.lit(None).cast("long"), F.lit(None).cast(MONEY), F.lit(None).cast("timestamp_ntz")
    cols = ["user_id", "_listed", "_income", "_payment", "_cost", "_action", "_ts", "_paid_period"]

    def part(df: DataFrame, **values) -> DataFrame:
        defaults = {"_listed": F.lit(False), "_income": none_m, "_payment": none_l, "_cost": none_m,
                    "_action": none_l, "_ts": none_t, "_paid_period": none_l}
        defaults.update(values)
        return df.select("user_id", *[defaults[c].alias(c) for c in cols[1:]])

    rows = (
        part(user_sources, _listed=F.lit(True))
        .unionByName(part(usd, _income=F.col("income_usd").cast(MONEY), _payment=F.lit(1).cast("long")))
        .unionByName(part(actions, _cost=F.col("cost").cast(MONEY), _action=F.lit(1).cast("long"),
                          _ts=F.col("datetime")))
        .unionByName(part(periods, _paid_period=F.when(
            F.col("subscription_type") != settings.free_tier, F.lit(1)).otherwise(F.lit(0)).cast("long")))
    )
    per_user = rows.groupBy("user_id").agg(
        F.max("_listed").alias("listed"),
        F.coalesce(F.sum("_income").cast("double"), F.lit(0.0)).alias("income_usd"),
        F.count("_payment").alias("payments"),
        F.coalesce(F.sum("_cost").cast("double"), F.lit(0.0)).alias("api_cost_usd"),
        F.count("_action").alias("actions"),
        F.min("_ts").alias("first_action"),
        F.max("_ts").alias("last_action"),
        F.coalesce(F.sum("_paid_period"), F.lit(0)).alias("paid_periods"),
    )
    return per_user.withColumn("net_usd", F.col("income_usd") - F.col("api_cost_usd"))


API_COST_BY_DAY_SQL = statement(
    final=f"""
    SELECT CAST(datetime AS DATE) AS day, action_type, count(*) AS actions,
           coalesce({msum("cost")}, 0.0) AS cost_usd, count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE cost IS NULL) AS null_cost_actions
    FROM actions GROUP BY 1, 2
    """
)

DAILY_FINANCE_SQL = statement(
    """
    rows_ AS (
        SELECT CAST(datetime AS DATE) AS day, income_usd AS i, NULL::DOUBLE AS a, NULL::DOUBLE AS s FROM usd
        UNION ALL SELECT CAST(datetime AS DATE), NULL, cost, NULL FROM actions
        UNION ALL SELECT spend_date, NULL, NULL, total_cost FROM campaigns
    )
    """,
    """
    daily AS (
        SELECT day,
               coalesce(CAST(SUM(CAST(i AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS income_usd,
               coalesce(CAST(SUM(CAST(a AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS api_cost_usd,
               coalesce(CAST(SUM(CAST(s AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS ad_spend_usd
        FROM rows_ GROUP BY day
    )
    """,
    final="SELECT *, income_usd - api_cost_usd - ad_spend_usd AS net_usd FROM daily",
)

TOP_COST_USERS_SQL = statement(
    """
    per_user AS (
        SELECT user_id, coalesce(SUM(CAST(cost AS DECIMAL(28,10))), 0) AS c, count(*) AS actions
        FROM actions GROUP BY user_id
    )
    """,
    final=f"""
    SELECT CAST(row_number() OVER (ORDER BY c DESC, user_id) AS INTEGER) AS cost_rank, user_id,
           CAST(c AS DOUBLE) AS api_cost_usd, actions,
           CAST(c AS DOUBLE) / (SELECT {msum("cost")} FROM actions) AS cost_share
    FROM per_user ORDER BY c DESC, user_id LIMIT 100
    """,
)

LATE_ACTION_ROWS_SQL = statement(
    """
    late AS (
        SELECT CAST(datetime AS DATE) AS day, date_diff('microsecond', datetime, ingested_at) AS us FROM actions
    )
    """,
    final="""
    SELECT day, count(*) AS actions,
           count(*) FILTER (WHERE us > 3600000000) AS late_1h,
           count(*) FILTER (WHERE us > 86400000000) AS late_24h,
           CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_lateness_seconds
    FROM late GROUP BY day
    """,
)

USER_UNIT_ECONOMICS_SQL = statement(
    """
    ids AS (
        SELECT user_id FROM user_sources UNION SELECT user_id FROM actions
        UNION SELECT user_id FROM periods UNION SELECT user_id FROM usd
    )
    """,
    """
    pay AS (SELECT user_id, SUM(CAST(income_usd AS DECIMAL(28,10))) AS inc, count(*) AS n FROM usd GROUP BY 1)
    """,
    """
    act AS (
        SELECT user_id, SUM(CAST(cost AS DECIMAL(28,10))) AS c, count(*) AS n, min(datetime) AS f, max(datetime) AS l
        FROM actions GROUP BY 1
    )
    """,
    """
    per AS (SELECT user_id, count(*) FILTER (WHERE subscription_type <> 'free') AS n FROM periods GROUP BY 1)
    """,
    final="""
    SELECT i.user_id, i.user_id IN (SELECT user_id FROM user_sources) AS listed,
           coalesce(CAST(pay.inc AS DOUBLE), 0.0) AS income_usd, coalesce(pay.n, 0) AS payments,
           coalesce(CAST(act.c AS DOUBLE), 0.0) AS api_cost_usd, coalesce(act.n, 0) AS actions,
           act.f AS first_action, act.l AS last_action, coalesce(per.n, 0) AS paid_periods,
           coalesce(CAST(pay.inc AS DOUBLE), 0.0) - coalesce(CAST(act.c AS DOUBLE), 0.0) AS net_usd
    FROM ids i LEFT JOIN pay USING (user_id) LEFT JOIN act USING (user_id) LEFT JOIN per USING (user_id)
    """,
)
