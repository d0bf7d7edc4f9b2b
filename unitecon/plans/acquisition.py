"""Acquisition: advertising spend matched to sources, acquisition cost, campaign
returns and spend that reaches no source.

Spend is matched to a source when the campaign name equals the stored source
label exactly (case and white space count); spend on other names is lost to
the report, which ``unmatched_campaign_spend`` makes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions import ratio
from unitecon.functions.columns import MONEY
from unitecon.operators import with_total
from unitecon.plans.sql_base import msum, statement
from unitecon.settings import DEFAULTS, Settings

_WS = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def _normalized(c: str):
    return F.lower(F.regexp_replace(F.col(c), _WS, ""))


def spend_by_name(campaigns: DataFrame) -> DataFrame:
    """Per campaign name: exact spend (decimal, NULL if no priced entry), entries, days."""
    return campaigns.groupBy("campain_name").agg(
        F.sum(F.col("total_cost").cast(MONEY)).alias("_spend"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("spend_date").alias("spend_days"),
    )


def _sources(pairs: DataFrame) -> DataFrame:
    return pairs.select("source").distinct()


def campaign_spend_exact(pairs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``source, _spend``: exact spend of campaigns named like each source, 0 if none."""
    spend = spend_by_name(campaigns).select("campain_name", "_spend")
    return _sources(pairs).join(spend, F.col("source") == F.col("campain_name"), "left").select(
        "source", F.coalesce(F.col("_spend"), F.lit(0).cast(MONEY)).alias("_spend")
    )


def campaign_spend(pairs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per source (no subtotal): ``total_spent_acquisition``."""
    return campaign_spend_exact(pairs, campaigns).select(
        "source", F.col("_spend").cast("double").alias("total_spent_acquisition")
    )


def acquisition_cost(pairs: DataFrame, campaigns: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per source and total: spend, the referral source replaced by its reward cost.

    The subtotal sums the spend of every source before the replacement.
    """
    summed = with_total(campaign_spend_exact(pairs, campaigns), [F.sum("_spend").alias("_spend")],
                        settings=settings)
    corrected = F.when(
        F.col("source") == settings.referral_source, F.lit(settings.referral_reward_cost)
    ).otherwise(F.col("_spend").cast("double"))
    return summed.select("source", corrected.alias("total_spent_acquisition_corrected"))


def cac_by_source(acquisition: DataFrame, users: DataFrame) -> DataFrame:
    """Acquisition cost per user, per source and total."""
    return acquisition.join(users, "source").select(
        "source", ratio("total_spent_acquisition_corrected", "user_tot_number").alias("cac")
    )


def campaign_roi(campaigns: DataFrame, pairs: DataFrame, usd: DataFrame) -> DataFrame:
    """Per campaign name: spend, users brought, payers, their income and the return."""
    paid = usd.groupBy("user_id").agg(
        F.sum(F.col("income_usd").cast(MONEY)).alias("_income"), F.count(F.lit(1)).alias("_payments")
    )
    by_source = (
        pairs.select("user_id", "source")
        .join(paid, "user_id", "left")
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("_users"),
            F.count_if(F.col("_payments") > 0).alias("_payers"),
            F.sum("_income").alias("_income"),
        )
    )
    spend = spend_by_name(campaigns)
    joined = spend.join(by_source, F.col("campain_name") == F.col("source"), "left")
    spend_usd = F.coalesce(F.col("_spend").cast("double"), F.lit(0.0))
    income = F.coalesce(F.col("_income").cast("double"), F.lit(0.0))
    return joined.select(
        "campain_name",
        spend_usd.alias("spend_usd"),
        "spend_days",
        F.coalesce(F.col("_users"), F.lit(0)).alias("users"),
        F.coalesce(F.col("_payers"), F.lit(0)).alias("payers"),
        income.alias("income_usd"),
        F.when(spend_usd > 0, income / spend_usd).alias("roi"),
    )


def unmatched_campaign_spend(campaigns: DataFrame, pairs: DataFrame) -> DataFrame:
    """Spend on campaign names equal to no source, with the likely intended source."""
    sources = _sources(pairs)
    unmatched = spend_by_name(campaigns).join(
        sources, F.col("campain_name") == F.col("source"), "left_anti"
    )
    candidates = sources.select(F.col("source").alias("_candidate"), _normalized("source").alias("_norm"))
    near = unmatched.join(candidates, _normalized("campain_name") == F.col("_norm"), "left")
    return near.groupBy("campain_name").agg(
        F.coalesce(F.first("_spend").cast("double"), F.lit(0.0)).alias("spend_usd"),
        F.first("entries").alias("entries"),
        F.min("_candidate").alias("near_match"),
    )


_SPEND = f"""
spend AS (
    SELECT s.source, coalesce({msum("c.total_cost")}, 0.0) AS total_spent_acquisition
    FROM (SELECT DISTINCT source FROM pairs) s
    LEFT JOIN campaigns c ON c.campain_name = s.source
    GROUP BY s.source
),
spend_exact AS (
    SELECT s.source, coalesce(SUM(CAST(c.total_cost AS DECIMAL(28,10))), 0) AS spend
    FROM (SELECT DISTINCT source FROM pairs) s
    LEFT JOIN campaigns c ON c.campain_name = s.source
    GROUP BY s.source
)
"""

_ACQUISITION = """
acquisition AS (
    SELECT source,
           CASE WHEN source = 'users_referal' THEN 0.0992 ELSE CAST(spend AS DOUBLE) END
               AS total_spent_acquisition_corrected
    FROM spend_exact
    UNION ALL
    SELECT 'total', CAST(SUM(spend) AS DOUBLE) FROM spend_exact
)
"""

CAMPAIGN_SPEND_SQL = statement(_SPEND, final="SELECT source, total_spent_acquisition FROM spend")
ACQUISITION_COST_SQL = statement(_SPEND, _ACQUISITION, final="SELECT * FROM acquisition")

CAC_BY_SOURCE_SQL = statement(
    _SPEND, _ACQUISITION,
    """
    users AS (
        SELECT CASE WHEN grouping(source) = 1 THEN 'total' ELSE source END AS source,
               count(DISTINCT user_id) AS user_tot_number
        FROM pairs GROUP BY GROUPING SETS ((source), ())
    )
    """,
    final="""
    SELECT source, total_spent_acquisition_corrected / user_tot_number AS cac
    FROM acquisition JOIN users USING (source)
    """,
)

CAMPAIGN_ROI_SQL = statement(
    """
    paid AS (
        SELECT user_id, SUM(CAST(income_usd AS DECIMAL(28,10))) AS income, count(*) AS n
        FROM usd GROUP BY user_id
    )
    """,
    """
    by_source AS (
        SELECT p.source, count(DISTINCT p.user_id) AS users,
               count(DISTINCT CASE WHEN paid.n > 0 THEN p.user_id END) AS payers,
               SUM(paid.income) AS income
        FROM pairs p LEFT JOIN paid USING (user_id)
        GROUP BY p.source
    )
    """,
    """
    per_name AS (
        SELECT campain_name, coalesce(CAST(SUM(CAST(total_cost AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS spend_usd,
               count(DISTINCT spend_date) AS spend_days
        FROM campaigns GROUP BY campain_name
    )
    """,
    final="""
    SELECT campain_name, spend_usd, spend_days,
           coalesce(users, 0) AS users, coalesce(payers, 0) AS payers,
           coalesce(CAST(income AS DOUBLE), 0.0) AS income_usd,
           CASE WHEN spend_usd > 0 THEN coalesce(CAST(income AS DOUBLE), 0.0) / spend_usd END AS roi
    FROM per_name n LEFT JOIN by_source s ON n.campain_name = s.source
    """,
)

UNMATCHED_CAMPAIGN_SPEND_SQL = statement(
    """
    src AS (
        SELECT DISTINCT source,
               lower(regexp_replace(source, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g')) AS norm
        FROM pairs
    )
    """,
    f"""
    per_name AS (
        SELECT campain_name, coalesce({msum("total_cost")}, 0.0) AS spend_usd, count(*) AS entries,
               lower(regexp_replace(campain_name, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g')) AS norm
        FROM campaigns GROUP BY campain_name
    )
    """,
    final="""
    SELECT n.campain_name, n.spend_usd, n.entries, min(s.source) AS near_match
    FROM per_name n LEFT JOIN src s ON s.norm = n.norm
    WHERE n.campain_name NOT IN (SELECT source FROM src)
    GROUP BY n.campain_name, n.spend_usd, n.entries
    """,
)
