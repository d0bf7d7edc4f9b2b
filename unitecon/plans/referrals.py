"""Referral program: links created, successful uses, the per-source funnel and
per-link conversion.

Links are attributed to the source of their owner; links without an owner, or
whose owner is missing from the user table, fall under a separate label.  A use
is successful only with the exact success status, and exact repeated attempt
rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.plans.sql_base import statement
from unitecon.settings import DEFAULTS, Settings


def _owner_source(df: DataFrame, pairs: DataFrame, settings: Settings) -> DataFrame:
    joined = df.join(pairs.select("user_id", "source"), "user_id", "left")
    return joined.withColumn("source", F.coalesce(F.col("source"), F.lit(settings.other_referrer_label)))


def referral_links_created(links: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per owner source: distinct link creators and links created."""
    return (
        _owner_source(links.select("referal_id", "user_id"), pairs, settings)
        .groupBy("source")
        .agg(
            F.count_distinct("user_id").alias("number_users_created_referral_links"),
            F.count(F.lit(1)).alias("number_created_referral_links"),
        )
    )


def successful_referrals(links: DataFrame, attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every successful use of a known link, with the link's owner, label and creation time."""
    uses = attempts.where(F.col("status") == settings.success_status)
    return links.join(uses.withColumnRenamed("datetime", "used_referral_datetime"), "referal_id").select(
        "user_id",
        "referal_id",
        F.col("datetime").alias("created_referral_datetime"),
        F.col("user").alias("user_label"),
        "used_referral_datetime",
        "status",
        "invited_user_id",
    )


def successful_referrers(successes: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per owner source: distinct owners whose links were used successfully."""
    return (
        _owner_source(successes.select("user_id"), pairs, settings)
        .groupBy("source")
        .agg(F.count_distinct("user_id").alias("users_used_referral"))
    )


def referral_funnel(created: DataFrame, referrers: DataFrame) -> DataFrame:
    """Links created, their creators and creators whose links worked, per owner source."""
    return created.join(referrers, "source", "left").select(
        "source",
        "number_users_created_referral_links",
        "number_created_referral_links",
        F.coalesce(F.col("users_used_referral"), F.lit(0)).alias("users_used_referral"),
    )


def referral_conversion_by_link(links: DataFrame, attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per link: attempts, successes, distinct invited users and the first success."""
    ok = F.col("status") == settings.success_status
    per_link = attempts.groupBy("referal_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count_if(ok).alias("_successes"),
        F.count_distinct(F.when(ok, F.col("invited_user_id"))).alias("_invited"),
        F.min(F.when(ok, F.col("datetime"))).alias("first_success"),
    )
    joined = links.select("referal_id", F.col("user_id").alias("owner_user_id")).join(per_link, "referal_id", "left")
    return joined.select(
        "referal_id", "owner_user_id",
        F.coalesce(F.col("_attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.col("_successes"), F.lit(0)).alias("successes"),
        F.coalesce(F.col("_invited"), F.lit(0)).alias("invited_users"),
        "first_success",
    )


_CREATED = """
created AS (
    SELECT coalesce(p.source, 'other_user_source') AS source,
           count(DISTINCT l.user_id) AS number_users_created_referral_links,
           count(*) AS number_created_referral_links
    FROM referral_program l LEFT JOIN pairs p ON l.user_id = p.user_id
    GROUP BY 1
)
"""

_SUCCESSES = """
successes AS (
    SELECT l.user_id, l.referal_id, l.datetime AS created_referral_datetime, l."user" AS user_label,
           a.datetime AS used_referral_datetime, a.status, a.invited_user_id
    FROM referral_program l JOIN (SELECT DISTINCT * FROM referral_actions) a USING (referal_id)
    WHERE a.status = 'success'
)
"""

_REFERRERS = """
referrers AS (
    SELECT coalesce(p.source, 'other_user_source') AS source,
           count(DISTINCT s.user_id) AS users_used_referral
    FROM successes s LEFT JOIN pairs p ON s.user_id = p.user_id
    GROUP BY 1
)
"""

_FUNNEL = """
funnel AS (
    SELECT source, number_users_created_referral_links, number_created_referral_links,
           coalesce(users_used_referral, 0) AS users_used_referral
    FROM created LEFT JOIN referrers USING (source)
)
"""

REFERRAL_LINKS_CREATED_SQL = statement(_CREATED, final="SELECT * FROM created")
SUCCESSFUL_REFERRALS_SQL = statement(_SUCCESSES, final="SELECT * FROM successes")
SUCCESSFUL_REFERRERS_SQL = statement(_SUCCESSES, _REFERRERS, final="SELECT * FROM referrers")
REFERRAL_FUNNEL_SQL = statement(_CREATED, _SUCCESSES, _REFERRERS, _FUNNEL, final="SELECT * FROM funnel")

REFERRAL_CONVERSION_BY_LINK_SQL = """
WITH a AS (SELECT DISTINCT * FROM referral_actions),
per_link AS (
    SELECT referal_id, count(*) AS attempts,
           count(*) FILTER (WHERE status = 'success') AS successes,
           count(DISTINCT CASE WHEN status = 'success' THEN invited_user_id END) AS invited_users,
           min(CASE WHEN status = 'success' THEN datetime END) AS first_success
    FROM a GROUP BY referal_id
)
SELECT l.referal_id, l.user_id AS owner_user_id,
       coalesce(attempts, 0) AS attempts, coalesce(successes, 0) AS successes,
       coalesce(invited_users, 0) AS invited_users, first_success
FROM referral_program l LEFT JOIN per_link USING (referal_id)
"""
