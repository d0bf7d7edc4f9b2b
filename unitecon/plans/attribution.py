"""Attribution of users to acquisition sources, and audits of the source labels.

Every report that splits facts by source uses the user-source pairs built here:
one row per distinct (user, stored label), a missing label read as ``unknown``.
A fact of a user counts once under each of the user's sources; facts of users
missing from the user table are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions import ratio, source_label
from unitecon.operators import user_count, with_total
from unitecon.plans.sql_base import statement
from unitecon.settings import DEFAULTS, Settings


def user_source_pairs(user_sources: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``user_id, source, first_seen, primary``: distinct pairs, earliest registration
    of each, and ``primary`` set on exactly one pair per user (its smallest source).

    Repeated rows are reduced map-side before any shuffle, so a user stored many
    times moves as one row per label.  The primary flag's window then
    hash-partitions the distinct pairs by user once; later joins on the user
    reuse that partitioning, and every branch of a report shares the exchange.
    """
    pairs = (
        user_sources.where(F.col("user_id").isNotNull())
        .select("user_id", source_label("inkoming_type", settings).alias("source"), "registered_at")
        .groupBy("user_id", "source")
        .agg(F.min("registered_at").alias("first_seen"))
    )
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("source")) == 1
    return pairs.withColumn("primary", first)


def listed_users(pairs: DataFrame) -> DataFrame:
    """``user_id`` of every user present in the user table, once."""
    return pairs.select("user_id").distinct()


def users_by_source(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``source, user_tot_number``: distinct users per source and in total."""
    return with_total(pairs, [user_count().alias("user_tot_number")], settings=settings)


def source_list(users: DataFrame) -> DataFrame:
    """``source``: the labels of the users-by-source rows, subtotal included."""
    return users.select("source").distinct()


def source_label_audit(user_sources: DataFrame, campaigns: DataFrame, assumptions: DataFrame) -> DataFrame:
    """Stored labels with their users, normalised form and where spend and assumptions exist."""
    labels = user_sources.groupBy(F.col("inkoming_type").alias("label")).agg(
        F.count_distinct("user_id").alias("users")
    )
    normalized = F.lower(F.regexp_replace(F.col("label"), r"^[ \t\n\r\f]+|[ \t\n\r\f]+$", ""))
    names = campaigns.select(F.col("campain_name").alias("_name")).distinct()
    known = assumptions.select(F.col("inkoming_type").alias("_known")).distinct()
    return (
        labels.withColumn("normalized", normalized)
        .withColumn("variant_of", F.when(F.col("normalized") != F.col("label"), F.col("normalized")))
        .join(names, F.col("label") == F.col("_name"), "left")
        .join(known, F.col("label") == F.col("_known"), "left")
        .select(
            "label", "users", "normalized", "variant_of",
            F.col("_name").isNotNull().alias("has_campaign"),
            F.col("_known").isNotNull().alias("in_assumptions"),
        )
    )


def unlisted_facts(facts: DataFrame, user_col: str, listed: DataFrame, table_name: str) -> DataFrame:
    """One row: how many facts (and distinct users) belong to unlisted users.

    Facts are counted per user before meeting the user table, so a heavy user
    arrives as one row.
    """
    per_user = facts.groupBy(F.col(user_col).alias("_user")).agg(F.count(F.lit(1)).alias("_n"))
    marked = per_user.join(
        listed.select(F.col("user_id").alias("_listed")), F.col("_user") == F.col("_listed"), "left"
    )
    unlisted = F.col("_listed").isNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(unlisted, F.col("_n"))), F.lit(0)).alias("unlisted_rows"),
        F.count_if(unlisted & F.col("_user").isNotNull()).alias("unlisted_users"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "unlisted_rows",
        "unlisted_users",
        F.coalesce(ratio("unlisted_rows", "_rows"), F.lit(0.0)).alias("unlisted_share"),
    )


CLEAN_USER_SOURCES_SQL = statement(final="SELECT user_id, source, first_seen FROM pairs")

USERS_BY_SOURCE_SQL = statement(
    final="""
    SELECT CASE WHEN grouping(source) = 1 THEN 'total' ELSE source END AS source,
           count(DISTINCT user_id) AS user_tot_number
    FROM pairs GROUP BY GROUPING SETS ((source), ())
    """
)

SOURCE_LIST_SQL = statement(
    final="SELECT DISTINCT source FROM pairs UNION SELECT 'total' FROM pairs"
)

SOURCE_LABEL_AUDIT_SQL = """
WITH labels AS (
    SELECT inkoming_type AS label, count(DISTINCT user_id) AS users FROM user_sources GROUP BY 1
),
norm AS (
    SELECT label, users,
           lower(regexp_replace(label, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')) AS normalized
    FROM labels
)
SELECT label, users, normalized,
       CASE WHEN normalized <> label THEN normalized END AS variant_of,
       coalesce(label IN (SELECT campain_name FROM ad_campaigns), false) AS has_campaign,
       coalesce(label IN (SELECT inkoming_type FROM source_assumptions), false) AS in_assumptions
FROM norm
"""

UNLISTED_USER_FACTS_SQL = statement(
    """
    listed AS (SELECT DISTINCT user_id FROM user_sources)
    """,
    """
    facts AS (
        SELECT 'paid_actions' AS table_name, user_id AS u FROM actions
        UNION ALL SELECT 'user_subscriptions', user_id FROM periods
        UNION ALL SELECT 'income_ledger', source_name_user_id FROM payments
        UNION ALL SELECT 'referral_program', user_id FROM referral_program
    )
    """,
    final="""
    SELECT table_name,
           count(*) FILTER (WHERE l.user_id IS NULL) AS unlisted_rows,
           count(DISTINCT CASE WHEN l.user_id IS NULL THEN u END) AS unlisted_users,
           count(*) FILTER (WHERE l.user_id IS NULL) / count(*) AS unlisted_share
    FROM facts f LEFT JOIN listed l ON f.u = l.user_id
    GROUP BY table_name
    """,
)
