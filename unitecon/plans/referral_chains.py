"""Referral chains: who referred whom, the first referrer of each chain and the
size of every referrer's tree.

User U was referred by O when a successful use of a link owned by O invited U
(O and U known and different); of several, the earliest use wins, then the
smaller link id, then the smaller owner.  Each user therefore has at most one
referrer, and the referrals form a forest, possibly with cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.operators.graph import resolve_chains, subtree_sizes
from unitecon.settings import DEFAULTS, Settings


def referral_edges(links: DataFrame, attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``user_id, parent``: each referred user and their referrer."""
    uses = attempts.where(
        (F.col("status") == settings.success_status) & F.col("invited_user_id").isNotNull()
    ).select("referal_id", "datetime", "invited_user_id")
    owned = links.where(F.col("user_id").isNotNull()).select("referal_id", F.col("user_id").alias("_owner"))
    candidates = uses.join(owned, "referal_id").where(F.col("_owner") != F.col("invited_user_id"))
    first = candidates.groupBy(F.col("invited_user_id").alias("user_id")).agg(
        F.min(F.struct("datetime", "referal_id", "_owner")).alias("_first")
    )
    return first.select("user_id", F.col("_first._owner").alias("parent"))


def referral_root_source(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per referred user: direct referrer, first user of the chain, chain length
    and the first user's source (the smallest label if several)."""
    chains = resolve_chains(edges)
    root_source = pairs.groupBy(F.col("user_id").alias("root")).agg(F.min("source").alias("root_source"))
    return chains.join(root_source, "root", "left").select(
        "user_id", F.col("parent").alias("direct_referrer"), F.col("root").alias("root_user"), "depth",
        "root_source",
    )


def referral_tree_size(edges: DataFrame) -> DataFrame:
    """Per referrer: direct referrals, everyone below them, and the depth below."""
    return subtree_sizes(resolve_chains(edges))


_EDGES_AND_WALK = """
WITH RECURSIVE
pairs AS (
    SELECT user_id, coalesce(inkoming_type, 'unknown') AS source FROM user_sources GROUP BY 1, 2
),
edges AS (
    SELECT a.invited_user_id AS user_id,
           first(l.user_id ORDER BY a.datetime, a.referal_id, l.user_id) AS parent
    FROM referral_actions a JOIN referral_program l USING (referal_id)
    WHERE a.status = 'success' AND a.invited_user_id IS NOT NULL AND l.user_id IS NOT NULL
      AND l.user_id <> a.invited_user_id
    GROUP BY a.invited_user_id
),
walk(user_id, cur, depth) AS (
    SELECT user_id, parent, 1 FROM edges
    UNION ALL
    SELECT w.user_id, e.parent, w.depth + 1
    FROM walk w JOIN edges e ON e.user_id = w.cur
    WHERE w.depth <= (SELECT count(*) FROM edges)
),
roots AS (
    SELECT user_id, cur AS root, depth FROM walk WHERE cur NOT IN (SELECT user_id FROM edges)
)
"""

REFERRAL_ROOT_SOURCE_SQL = _EDGES_AND_WALK + """
SELECT e.user_id, e.parent AS direct_referrer, r.root AS root_user, CAST(r.depth AS INTEGER) AS depth,
       (SELECT min(source) FROM pairs p WHERE p.user_id = r.root) AS root_source
FROM edges e LEFT JOIN roots r USING (user_id)
"""

REFERRAL_TREE_SIZE_SQL = _EDGES_AND_WALK + """
, on_cycle AS (SELECT DISTINCT user_id FROM walk WHERE cur = user_id)
SELECT cur AS user_id, count(DISTINCT user_id) FILTER (depth = 1) AS direct_referrals,
       count(DISTINCT user_id) AS total_referrals, CAST(max(depth) AS INTEGER) AS max_depth
FROM walk WHERE cur NOT IN (SELECT user_id FROM on_cycle) GROUP BY cur
"""
