"""Chains in a forest of parent links: roots, depths, cycles and subtree sizes.

Each node has at most one parent.  ``resolve_chains`` finds every node's root by
pointer jumping: in each round a node's pointer moves to its pointer's pointer,
so a chain of length L resolves in about log2(L) rounds, each one distributed
join.  Nodes whose pointer still has a parent in the end lie on or
lead into a cycle.  ``subtree_sizes`` doubles in the same way how far down each node
has counted its descendants.  Every round's result is checkpointed to the
session's checkpoint folder, so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.sources.workspace import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """``user_id, parent, root, depth, on_cycle`` for every node with a parent.

    ``root`` and ``depth`` (edges followed to the root) are NULL when the chain
    runs into a cycle; ``on_cycle`` marks nodes that lie on one.
    """
    edges = _cut(edges.select("user_id", "parent"))
    state = edges.select("user_id", "parent", F.col("parent").alias("anc"), F.lit(1).cast("long").alias("dist"))
    before, left = None, (1, 1)
    # Chains of every length up to the longest end somewhere, so a round in which none
    # ends leaves only cycles; once its pointers stay as many, they all lie on these.
    while left[0] and left != before:
        hop = state.select(F.col("user_id").alias("_via"), F.col("anc").alias("_anc"), F.col("dist").alias("_dist"))
        state = _cut(
            state.join(hop, F.col("anc") == F.col("_via"), "left").select(
                "user_id", "parent",
                F.coalesce(F.col("_anc"), F.col("anc")).alias("anc"),
                (F.col("dist") + F.coalesce(F.col("_dist"), F.lit(0))).alias("dist"),
                F.col("_via").isNotNull().alias("_moved"),
            )
        )
        before, left = left, tuple(state.where("_moved").agg(F.count("*"), F.count_distinct("anc")).first())
        state = state.drop("_moved")
    nodes = edges.select(F.col("user_id").alias("_node"))
    marked = state.join(nodes, F.col("anc") == F.col("_node"), "left").withColumn(
        "_cyclic", F.col("_node").isNotNull()
    )
    # After enough rounds the pointer of a cyclic node sits on its cycle, and
    # every node of a cycle is the pointer of some node of that cycle.
    on_cycle = marked.where("_cyclic").select(F.col("anc").alias("_on")).distinct()
    return marked.join(on_cycle, F.col("user_id") == F.col("_on"), "left").select(
        "user_id", "parent",
        F.when(~F.col("_cyclic"), F.col("anc")).alias("root"),
        F.when(~F.col("_cyclic"), F.col("dist")).cast("int").alias("depth"),
        F.col("_on").isNotNull().alias("on_cycle"),
    )


def subtree_sizes(chains: DataFrame) -> DataFrame:
    """``user_id, direct_referrals, total_referrals, max_depth`` for every parent not on a cycle.

    Nodes just below a cycle are roots.  Every node knows the size and height of its tree
    down to a distance, at first 0, and its ancestor at that distance plus 1.  Adding up
    what the nodes below an ancestor know doubles the distance, so a tree of depth L takes
    about log2(L) rounds.
    """
    on_cycle = chains.where("on_cycle").select(F.col("user_id").alias("parent"))
    edges = _cut(chains.select("user_id", "parent").join(on_cycle, "parent", "left_anti"))
    direct = edges.groupBy(F.col("parent").alias("user_id")).agg(F.count("*").alias("direct_referrals"))
    roots = edges.select(F.col("parent").alias("user_id")).distinct().join(edges.select("user_id"), "user_id", "left_anti")
    # ``anc`` is NULL for nodes with no ancestor that far up.
    state = edges.selectExpr("user_id", "parent AS anc").unionByName(roots.selectExpr("user_id", "CAST(NULL AS BIGINT) AS anc"))
    state, reach = _cut(state.withColumns({"size": F.lit(1).cast("long"), "height": F.lit(0)})), 1
    while not state.where("anc IS NOT NULL").isEmpty():
        below = state.where("anc IS NOT NULL").groupBy(F.col("anc").alias("user_id")).agg(F.sum("size").alias("_size"), F.max("height").alias("_height"))
        further = state.selectExpr("user_id AS anc", "anc AS _anc")
        state = _cut(
            state.join(below, "user_id", "left").join(further, "anc", "left").select(
                "user_id", F.col("_anc").alias("anc"),
                (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
                F.greatest("height", F.col("_height") + reach).alias("height"),
            )
        )
        reach *= 2
    sizes = state.selectExpr("user_id", "size - 1 AS total_referrals", "height AS max_depth")
    return direct.join(sizes, "user_id").select("user_id", "direct_referrals", "total_referrals", "max_depth")
