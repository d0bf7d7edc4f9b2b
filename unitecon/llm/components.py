"""Connected components of an undirected graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (u, v): the smallest node it can reach.

    Each step hangs the larger neighbours of a node, then its smaller ones, under the
    smallest.  Paths shrink by about half each time, so few steps serve any corpus.
    """
    now = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    while not _all_stars(now):
        near = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = stored(_hang(near, "v > u"), "components")
        now = stored(_hang(now.unionByName(now.select("u", F.col("u").alias("v"))), "v <= u"), "components")
    return now.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())


def _hang(near: DataFrame, which: str) -> DataFrame:
    """Move those neighbours v of each u under the smallest of u and its neighbours."""
    least = stored(near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "components")
    return near.join(least, "u").where(which).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """True if every node hangs under one other that itself hangs under none."""
    ends = edges.select(F.col("u").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("v").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1").isEmpty()
