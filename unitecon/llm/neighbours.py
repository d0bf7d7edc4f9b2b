"""Nearest vectors by inner product, with a permutation index.

A few hundred vectors serve as pivots.  Every vector is represented by its nearest
pivots in order, and each pivot has an inverted file of the vectors that list it and
at which rank.  Vectors close to each other rank the pivots alike, so a query adds up,
over its own pivots, how well the ranks agree (the footrule distance of the two
orders).  The best ``SHARE`` of the vectors are then ranked by exact inner product.
Equal vectors are searched as one, so that many copies of a vector neither push others
out of that share nor leave it to chance which of them are found.

Vectors and queries are dealt out in blocks of bounded size and each pair of blocks is
one task, so every row is searched, and copies or dense regions load no task more than
others.  On evenly spread 64-dimensional vectors, which are the hardest case, about 97
of 100 true neighbours are found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitecon.llm.storage import numbered, stored
from unitecon.llm.vectors import common_width
from unitecon.sources.tables import table_path

PIVOTS = 256
LISTED = 64
SHARE = 0.15
LEAST = 400
BLOCK = 8192


def usable(vector: str) -> Column:
    """True for a vector of finite numbers that are not all 0."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    listed = min(LISTED, len(pivots))
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]


def copies(vectors: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """The places of each distinct vector, by ``order`` within and among them."""
    places: dict[bytes, list[int]] = {}
    for place in np.argsort(order, kind="stable").tolist():
        # Adding 0 turns -0.0, which is equal but has other bytes, into 0.0.
        places.setdefault((vectors[place] + 0.0).tobytes(), []).append(place)
    return [np.array(p) for p in places.values()]


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, pivots: np.ndarray, top: int, order: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and scores of its ``top`` nearest in a block.

    ``own[q]`` is the query's own place in the block, or -1; ``order`` breaks ties.
    """
    # One more than asked for, as a query's own place may be among them.
    same = [places[: top + 1] for places in copies(vectors, order)]
    distinct = vectors[[places[0] for places in same]]
    theirs = ranks(distinct, pivots)
    count, listed = theirs.shape
    files = np.zeros((len(pivots), count), np.uint8)
    files[theirs, np.arange(count)[:, None]] = listed - np.arange(listed, dtype=np.uint8)
    examined = min(count, max(LEAST, int(SHARE * count)))
    found = []
    for q, (query, mine) in enumerate(zip(queries, ranks(queries, pivots))):
        agree = np.zeros(count, np.uint16)
        for rank, pivot in enumerate(mine):
            agree += np.minimum(files[pivot], listed - rank)
        # Of equal agreement, the vector that comes first by ``order`` is the better one.
        worth = agree.astype(np.int64) * count - np.arange(count)
        near = np.argpartition(worth, count - examined)[count - examined :]
        near = near[np.lexsort((near, -(distinct[near] @ query)))[: top + 1]]
        # Summed row by row, so that copies in other blocks get the same score to the last bit.
        score = np.repeat((distinct[near] * query).sum(axis=1), [len(same[n]) for n in near])
        places = np.concatenate([same[n] for n in near])
        score, places = score[places != own[q]], places[places != own[q]]
        best = np.lexsort((order[places], -score))[:top]
        found.append((places[best], score[best]))
    return found


def nearest(vectors: DataFrame, queries: Column, top: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` nearest rows found for each query row.

    ``vectors`` has vec_id and embedding and comes from stored files; ``queries`` marks
    the rows to search for.  A row is never its own neighbour, but a copy of it may be.
    Rows without a usable vector, or of another length than most, take no part.
    """
    rows = numbered(vectors).select(F.col("__row").alias("row"), "vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asked")).where(usable("embedding"))
    # Equal pivots would tell nothing apart, so more rows are drawn and copies left out.
    sample = rows.select("row", "v").orderBy(F.xxhash64("row"), "row").limit(4 * PIVOTS).collect()
    schema = "query long, query_id long, vec_id long, score double"
    width = common_width(vectors.where(usable("embedding")), "embedding")
    pivots = np.array(list(dict.fromkeys(tuple(r["v"]) for r in sample if len(r["v"]) == width))[:PIVOTS]).reshape(-1, width)
    rows = rows.where(F.size("v") == width)
    count = rows.agg(F.count("*"), F.count_if("asked")).first()
    across, down = (max(1, -(-n // BLOCK)) for n in count)

    def deal(name: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(name)

    def every(name: str, blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    left = rows.where("asked").select("row", "vec_id", "v", deal("qb", down), every("vb", across))
    # Both sides are the same rows, so one gets columns of its own.
    right = rows.select(*(F.col(c).alias(c) for c in ("row", "vec_id", "v")), deal("vb", across), every("qb", down))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(block):
            row, vec_id = block["row"].to_numpy(), block["vec_id"].to_numpy()
            place = {r: i for i, r in enumerate(row.tolist())}
            own = np.array([place.get(r, -1) for r in asked["row"].to_pylist()])
            found = search_block(matrix(asked), matrix(block), own, pivots, top, vec_id)
            for query, query_id, (near, score) in zip(asked["row"].to_pylist(), asked["vec_id"].to_pylist(), found):
                out += [(query, query_id, v, s) for v, s in zip(vec_id[near].tolist(), score.tolist())]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.float64(),))], ["query", "query_id", "vec_id", "score"])

    # Stored, so that any use of the result, also counting it, finds all its columns.
    found = left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb")).applyInArrow(search, schema)
    found = stored(found, "neighbours")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
