"""Find documents whose sets of five-word shingles are at least 75 % alike.

Similarity is intersection over union, and the result is exact: a document's group
holds every document that a chain of such links reaches.

Two sets that similar must share a shingle among the first quarter (the *prefix*) of
both, in any fixed order.  The order puts shingles last whose hash bucket is crowded
in the corpus, so a passage that many documents quote rarely reaches a prefix.

* Documents with equal sets are one member.  Members with equal prefixes and sizes
  are one group, and only groups are posted under their prefix shingles.
* Every list of postings has one leader: the member with the fewest rarer shingles before
  the shared one, which among edited copies of a text is the least edited.  Each member
  is compared with the leader it shares most shingles with.  This connects most copies
  of a group with one comparison per member.
* Then members that share a prefix shingle but are not yet connected are paired, and
  their sketches compared.  Texts are compared for the first partner of each member,
  and after that only for pairs that are still unconnected.

Two members are compared only if their sizes, what follows the shingle in both sets,
and small sketches of the sets leave room for enough shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.components import components
from unitecon.llm.storage import by_row, numbered, stored, text_store, unpack
from unitecon.llm.words import BASE, U64, grams, mix, word_hashes
from unitecon.sources.tables import table_path

WORDS = 5
PERCENT = 75
BUCKETS = 1 << 16


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word runs; a shorter text is one run."""
    body = np.frombuffer(text, np.uint8)
    words, _, _ = word_hashes(body, np.array([0, len(body)]), as_="lower")
    if not len(words):
        return words
    return np.unique(grams(words, min(WORDS, len(words))))


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= PERCENT * (len(a) + len(b) - both)


def bucket(found: np.ndarray) -> np.ndarray:
    return (found % U64(BUCKETS)).astype(np.int64)


def ordered(found: np.ndarray, crowd: np.ndarray) -> np.ndarray:
    """The set in the order of prefixes: crowded buckets last, else by hash."""
    level = crowd[bucket(found)]
    return np.sort((level << U64(60)) | (mix(found) >> U64(4)))


def prefix_length(size: int) -> int:
    return size - -(-PERCENT * size // 100) + 1


def _crowding(store: DataFrame) -> np.ndarray:
    """How crowded each hash bucket is over all documents, as a level from 0 to 15."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data in batch["__text"]:
                np.add.at(total, bucket(shingles(unpack(data.as_py()))), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = store.select("__text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[found["bucket"]] = found["n"]
    typical = np.median(total) + 4 * np.sqrt(np.median(total)) + 4
    return np.clip(np.ceil(np.log2(np.maximum(total / typical, 1))), 0, 15).astype(U64)


def sketch(found: np.ndarray) -> bytes:
    """For each of at least two bits per shingle, whether an odd number of shingles falls on it."""
    bits = 1 << max(6, (2 * len(found)).bit_length())
    return np.packbits(np.bincount((found & U64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def apart(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of the two sets with these sketches.

    A shingle of both sets cancels out.  The longer sketch is folded to the size of the other.
    """
    short, long = sorted((a, b), key=len)
    differ = int.from_bytes(short)
    for at in range(0, len(long), len(short)):
        differ ^= int.from_bytes(long[at : at + len(short)])
    return differ.bit_count()


def _members(store: DataFrame, crowd: np.ndarray) -> DataFrame:
    """(__row, n, whole, prefix, sketch): set size, identifiers of the set and of its prefix,
    and a sketch of the set."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, sketches = [], []
            for data in batch["__text"]:
                found = shingles(unpack(data.as_py()))
                sketches.append(sketch(found))
                x = ordered(found, crowd)
                start = mix(x[: prefix_length(len(x))]).sum(dtype=U64) if len(x) else U64(0)
                out.append((len(x), mix(x * U64(BASE)).sum(dtype=U64), start))
            n, whole, prefix = np.array(out, U64).reshape(-1, 3).T.view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["__row"], *map(pa.array, (n, whole, prefix, sketches))], ["__row", "n", "whole", "prefix", "sketch"])

    return store.select("__row", "__text").mapInArrow(find, "__row long, n long, whole long, prefix long, sketch binary")


def _postings(store: DataFrame, groups: DataFrame, crowd: np.ndarray) -> DataFrame:
    """(shingle, g, n, i) for each prefix shingle of each group; i: its place in the set."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ordered(shingles(unpack(d.as_py())), crowd) for d in batch["__text"]]
            sizes = np.array([len(x) for x in sets], np.int64)
            parts = [x[: prefix_length(len(x))] for x in sets]
            long = np.array([len(x) for x in parts], np.int64)
            found = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.repeat(batch["__row"].to_numpy(), long)), pa.array(np.repeat(sizes, long)), pa.array(np.arange(len(found)) - np.repeat(np.cumsum(long) - long, long))], ["shingle", "g", "n", "i"])

    rows = store.select("__row", "__text").join(groups, "__row")
    return rows.select("__row", "__text").mapInArrow(find, "shingle long, g long, n long, i long")


def _plausible(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` that can be alike by their sketches.  No link is lost."""
    u, v = (sketches.select(F.col("__row").alias(x), F.col("n").alias(f"{x}_n"), F.col("sketch").alias(f"{x}_sketch")) for x in "uv")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.array([apart(a, b) for a, b in zip(*(batch[f"{x}_sketch"].to_pylist() for x in "uv"))], np.int64)
            size = batch["u_n"].to_numpy() + batch["v_n"].to_numpy()
            yield batch.select(["u", "v"]).filter(pa.array((100 + PERCENT) * least <= (100 - PERCENT) * size))

    return pairs.join(u, "u").join(v, "v").select("u", "v", "u_n", "v_n", "u_sketch", "v_sketch").mapInArrow(test, "u long, v long")


def _verified(store: DataFrame, pairs: DataFrame) -> DataFrame:
    """The (u, v) of ``pairs`` that are alike.  The text of u travels to v."""
    texts = store.select("__row", "__text")
    sent = pairs.join(texts, pairs["u"] == texts["__row"]).select("u", "v", F.col("__text").alias("other"))
    both = sent.join(texts, sent["v"] == texts["__row"]).select("u", "v", "other", "__text")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [alike(shingles(unpack(a.as_py())), shingles(unpack(b.as_py()))) for a, b in zip(batch["other"], batch["__text"])]
            yield batch.select(["u", "v"]).filter(pa.array(same, pa.bool_()))

    return both.mapInArrow(test, "u long, v long")


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components of the old ones and new ``links`` together."""
    known = [] if labels is None else [labels.select(F.col("node").alias("u"), F.col("label").alias("v"))]
    return components(reduce(DataFrame.unionByName, known, links))


def _may_link(x: str, y: str) -> str:
    """Whether members that share a shingle can be alike, judging by sizes and places."""
    need = f"{PERCENT} * ({x}.n + {y}.n)"  # of 100 + PERCENT times the shared shingles
    return f"{x}.label <> {y}.label AND {100 + PERCENT} * least({x}.n - {x}.i, {y}.n - {y}.i) >= {need}"


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the component of each m so far (itself, if it has no link)."""
    return rows.join(labels.withColumnRenamed("node", "m"), "m", "left").withColumn("label", F.coalesce("label", "m"))


def _unconnected(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The (u, v) of ``pairs`` that are in different components so far."""
    u, v = (labels.select(F.col("node").alias(x), F.col("label").alias(f"{x}_label")) for x in "uv")
    found = pairs.join(u, "u", "left").join(v, "v", "left")
    return found.where("coalesce(u_label, u) <> coalesce(v_label, v)").select("u", "v")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(__row, doc_id, n_shingles, component_id, label) for every row: the size of its set,
    the smallest doc_id of its group, and a number of the group (null without words).
    ``__row`` numbers the rows as ``storage.numbered`` does.

    Texts without words are linked with nothing.  Rows with a null doc_id belong to
    groups but never name one.  Other columns are dropped.
    """
    store = text_store(documents.select("doc_id", "text"))
    crowd = _crowding(store)
    members = by_row(_members(store, crowd))
    sketches = members.select("__row", "n", "sketch")
    sets = members.where("n > 0").groupBy("whole", "n", "prefix").agg(F.min("__row").alias("m"))
    sets = stored(sets, "near-duplicates")
    groups = stored(sets.groupBy("prefix", "n").agg(F.min("m").alias("g")), "near-duplicates")
    grouped = stored(sets.join(groups, ["prefix", "n"]).select("whole", "m", "g", "n"), "near-duplicates")

    # Lists of one group link nothing and go.
    postings = _postings(store, groups.select(F.col("g").alias("__row")), crowd)
    listed = postings.withColumns({"first": F.expr("min(g) OVER (PARTITION BY shingle)"), "last": F.expr("max(g) OVER (PARTITION BY shingle)")})
    listed = listed.where("first < last").select("shingle", "g", "i").join(grouped, "g").select("shingle", "m", "n", "i")
    listed = stored(listed, "near-duplicates")

    inner = grouped.where("m <> g").select(F.col("g").alias("u"), F.col("m").alias("v"))
    labels = _merged(None, _verified(store, _plausible(sketches, inner)))
    x = listed.withColumn("label", F.col("m"))
    leader = x.groupBy("shingle").agg(F.min_by(F.struct("m", "n", "i", "label"), F.struct("i", F.xxhash64("m"))).alias("y"))
    met = x.alias("x").join(stored(leader, "near-duplicates"), "shingle").where(_may_link("x", "y"))
    met = met.groupBy("x.m", F.col("y.m").alias("u")).agg(F.count("*").alias("shared"))
    best = met.groupBy("m").agg(F.max_by("u", F.struct("shared", "u")).alias("u"))
    best = _unconnected(best.select("u", F.col("m").alias("v")), labels)
    labels = _merged(labels, _verified(store, _plausible(sketches, best)))

    # Everything else that shares a prefix shingle and is not connected yet.
    x = _labelled(listed, labels)
    across = x.alias("x").join(x.alias("y"), F.expr(f"x.shingle = y.shingle AND x.m < y.m AND {_may_link('x', 'y')}"))
    x = _labelled(grouped.join(grouped.where("m <> g").select("g").distinct(), "g"), labels)
    apart = x.alias("x").join(x.alias("y"), F.expr("x.g = y.g AND x.m < y.m AND x.label <> y.label"))
    pairs = [p.select(F.col("x.m").alias("u"), F.col("y.m").alias("v")) for p in (across, apart)]
    pairs = stored(_plausible(sketches, pairs[0].unionByName(pairs[1]).distinct()), "near-duplicates")
    # In a dense group, the links to each member's first partner connect almost all others.
    first = _unconnected(pairs, labels).groupBy("v").agg(F.min("u").alias("u"))
    labels = _merged(labels, _verified(store, first))
    labels = _merged(labels, _verified(store, _unconnected(pairs, labels)))

    # Name each component after its smallest doc_id, by way of the distinct sets.
    ids = members.where("n > 0").join(store.select("__row", "doc_id"), "__row").groupBy("whole").agg(F.min("doc_id").alias("least"))
    named = grouped.join(labels, grouped["m"] == labels["node"], "left").select("whole", F.coalesce("label", "m").alias("label")).join(ids, "whole")
    names = stored(named.groupBy("label").agg(F.min("least").alias("component_id")), "near-duplicates")
    named = stored(named.join(names, "label").select("whole", "component_id", "label"), "near-duplicates")
    result = members.join(named, "whole", "left").select("__row", F.col("n").alias("n_shingles"), "component_id", "label")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return store.select("__row", "doc_id").join(result, "__row").select("__row", "doc_id", "n_shingles", alone, "label")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows without near-duplicates: of each group, that of the smallest doc_id stays.

    Texts without words all stay.  The rows must come from stored files.
    """
    found = stored(near_duplicate_groups(documents), "near-duplicates").where("label IS NOT NULL")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = stored(found.groupBy("label").agg(F.min_by("__row", order).alias("first")), "near-duplicates")
    gone = found.join(first, "label").where("__row <> first").select("__row")
    return numbered(documents).join(gone, "__row", "left_anti").select(*documents.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_shingles", "component_id")
