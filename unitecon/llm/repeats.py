"""Remove passages that occur more than once in the corpus, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else.  Strings are told apart the way bucket-pointer refinement sorts suffixes:
start with buckets of equal q-grams, then refine each bucket by the identifiers
that the buckets at later offsets already have.  With q = 25, four doublings give
every position the identifier of the 400 bytes from there.

Only some positions are ever compared across documents:

* The *anchor* of a 400-byte string is its 100-gram with the smallest identifier.
  Equal strings have equal anchors at the same distance, and neighbouring strings
  mostly share theirs, so a run of strings with one anchor is one row.
* A run that occurs again as a whole is settled.  So is a run whose anchor occurs
  nowhere else.  In the buckets where runs with equal anchors differ, the bucket is
  refined: runs are split into stretches of ``STRETCH`` strings, then single strings.
  Only one run of each kind takes part, so copies cost nothing more.

Each step groups rows by identifier with partial sums, and identifiers of 64 bits
are compared within a bucket of another 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.storage import stored, text_store, unpack
from unitecon.llm.words import U64, BASE, mix, power_tables
from unitecon.sources.tables import table_path

Q = 25
ANCHOR = 4 * Q
LENGTH = 16 * Q
STRETCH = 16
SLICE = 1 << 19  # bytes of text searched at once (a longer text is alone)
BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=U64)

# One row: ``n`` strings from byte ``p`` on, which share the anchor at byte ``a``.
# ``slot`` is the bucket, ``key`` the identifier in it; ``weight`` is 2 for a run
# that stands for several equal ones.
ITEM = "__row long, p int, n int, a int, slot long, key long, weight int"


def _pair(x: np.ndarray, later: int) -> np.ndarray:
    """Identifiers of strings twice as long: one's own, and the one ``later`` bytes on."""
    if len(x) <= later:
        return x[:0]
    return mix(x[:-later] * U64(BASE) + x[later:])


def halves(body: np.ndarray) -> np.ndarray:
    """For each byte, the identifier of the string of half an anchor's size there."""
    up, down = power_tables(len(body) + 1)
    sums = np.zeros(len(body) + 1, U64)
    np.cumsum(BYTE_VALUES[body] * up[: len(body)], out=sums[1:])
    grams = mix((sums[Q:] - sums[:-Q]) * down[: len(body) + 1 - Q]) if len(body) >= Q else sums[:0]
    return _pair(grams, Q)


def identifiers(body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte, the identifiers of the strings of 100, 200 and 400 bytes there."""
    anchor = _pair(halves(body), 2 * Q)
    middle = _pair(anchor, 4 * Q)
    return anchor, middle, _pair(middle, 8 * Q)


def _preference(body: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """The order in which anchors are chosen: by identifier, those that repeat themselves last.

    A stretch like one word written over and over holds the same 100-gram every few
    bytes, so an anchor there would serve only a few strings.
    """
    half = halves(body)
    periodic = np.zeros(len(anchor), bool)
    for shift in range(1, ANCHOR // 2 + 1):
        periodic |= half[: len(anchor)] == half[shift : shift + len(anchor)]
    return (anchor >> U64(1)) | (periodic.astype(U64) << U64(63))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value among each ``width`` in a row (the first, if equal).

    The high half of a value and its place form one number, so one running minimum
    from each side of every block finds both.
    """
    count = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, ~U64(0))
    padded[: len(x)] = (x & U64(0xFFFFFFFF00000000)) | np.arange(len(x), dtype=U64)
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(right[:count], left[width - 1 : width - 1 + count]) & U64(0xFFFFFFFF)).astype(np.int64)


def _key(full: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Identifier of a run: those of its first and last string cover all its bytes."""
    return mix(full[first] * U64(BASE) + full[last] + (last - first).astype(U64) * U64(0x2545F4914F6CDD1D))


def runs(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first string, strings, anchor, slot, key) of every run; bytes count from the slice."""
    if len(body) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchor, _, full = identifiers(body)
    place = _smallest(_preference(body, anchor), LENGTH - ANCHOR + 1)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(full)]
    inside = np.flatnonzero(np.arange(len(full)) + LENGTH <= at[1:][text])
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    place = place[inside]
    new = np.flatnonzero((place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)) + 1
    first = inside[np.concatenate([[0], new])]
    last = inside[np.concatenate([new - 1, [len(inside) - 1]])]
    a = place[np.concatenate([[0], new])]
    return text[first], first, last - first + 1, a, anchor[a].view(np.int64), _key(full, first, last).view(np.int64)


def _join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _chunks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    first = total = 0
    for k, size in enumerate(sizes):
        if total and total + size > SLICE:
            yield first, k
            first, total = k, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def _all_runs(store: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = batch["__text"].to_pylist(), batch["__row"].to_numpy()
            for i, j in _chunks([int.from_bytes(d[:8], "little") for d in data]):
                body, at = _join([unpack(d) for d in data[i:j]])
                text, p, n, a, slot, key = runs(body, at)
                yield _items(rows[i:j][text], p - at[text], n, a - at[text], slot, key, np.ones(len(p)))

    return store.select("__row", "__text").mapInArrow(find, ITEM)


def _items(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, kinds)], [x.split()[0] for x in ITEM.split(", ")])


def _split(store: DataFrame, work: DataFrame, stretch: int) -> DataFrame:
    """Split runs into stretches of equal distance from their anchor.

    All strings of a stretch have its middle part in common, so the bucket of a stretch
    is refined by the identifier of that part: stretches that differ there part for good.
    """
    lists = work.groupBy("__row").agg(F.collect_list(F.struct("p", "n", "a", "slot", "weight")).alias("work"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, work in zip(batch["__row"].to_pylist(), batch["__text"], batch["work"]):
                _, middle, full = identifiers(np.frombuffer(unpack(data.as_py()), np.uint8))
                p, n, a, slot, weight = (x.to_numpy(zero_copy_only=False) for x in work.values.flatten())
                item = np.repeat(np.arange(len(p)), n)
                where = p[item].astype(np.int64) + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
                part = (a[item] - where) // stretch
                new = np.flatnonzero((item[1:] != item[:-1]) | (part[1:] != part[:-1])) + 1
                first, last = np.concatenate([[0], new]), np.concatenate([new - 1, [len(item) - 1]])
                item, begin, end = item[first], where[first], where[last]
                common = a[item].astype(np.int64) - part[first] * stretch
                shared = middle[common] * U64(BASE) + middle[common - stretch + 1 + LENGTH - 8 * Q]
                deeper = mix(mix(shared) + slot[item].view(U64) + part[first].astype(U64) * U64(BASE)).view(np.int64)
                yield _items(np.full(len(item), row), begin, end - begin + 1, a[item], deeper, _key(full, begin, end).view(np.int64), weight[item])

    return store.select("__row", "__text").join(lists, "__row").mapInArrow(find, ITEM)


def repeated_runs(store: DataFrame) -> DataFrame:
    """(__row, p, n): strings from byte p to p + n - 1 that occur more than once."""
    items, found = stored(_all_runs(store), "repeats"), []
    for stretch in (STRETCH, 1, None):
        kinds = items.groupBy("slot", "key").agg(F.sum("weight").alias("total"), F.min(F.struct("__row", "p", "n", "a")).alias("one"))
        kinds = stored(kinds, "repeats")
        again = stored(kinds.where("total > 1").select("slot", "key"), "repeats")
        found.append(items.where("weight = 1").join(again, ["slot", "key"]).select("__row", "p", "n"))
        if stretch:
            open_ = kinds.groupBy("slot").agg(F.count("*").alias("kinds"), F.min("total").alias("least")).where("kinds > 1 AND least = 1")
            work = kinds.join(stored(open_.select("slot"), "repeats"), "slot")
            work = work.select("one.*", "slot", F.least("total", F.lit(2)).cast("int").alias("weight"))
            items = stored(_split(store, work, stretch), "repeats")
    return found[0].unionByName(found[1]).unionByName(found[2])


def _with_runs(documents: DataFrame) -> DataFrame:
    """The ``text_store`` of the documents, each with its repeated strings in ``__runs``."""
    store = text_store(documents)
    lists = repeated_runs(store).groupBy("__row").agg(F.collect_list(F.struct("p", "n")).alias("__runs"))
    return store.join(lists, "__row", "left")


def _cuts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[int, int]], bytes]]:
    """For each text, its size, the spans of bytes to remove, and the other bytes end to end."""
    for data, work in zip(batch["__text"], batch["__runs"]):
        text = unpack(data.as_py())
        spans, rest, done = [], [], 0
        if work.is_valid:
            p, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in work.values.flatten())
            order = np.argsort(p)
            start, end = p[order], np.maximum.accumulate((p + n - 1 + LENGTH)[order])
            new = np.flatnonzero(start[1:] > end[:-1]) + 1
            spans = list(zip(start[np.append(0, new)].tolist(), end[np.append(new - 1, len(end) - 1)].tolist()))
        for s, e in spans:
            rest.append(text[done:s])
            done = e
        yield len(text), spans, b"".join([*rest, text[done:]])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """All columns but ``text``, with ``n_bytes``, ``removed`` (spans of bytes) and ``kept``
    (the other bytes, end to end).

    A null or short text keeps everything.  Columns of these names are replaced.
    """
    joined = _with_runs(documents.drop("n_bytes", "removed", "kept"))
    keep = [c for c in joined.columns if c not in ("__row", "__text", "__runs")]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for size, spans, rest in _cuts(batch):
                sizes.append(size)
                removed.append([{"start": s, "end": e} for s, e in spans])
                kept.append(rest)
            out = [batch[c] for c in keep] + [pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(out, [*keep, "n_bytes", "removed", "kept"])

    types = {"n_bytes": "long", "removed": "array<struct<start: long, end: long>>", "kept": "binary"}
    schema = joined.select(*keep, *[F.lit(None).cast(t).alias(c) for c, t in types.items()]).schema
    return joined.mapInArrow(cut, schema)


def texts_without_repeats(documents: DataFrame) -> DataFrame:
    """The table with repeated passages taken out of ``text``; a null text stays null.

    Of a character that a passage cuts in two, nothing stays.  Texts are cut and decoded in
    one go, so that a task needs a single Python process.
    """
    joined = _with_runs(documents.withColumn("__null", F.col("text").isNull()))
    others = [c for c in documents.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if none else kept.decode("utf-8", "ignore") for (_, _, kept), none in zip(_cuts(batch), batch["__null"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(texts, pa.string())], [*others, "text"])

    schema = joined.select(*others, F.lit(None).cast("string").alias("text")).schema
    return joined.mapInArrow(cut, schema).select(*documents.columns)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to repeated passages, and a checksum of what it keeps."""
    found = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
