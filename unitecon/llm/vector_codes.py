"""Compress vectors to a few bytes with a codebook for each part of them.

Vectors become integers and are cut into equal parts; a part is stored as the number of
the nearest entry in its position's codebook.  The codebooks are fitted by Lloyd's
rounds: assign all parts, then move each entry to the mean of its parts.

Parts remember their exact distance to their entry.  While that entry stays where it
was, a part only has to look at the entries that moved; the other ones were no nearer
before and still are not.  Only parts whose own entry moved look at the whole codebook.
All arithmetic is on integers, so results do not depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.vectors import common_width, finite_rows
from unitecon.sources.tables import table_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Squared distances of whole vectors stay below 2**63 for components up to this size.
LARGEST = 2**26


def to_integers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Each component times ``scale``, rounded down."""
    whole = np.floor(vectors * scale)
    if np.abs(whole).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST // scale} are too large for exact distances")
    return whole.astype(np.int64)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part (rows) to every entry (columns)."""
    return np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def reassign(parts: np.ndarray, codes: np.ndarray, far: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Bring ``codes`` and distances ``far`` of one position up to date with its ``entries``.

    ``moved`` marks entries that changed since.  Of equally near entries the first counts.
    """
    lost = moved[codes]
    if lost.any():
        every = distances(parts[lost], entries)
        codes[lost] = every.argmin(axis=1)
        far[lost] = every.min(axis=1)
    others, kept = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(others) and len(kept):
        some = distances(parts[kept], entries[others])
        best, least = others[some.argmin(axis=1)], some.min(axis=1)
        nearer = (least < far[kept]) | (least == far[kept]) & (best < codes[kept])
        codes[kept[nearer]], far[kept[nearer]] = best[nearer], least[nearer]


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) per vector, and the codebooks (part, entry, place).

    ``code`` has one byte per part and ``error`` is the squared distance to the entries.
    Codebooks start as the parts of the vectors with the smallest ids (equal ids by their
    components, no id last), fewer entries if there are fewer vectors, and an entry without
    parts stays.  Rows whose vector is null, holds null or non-finite numbers, or has
    another length than most are left out.

    Every round keeps its state in the executors and drops that of the round before.  A
    lost executor's share is computed again from the input, row by row, with the same
    codebooks.
    """
    width = common_width(vectors, "embedding")
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    size = width // parts
    state = vectors.select("vec_id", "label", "embedding")
    schema = state.select("vec_id", "label").schema.add("x", "binary").add("code", "binary").add("far", "binary")
    names = schema.names

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = finite_rows(batch["embedding"], width)
            kept = batch.select(["vec_id", "label"]).take(pa.array(places))
            n = len(places)
            yield pa.RecordBatch.from_arrays([*kept.columns, _rows(to_integers(found).astype("<i4")), _rows(np.zeros((n, parts), "u1")), _rows(np.zeros((n, parts), "<i8"))], names)

    def step(book: np.ndarray, moved: np.ndarray) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, code, far = _matrix(batch["x"], "<i4", width).astype(np.int64), _matrix(batch["code"], "u1", parts).copy(), _matrix(batch["far"], "<i8", parts).copy()
                for p in range(parts):
                    reassign(x[:, p * size : (p + 1) * size], code[:, p], far[:, p], book[p], moved[p])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["x"], _rows(code), _rows(far)], names)

        return state.mapInArrow(assign, schema).persist(StorageLevel.MEMORY_AND_DISK)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of parts and their sums for each entry, as one number per place."""
        sums, counts = np.zeros((parts, entries, size), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x, code = _matrix(batch["x"], "<i4", width), _matrix(batch["code"], "u1", parts)
            for p in range(parts):
                counts[p] += np.bincount(code[:, p], minlength=entries)
                np.add.at(sums[p], code[:, p], x[:, p * size : (p + 1) * size])
        both = np.concatenate([counts.ravel(), sums.ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(both)), "total": both})

    state = state.mapInArrow(begin, schema).persist(StorageLevel.MEMORY_AND_DISK)
    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "x").select("x").limit(entries).collect()
    book = np.array([np.frombuffer(r["x"], "<i4") for r in first], np.int64).reshape(len(first), parts, size).transpose(1, 0, 2)
    moved = np.ones(book.shape[:2], bool)
    for done in range(rounds + 1 if len(first) else 0):
        before, state = state, step(book, moved)
        if done == rounds:
            break
        sums = np.zeros(parts * entries * (size + 1), np.int64)
        for r in state.select("x", "code").mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            sums[r["place"]] = r["total"]
        before.unpersist()
        counts, sums = sums[: parts * entries].reshape(parts, entries, 1), sums[parts * entries :].reshape(parts, entries, size)
        counts, sums = counts[:, : len(first)], sums[:, : len(first)]
        new = np.where(counts > 0, sums // np.maximum(counts, 1), book)
        book, moved = new, (new != book).any(axis=2)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["code"], pa.array(_matrix(batch["far"], "<i8", parts).sum(axis=1))], ["vec_id", "label", "code", "error"])

    return state.mapInArrow(finish, state.select("vec_id", "label", "code").schema.add("error", "long")), book


def _rows(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(matrix))])


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    _, ends, data = column.buffers()
    size = width * np.dtype(kind).itemsize
    if not len(column):
        return np.zeros((0, width), kind)
    first = int(np.frombuffer(ends, np.int32)[column.offset])
    return np.frombuffer(data, kind, len(column) * width, first).reshape(-1, width) if size else np.zeros((len(column), 0), kind)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector with its error, that of all vectors with its label, and
    a digest of the codebooks."""
    coded, book = compress(spark.read.parquet(table_path(data_dir, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "__label")
    found = coded.join(by_label, F.col("label").eqNullSafe(F.col("__label")))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
