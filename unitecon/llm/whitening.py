"""Whiten vectors: turn and scale them so that their components are uncorrelated with variance 1.

The covariance comes from exact sums of products.  Components become integers, whose
binary digits are regrouped: one bit plane holds one digit of one dimension for 64 rows
per word.  The product sum of two dimensions is then the number of rows that have both
bits set, added up over all pairs of their planes with the planes' weights.  Sums of
integers are the same in any order, so every run gives the same covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from unitecon.llm.vectors import common_width, finite_rows
from unitecon.sources.tables import table_path

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
EXACT = pa.decimal128(38, 0)


def to_integers(vectors: np.ndarray) -> np.ndarray:
    whole = np.floor(SCALE * vectors)
    if np.abs(whole).max(initial=0) >= 2**52:
        raise ValueError(f"components must be below {2**52 // SCALE} to become exact integers")
    return whole.astype(np.int64) + SHIFT


def bit_planes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary digits of non-negative columns: words of 64 rows per plane, and the column
    and the place value of each plane."""
    digits = [int(m).bit_length() for m in x.max(axis=0)]
    column = np.repeat(np.arange(len(digits)), digits)
    place = np.concatenate([np.arange(d) for d in digits]) if len(column) else column
    rows = np.zeros((len(column), -(-len(x) // 64) * 64), np.uint8)
    rows[:, : len(x)] = x.T[column] >> place[:, None] & 1
    return np.packbits(rows, axis=1).view(np.uint64), column, place


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for integers of any size, as Python integers."""
    lowest, n, width = x.min(axis=0), len(x), x.shape[1]
    rest = x - lowest
    planes, column, place = bit_planes(rest)
    # Sums of up to n products of two numbers below 2**digits.
    digits = int(place.max(initial=0)) + 1
    kind = np.int64 if 2 * digits + n.bit_length() < 63 else object
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        counts[k, k:] = counts[k:, k] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    weights = np.zeros((width, len(planes)), kind)
    weights[column, np.arange(len(planes))] = [1 << int(p) for p in place]
    both = (weights @ counts.astype(kind) @ weights.T).astype(object)
    lowest, sums = lowest.astype(object), rest.sum(axis=0).astype(object)
    return both + np.outer(lowest, sums) + np.outer(sums, lowest) + n * np.outer(lowest, lowest)


@dataclass(frozen=True)
class Fit:
    """What whitening needs: rows, their sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    @property
    def scales(self) -> np.ndarray:
        """1 / standard deviation, not a number where rounding leaves no variance."""
        real = self.variances > len(self.sums) * np.finfo(float).eps * self.variances.max(initial=0)
        return np.where(real, 1, np.nan) / np.sqrt(np.where(real, self.variances, 1))

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact."""
        kind = np.int64 if self.n * int(np.abs(x).max(initial=0)) < 2**62 else object
        return self.n * x.astype(kind) - self.sums.astype(kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred.astype(float) / self.n) @ self.directions * self.scales


def fit(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Fit:
    """Fit on all vectors of ``width`` finite numbers in ``embedding``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            _, found = finite_rows(batch["embedding"], width)
            if len(found):
                # A column of ones adds the rows and the sums of each column.
                x = to_integers(found)
                total[:width, :width] += products(x)
                total[width, :width] += x.sum(axis=0).astype(object)
                total[width, width] += len(x)
        i, j = np.tril_indices(width + 1)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": pa.array([Decimal(t) for t in total[i, j]], EXACT)})

    total = np.zeros((width + 1, width + 1), object)
    for r in vectors.select("embedding").mapInArrow(add, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["total"])
    n, sums = total[width, width], total[width, :width]
    covariance = (n * total[:width, :width] - np.outer(sums, sums)) / max(1, n * n)
    variances, directions = np.linalg.eigh(covariance.astype(float))
    order = np.argsort(-variances, kind="stable")[:components]
    return Fit(n, sums, variances[order], directions[:, order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Fit]:
    """(vec_id, deviation, whitened) per vector, and the fit.

    ``whitened`` lists up to ``components`` values by falling variance; those of a
    component without variance (few or equal vectors) are null.  ``deviation`` is the
    exact squared distance to the mean, times the squared number of vectors.  Rows whose
    vector is null, holds null or non-finite numbers, or has another length than most
    are left out.
    """
    width = common_width(vectors, "embedding")
    fitted = fit(vectors, width, components)
    rows = vectors.select("vec_id", "embedding")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = finite_rows(batch["embedding"], width)
            centred = fitted.centred(to_integers(found))
            if width * int(np.abs(centred).max(initial=0)) ** 2 >= 2**63:
                centred = centred.astype(object)
            squares = (centred**2).sum(axis=1)
            deviation = pa.array([Decimal(d) for d in squares], EXACT) if squares.dtype == object else pa.array(squares).cast(EXACT)
            values = fitted.whitened(centred)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(places)), deviation, pa.ListArray.from_arrays(ends, pa.array(values.ravel(), from_pandas=True))], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(turn, rows.select("vec_id").schema.add("deviation", DecimalType(38, 0)).add("whitened", ArrayType(DoubleType()))), fitted


def identity_error(whitened: DataFrame, fitted: Fit) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity, over
    components with variance."""
    real = np.flatnonzero(np.isfinite(fitted.scales))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(real), len(real)))
        for batch in batches:
            values = batch["whitened"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)[:, real]
            total += values.T @ values
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "total": total.ravel()})

    covariance = np.zeros(len(real) ** 2)
    for r in whitened.select("whitened").mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        covariance[r["at"]] = r["total"] / max(1, fitted.n)
    # Beyond 12 digits the order of summation shows.
    return round(float(np.abs(covariance - np.eye(len(real)).ravel()).max(initial=0)), 12)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vector and component, with how much of the variance the component
    explains and how far all of them are from being uncorrelated."""
    rows, fitted = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    explained = F.array(*(F.lit(float(v / fitted.total_variance) if fitted.total_variance else None).cast("double") for v in fitted.variances))
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(rows, fitted)).alias("identity_error"),
    )
