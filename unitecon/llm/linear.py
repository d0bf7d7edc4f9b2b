"""Logistic regression on hashed sparse features, fitted by following the
regularised leader (FTRL-proximal).

Every coordinate has its own learning rate, and the L1 term keeps weights at
exactly zero until the evidence outweighs it, so a fitted model is a short list
of (feature, weight) pairs whatever the corpus size.

Fitting reads a bounded sample of labelled rows: the ``most_rows`` labels whose
hashed id comes first.  The features of these documents are made where the text
lies; one task then runs the (sequential) updates.  Scoring covers every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.words import slices
from unitecon.sources.tables import table_path

BITS = 20
SLICE = 1 << 18  # bytes of text a task turns into features at a time


@dataclass(frozen=True)
class Features:
    """How texts become sparse rows.

    ``find`` maps an Arrow string column to (text, hash) pairs, one per occurrence,
    and the number of words of each text.  ``value`` turns how often a feature
    occurs in a text, and that text's number of words, into the feature's value.
    """

    find: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def rows(self, texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (text, feature, value), in order of text; only ``wanted`` features if given."""
        text, hashes, words = self.find(texts)
        feature = hashes >> np.uint64(64 - BITS)
        if wanted is not None:
            kept = wanted[feature]
            text, feature = text[kept], feature[kept]
        keys, count = np.unique((text.astype(np.uint64) << np.uint64(BITS)) | feature, return_counts=True)
        text = (keys >> np.uint64(BITS)).astype(np.int64)
        return text, (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), self.value(count, words[text])


@dataclass(frozen=True)
class Ftrl:
    """Settings of the fit.  ``l1`` is per square root of the number of rows, since
    that is how chance evidence for a feature grows."""

    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 1.0
    epochs: int = 4
    most_rows: int = 12_000


def fit_rows(rows: Iterator[tuple[np.ndarray, np.ndarray, int]], settings: Ftrl) -> np.ndarray:
    """Weights (the last entry is the bias) after ``epochs`` passes over the rows."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    examples = list(rows)
    threshold = settings.l1 * len(examples) ** 0.5

    def weight(i: np.ndarray) -> np.ndarray:
        l1 = np.where(i == size - 1, 0.0, threshold)
        rate = (settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2
        return np.where(np.abs(z[i]) > l1, (np.sign(z[i]) * l1 - z[i]) / rate, 0.0)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for k in order.permutation(len(examples)):
            i, x, y = examples[k]
            # The bias joins one row at a time: the rows as they come take a third of the memory.
            i, x = np.append(i, size - 1), np.append(x, 1.0)
            w = weight(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / settings.alpha * w
            n[i] += g * g
    return weight(np.arange(size))


def labelled_sample(labels: DataFrame, label: str, usable: Column, most_rows: int) -> DataFrame:
    """At most ``most_rows`` (doc_id, label) rows, a pseudo-random choice that is
    the same in every run.  Ids without one clear 0/1 label are left out."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & usable)
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )


def fit(documents: DataFrame, labels: DataFrame, label: str, usable: Column, features: Features, settings: Ftrl) -> np.ndarray:
    """Fit ``label`` on the documents of the labelled sample.

    The sample's ids are broadcast (their number is bounded by ``most_rows``), so
    only labelled texts leave the scan.  Without labelled rows all weights are 0.
    """
    sample = labelled_sample(labels, label, usable, settings.most_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE):
                part = batch.slice(a, b - a)
                row, feature, value = features.rows(part["text"])
                cut = np.searchsorted(row, np.arange(b - a + 1))
                lists = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(v)) for v in (feature.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], *lists], ["doc_id", "label", "i", "x"])

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sorted here: rows reach the task in no fixed order.
        rows = sorted((t for f in frames for t in f.itertuples(index=False)), key=lambda t: (t.doc_id, len(t.i)))
        w = fit_rows(((t.i, t.x, t.label) for t in rows), settings)
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"i": kept, "w": w[kept]})

    schema = "doc_id long, label int, i array<int>, x array<float>"
    found = texts.withColumns({"doc_id": F.col("doc_id").cast("long"), "label": F.col("label").cast("int")})
    weights = found.mapInArrow(extract, schema).repartition(1).mapInPandas(learn, "i int, w double").toPandas()
    w = np.zeros((1 << BITS) + 1)
    w[weights["i"].to_numpy(int)] = weights["w"]
    return w


def score(documents: DataFrame, weights: np.ndarray, features: Features, keep: list[str] | None = None) -> DataFrame:
    """Every row with ``score`` added: the probability of label 1, from the whole text.

    Null and empty texts get the score of the bias alone.  ``keep`` names the
    columns to return (all by default); a column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    keep = [c for c in (documents.columns if keep is None else keep) if c != "score"]
    source = documents.select(*[c for c in keep if c != "text"], "text")
    names = [c for c in source.columns if c in keep]
    schema = source.select(*names).withColumn("score", F.lit(0.0)).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for a, b in slices(batch["text"], SLICE):
                part = batch.slice(a, b - a)
                row, feature, value = features.rows(part["text"], w[:-1] != 0)
                total = np.bincount(row, w[feature] * value, b - a) + w[-1]
                p = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(p)], [*names, "score"])

    return source.mapInArrow(apply, schema)


def in_fold(column: str, folds: int, fold: int) -> Column:
    """True for ids whose CRC-32 (of the id as text) leaves ``fold``; false for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def scored_with_fold(spark: SparkSession, data_dir: str, label: str, folds: int, held: int, threshold: float, features: Features, settings: Ftrl) -> DataFrame:
    """Fit on the labels outside the held-out fold, then score the whole table."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    weights = fit(documents, labels, label, ~in_fold("doc_id", folds, held), features, settings)
    return score(documents, weights, features, ["doc_id"]).select(
        "doc_id", in_fold("doc_id", folds, held).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
