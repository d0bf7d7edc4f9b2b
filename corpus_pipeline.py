"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, from Parquet, and returns documents with
the same columns; the last returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm import linear, lines, near_duplicates, packing, quality, repeats
from unitecon.sources.tables import table_path
from unitecon.sources.workspace import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    weights = linear.fit(docs, labels, "quality", F.lit(True), quality.FEATURES, quality.SETTINGS)
    scored = linear.score(docs, weights, quality.FEATURES)
    return scored.where(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already has."""
    return _sized(lines.drop_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that also stand elsewhere."""
    return _sized(repeats.texts_without_repeats(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences."""
    pieces = packing.tokenize(docs, packing.default_tokenizer())
    return packing.pack(pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long")))


def _sized(docs: DataFrame) -> DataFrame:
    """``n_chars`` again as the length of the text, where the table has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("sequence packing", packed),
]


# Rows hold whole texts or their token ids: Python gets them a few megabytes at a time, and
# stored tables are compressed well.
SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.parquet.compression.codec": "zstd"}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and reread."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return docs
