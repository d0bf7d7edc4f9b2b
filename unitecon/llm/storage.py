"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.sources.workspace import checkpoint_root, new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and return it as read from there.

    Later steps then start from the written table, so losing an executor repeats
    nothing before it.  A join with the table also shuffles both of its sides,
    which lets adaptive execution split a key that many rows share.
    """
    folder = new_work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(rows: DataFrame) -> DataFrame:
    """The rows of a stored table with a unique number ``__row`` that stays the same.

    It is made of the row's file and its place there, so reading the table again gives the
    same numbers also after executors have come or gone and files are split differently.
    Only a few bytes for each file of the table are broadcast.
    """
    spark, file = rows.sparkSession, F.xxhash64("_metadata.file_path")
    files = sorted(r[0] for r in rows.select(file).distinct().collect())
    # An Arrow table reaches the executors without Python processes of its own.
    order = spark.createDataFrame(pa.table({"__file": pa.array(files, pa.int64()), "__order": pa.array(range(len(files)), pa.int64())}))
    keep = [c for c in rows.columns if c != "__row"]
    placed = rows.select(*keep, file.alias("__file"), F.col("_metadata.row_index").alias("__at"))
    return placed.join(F.broadcast(order), "__file").select(*keep, F.shiftleft("__order", 40).bitwiseOR(F.col("__at")).alias("__row"))


def text_store(documents: DataFrame) -> DataFrame:
    """The rows with a unique ``__row`` and the text compressed in ``__text``.

    Dealt out by ``__row`` and checkpointed, so any number of later joins on
    ``__row`` move only their own small side and never the texts.  A null text is
    stored as an empty one; the column ``text`` itself is dropped.
    """
    keep = [c for c in documents.columns if c not in ("text", "__row", "__text")]
    rows = numbered(documents).select(*keep, "__row", F.coalesce("text", F.lit("")).alias("__text"))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py().encode("utf-8", "surrogatepass") for t in batch["__text"])
            packed = pa.array([pack(t) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], batch.schema.names)

    return by_row(rows.mapInArrow(shrink, rows.withColumn("__text", F.lit(b"")).schema))


def by_row(df: DataFrame) -> DataFrame:
    """Dealt out by ``__row`` and checkpointed: joins on ``__row`` leave it in place.

    Spark remembers how a checkpoint is partitioned only if its plan was fixed in
    advance, so adaptive execution pauses for this one step.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "__row").checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def pack(text: bytes) -> bytes:
    return len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)


def unpack(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""
