"""Reading a table as a file stream, and writing complete results as snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from unitecon.sources.schemas import SCHEMAS, check_schema
from unitecon.sources.snapshot import is_directory, write_snapshot
from unitecon.sources.tables import stored_schema, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication state in RocksDB (on local disk, checkpointed),
    unless the session already chose a state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith(_DEFAULT_PROVIDER):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<data_dir>/<name>.parquet`` (a file or a folder of files) as a stream with
    the declared schema; files are taken in arrival order."""
    path = table_path(data_dir, name)
    check_schema(name, stored_schema(spark, path, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has read everything, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_sink(root: str, sort_by: list | None = None):
    """A ``foreachBatch`` function that stores each complete result as the new
    current snapshot below ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, root, sort_by)

    return write
