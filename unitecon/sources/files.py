"""Files in the folders that all machines of a cluster share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a file or folder in Spark's notation, and its path there."""
    scheme, _, rest = path.partition(":")
    if scheme == "dbfs":  # mounted on every machine of its clusters
        path = "/dbfs/" + rest.lstrip("/")
    elif scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    elif scheme == "file":
        path = "/" + rest.lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


def one_file_per_schema(table: DataFrame) -> list[str]:
    """A Parquet file of ``table`` for each schema that its files are stored with.

    The files' footers are read in parallel; a table without drift has one schema.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = []
            for path in batch["path"].to_pylist():
                system, name = file_system(path)
                with system.open_input_file(name) as f:
                    stored.append(pq.read_schema(f).remove_metadata().to_string())
            yield pa.RecordBatch.from_pydict({"path": batch["path"], "stored": stored})

    spark = table.sparkSession
    files = spark.createDataFrame([(f,) for f in table.inputFiles()], "path string").repartition(spark.sparkContext.defaultParallelism)
    return [r["path"] for r in files.mapInArrow(read, "path string, stored string").groupBy("stored").agg(F.min("path").alias("path")).collect()]
