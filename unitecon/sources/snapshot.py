"""Versioned snapshot folders that readers never see half written.

``write_snapshot`` writes each result into a new version folder below the
snapshot folder; Spark's job commit creates ``_SUCCESS`` only once every file is
in place.  ``read_snapshot`` reads the newest version that has ``_SUCCESS``, so a
reader sees either the previous or the new complete result.  Older versions
stay in place (they are the earlier results) until the owner of the folder
prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of version folders below ``root`` with a completed write, oldest first."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def write_snapshot(df: DataFrame, root: str, sort_by: list | None = None, single_file: bool = False) -> str:
    """Write ``df`` as the new current version below ``root``; returns its path.

    ``single_file`` suits small results such as one row per source: one task
    writes one file, sorted within it, with no range-partitioning pass.
    """
    version = f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if single_file:
        out = df.coalesce(1)
        out = out.sortWithinPartitions(*sort_by) if sort_by else out
    else:
        out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(version)
    return version


def replace_snapshot(df: DataFrame, root: str, sort_by: list) -> DataFrame:
    """Make ``df``, a small result, the one content of the folder ``root`` and read it back.

    The folder holds a single Parquet file that any reader can open.  The new file is
    written aside and then takes the place of the current one in a single rename, so a
    reader finds the earlier result or the new one.  A copy of the earlier result stays in
    ``_earlier``, which readers of the folder skip.
    """
    spark, current = df.sparkSession, f"{root.rstrip('/')}/snapshot.parquet"
    aside = f"{root.rstrip('/')}/_new-{uuid.uuid4().hex}"
    df.coalesce(1).sortWithinPartitions(*sort_by).write.parquet(aside)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target, fs = _fs(spark, current)
    if fs.exists(target):
        earlier, _ = _fs(spark, f"{root.rstrip('/')}/_earlier/{time.time_ns()}.parquet")
        hadoop.FileUtil.copy(fs, target, fs, earlier, False, conf)
    (written,) = [s.getPath() for s in fs.listStatus(_fs(spark, aside)[0]) if s.getPath().getName().startswith("part-")]
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(fs.makeQualified(written), fs.makeQualified(target), options)
    fs.delete(_fs(spark, aside)[0], True)
    return read_version(spark, root, df, sort_by)


def read_version(spark: SparkSession, version: str, like: DataFrame, sort_by: list | None = None) -> DataFrame:
    """A written version read back with the schema of ``like`` (no inference pass);
    with ``sort_by``, as one partition in that order."""
    df = spark.read.schema(like.schema).parquet(version)
    return df.coalesce(1).sortWithinPartitions(*sort_by) if sort_by else df


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest completed version below ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no completed snapshot below {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{versions[-1]}")
