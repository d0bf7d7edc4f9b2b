"""Load the input tables of one data folder with their declared schemas.

``<data_dir>/<table>.parquet`` holds each table.  :class:`Tables` validates the
stored schema, keeps only the declared columns (so Parquet column pruning and
filter pushdown still apply) and offers the de-duplicated views the reports use:
one row per action, period, payment, campaign entry and distinct link attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitecon.settings import DEFAULTS, Settings
from unitecon.sources.files import one_file_per_schema
from unitecon.sources.schemas import KEYS, SCHEMAS, check_schema
from unitecon.sources.snapshot import committed_versions

# Tables that a report's date range applies to.
DATED = ("paid_actions", "income_ledger")

# Stored schemas by (path, modification time, size): a table is inferred once
# per version of its files, not once per job.
_STORED: dict[tuple, T.StructType] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _version_key(spark: SparkSession, path: str) -> tuple | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    return (path, status.getModificationTime(), status.getLen())


def stored_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The schema stored in a Parquet table, read once per version of its files.

    Every file must hold the columns declared for ``name`` with their types: a file that
    lacks one would otherwise read as if its rows had no value there.
    """
    key = _version_key(spark, path)
    if key is None or key not in _STORED:
        table = spark.read.parquet(path)
        check_schema(name, table.schema)
        if len(table.inputFiles()) > 1:
            for file in one_file_per_schema(table):
                check_schema(name, spark.read.parquet(file).schema)
        if key is None:
            return table.schema
        _STORED[key] = table.schema
    return _STORED[key]


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table, failing on schema drift, with only declared columns."""
    stored = stored_schema(spark, path, name)
    check_schema(name, stored)
    df = spark.read.schema(stored).parquet(path)
    return df.select(*[f.name for f in SCHEMAS[name].fields])


def one_per_key(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Keep one row per key value; rows sharing a key are copies of one fact.

    With ``columns`` (the columns the caller reads), copies are removed over the
    key and those columns only.  Every column of a copy is alike, so this keeps
    the same rows, and Spark plans it as a hash aggregate grouped on all of them
    (map-side combine, skipped when it does not reduce), reading only those
    columns.  Without ``columns`` it keeps the whole row; Spark then carries the
    other columns in ``first`` buffers, which turns a table with string columns
    into a sort-based aggregate.  Either way a key repeated in a third of all
    rows shrinks to one row per map task before the shuffle.
    """
    if columns is not None:
        return df.select(key, *[c for c in columns if c != key]).distinct()
    return df.dropDuplicates([key])


class Tables:
    """Lazily loaded inputs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.settings = settings
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with declared columns only, in the settings' date range."""
        if name not in self._raw:
            df = read_declared(self.spark, self._path(name), name)
            if name in DATED and self.settings.since:
                df = df.where(F.col("datetime") >= F.lit(self.settings.since).cast("timestamp_ntz"))
            if name in DATED and self.settings.until:
                df = df.where(F.col("datetime") < F.lit(self.settings.until).cast("timestamp_ntz"))
            self._raw[name] = df
        return self._raw[name]

    def _path(self, name: str) -> str:
        folder = self.settings.loaded.get(name)
        if folder is None:
            return table_path(self.data_dir, name)
        versions = committed_versions(self.spark, folder)
        return f"{folder.rstrip('/')}/{versions[-1]}" if versions else folder

    def _one_per_key(self, df: DataFrame, name: str, columns: list[str] | None) -> DataFrame:
        if name not in self.settings.loaded:
            return one_per_key(df, KEYS[name], columns)
        return df if columns is None else df.select(*columns)

    def unique(self, name: str) -> DataFrame:
        """The table with one row per key (fact tables) or as stored (others)."""
        df = self.raw(name)
        return self._one_per_key(df, name, None) if name in KEYS else df

    def unique_where(self, name: str, condition, columns: list[str] | None = None) -> DataFrame:
        """Rows matching ``condition``, one per key (only ``columns`` and the key,
        if given).

        Copies share every column, so filtering before removing copies keeps the
        same rows, and the filter reaches the Parquet scan instead of waiting
        for the de-duplication shuffle.
        """
        return self._one_per_key(self.raw(name).where(condition), name, columns)

    def unique_columns(self, name: str, columns: list[str]) -> DataFrame:
        """One row per key of a fact table, holding the key and ``columns`` only."""
        return self._one_per_key(self.raw(name), name, columns)

    @property
    def user_sources(self) -> DataFrame:
        return self.raw("user_sources")

    @property
    def actions(self) -> DataFrame:
        return self.unique("paid_actions")

    @property
    def periods(self) -> DataFrame:
        # Jobs read five of the six columns, so copies are removed over whole rows
        # (a hash aggregate) rather than carrying strings in aggregate buffers.
        return self.unique_columns("user_subscriptions", self.raw("user_subscriptions").columns)

    @property
    def payments(self) -> DataFrame:
        return self.unique("income_ledger")

    @property
    def campaigns(self) -> DataFrame:
        return self.unique("ad_campaigns")

    @property
    def links(self) -> DataFrame:
        return self.raw("referral_program")

    @property
    def attempts(self) -> DataFrame:
        """Referral link attempts with exact repeated rows removed."""
        return self.raw("referral_actions").distinct()

    @property
    def assumptions(self) -> DataFrame:
        return self.raw("source_assumptions")
