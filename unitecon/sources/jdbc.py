"""Reading the operational database over JDBC into the Parquet layout the jobs use.

The reports were first run against the bot's operational database.  Here the
tables are pulled with partitioned JDBC reads (``num_partitions`` parallel range
queries on a numeric key) and written once as ``<out_dir>/<table>.parquet``, so
every job then reads columnar files with pruning and pushdown instead of
querying the live database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitecon.sources.schemas import BASE_TABLES, KEYS, SCHEMAS, SchemaDriftError


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    db_table: str | None = None,
    properties: dict | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """One input table over JDBC with the declared columns, split into ranges of
    its key when the table has one (bounds are read from the table first).
    Fails when a declared column is missing."""
    db_table = db_table or name
    props = dict(properties or {})
    key = KEYS.get(name) or ("user_id" if "user_id" in SCHEMAS[name].fieldNames() else None)
    if key:
        bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {db_table}) b",
                                 properties=props).first()
        if bounds and bounds.lo is not None:
            df = spark.read.jdbc(url, db_table, column=key, lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
                                 numPartitions=num_partitions, properties=props)
        else:
            df = spark.read.jdbc(url, db_table, properties=props)
    else:
        df = spark.read.jdbc(url, db_table, properties=props)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in df.columns]
    if missing:
        raise SchemaDriftError(f"table {name}: missing column(s) {', '.join(missing)}")
    # Database types (numeric, timestamp with or without zone) become the declared ones.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def export_tables(
    spark: SparkSession,
    url: str,
    out_dir: str,
    names: tuple[str, ...] = (*BASE_TABLES, "source_assumptions"),
    table_names: dict[str, str] | None = None,
    properties: dict | None = None,
    num_partitions: int = 64,
) -> None:
    """Copy the input tables from the database to ``<out_dir>/<table>.parquet``."""
    for name in names:
        db_table = (table_names or {}).get(name, name)
        df = read_jdbc(spark, url, name, db_table, properties, num_partitions)
        df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
