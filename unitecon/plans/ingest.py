"""Loading raw exports into clean tables: schema checks, the payment ledger
merge, the subscription-period upsert and the referral tables.

Every loader reads with the declared schema and fails on drift.  Rows lacking
their key go to a quarantine table with a reason instead of being dropped
silently.  The payment ledger only grows; the other tables are written as versioned
snapshots (see :mod:`unitecon.sources.snapshot`), so a reader never sees a half-finished
load.  A rerun over the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.sources.schemas import BASE_TABLES
from unitecon.sources.snapshot import committed_versions, path_exists, read_snapshot, write_snapshot
from unitecon.sources.tables import Tables


def scan_tables(tables: Tables, names: tuple[str, ...] = BASE_TABLES) -> DataFrame:
    """Per table: stored rows and rows left after removing exact repeats.

    One aggregation per table: group by every column (NULLs group together),
    then count groups and sum their sizes.
    """
    parts = []
    for name in names:
        df = tables.raw(name)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows")
        ).select(F.lit(name).alias("table_name"), "stored_rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(rows: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantined with a ``reason``) by required checks."""
    reason = None
    for failed, text in checks:
        reason = F.when(failed, F.lit(text)) if reason is None else reason.when(failed, F.lit(text))
    marked = rows.withColumn("reason", reason)
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def _current(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    if committed_versions(spark, root):
        return read_snapshot(spark, root)
    return spark.createDataFrame([], like.schema)


def merge_ledger(spark: SparkSession, incoming: DataFrame, ledger_dir: str, quarantine_dir: str) -> DataFrame:
    """Add payments whose id is not yet in the ledger; returns the ledger.

    The ledger only grows: a load writes the missing payments and nothing else, so running
    it again over the same or an overlapping input leaves the ledger unchanged, and a load
    that broke off is completed by the next one.
    """
    clean, bad = quarantine(incoming, [
        (F.col("payment_id").isNull(), "missing payment_id"),
        (F.col("source_name_user_id").isNull(), "missing payer"),
    ])
    if not bad.isEmpty():
        write_snapshot(bad, quarantine_dir)
    new, known = clean.dropDuplicates(["payment_id"]), path_exists(spark, ledger_dir)
    if known:
        new = new.join(spark.read.schema(clean.schema).parquet(ledger_dir).select("payment_id"), "payment_id", "left_anti")
    if not known or not new.isEmpty():
        new.select(*clean.columns).write.mode("append").parquet(ledger_dir)
    return spark.read.schema(clean.schema).parquet(ledger_dir)


def period_problem() -> Column:
    return (
        F.when(F.col("end_date").isNull(), F.lit("open"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("reversed"))
    )


def upsert_periods(spark: SparkSession, incoming: DataFrame, periods_dir: str, problems_dir: str) -> DataFrame:
    """Upsert periods by id, the latest ``created_at`` winning; returns the table.

    A version that is older than or as old as the stored one changes nothing,
    so reruns are idempotent.  Open and reversed periods are flagged in
    ``problem`` and also written to a side report.
    """
    cols = ["subscription_id", "user_id", "subscription_type", "start_date", "end_date", "created_at"]
    batch = incoming.where(F.col("subscription_id").isNotNull()).select(*cols)
    current = _current(spark, periods_dir, batch.withColumn("problem", F.lit(None).cast("string")))
    if committed_versions(spark, periods_dir):
        stored = current.select("subscription_id", F.col("created_at").alias("_at"), F.lit(True).alias("_known"))
        later = F.col("created_at").isNotNull() & (F.col("_at").isNull() | (F.col("created_at") > F.col("_at")))
        if batch.join(stored, "subscription_id", "left").where(F.col("_known").isNull() | later).isEmpty():
            return current
    both = current.select(*cols, F.lit(1).alias("_stored")).unionByName(batch.withColumn("_stored", F.lit(0)))
    latest = both.groupBy("subscription_id").agg(
        F.max_by(F.struct(*cols[1:]), F.struct("created_at", "_stored")).alias("_row")
    )
    table = latest.select("subscription_id", "_row.*").withColumn("problem", period_problem())
    version = write_snapshot(table, periods_dir)
    result = spark.read.parquet(version)
    write_snapshot(result.where(F.col("problem").isNotNull()), problems_dir)
    return result


def load_referrals(links: DataFrame, attempts: DataFrame, out_dir: str) -> tuple[str, str, str]:
    """Writes the links table, the distinct attempts with their link's owner and
    the attempts on unknown links; returns the three folders."""
    owners = links.select(
        "referal_id", F.col("user_id").alias("owner_user_id"), F.col("datetime").alias("link_created")
    )
    joined = attempts.distinct().join(owners, "referal_id", "left")
    links_dir, attempts_dir, unknown_dir = f"{out_dir}/links", f"{out_dir}/attempts", f"{out_dir}/unknown_links"
    links_v = write_snapshot(links, links_dir)
    attempts_v = write_snapshot(
        joined.select("referal_id", "datetime", "status", "invited_user_id", "owner_user_id", "link_created"),
        attempts_dir,
    )
    unknown = attempts.distinct().join(owners.select("referal_id"), "referal_id", "left_anti")
    unknown_v = write_snapshot(unknown, unknown_dir)
    return links_v, attempts_v, unknown_v


SCAN_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS stored_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in BASE_TABLES
)

INGEST_INCOME_LEDGER_SQL = """
SELECT DISTINCT * FROM income_ledger WHERE payment_id IS NOT NULL AND source_name_user_id IS NOT NULL
"""

INGEST_USER_SUBSCRIPTIONS_SQL = """
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY created_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM user_subscriptions WHERE subscription_id IS NOT NULL)
)
SELECT subscription_id, user_id, subscription_type, start_date, end_date, created_at,
       CASE WHEN end_date IS NULL THEN 'open' WHEN end_date < start_date THEN 'reversed' END AS problem
FROM latest WHERE rn = 1
"""

INGEST_REFERRALS_SQL = """
SELECT a.referal_id, a.datetime, a.status, a.invited_user_id, l.user_id AS owner_user_id,
       l.datetime AS link_created
FROM (SELECT DISTINCT * FROM referral_actions) a LEFT JOIN referral_program l USING (referal_id)
"""
