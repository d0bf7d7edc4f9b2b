"""Streaming jobs: action-log ingestion, live daily active users, hourly API cost
and live revenue by source.

Repeated rows are removed by ``dropDuplicates`` on the row's key with no
watermark: a copy may arrive any time later, so every key seen stays in the
state store (RocksDB by default).  Aggregates run in complete mode without a
watermark, so a row arriving days late still lands in its period; the number of
groups (sources x days, hours x action types, payers) is what the state holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.functions.columns import MONEY
from unitecon.operators import with_total
from unitecon.plans import attribution as attr
from unitecon.plans import revenue as rev
from unitecon.settings import DEFAULTS, Settings
from unitecon.sources.snapshot import read_snapshot
from unitecon.sources.tables import Tables
from unitecon.sources.workspace import new_work_dir
from unitecon.streaming.logs import prefer_rocksdb_state, run_to_end, snapshot_sink, table_stream


def ingest_paid_actions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Appends each action once to the actions table; rows lacking action_id,
    user_id or datetime go to a quarantine table with a reason.

    ``work_dir`` holds the tables and the checkpoints; running again with the
    same folder resumes after the last processed file.
    """
    prefer_rocksdb_state(spark)
    work = work_dir or new_work_dir(spark, "ingest_paid_actions")
    log = table_stream(spark, data_dir, "paid_actions", max_files_per_trigger)
    required = ["action_id", "user_id", "datetime"]
    missing = None
    for c in required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    reason = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required])
    clean = log.where(~missing).dropDuplicates(["action_id"])
    bad = log.where(missing).withColumn("reason", reason)
    queries = [
        clean.writeStream.format("parquet").option("path", f"{work}/actions")
        .option("checkpointLocation", f"{work}/_checkpoints/actions").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", f"{work}/quarantine")
        .option("checkpointLocation", f"{work}/_checkpoints/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        run_to_end(q)
    return spark.read.parquet(f"{work}/actions")


def streaming_daily_active_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Daily active users per source and in total, kept current as the log streams in."""
    prefer_rocksdb_state(spark)
    work = work_dir or new_work_dir(spark, "streaming_daily_active_users")
    pairs = attr.user_source_pairs(Tables(spark, data_dir).user_sources, settings).select("user_id", "source", "primary")
    log = table_stream(spark, data_dir, "paid_actions", max_files_per_trigger)
    seen = log.select("user_id", F.to_date("datetime").alias("day")).dropDuplicates(["user_id", "day"])
    # A user's primary source also stands for the user in the total.
    rows = F.when(F.col("primary"), F.array("source", F.lit(settings.total_label))).otherwise(F.array("source"))
    counts = seen.join(pairs, "user_id").select(F.explode(rows).alias("source"), "day").groupBy("source", "day").agg(F.count(F.lit(1)).alias("active_users"))
    out = f"{work}/daily_active_users"
    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", f"{work}/_checkpoint")
         .foreachBatch(snapshot_sink(out)).trigger(availableNow=True).start())
    run_to_end(q)
    return read_snapshot(spark, out)


def streaming_api_cost_by_hour(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly API cost and actions per action type, each action counted once."""
    prefer_rocksdb_state(spark)
    work = work_dir or new_work_dir(spark, "streaming_api_cost_by_hour")
    log = table_stream(spark, data_dir, "paid_actions", max_files_per_trigger)
    hourly = (
        log.dropDuplicates(["action_id"])
        .groupBy(F.window("datetime", "1 hour").alias("w"), "action_type")
        .agg(F.count(F.lit(1)).alias("actions"), F.sum(F.col("cost").cast(MONEY)).alias("_cost"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action_type", "actions",
            F.coalesce(F.col("_cost").cast("double"), F.lit(0.0)).alias("cost_usd"),
        )
    )
    out = f"{work}/api_cost_by_hour"
    q = (hourly.writeStream.outputMode("complete").option("checkpointLocation", f"{work}/_checkpoint")
         .foreachBatch(snapshot_sink(out)).trigger(availableNow=True).start())
    run_to_end(q)
    return read_snapshot(spark, out)


def streaming_revenue_by_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Revenue by source and total, each payment counted once, kept current.

    The stream keeps running sums per (source, payer); each trigger rolls them up
    to sources and the subtotal, counting payers afresh for the subtotal.
    """
    prefer_rocksdb_state(spark)
    work = work_dir or new_work_dir(spark, "streaming_revenue_by_source")
    pairs = attr.user_source_pairs(Tables(spark, data_dir).user_sources, settings).select("user_id", "source")
    log = table_stream(spark, data_dir, "income_ledger", max_files_per_trigger)
    usd = rev.dollar_payments(log.dropDuplicates(["payment_id"]), settings)
    counts = [f"num_bought_pkg_{s}" for _, s in settings.package_labels] + [
        f"num_bought_tarif_{s}" for _, s in settings.tariff_labels
    ]
    per_payer = usd.join(pairs, "user_id").groupBy("source", "user_id").agg(
        F.sum(F.col("income_usd").cast(MONEY)).alias("_income"),
        F.count(F.lit(1)).alias("_payments"),
        *rev._purchase_counts(settings),
    )
    out = f"{work}/revenue_by_source"

    def roll_up(batch: DataFrame, batch_id: int) -> None:
        summary = with_total(
            batch,
            [
                F.sum("_income").cast("double").alias("total_income"),
                F.sum("_payments").alias("num_paid_times"),
                *[F.sum(c).alias(c) for c in counts],
                F.count_distinct("user_id").alias("num_user_who_pays"),
            ],
            settings=settings,
        )
        snapshot_sink(out)(summary, batch_id)

    q = (per_payer.writeStream.outputMode("complete").option("checkpointLocation", f"{work}/_checkpoint")
         .foreachBatch(roll_up).trigger(availableNow=True).start())
    run_to_end(q)
    return read_snapshot(spark, out)


# DuckDB statements of the final results, computed in one batch.

INGEST_PAID_ACTIONS_SQL = """
SELECT DISTINCT * FROM paid_actions
WHERE action_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL
"""

STREAMING_API_COST_BY_HOUR_SQL = """
WITH a AS (SELECT DISTINCT * FROM paid_actions)
SELECT date_trunc('hour', datetime) AS window_start,
       date_trunc('hour', datetime) + INTERVAL 1 HOUR AS window_end,
       action_type, count(*) AS actions,
       coalesce(CAST(SUM(CAST(cost AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS cost_usd
FROM a GROUP BY 1, 2, 3
"""
