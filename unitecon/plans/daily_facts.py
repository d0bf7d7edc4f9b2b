"""A table of daily figures per source that loads keep up to date.

Dashboards add up its rows for any date range instead of reading the raw logs.  Three
folders below the table's own make a load cheap:

* ``entries`` keeps, by month, only what the figures need of each action, payment and
  advertising entry.  A load compares its rows with the same months there, so a fact
  that arrives twice counts once.
* ``pairs`` keeps the users' sources.  A user who appears, or gets another source, after
  their facts were loaded brings those days up to date too.
* ``days`` holds the figures.  A load adds the days it touched as a whole, in one file
  per day, and the newest rows of a day count.  Nothing is rewritten or removed.

Figures are written first and the facts behind them last.  A load that breaks off is
therefore made good by running it again.
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitecon.functions.columns import MONEY
from unitecon.plans.sql_base import msum, statement
from unitecon.sources.snapshot import committed_versions, path_exists, read_snapshot, write_snapshot
from unitecon.sources.workspace import materialize

ENTRY = f"month date, day date, kind string, id long, user_id long, campaign string, amount {MONEY}"
PAIR = "user_id long, source string, first_seen timestamp_ntz"
DAY = "source string, day date, new_users long, actions long, api_cost_usd double, payments long, income_usd double, ad_spend_usd double, ad_entries long, loaded long"
# Tasks that write days, and parts in which the entries of a month are written.
WRITERS = 64
COUNTS = ["new_users", "actions", "payments", "ad_entries"]
COLUMNS = ["source", "day", "new_users", "actions", "api_cost_usd", "payments", "income_usd", "ad_spend_usd"]


def entries(actions: DataFrame, usd: DataFrame, campaigns: DataFrame) -> DataFrame:
    """What the figures need of every action, payment and advertising entry, each once.

    Copies are removed kind by kind: Spark merges that with the removal of copies in the
    tables below into one shuffle, which it cannot do across the union.
    """

    def part(df: DataFrame, kind: str, key: str, day: str, amount: str, who: str) -> DataFrame:
        # Amounts equal as money are copies.  Until those are gone they stay doubles, which take a third of a decimal's room.
        once = df.selectExpr(f"to_date({day}) AS day", f"{key} AS id", who, f"round({amount}, 10) AS usd").distinct()
        return once.selectExpr("*", "trunc(day, 'month') AS month", f"'{kind}' AS kind", f"CAST(usd AS {MONEY}) AS amount").drop("usd")

    users = part(actions, "action", "action_id", "datetime", "cost", "user_id").unionByName(
        part(usd, "payment", "payment_id", "datetime", "income_usd", "user_id"))
    spend = part(campaigns, "spend", "entry_id", "spend_date", "total_cost", "campain_name AS campaign")
    return users.unionByName(spend, allowMissingColumns=True)


def figures(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The daily figures per source of ``facts`` (entries) and ``pairs``.

    Facts shrink to one row per user and day before they meet the users' sources.
    """

    def of(kind: str, value: str) -> str:
        return f"CASE WHEN kind = '{kind}' THEN {value} END"

    per_user = facts.where("kind <> 'spend'").groupBy("user_id", "day").agg(
        *(F.expr(f"count({of(kind, '1')}) AS {kind}s") for kind in ("action", "payment")),
        *(F.expr(f"sum({of(kind, 'amount')}) AS {kind}_usd") for kind in ("action", "payment")),
    )
    used = per_user.join(pairs.select("user_id", "source"), "user_id")
    spend = facts.where("kind = 'spend'").join(pairs.select(F.col("source").alias("campaign")).distinct(), "campaign", "left_semi")
    parts = [
        used.selectExpr("source", "day", "actions", "action_usd", "payments", "payment_usd"),
        spend.selectExpr("campaign AS source", "day", "amount AS spend_usd", "1L AS ad_entries"),
        pairs.selectExpr("source", "to_date(first_seen) AS day", "1L AS new_users"),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)

    def count(column: str) -> str:
        return f"coalesce(sum({column}), 0L) AS {column}"

    def usd(column: str, name: str) -> str:
        return f"coalesce(CAST(sum({column}) AS DOUBLE), 0D) AS {name}"

    return rows.groupBy("source", "day").agg(*map(F.expr, (
        count("new_users"), count("actions"), usd("action_usd", "api_cost_usd"), count("payments"),
        usd("payment_usd", "income_usd"), usd("spend_usd", "ad_spend_usd"), count("ad_entries"),
    )))


def load(spark: SparkSession, facts: DataFrame, pairs: DataFrame, root: str) -> bool:
    """Bring the table below ``root`` up to date with more entries and pairs.

    ``facts`` holds each entry once.  Entries and pairs may repeat, or come later than,
    what is already loaded.  Returns whether any day changed; if none did, nothing is
    written.  Run one load of a table at a time.
    """
    kept = _stored(spark, f"{root}/entries", ENTRY)
    old = read_snapshot(spark, f"{root}/pairs") if committed_versions(spark, f"{root}/pairs") else spark.createDataFrame([], PAIR)
    arrived = materialize(facts.select(*kept.columns))
    same_days = kept.where(_within(_days(arrived)))
    # Days loaded for the first time have nothing to compare with.
    new = arrived if same_days.isEmpty() else materialize(
        arrived.join(same_days.select("day", "kind", "id"), ["day", "kind", "id"], "left_anti"))

    columns = ["user_id", "source", "first_seen"]
    seen = old.select(*columns, F.col("first_seen").alias("was")).unionByName(pairs.select(*columns), allowMissingColumns=True)
    merged = materialize(seen.groupBy("user_id", "source").agg(F.min("first_seen").alias("first_seen"), F.min("was").alias("was")))
    changed = merged.where("was IS NULL OR first_seen < was")
    # Facts that were loaded before their user or campaign was known under a source.
    late = changed.where("was IS NULL")
    waiting = kept.join(late.select("user_id").distinct(), "user_id", "left_semi").select("day")
    waiting = waiting.unionByName(kept.join(late.select(F.col("source").alias("campaign")).distinct(), "campaign", "left_semi").select("day"))
    moved = changed.select(F.explode(F.array(F.to_date("first_seen"), F.to_date("was"))).alias("day"))
    touched = _days(new.select("day").unionByName(waiting).unionByName(moved))
    if not touched:
        return False

    now = figures(kept.unionByName(new).where(_within(touched)), merged).where(F.col("day").isin(touched))
    # A row without a source stands for a day that has lost all its figures.
    marks = spark.createDataFrame([(d,) for d in touched], "day date")
    now = now.unionByName(marks, allowMissingColumns=True).withColumn("loaded", F.lit(time.time_ns()))
    now.repartition(min(len(touched), WRITERS), "day").write.partitionBy("day").mode("append").parquet(f"{root}/days")
    new.repartition("month", F.pmod("id", F.lit(WRITERS))).write.partitionBy("month").mode("append").parquet(f"{root}/entries")
    if not changed.isEmpty():
        write_snapshot(merged.select(*columns), f"{root}/pairs")
    return True


def read(spark: SparkSession, root: str, since: date | None = None, until: date | None = None) -> DataFrame:
    """The daily figures from ``since`` on and before ``until``; other days are not read."""
    days = _stored(spark, f"{root}/days", DAY)
    if since:
        days = days.where(F.col("day") >= F.lit(since))
    if until:
        days = days.where(F.col("day") < F.lit(until))
    newest = F.max("loaded").over(Window.partitionBy("day"))
    current = days.withColumn("newest", newest).where("loaded = newest AND source IS NOT NULL")
    return current.where(" + ".join(COUNTS) + " > 0").select(*COLUMNS)


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def _within(days: list[date]) -> Column:
    """Entries of these days, reading only their months."""
    return F.col("month").isin(sorted({d.replace(day=1) for d in days})) & F.col("day").isin(days)


def _days(df: DataFrame) -> list[date]:
    """The calendar days in ``df``: a few hundred for each year of data."""
    return sorted(r["day"] for r in df.select("day").where("day IS NOT NULL").distinct().collect())


DAILY_SOURCE_FACTS_SQL = statement(
    """
    rows AS (
        SELECT source, CAST(first_seen AS DATE) AS day, 1 AS new_users, 0 AS actions, NULL AS cost, 0 AS payments,
               NULL AS income, NULL AS spend FROM pairs
        UNION ALL
        SELECT source, CAST(datetime AS DATE), 0, 1, cost, 0, NULL, NULL FROM actions JOIN pairs USING (user_id)
        UNION ALL
        SELECT source, CAST(datetime AS DATE), 0, 0, NULL, 1, income_usd, NULL FROM usd JOIN pairs USING (user_id)
        UNION ALL
        SELECT campain_name, spend_date, 0, 0, NULL, 0, NULL, total_cost FROM campaigns
        WHERE campain_name IN (SELECT source FROM pairs)
    )
    """,
    final=f"""
    SELECT source, day, sum(new_users)::BIGINT AS new_users, sum(actions)::BIGINT AS actions,
           coalesce({msum('cost')}, 0) AS api_cost_usd, sum(payments)::BIGINT AS payments,
           coalesce({msum('income')}, 0) AS income_usd, coalesce({msum('spend')}, 0) AS ad_spend_usd
    FROM rows GROUP BY source, day
    """,
)
