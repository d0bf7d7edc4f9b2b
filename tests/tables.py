"""Build small input tables in a fresh folder, in the stored layout the jobs read."""

from __future__ import annotations

import datetime as dt
import tempfile

from unitecon.sources.schemas import SCHEMAS


def ts(month_day: str, time: str = "00:00") -> dt.datetime:
    """A 2024 timestamp from 'MM-DD' and 'HH:MM'."""
    return dt.datetime.fromisoformat(f"2024-{month_day} {time}:00")


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table (rows in declared column order) as ``<name>.parquet``;
    tables left out are written empty."""
    folder = folder or tempfile.mkdtemp(prefix="unitecon-test-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def user(uid: int, source: str | None, day: str = "01-01") -> tuple:
    return (uid, source, ts(day), None, None)


def action(aid: int, uid: int, when: dt.datetime, kind: str, paid_by: str | None, cost: float | None,
           arrived: dt.datetime | None = None) -> tuple:
    return (aid, uid, when, kind, paid_by, cost, "model-a", 10, 20, arrived or when)


def period(sid: int, uid: int, tier: str, start: dt.datetime, end: dt.datetime | None,
           created: dt.datetime | None = None) -> tuple:
    return (sid, uid, tier, start, end, created or start)


def payment(pid: int, uid: int, purpose: str | None, details: str, amount: float | None, currency: str | None,
            when: dt.datetime | None = None) -> tuple:
    # A made-up receipt, not a real provider payload.
    return (pid, uid, purpose, details, amount, currency, when or ts("01-05"), '{"receipt": "test"}')
