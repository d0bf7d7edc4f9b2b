"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "user_sources", "paid_actions", "user_subscriptions", "income_ledger",
    "ad_campaigns", "referral_program", "referral_actions", "source_assumptions",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def compare(spark_df, data_dir: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return [f"columns differ: spark {s_cols} duckdb {d_cols}"]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count: spark {len(s_rows)} duckdb {len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   duckdb {b}")
            if len(problems) >= max_report:
                break
    return problems
