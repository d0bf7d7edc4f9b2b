"""Column expressions shared by the reports; all are built-in Spark expressions."""

from unitecon.functions.columns import (
    bucket_index,
    micros_between,
    month_start,
    ratio,
    source_label,
    sql_double,
    sql_ratio,
    sql_string,
    usd_amount,
    week_start,
)

__all__ = [
    "bucket_index", "micros_between", "month_start", "ratio",
    "source_label", "sql_double", "sql_ratio", "sql_string", "usd_amount", "week_start",
]
