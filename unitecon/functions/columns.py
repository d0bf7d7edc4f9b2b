"""Column expressions: money, labels, calendar periods and safe ratios.

Money is summed as ``decimal(28,10)`` and turned back into a double, so a sum
does not depend on the order in which rows reach an aggregate and every run
(and every engine) returns the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unitecon.settings import DEFAULTS, Settings

MONEY = "decimal(28,10)"
# Monday 1970-01-05 anchors Monday-aligned week and bucket numbers.
_MONDAY = "1970-01-05"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL instead of an error for 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def sql_double(x: float) -> str:
    """A double literal inside a SQL expression string."""
    return f"CAST({float(x)!r} AS DOUBLE)"


def sql_string(value: str) -> str:
    """A string literal inside a SQL expression string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ratio(numerator: str, denominator: str) -> str:
    """SQL text of :func:`ratio`, for column lists built as ``selectExpr`` strings."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def source_label(stored: Column | str, settings: Settings = DEFAULTS) -> Column:
    """The acquisition source of a stored label: NULL becomes ``unknown``.

    A stored label equal to the subtotal label fails the job, since it would be
    indistinguishable from the subtotal row.
    """
    stored = _col(stored)
    return F.when(
        stored == settings.total_label,
        F.raise_error(F.lit(f"a stored source equals the subtotal label '{settings.total_label}'")),
    ).otherwise(F.coalesce(stored, F.lit(settings.unknown_label)))


def usd_amount(amount: Column | str, currency: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Amount in US dollars: known currencies by their rate, any other worth 0."""
    amount, currency = _col(amount), _col(currency)
    expr = None
    for code, rate in settings.usd_rates:
        value = amount.cast("double") / F.lit(rate)
        expr = F.when(currency == code, value) if expr is None else expr.when(currency == code, value)
    return expr.otherwise(F.lit(0.0))


def week_start(ts: Column | str) -> Column:
    """Monday of the week of a timestamp or date, as a date (no time-zone shift)."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def bucket_index(ts: Column | str, days: int) -> Column:
    """Number of the ``days``-wide, Monday-aligned time bucket holding ``ts``."""
    return F.floor(F.datediff(F.to_date(_col(ts)), F.lit(_MONDAY).cast("date")) / F.lit(days)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; wall-clock values, no time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
