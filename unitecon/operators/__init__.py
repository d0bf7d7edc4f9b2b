"""Relational building blocks the reports share: subtotals, interval joins, graphs."""

from unitecon.operators.intervals import within_periods
from unitecon.operators.totals import user_count, with_total

__all__ = ["user_count", "with_total", "within_periods"]
