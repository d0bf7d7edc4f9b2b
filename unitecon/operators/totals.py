"""Per-key aggregates plus a subtotal row over all keys, in one aggregation.

``with_total`` groups by grouping sets ``(key, *by)`` and ``(*by)`` and labels the
subtotal rows with the subtotal label through ``grouping(key)``, so a stored NULL
can never be mistaken for the subtotal.  Distinct counts are recomputed for the
subtotal (a user listed under two sources counts once there); Spark plans this
as one ``Expand`` feeding a partial and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions import sql_string
from unitecon.settings import DEFAULTS, Settings


def user_count(key: str = "source", where: str | None = None) -> Column:
    """Distinct users per group and in the subtotal, without a distinct aggregate.

    Valid when the rows hold at most one row per user and group (after a per-user
    reduction) and carry the ``primary`` flag of the user-source pairs: a group
    counts its rows, the subtotal counts each user once through the one row
    flagged primary.  ``where`` is an optional SQL condition on the rows.
    """
    cond = "true" if where is None else f"({where})"
    return F.expr(f"CASE WHEN grouping({key}) = 1 THEN count_if({cond} AND primary) ELSE count_if({cond}) END")


def with_total(
    df: DataFrame,
    aggs: Sequence[Column],
    key: str = "source",
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    by = list(by)
    grouped = df.groupingSets([[key, *by], by], key, *by).agg(*aggs, F.expr(f"grouping({key}) AS _subtotal"))
    label = f"CASE WHEN _subtotal = 1 THEN {sql_string(settings.total_label)} ELSE {key} END AS {key}"
    return grouped.selectExpr(*[label if c == key else c for c in grouped.columns if c != "_subtotal"])
