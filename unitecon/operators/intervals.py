"""Interval join: match timestamped events to the periods that contain them.

An event matches every period of the same key (user) whose closed range
``[start, end]`` holds its timestamp; a period with a NULL end or an end before
its start holds nothing.  A plain equi-join on the user would send all events of
one heavy user to one task, so both sides also carry a time bucket: each period
is spread over the few ``bucket_days``-wide buckets it touches and each event
falls in exactly one, so every (event, period) pair meets exactly once and a
heavy user's events spread over many join keys.  Adaptive execution splits any
bucket that is still too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions import bucket_index


def spread_over_buckets(periods: DataFrame, start: str, end: str, bucket_days: int) -> DataFrame:
    """Valid periods, one row per time bucket they touch, in column ``_bucket``."""
    valid = periods.where(F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    buckets = F.sequence(bucket_index(start, bucket_days), bucket_index(end, bucket_days))
    return valid.withColumn("_bucket", F.explode(buckets))


def within_periods(
    events: DataFrame,
    periods: DataFrame,
    ts: str,
    start: str,
    end: str,
    key: str = "user_id",
    how: str = "inner",
    bucket_days: int = 7,
) -> DataFrame:
    """Events joined to containing periods of the same ``key``.

    ``how`` is ``inner`` (one row per event and containing period, columns of
    both sides, the key once), ``left_semi`` (events inside at least one period,
    each once) or ``left_anti`` (events inside none).  Column names other than
    ``key`` must differ between the sides.
    """
    ev = events.withColumn("_bucket", bucket_index(ts, bucket_days))
    pe = spread_over_buckets(periods, start, end, bucket_days).withColumnRenamed(key, "_period_key")
    cond = (
        (ev[key] == pe["_period_key"])
        & (ev["_bucket"] == pe["_bucket"])
        & (ev[ts] >= pe[start])
        & (ev[ts] <= pe[end])
    )
    joined = ev.join(pe, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_bucket")
    return joined.drop(pe["_bucket"]).drop(ev["_bucket"]).drop("_period_key")
