"""Streaming jobs survive a stop and restart and end equal to the batch result."""

import tempfile

from tests.tables import action, payment, ts, user, write_tables
from unitecon import jobs
from unitecon.streaming import jobs as stream_jobs


def _log_parts():
    first = [action(i, 1 + i % 3, ts("01-02", f"{i % 24:02d}:00"), "text", "subscription", 0.01 * i) for i in range(1, 9)]
    # Copies of earlier rows and late rows arrive in the second part, plus rows lacking keys.
    second = first[:3] + [
        action(20, 2, ts("01-01", "05:00"), "picture_audio", None, None, arrived=ts("01-04")),
        action(21, 4, ts("01-03", "06:30"), "Text", "package", 0.0),
        (None, 2, ts("01-03"), "text", "gift", 0.5, "m", None, None, ts("01-03")),
        (22, None, ts("01-03"), "text", "gift", 0.5, "m", None, None, ts("01-03")),
    ]
    return first, second


def _folder_with_log(spark, parts):
    folder = write_tables(spark, {
        "user_sources": [user(1, "ads"), user(2, "seo"), user(2, "ads"), user(3, None)],
        "income_ledger": [payment(1, 1, "package", "Text", 200.0, "RUB"), payment(1, 1, "package", "Text", 200.0, "RUB"),
                          payment(2, 2, "subscription", "basic", 80.0, "XTR")],
    })
    log_dir = f"{folder}/paid_actions.parquet"
    schema = spark.read.parquet(log_dir).schema
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite" if n == 0 else "append").parquet(log_dir)
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_resumes_without_loss_or_repeats(spark):
    first, second = _log_parts()
    work = tempfile.mkdtemp(prefix="unitecon-stream-")
    folder = _folder_with_log(spark, [first])
    partial = stream_jobs.ingest_paid_actions(spark, folder, work_dir=work)
    assert partial.count() == len(first)
    schema = spark.read.parquet(f"{folder}/paid_actions.parquet").schema
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{folder}/paid_actions.parquet")
    result = stream_jobs.ingest_paid_actions(spark, folder, work_dir=work)
    batch = jobs.Tables(spark, folder).raw("paid_actions").where(
        "action_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL").distinct()
    assert _rows(result) == _rows(batch)
    quarantined = spark.read.parquet(f"{work}/quarantine").collect()
    assert sorted(r.reason for r in quarantined) == ["missing action_id", "missing user_id"]


def test_live_reports_equal_batch_after_restart(spark):
    first, second = _log_parts()
    folder = _folder_with_log(spark, [first, second])
    for live, batch in [
        (stream_jobs.streaming_daily_active_users, jobs.daily_active_users),
        (stream_jobs.streaming_api_cost_by_hour, None),
        (stream_jobs.streaming_revenue_by_source, jobs.revenue_by_source),
    ]:
        work = tempfile.mkdtemp(prefix="unitecon-stream-")
        once = live(spark, folder, work_dir=work, max_files_per_trigger=1)
        again = live(spark, folder, work_dir=work, max_files_per_trigger=1)
        assert _rows(once) == _rows(again)
        if batch is not None:
            assert _rows(once) == _rows(batch(spark, folder))
    hourly = {(r.window_start, r.action_type): (r.actions, r.cost_usd)
              for r in stream_jobs.streaming_api_cost_by_hour(spark, folder).collect()}
    assert hourly[(ts("01-01", "05:00"), "picture_audio")] == (1, 0.0)
    # Ten distinct actions plus the two rows lacking a user or an id: every user counts here.
    assert sum(a for a, _ in hourly.values()) == 12
