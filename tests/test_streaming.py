"""Tests for streaming crash recovery and for corrections to published results from late events."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from seekerlens.queries import inputs, live
from seekerlens.sources import schemas
from seekerlens.streaming.alerts import GhostingAlerts
from seekerlens.streaming.feed import DailyUniqueEvents, FeedQuality, StageEvents
from seekerlens.streaming.metrics import (
    FunnelMetrics,
    UserActivity,
    WeeklyActiveApplicants,
)
from seekerlens.streaming.visits import UserVisits
from tests.support import (
    assert_frames_equal,
    run_reference_sql,
    make_delivery,
    make_event,
    create_deliveries_df,
    raw,
    rows,
    settings,
)

SQL_DEFINITIONS = {
    StageEvents: "staged_deliveries",
    DailyUniqueEvents: "daily_unique_events",
    FeedQuality: "feed_quality",
    UserVisits: "user_visits",
    UserActivity: "user_activity",
    FunnelMetrics: "funnel_metrics",
    WeeklyActiveApplicants: "dated_weekly_applicants",
    GhostingAlerts: "ghosting_alerts",
}


def simulate_crash_before_commit(root, batch):
    """Delete the checkpoint commit files for `batch` to simulate a crash between write and commit."""
    commit_files = list(Path(root).glob(f"progress/*/commits/{batch}"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_batch_replay_causes_no_data_loss_or_duplicates(
    spark, tmp_path, awkward_dir, job
):
    table = (
        "event_deliveries"
        if job.input_schema == schemas.DELIVERIES_SCHEMA
        else "raw_events"
    )
    source_df = inputs.table(spark, awkward_dir, table)
    root = str(tmp_path / "job")
    landing_dir = str(tmp_path / "landing")

    source_df.filter("pmod(hash(*), 3) > 0").repartition(2).write.parquet(landing_dir)
    job(spark, root).catch_up(landing_dir, max_files=1)
    simulate_crash_before_commit(root, batch=1)
    source_df.filter("pmod(hash(*), 3) = 0").write.mode("append").parquet(landing_dir)
    job(spark, root).catch_up(landing_dir, max_files=1)

    assert_frames_equal(
        job(spark, root).result(), run_reference_sql(awkward_dir, SQL_DEFINITIONS[job])
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = UserActivity(spark, str(tmp_path / "job"))
    (query,) = job.start(str(landing_dir), interval="100 milliseconds")
    try:
        assert job.result() is None
        for expected_count in (1, 2):
            raw(spark, [make_event("u", "signup", "")]).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
            assert rows(job.result(), "total_events") == [(expected_count,)]
    finally:
        query.stop()


def test_stream_failure_raises_and_leaves_no_active_queries(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Simulate a corrupt Parquet file.
    (landing_dir / "broken.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        StageEvents(spark, str(tmp_path / "job")).catch_up(str(landing_dir))
    assert not spark.streams.active


def test_incomplete_deliveries_are_quarantined(spark, tmp_path):
    job = StageEvents(spark, str(tmp_path))
    invalid_timestamp_event = make_event("u", "signup", "")
    null_user_event = make_event(None, "signup", "2024-01-01")
    batch = [
        make_delivery(1, "2024-05-01", invalid_timestamp_event),
        make_delivery(2, "2024-05-01", null_user_event),
    ]
    assert rows(
        job.backfill([create_deliveries_df(spark, batch)]), "delivery_id", "event_month"
    ) == [(1, None)]
    assert rows(job.quarantine(), "delivery_id", "missing_columns") == [
        (2, ["user_id"])
    ]


def test_late_event_retracts_funnel_steps(spark, tmp_path):
    def ingest_and_get_step_counts(*steps):
        batch_df = raw(
            spark,
            (
                make_event("u", event_type, f"2024-01-01 {time}")
                for time, event_type in steps
            ),
        )
        funnel_df = FunnelMetrics(spark, str(tmp_path)).backfill([batch_df])
        return [count for _, count in rows(funnel_df, "step_num", "users_reached")]

    ordered_steps = (
        ("09:00", "session_start"),
        ("09:10", "signup"),
        ("09:20", "profile_complete"),
    )
    assert ingest_and_get_step_counts(*ordered_steps) == [1, 1, 1, 0, 0, 0]
    assert ingest_and_get_step_counts(("08:00", "signup")) == [1, 0, 0, 0, 0, 0]


def test_alerts_fire_on_event_time_and_are_retracted_by_late_invite(spark, tmp_path):
    def ingest_and_get_alerts(user_id, event_type, day):
        batch_df = raw(spark, [make_event(user_id, event_type, f"2024-01-{day:02}")])
        alerts_df = GhostingAlerts(spark, str(tmp_path)).backfill([batch_df])
        return [
            (hours, due_at.day)
            for hours, due_at in rows(alerts_df, "mark_hours", "due_at")
        ]

    assert ingest_and_get_alerts("u", "job_apply", 10) == []
    assert ingest_and_get_alerts("other", "job_view", 13) == [(72, 13)]
    assert ingest_and_get_alerts("u", "job_apply", 1) == [(72, 4), (168, 8)]
    assert ingest_and_get_alerts("u", "interview_invite", 8) == [(72, 4)]


def test_late_event_merges_two_visits(spark, tmp_path):
    def ingest_and_get_visits(*times):
        views = (make_event("u", "job_view", f"2024-01-01 {time}") for time in times)
        batch_df = create_deliveries_df(
            spark,
            (make_delivery(n, "2024-05-01", view) for n, view in enumerate(views)),
        )
        return rows(
            UserVisits(spark, str(tmp_path)).backfill([batch_df]),
            "started_at",
            "event_count",
        )

    assert len(ingest_and_get_visits("09:00:00", "10:00:00", "10:30:01")) == 3
    assert ingest_and_get_visits("08:59:00", "09:30:00") == [
        (datetime(2024, 1, 1, 8, 59), 4),
        (datetime(2024, 1, 1, 10, 30, 1), 1),
    ]


def test_multi_file_input_is_streamed_in_place(
    spark, tmp_path, awkward_dir, monkeypatch
):
    log_df = inputs.raw_events(spark, awkward_dir)
    log_df.repartition(5).write.parquet(inputs.table_path(str(tmp_path), "raw_events"))
    root = tmp_path / "work"
    monkeypatch.setattr(live, "new_work_folder", lambda *_: str(root))
    with settings(spark, {"spark.sql.shuffle.partitions": "999"}):
        activity_df = live.stream_user_activity(spark, str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "999"
    assert_frames_equal(activity_df, run_reference_sql(awkward_dir, "user_activity"))
    assert not (root / "landing").exists()
    assert len(list(root.glob("progress/*/commits/[0-9]"))) == live.STREAM_BATCHES
    assert len(list(root.glob("progress/*/state/0/[0-9]*"))) < 999
