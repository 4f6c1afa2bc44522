"""Test partition pruning for small batches by making all unaffected partitions unreadable."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seekerlens.incremental.events import AppendedEvents, CorrectedEvents
from seekerlens.incremental.retention import RestatedRetention
from seekerlens.sources import schemas
from seekerlens.streaming.alerts import GhostingAlerts
from seekerlens.streaming.feed import DailyUniqueEvents
from seekerlens.streaming.metrics import FunnelMetrics, WeeklyActiveApplicants
from seekerlens.streaming.visits import UserVisits
from tests.support import (
    make_delivery,
    make_event,
    create_deliveries_df,
    offset_timestamp,
    collect_single_record,
    raw,
    create_staged_events_df,
    unreadable,
)

HISTORICAL_EVENTS = [
    make_event(f"user{i}", event_type, offset_timestamp("2024-01-01", days=i))
    for i in range(80)
    for event_type in ("session_start", "job_apply")
]
NEW_EVENT = make_event("user40", "job_apply", "2024-02-10 00:10:00")


def deliveries(spark, events):
    return create_deliveries_df(
        spark,
        (
            make_delivery(n, event["created_at"], event)
            for n, event in enumerate(events)
        ),
    )


def list_other_partition_files(spark, table, table_dir):
    """List the table's files outside the `NEW_EVENT` partition; assert they are at least 80%."""
    event_df = create_staged_events_df(spark, [NEW_EVENT]).withColumn(
        "week", F.expr("unix_date(event_date) div 7")
    )
    target_partition = (
        f"part={collect_single_record(event_df.select(table.part))['part']}"
    )
    files = list(Path(table_dir).rglob("*.parquet"))
    other_files = [file for file in files if file.parent.name != target_partition]
    assert len(files) > len(other_files) >= 0.8 * len(files)
    return other_files


@pytest.mark.parametrize(
    ("job", "attribute", "folder"),
    [
        (FunnelMetrics, "table", "aggregate"),
        (WeeklyActiveApplicants, "table", "aggregate"),
        (GhostingAlerts, "table", "aggregate"),
        (UserVisits, "visits", "visits"),
        (DailyUniqueEvents, "seen", "seen_events"),
    ],
)
def test_streaming_batch_prunes_partitions(spark, tmp_path, job, attribute, folder):
    create_input = deliveries if job.input_schema == schemas.DELIVERIES_SCHEMA else raw
    job(spark, str(tmp_path)).backfill([create_input(spark, HISTORICAL_EVENTS)])
    resumed_job = job(spark, str(tmp_path))
    table = getattr(resumed_job, attribute)
    with unreadable(list_other_partition_files(spark, table, tmp_path / folder)):
        resumed_job.backfill([create_input(spark, [NEW_EVENT])])
    assert table.upserted(1).count() == 1


@pytest.mark.parametrize(
    ("job", "attribute", "folder"),
    [
        (CorrectedEvents, "table", "events_by_id"),
        (RestatedRetention, "days", "active_days"),
    ],
)
def test_incremental_batch_prunes_partitions(spark, warehouse, job, attribute, folder):
    job(warehouse).start_from(raw(spark, HISTORICAL_EVENTS))
    table = getattr(job(warehouse), attribute)
    with unreadable(
        list_other_partition_files(spark, table, f"{warehouse.root}/{folder}")
    ):
        job(warehouse).merge(0, deliveries(spark, [NEW_EVENT]))
    assert table.upserted(0).count() == 1


def test_append_reads_one_id_bucket_and_no_event_files(spark, warehouse):
    events = AppendedEvents(warehouse)
    events.start_from(raw(spark, HISTORICAL_EVENTS))
    events.merge(0, deliveries(spark, HISTORICAL_EVENTS[:1]))
    other_bucket_files = list_other_partition_files(
        spark, events.ids(), f"{warehouse.root}/event_ids"
    )
    with unreadable(
        [*other_bucket_files, *Path(warehouse.path(events.TABLE)).rglob("*.parquet")]
    ):
        AppendedEvents(warehouse).merge(1, deliveries(spark, [NEW_EVENT]))
    assert events.read().count() == len(HISTORICAL_EVENTS) + 1
