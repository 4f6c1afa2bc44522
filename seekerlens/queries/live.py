"""Incremental and streaming jobs, backfilled from the recorded event log and delivery feed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seekerlens.incremental.events import (
    AppendedEvents,
    CorrectedEvents,
    compare_monthly_counts,
    count_by_month,
)
from seekerlens.incremental.retention import RestatedRetention
from seekerlens.incremental.summary import IncrementalUserSummary
from seekerlens.plans.lineage import materialize, new_work_folder
from seekerlens.queries import inputs
from seekerlens.sources.replay import in_any_order, in_order_of_receipt
from seekerlens.streaming import feed, metrics
from seekerlens.streaming.alerts import GhostingAlerts
from seekerlens.streaming.job import StreamJob, choose_state_partitions
from seekerlens.streaming.visits import UserVisits

MERGE_BATCHES = 2
STREAM_BATCHES = 3


def upsert_event_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, redelivered and corrected feed events into a table keyed by event ID."""
    table = CorrectedEvents(inputs.new_warehouse(spark))
    return table.backfill(
        inputs.raw_events(spark, data_dir),
        _load_feed_batches(spark, data_dir, MERGE_BATCHES),
    )


def append_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new feed events to the monthly staging table and return row count growth by month."""
    table = AppendedEvents(inputs.new_warehouse(spark))
    raw_events = inputs.raw_events(spark, data_dir)
    table.start_from(raw_events)
    counts_before = materialize(count_by_month(table.for_counts().read()))
    table.backfill(raw_events, _load_feed_batches(spark, data_dir, MERGE_BATCHES))
    growth = compare_monthly_counts(
        counts_before, count_by_month(table.for_counts().read())
    )
    # The counts run in a separate session, so recreate the monthly rows in the caller's session.
    return spark.createDataFrame(growth.toArrow())


def incremental_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored user summary using only the feed."""
    table = IncrementalUserSummary(inputs.new_warehouse(spark))
    return table.backfill(
        inputs.raw_events(spark, data_dir),
        _load_feed_batches(spark, data_dir, MERGE_BATCHES),
    )


def restate_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update published retention from the feed and return the cells that changed."""
    table = RestatedRetention(inputs.new_warehouse(spark))
    table.backfill(
        inputs.raw_events(spark, data_dir), [inputs.deliveries(spark, data_dir)]
    )
    return table.changes_since(0)


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each delivery into staging exactly once, quarantining invalid rows."""
    return _stream_deliveries(feed.StageEvents, spark, data_dir)


def stream_daily_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deduplicated daily counts per event type, accepting events up to a week late."""
    return _stream_deliveries(feed.DailyUniqueEvents, spark, data_dir)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed for rejected, malformed, late and future-dated events per hour."""
    return _stream_deliveries(feed.FeedQuality, spark, data_dir)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the feed into visits using a 30-minute inactivity gap."""
    return _stream_deliveries(UserVisits, spark, data_dir)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-user activity from the event stream."""
    return _stream_raw_events(metrics.UserActivity, spark, data_dir)


def stream_funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain strict funnel metrics from the event stream, handling out-of-order events."""
    return _stream_raw_events(metrics.FunnelMetrics, spark, data_dir)


def stream_weekly_active_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the weekly count of users who both searched and applied."""
    return _stream_raw_events(metrics.WeeklyActiveApplicants, spark, data_dir)


def stream_ghosting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for applicants without an invite 72 hours and 7 days after first applying."""
    return _stream_raw_events(GhostingAlerts, spark, data_dir)


def _load_feed_batches(
    spark: SparkSession, data_dir: str, batches: int
) -> list[DataFrame]:
    return in_order_of_receipt(inputs.deliveries(spark, data_dir), batches)


def _stream_deliveries(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return _run_stream_job(
        job, spark, inputs.table_path(data_dir, "event_deliveries"), in_order_of_receipt
    )


def _stream_raw_events(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return _run_stream_job(
        job, spark, inputs.table_path(data_dir, "raw_events"), in_any_order
    )


def _run_stream_job(
    job: type[StreamJob],
    spark: SparkSession,
    location: str,
    cut: Callable[[DataFrame, int], list[DataFrame]],
) -> DataFrame:
    """Stream a table's files directly, or a copy split by `cut` if there are too few to batch."""
    stream = job(spark, new_work_folder(spark, "stream"))
    source_df = spark.read.parquet(location)
    num_files = len(source_df.inputFiles())
    if num_files < STREAM_BATCHES:
        return stream.backfill(cut(source_df, STREAM_BATCHES))
    stream.catch_up(
        location,
        math.ceil(num_files / STREAM_BATCHES),
        choose_state_partitions([source_df]),
    )
    return stream.result()
