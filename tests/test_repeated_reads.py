"""Tests that Parquet footers, table sizes and earlier results are used to avoid redundant scans."""

from pathlib import Path

import pytest

from seekerlens.functions.times import parse_month_prefix
from seekerlens.incremental.events import AppendedEvents, CorrectedEvents
from seekerlens.jobs import deliveries, marts
from seekerlens.queries.live import append_new_deliveries
from seekerlens.sources import folders
from tests.support import (
    make_delivery,
    make_event,
    create_deliveries_df,
    offset_timestamp,
    collect_single_record,
    raw,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    unreadable,
)

EVENT_COUNT = 5_000

# Synthetic data: a duplicate, missing fields, malformed timestamps and a UTC offset that changes the month.
EDGE_CASE_EVENTS = [
    *[make_event("u", "signup", "2024-01-05")] * 2,
    make_event("u", "signup", "2024-01-06", event_id=None),
    make_event(None, "signup", "2024-01-07"),
    make_event("u", "signup", None),
    make_event("u", "signup", "", event_id=""),
    make_event("u", "signup", "1704067200"),
    make_event("u", "signup", "0000-01-01"),
    make_event("u", "signup", "2024-02-30"),
    make_event("u", "signup", "2024-02-29 23:30-02:00"),
]


@pytest.fixture
def log(spark, tmp_path):
    """Return a Parquet-backed event log with a few users and many events per user."""
    events = (
        make_event(f"u{n % 5}", "signup", offset_timestamp("2024-01-30", minutes=n))
        for n in range(EVENT_COUNT)
    )
    path = str(tmp_path / "raw_events.parquet")
    raw(spark, events).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


def test_warehouse_summary_does_not_scan_events(spark, warehouse, log):
    marts.write_marts(warehouse, {"raw_events": log})
    summary = {}
    assert (
        count_scanned_rows(
            spark,
            lambda: summary.update(
                collect_single_record(deliveries.summarize_warehouse(warehouse))
            ),
        )
        < 100
    )
    assert (summary["staged_events"], summary["user_days"]) == (EVENT_COUNT, 20)


def test_log_size_is_recomputed_only_when_input_changes(spark, warehouse, log):
    AppendedEvents(warehouse).start_from(log)
    assert (
        count_scanned_rows(spark, lambda: AppendedEvents(warehouse).rebuild(log))
        == EVENT_COUNT
    )
    doubled_log_df = log.union(log)
    assert (
        count_scanned_rows(
            spark, lambda: AppendedEvents(warehouse).rebuild(doubled_log_df)
        )
        == 4 * EVENT_COUNT
    )


@pytest.mark.parametrize(("events", "staged"), [([], 0), (EDGE_CASE_EVENTS, 7)])
def test_footer_row_counts_are_exact_for_empty_and_edge_case_tables(
    spark, warehouse, events, staged
):
    original_conf = spark.conf.getAll
    table = AppendedEvents(warehouse)
    log_df = raw(spark, events)
    table.backfill(
        log_df,
        [
            create_deliveries_df(
                spark, (make_delivery(1, "2024-05-01", event) for event in events)
            )
        ],
    )
    table.rebuild(log_df)
    assert (
        AppendedEvents(warehouse.for_counts).read().count()
        == table.read().count()
        == staged
    )
    assert spark.conf.getAll == original_conf


def test_invalid_month_prefixes_are_grouped_under_null(spark):
    month_counts_df = (
        raw(spark, EDGE_CASE_EVENTS).groupBy(parse_month_prefix("created_at")).count()
    )
    assert rows(month_counts_df) == [(None, 3), (-719_528, 1), (19_723, 4), (19_754, 2)]


def test_corrections_scan_log_once_and_merge_without_reading_snapshot(
    spark, warehouse, log
):
    table = CorrectedEvents(warehouse)
    assert count_scanned_rows(spark, lambda: table.start_from(log)) < 1.01 * EVENT_COUNT
    existing_event = make_event("u0", "signup", "2024-01-30 00:00:00")
    with unreadable(Path(warehouse.root).glob("events_by_id/snapshots/*/*/*.parquet")):
        for batch_id, received_at in enumerate(["2024-05-02", "2024-05-01"]):
            table.merge(
                batch_id,
                create_deliveries_df(
                    spark, [make_delivery(batch_id, received_at, existing_event)]
                ),
            )
    assert rows(table.read().groupBy("delivery_id").count()) == [
        (None, EVENT_COUNT - 1),
        (0, 1),
    ]


def test_parquet_log_is_shuffled_once_when_buckets_meet_min_rows(
    spark, warehouse, log, monkeypatch
):
    monkeypatch.setattr(folders, "MIN_ROWS_PER_FILE", 1)
    assert (
        count_shuffled_rows(spark, lambda: CorrectedEvents(warehouse).start_from(log))
        < 1.1 * EVENT_COUNT
    )


def test_edge_case_corrections_persist_across_empty_batches_and_compaction(
    spark, warehouse
):
    def create_batch_df(first_id, received_at):
        indexed_events = enumerate(EDGE_CASE_EVENTS, first_id)
        return create_deliveries_df(
            spark,
            (
                make_delivery(delivery_id, received_at, event)
                for delivery_id, event in indexed_events
            ),
        )

    table = CorrectedEvents(warehouse)
    log_df = raw(spark, [*EDGE_CASE_EVENTS, make_event("v", "signup", "2024-01-01")])
    table.backfill(
        log_df, [create_deliveries_df(spark, []), create_batch_df(0, "2024-05-02")]
    )
    table.table.compact()
    table.merge(2, create_batch_df(100, "2024-05-01"))
    assert rows(table.read(), "delivery_id") == [(n,) for n in (None, 1, 5, 6, 7, 8, 9)]


def test_count_parquet_rows_handles_special_characters_and_non_parquet_sources(
    spark, tmp_path
):
    path = tmp_path / "a b+c [1] %20"
    spark.range(7).write.parquet(str(path))
    assert folders.count_parquet_rows(spark.read.parquet(f"{tmp_path}/a*")) == 7
    spark.range(7).write.json(str(tmp_path / "text"))
    assert folders.count_parquet_rows(spark.read.json(str(tmp_path / "text"))) is None
    assert folders.count_parquet_rows(spark.range(7)) is None


def test_append_scans_table_only_to_build_id_index(spark, tmp_path, log):
    new_deliveries = [
        make_delivery(1, "2024-05-01", make_event(None, "signup", "2024-03-01"))
    ]
    create_deliveries_df(spark, new_deliveries).write.parquet(
        str(tmp_path / "event_deliveries.parquet")
    )
    scanned_rows = count_scanned_rows(
        spark, lambda: append_new_deliveries(spark, str(tmp_path)).collect()
    )
    # One scan builds the ID index; the other two measure the log's size and write it.
    assert scanned_rows < 3.1 * EVENT_COUNT


@pytest.mark.parametrize(
    ("logged", "sent", "growth"),
    [
        ([], [], []),
        (
            EDGE_CASE_EVENTS[:6],
            EDGE_CASE_EVENTS * 2,
            [(None, 1, 3, 4), ("2024-01", 2, 0, 2), ("2024-03", 0, 1, 1)],
        ),
    ],
)
def test_monthly_growth_for_empty_and_edge_case_tables(
    spark, tmp_path, logged, sent, growth
):
    new_deliveries = (
        make_delivery(n, offset_timestamp("2024-05-01", days=n), event)
        for n, event in enumerate(sent)
    )
    create_deliveries_df(spark, new_deliveries).write.parquet(
        str(tmp_path / "event_deliveries.parquet")
    )
    raw(spark, logged).write.parquet(str(tmp_path / "raw_events.parquet"))
    result = append_new_deliveries(spark, str(tmp_path))
    assert rows(result) == growth
    assert result.sparkSession is spark
