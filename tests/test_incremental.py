"""Test that incremental jobs match a full rebuild regardless of batch boundaries and replays."""

import pytest

from seekerlens.incremental.events import AppendedEvents, CorrectedEvents
from seekerlens.incremental.retention import RestatedRetention
from seekerlens.incremental.summary import IncrementalUserSummary
from seekerlens.queries import inputs
from seekerlens.sources.replay import in_order_of_receipt
from tests.support import (
    assert_frames_equal,
    run_reference_sql,
    list_data_files,
    make_delivery,
    make_event,
    create_deliveries_df,
    raw,
    rows,
)


@pytest.fixture
def log(spark, awkward_dir):
    return inputs.raw_events(spark, awkward_dir)


@pytest.fixture
def batches(spark, awkward_dir):
    """Split the deliveries into three batches, each with both early and late deliveries."""
    deliveries_df = inputs.deliveries(spark, awkward_dir)
    return [
        deliveries_df.filter(f"delivery_id % 3 = {batch_index}")
        for batch_index in range(3)
    ]


def test_replay_batches_are_complete_and_ordered(spark, sample_dir):
    deliveries_df = inputs.deliveries(spark, sample_dir)
    rows_by_batch = [
        rows(batch_df, "received_at")
        for batch_df in in_order_of_receipt(deliveries_df, 3)
    ]
    assert all(rows_by_batch)
    assert [row for batch_rows in rows_by_batch for row in batch_rows] == rows(
        deliveries_df, "received_at"
    )


def test_upserts_are_idempotent_and_order_independent(
    warehouse, awkward_dir, log, batches
):
    CorrectedEvents(warehouse).start_from(log)
    for batch_id, batch_index in enumerate((2, 0, 1, 2)):
        events = CorrectedEvents(warehouse)
        events.merge(batch_id, batches[batch_index])
    assert events.table.upserted(3).isEmpty()
    assert_frames_equal(
        events.read(), run_reference_sql(awkward_dir, "upsert_event_deliveries")
    )


def test_append_writes_only_partitions_with_new_events(spark, warehouse):
    existing_event = make_event("u", "signup", "2024-01-05")
    late_event = make_event("u", "job_view", "2024-02-20")
    batch_df = create_deliveries_df(
        spark,
        [
            make_delivery(
                1, "2024-05-01", {**existing_event, "created_at": "2024-04-01"}
            ),
            make_delivery(3, "2024-05-01", {**late_event, "created_at": "2024-03-20"}),
            make_delivery(2, "2024-05-01", late_event),
        ],
    )
    table = AppendedEvents(warehouse)
    table.start_from(raw(spark, [existing_event, existing_event]))
    initial_files = list_data_files(warehouse.path(table.TABLE))
    for batch_id in (0, 0, 1):
        table.merge(batch_id, batch_df)
    changed_files = list_data_files(warehouse.path(table.TABLE)) ^ initial_files
    assert [path.parent.name for path in changed_files] == ["event_month=2024-02"]
    assert rows(table.read(), "event_month") == [
        ("2024-01",),
        ("2024-01",),
        ("2024-02",),
    ]


def test_user_summary_counts_replayed_batch_once(warehouse, awkward_dir, log, batches):
    IncrementalUserSummary(warehouse).start_from(log)
    for batch_id in (0, 1, 1, 0, 2):
        summary = IncrementalUserSummary(warehouse)
        summary.merge(batch_id, batches[batch_id])
    assert_frames_equal(
        summary.read(), run_reference_sql(awkward_dir, "incremental_user_summary")
    )


def test_retention_restatement_is_idempotent(warehouse, awkward_dir, log, batches):
    RestatedRetention(warehouse).start_from(log)
    for batch_id in (0, 1, 1, 2):
        retention = RestatedRetention(warehouse)
        retention.merge(batch_id, batches[batch_id])
    assert_frames_equal(
        retention.changes_since(0),
        run_reference_sql(awkward_dir, "restate_cohort_retention"),
    )


def test_late_event_moves_user_to_earlier_cohort(spark, warehouse):
    retention = RestatedRetention(warehouse)
    retention.start_from(
        raw(
            spark,
            [make_event("u", "a", "2024-01-15"), make_event("v", "a", "2024-01-01")],
        )
    )
    retention.merge(
        0,
        create_deliveries_df(
            spark, [make_delivery(1, "2024-05-01", make_event("u", "a", "2024-01-02"))]
        ),
    )
    assert rows(retention.read()) == [
        ("2024-01", 0, 2, 2, 100.0),
        ("2024-01", 1, 1, 2, 50.0),
    ]
    assert rows(retention.changes_since(0)) == [
        ("2024-01", 0, 1, 2, 1, 2, 100.0, 100.0),
        ("2024-01", 1, None, 1, None, 2, None, 50.0),
        ("2024-03", 0, 1, None, 1, None, 100.0, None),
    ]


@pytest.mark.parametrize("stopped_at", ["append", "stamp"])
def test_interrupted_append_recovers_without_duplicates(
    spark, warehouse, monkeypatch, stopped_at
):
    def create_signup_batch(user):
        return create_deliveries_df(
            spark,
            [make_delivery(1, "2024-05-01", make_event(user, "signup", "2024-04-30"))],
        )

    AppendedEvents(warehouse).start_from(
        raw(spark, [make_event("u", "signup", "2024-01-05")])
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse, stopped_at, None)
        AppendedEvents(warehouse).merge(0, create_signup_batch("v"))
    AppendedEvents(warehouse).merge(
        1, create_signup_batch("v").union(create_signup_batch("w"))
    )
    assert rows(AppendedEvents(warehouse).read(), "user_id") == [("u",), ("v",), ("w",)]


def test_rebuild_does_not_duplicate_deliveries_included_in_new_log(spark, warehouse):
    initial_event, first_delivered, second_delivered = (
        make_event(user, "signup", "2024-04-30") for user in "uvw"
    )
    table = AppendedEvents(warehouse)
    table.start_from(raw(spark, [initial_event]))
    table.merge(
        0,
        create_deliveries_df(
            spark,
            (
                make_delivery(1, "2024-05-01", event)
                for event in (first_delivered, second_delivered)
            ),
        ),
    )
    assert rows(table.rebuild(raw(spark, [first_delivered])), "user_id") == [
        ("v",),
        ("w",),
    ]
    table.merge(
        1,
        create_deliveries_df(
            spark,
            (
                make_delivery(2, "2024-05-02", event)
                for event in (initial_event, first_delivered)
            ),
        ),
    )
    assert rows(table.read(), "user_id") == [("u",), ("v",), ("w",)]
