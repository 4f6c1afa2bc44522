from datetime import date, datetime

import pytest
from seekerlens.jobs.marts import write_marts
from seekerlens.operators.staging import dedupe_events, stage_events
from tests.support import (
    make_event,
    collect_single_record,
    raw,
    rows,
    create_staged_events_df,
)

JOB_VIEW_EVENT = make_event("u", "job_view", "2024-01-01 10:00:00")


def test_staging_normalizes_categories_and_preserves_other_fields(spark):
    raw_event = make_event(
        " u1", " Job_Apply ", "2024-12-31 23:30-01:00", device="MOBILE ", city=" Oslo"
    )
    assert collect_single_record(
        create_staged_events_df(spark, [{**raw_event, "event_id": " E"}])
    ) == {
        "event_id": " E",
        "user_id": " u1",
        "event_type": "job_apply",
        "created_at": datetime(2025, 1, 1, 0, 30),
        "device": "mobile",
        "city": " Oslo",
        "source": None,
        "event_date": date(2025, 1, 1),
        "event_week": "2025-00",
        "event_month": "2025-01",
    }


def test_staging_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="city, source"):
        stage_events(raw(spark, [JOB_VIEW_EVENT]).drop("city", "source"))


def test_deduplication_keeps_one_row_without_mixing_fields(spark):
    duplicates = [
        {**JOB_VIEW_EVENT, "created_at": "", "device": "a", "city": "a"},
        {**JOB_VIEW_EVENT, "device": None, "city": "a"},
        {**JOB_VIEW_EVENT, "device": "tablet", "city": "z"},
        {**JOB_VIEW_EVENT, "created_at": "2024-01-02", "device": "a", "city": "a"},
    ]
    deduped_df = dedupe_events(create_staged_events_df(spark, duplicates))
    assert rows(deduped_df, "device", "city", "copies") == [("tablet", "z", 4)]


def test_publish_keeps_null_and_boundary_months_and_overwrites_table(spark, warehouse):
    def publish(*timestamps):
        input_tables = {
            "raw_events": raw(
                spark,
                [make_event("u", "signup", timestamp) for timestamp in timestamps],
            )
        }
        return rows(
            write_marts(warehouse, input_tables, ["stg_events"])["stg_events"],
            "event_month",
        )

    assert publish("", "0001-01-01", "9999-12-31") == [
        (None,),
        ("0001-01",),
        ("9999-12",),
    ]
    assert publish("2024-05-05") == [("2024-05",)]
