"""Tests for operators' physical plans: scan counts, pruning, pushdown and shuffles."""

import re
from datetime import datetime

import pytest

from seekerlens.jobs.marts import write_marts
from seekerlens.models.uplift import ghosting_reply_uplift
from seekerlens.operators import (
    funnel,
    growth,
    journeys,
    outreach,
    retention,
    trend,
    value,
)
from seekerlens.operators.conversion_time import (
    time_to_convert,
    time_to_convert_trimmed,
)
from seekerlens.operators.first_week import activation_threshold_scan
from seekerlens.operators.history import segment_migration
from seekerlens.operators.sketches import approx_heavy_users
from seekerlens.operators.staging import dedupe_events, filter_timestamped_events
from seekerlens.operators.users import user_activity, user_lifecycle_as_of, user_summary
from seekerlens.queries import inputs
from tests.support import get_query_plan, settings

SINGLE_SCAN_OPERATORS = [
    dedupe_events,
    funnel.funnel_filtered,
    funnel.funnel_by_cohort,
    user_activity,
    trend.weekly_active_applicants,
    retention.cohort_activity,
    growth.weekly_growth_accounting,
    value.cohort_ltv_payback,
    activation_threshold_scan,
    journeys.user_sessions,
    journeys.event_transitions,
]


@pytest.fixture(scope="module")
def events(spark, sample_dir):
    source_tables = {"raw_events": inputs.raw_events(spark, sample_dir)}
    return write_marts(inputs.new_warehouse(spark), source_tables, ["stg_events"])[
        "stg_events"
    ]


def count_events_read(spark, events_df, operator):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    operator(events_df.mapInArrow(count_rows, events_df.schema)).collect()
    return rows_read.value


@pytest.mark.parametrize("operator", SINGLE_SCAN_OPERATORS)
def test_single_scan_without_joins_or_python_udfs(events, operator):
    plan = get_query_plan(operator(events))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow", plan)


def test_funnel_prunes_unused_columns(events):
    read_schema = (
        "ReadSchema: struct<user_id:string,event_type:string,created_at:timestamp>"
    )
    assert read_schema in get_query_plan(funnel.funnel_filtered(events), "formatted")


def test_event_type_filter_is_pushed_down(events):
    pushed_filters = "PushedFilters: [In(event_type, [job_apply,job_search])]"
    assert pushed_filters in get_query_plan(
        trend.weekly_active_applicants(events), "formatted"
    )


def test_timestamp_is_parsed_once_per_row(spark, sample_dir):
    plan = get_query_plan(retention.active_days(inputs.events(spark, sample_dir)))
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize("operator", SINGLE_SCAN_OPERATORS[1:])
def test_events_are_hash_aggregated_before_first_shuffle(events, operator):
    pre_shuffle_plan = get_query_plan(operator(events)).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan
    assert "Sort" not in pre_shuffle_plan


@pytest.mark.parametrize(
    "operator", [journeys.user_sessions, outreach.application_followups]
)
def test_event_level_rows_are_never_partitioned_by_user_alone(events, operator):
    plan = get_query_plan(operator(events))
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan)


def test_exit_paths_keep_three_rows_per_user_before_shuffle(events):
    plan = get_query_plan(journeys.churn_exit_paths(events, user_summary(events)))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_exit_paths_rank_only_churned_users_in_join_stage(spark, events):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(journeys.churn_exit_paths(events, user_summary(events)))
    post_join_plan, pre_join_plan = plan.split("SortMergeJoin")
    assert "Window" not in pre_join_plan
    assert "WindowGroupLimit" in post_join_plan.rpartition("Exchange")[2]


def test_reengagement_list_ranking_avoids_single_partition(spark, events, warehouse):
    users_df = warehouse.publish("user_summary", user_summary(events))
    assert "SinglePartition" not in get_query_plan(outreach.reengagement_list(users_df))


def test_time_filter_on_timestamped_events_is_pushed_down(events):
    recent_df = filter_timestamped_events(events).where(
        "created_at > timestamp'2025-01-01'"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(created_at",
        get_query_plan(recent_df, "formatted"),
    )


def test_lifecycle_as_of_prunes_later_month_partitions(events):
    plan = get_query_plan(
        user_lifecycle_as_of(events, datetime(2025, 1, 15)), "formatted"
    )
    assert re.search(r"PartitionFilters: .*event_month#\d+ <= 2025-01", plan)


@pytest.mark.parametrize(
    "operator",
    [
        lambda events_df: time_to_convert_trimmed(
            time_to_convert(funnel.funnel_first_touch(events_df))
        ),
        outreach.application_followups,
        segment_migration,
        retention.behavioral_retention_of_events,
    ],
)
def test_operator_reads_each_event_once_across_spark_jobs(spark, events, operator):
    assert count_events_read(spark, events, operator) == events.count()


def test_uplift_model_reads_each_event_twice(spark, events):
    assert count_events_read(spark, events, ghosting_reply_uplift) == 2 * events.count()


def test_heavy_user_sketches_are_merged_in_two_stages(events):
    plan = get_query_plan(approx_heavy_users(events))
    assert re.search(
        r"(?s)top_k_combine.*Exchange hashpartitioning\(group.*accumulate", plan
    )
