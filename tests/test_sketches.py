"""Tests that estimates stay within their error bounds at cardinalities below and above sketch capacity."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from seekerlens.operators import sketches
from seekerlens.operators.staging import with_calendar_columns
from seekerlens.queries import estimates, inputs
from tests.support import run_reference_sql, records, rows


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def events(request, spark, awkward_dir):
    if request.param == "awkward":
        return inputs.events(spark, awkward_dir)
    row_id = F.col("id")

    def hash_to_range(salt, upper_bound):
        return F.pmod(F.xxhash64(row_id, F.lit(salt)), F.lit(upper_bound))

    # Skew the data: the empty user ID has a third of the events, one user exactly 0.5% and one just under 0.4%.
    user_id = (
        F.when(row_id < 2000, "on the limit")
        .when(row_id < 3599, "below the limit")
        .when(row_id % 3 == 0, "")
        .otherwise(hash_to_range("user", 150_000).cast("string"))
    )
    start_epoch_seconds = (date(2024, 1, 1) - date(1970, 1, 1)).total_seconds()
    return with_calendar_columns(
        spark.range(400_000).select(
            user_id.alias("user_id"),
            F.when(hash_to_range("type", 3) == 0, "job_apply")
            .otherwise("job_search")
            .alias("event_type"),
            F.timestamp_seconds(
                start_epoch_seconds + hash_to_range("time", 14 * 86400)
            ).alias("created_at"),
        )
    )


def group_users_by(events, *keys):
    groups = defaultdict(set)
    for record in records(events.dropna(subset="created_at").select("user_id", *keys)):
        groups[tuple(record[key] for key in keys)].add(record["user_id"])
    return groups


def about(exact, among=None, share=0.03):
    return pytest.approx(
        len(exact), abs=max(1, share * len(exact if among is None else among))
    )


def get_active_users_in_window(users_by_day, start_date, window_days):
    return set().union(
        *(
            users_by_day.get((start_date + timedelta(n),), ())
            for n in range(window_days)
        )
    )


def test_weekly_applicants(events):
    search_apply_df = events.filter("event_type IN ('job_search', 'job_apply')")
    users_by_week_and_type = group_users_by(search_apply_df, "event_week", "event_type")
    estimated_rows = rows(sketches.approx_weekly_applicants(events))
    assert [week for week, *_ in estimated_rows] == sorted(
        {week for week, _ in users_by_week_and_type}
    )
    for week, *counts in estimated_rows:
        searchers = users_by_week_and_type[week, "job_search"]
        applicants = users_by_week_and_type[week, "job_apply"]
        all_users = searchers | applicants
        expected = [
            about(searchers & applicants, all_users),
            *map(about, (searchers, applicants, all_users)),
        ]
        assert counts == expected


def test_rolling_active_users(events):
    users_by_day = group_users_by(events, "event_date")
    estimated_rows = rows(
        sketches.rolling_active_users(sketches.daily_user_sketches(events))
    )
    assert [row[:2] for row in estimated_rows] == rows(
        events.groupBy("event_date").count().dropna()
    )
    for day, _, *counts in estimated_rows:
        assert counts == sorted(counts)
        assert counts == [
            about(get_active_users_in_window(users_by_day, day - timedelta(n - 1), n))
            for n in (1, 7, 30)
        ]


def test_weekly_return_rates(events):
    users_by_day = group_users_by(events, "event_date")
    week_starts = {day - timedelta(day.weekday()) for (day,) in users_by_day}
    estimated_rows = rows(
        sketches.weekly_return_rates(sketches.weekly_user_sketches(events))
    )
    assert [row[:2] for row in estimated_rows] == [
        (week_start, n)
        for week_start in sorted(week_starts)
        for n in range(1, 12)
        if week_start + timedelta(weeks=n) in week_starts
    ]
    for week_start, n, base_count, returning_count, rate in estimated_rows:
        base_users, later_users = (
            get_active_users_in_window(users_by_day, week_start + timedelta(weeks=k), 7)
            for k in (0, n)
        )
        assert (base_count, returning_count) == (
            about(base_users),
            about(base_users & later_users, base_users | later_users, 0.02),
        )
        assert rate == 100 * returning_count / base_count


@pytest.mark.parametrize("partitions", [1, 40])
def test_heavy_users(events, monkeypatch, partitions):
    monkeypatch.setattr(sketches, "MERGE_GROUPS", 7)
    exact_counts = Counter(
        record["user_id"] for record in records(events.select("user_id"))
    )
    total = exact_counts.total()
    heavy_hitters = rows(sketches.approx_heavy_users(events.repartition(partitions)))
    assert {user_id for user_id, n in exact_counts.items() if n >= total / 200} <= {
        row[0] for row in heavy_hitters
    }
    for user_id, estimate, reported_total in heavy_hitters:
        assert exact_counts[user_id] >= 0.004 * total
        assert (estimate, reported_total) == (
            pytest.approx(exact_counts[user_id], abs=total / 1000),
            total,
        )


def test_conversion_time_quantiles(spark, sample_dir):
    device_by_user = dict(
        rows(run_reference_sql(sample_dir, "funnel_first_touch"), "user_id", "device")
    )
    durations = defaultdict(list)
    for record in records(run_reference_sql(sample_dir, "time_to_convert")):
        device = device_by_user[record.pop("user_id")]
        for transition, duration in record.items():
            if duration and duration > 0:
                durations[transition, device].append(duration)
    estimated_rows = rows(estimates.approx_time_to_convert_quantiles(spark, sample_dir))
    assert {row[:2]: row[2] for row in estimated_rows} == {
        key: len(durations[key]) for key in durations
    }
    for transition, device, user_count, *quantiles in estimated_rows:
        sorted_durations = sorted(durations[transition, device])
        for probability, estimate in zip((0.5, 0.9, 0.95), quantiles):
            lower_index = max(math.floor((probability - 0.01) * user_count) - 1, 0)
            assert (
                estimate
                in sorted_durations[
                    lower_index : math.ceil((probability + 0.01) * user_count) + 1
                ]
            )


def test_funnel_preview_is_within_tolerance_and_deterministic(spark, large_sample_dir):
    events = inputs.events(spark, large_sample_dir)
    preview = rows(sketches.approx_funnel_preview(events))
    exact_counts = dict(
        rows(
            run_reference_sql(large_sample_dir, "funnel_metrics"),
            "step_name",
            "users_reached",
        )
    )
    assert len(preview) == 6
    for _, step, sampled_count, estimated_count in preview:
        assert (
            estimated_count
            == 10 * sampled_count
            == pytest.approx(exact_counts[step], abs=12 * exact_counts[step] ** 0.5)
        )
    assert rows(sketches.approx_funnel_preview(events.union(events))) == preview
