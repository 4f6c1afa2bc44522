"""Tests for CSV loading, mart rebuilds, recovery from interrupted runs, and the run log."""

import csv
import io
import random
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seekerlens.jobs import marts, reports
from seekerlens.jobs.exports import export_reports
from seekerlens.jobs.refresh import RefreshStopped, full_refresh, rebuild_marts
from seekerlens.jobs.steps import StepFailedError
from seekerlens.operators import kpis, retention, user_days
from seekerlens.queries import inputs
from seekerlens.sources import run_log
from seekerlens.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    assert_frames_equal,
    run_reference_sql,
    list_data_files,
    make_event,
    collect_single_record,
    raw,
    records,
    rows,
    create_staged_events_df,
)

CSV_HEADER = "event_id,user_id,event_type,created_at,device,city,source"

# Maps a table to its reference SQL query where the two names differ.
SQL_DEFINITIONS = {
    "stg_events": "stage_events",
    "funnel_base": "funnel_first_touch",
    "funnel_time_to_convert": "time_to_convert",
    "funnel_ordered": "funnel_step_order",
    "funnel_dropout_profiles": "dropout_profiles",
    "north_star_metric": "north_star_trend",
    "ltv_proxy": "user_ltv",
    "platform_health_score": "platform_health",
    "behavioral_cohort_retention": "behavioral_retention",
    "cohort_retention_health": "retention_health",
}

# Maps each report section, except the headlines, to its reference SQL query.
SECTIONS = {
    "weekly_trend": "north_star_trend",
    "engagement_distribution": "engagement_distribution",
    "growth_metrics": "aarrr_summary",
    "time_to_convert_means": "time_to_convert_avg",
    "time_to_convert_histograms": "time_to_convert_histogram",
    "dropouts": "dropout_by_dimension",
    "dropout_profiles": "dropout_profiles",
    "all_cohorts": "cohort_retention",
    "longest_curves": "retention_top_cohorts",
    "means": "retention_summary",
    "cohort_health": "retention_health",
    "by_behavior_group": "behavioral_retention",
    "applicant_pathway": "applicant_pathway",
    "response_rates": "segment_response_rate",
    "value_against_cost": "ltv_cac_summary",
    "value_distribution": "ltv_distribution",
}


@pytest.fixture(scope="module")
def recovered(spark, awkward_dir, tmp_path_factory):
    """Stop and resume a rebuild, then return the warehouse and the files written before the stop."""
    root = tmp_path_factory.mktemp("recovered")
    run_rebuild = partial(
        rebuild_marts, inputs.raw_events(spark, awkward_dir), resume_key="load/1"
    )
    with pytest.raises(RefreshStopped):
        run_rebuild(Warehouse(spark, str(root)), stop_after=marts.FUNNEL_TABLES)
    files_before_resume = list_data_files(root)
    run_rebuild(Warehouse(spark, str(root)))
    return Warehouse(spark, str(root)), files_before_resume


def test_step_failure_reports_step_name_and_aborts_run(spark, warehouse, monkeypatch):
    def failing_cohort_activity(events):
        return events.filter(F.raise_error("out of order").isNull())

    monkeypatch.setattr(retention, "cohort_activity", failing_cohort_activity)
    with pytest.raises(StepFailedError, match="cohort_activity.*out of order"):
        rebuild_marts(raw(spark, [make_event("u", "signup", "2024-01-01")]), warehouse)
    assert warehouse.has("stg_events")
    assert not warehouse.has("cohort_activity") and not warehouse.has(
        "cohort_retention"
    )
    assert rows(run_log.latest_runs(warehouse), "events_loaded", "status") == [
        (1, "failed")
    ]


def test_report_reads_previous_version_after_rebuild_fails_mid_write(
    spark, warehouse, monkeypatch
):
    def build_marts(*user_ids):
        events = create_staged_events_df(
            spark, (make_event(user_id, "signup", "2024-01-01") for user_id in user_ids)
        )
        marts.write_marts(warehouse, {"stg_events": events}, reports.SEGMENTS.tables)

    def failing_user_summary(days, rules, original_fn=user_days.user_summary):
        return original_fn(days, rules).withColumn(
            "device", F.raise_error("out of order").cast("string")
        )

    build_marts("u")
    monkeypatch.setattr(user_days, "user_summary", failing_user_summary)
    with pytest.raises(StepFailedError, match="user_summary"):
        build_marts("u", "v")
    assert rows(reports.SEGMENTS.deliver(warehouse)[reports.HEADLINE], "users") == [
        (1,)
    ]


def test_run_is_visible_to_reports_only_after_all_tables_are_written(
    spark, warehouse, monkeypatch
):
    def build_marts(*user_ids):
        events = create_staged_events_df(
            spark, (make_event(user_id, "signup", "2024-01-01") for user_id in user_ids)
        )
        marts.write_marts(
            warehouse, {"stg_events": events}, ["kpi_summary"], resume_key=user_ids[-1]
        )

    def get_reported_user_counts():
        users_df, kpi_df = Warehouse(spark, warehouse.root).read_all(
            "user_summary", "kpi_summary"
        )
        return users_df.count(), collect_single_record(kpi_df)["total_users"]

    build_marts("u")
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="kpi_summary"
    ):
        patch.setattr(
            kpis, "kpi_summary", lambda users, rules: users.select("no_such_column")
        )
        build_marts("u", "v")
    assert (warehouse.read("user_summary").count(), get_reported_user_counts()) == (
        2,
        (1, 1),
    )
    assert warehouse.superseded("user_summary") == []

    build_marts("u", "v")
    assert (warehouse.version("user_summary"), get_reported_user_counts()) == (
        1,
        (2, 2),
    )
    assert len(warehouse.superseded("user_summary")) == 1


def test_resumed_rebuild_keeps_completed_tables_and_logs_once(recovered):
    warehouse, files_before_resume = recovered
    completed_tables = {"stg_events", marts.ROLLUP_TABLE, *marts.FUNNEL_TABLES}
    assert {path.parts[0] for path in files_before_resume} == completed_tables
    assert files_before_resume < list_data_files(warehouse.root)
    assert rows(run_log.latest_runs(warehouse), "run_id", "status") == [(1, "success")]


@pytest.mark.parametrize("table", marts.ALL_TABLES)
def test_resumed_rebuild_matches_reference_sql(recovered, awkward_dir, table):
    warehouse, _ = recovered
    assert_frames_equal(
        warehouse.read(table),
        run_reference_sql(awkward_dir, SQL_DEFINITIONS.get(table, table)),
    )


@pytest.mark.parametrize("name", reports.REPORTS)
def test_report_sections_match_reference_sql(recovered, awkward_dir, name):
    warehouse, _ = recovered
    for section in reports.REPORTS[name].deliver(warehouse).keys() - {reports.HEADLINE}:
        section_df = warehouse.read(f"reports/{name}/{section}")
        assert_frames_equal(
            section_df, run_reference_sql(awkward_dir, SECTIONS[section])
        )


@pytest.mark.parametrize("report", reports.REPORTS.values(), ids=reports.REPORTS)
def test_report_error_lists_missing_tables(warehouse, report):
    with pytest.raises(MissingTableError, match=", ".join(report.tables)):
        report.sections(warehouse)


def test_only_rollup_reads_staged_events():
    downstream_tables = [
        table
        for table, mart in marts.build_lineage().items()
        if "stg_events" in mart.inputs
    ]
    assert downstream_tables == [marts.ROLLUP_TABLE]


def test_staging_writes_one_sorted_file_per_small_month_partition(
    spark, warehouse, awkward_dir
):
    input_tables = {"raw_events": inputs.raw_events(spark, awkward_dir).repartition(16)}
    marts.write_marts(warehouse, input_tables, ["stg_events"])
    files = list(Path(warehouse.path("stg_events")).rglob("*.parquet"))
    assert len(files) == len({file.parent for file in files}) > 5
    for file in files:
        timestamps = pq.ParquetFile(file).read()["created_at"].drop_null().to_pylist()
        assert timestamps == sorted(timestamps)


def test_funnel_report_lists_unfiltered_funnel_first_in_step_order(recovered):
    warehouse, _ = recovered
    headline_rows = records(reports.FUNNEL.deliver(warehouse)[reports.HEADLINE])
    assert [row["step_num"] for row in headline_rows] == [1, 2, 3, 4, 5, 6] * (
        len(headline_rows) // 6
    )
    assert {
        (row["device_filter"], row["source_filter"]) for row in headline_rows[:6]
    } == {("All", "All")}


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, recovered, tmp_path
):
    warehouse, _ = recovered
    funnel_folder = tmp_path / "reports" / "funnel" / reports.HEADLINE
    spark.range(99).write.parquet(str(funnel_folder))
    (tmp_path / "notes.txt").write_text("Somebody else's")
    exported = export_reports(warehouse, str(tmp_path), device="mobile")
    assert len(exported) == len(SECTIONS) + len(reports.REPORTS)
    funnel_df = spark.read.parquet(str(funnel_folder))
    funnel_rows = rows(
        funnel_df, "position", "step_num", "device_filter", "source_filter"
    )
    assert funnel_rows == [(step, step, "mobile", "All") for step in range(1, 7)]
    assert funnel_df.filter("is_worst_step").count() == 1
    assert (tmp_path / "notes.txt").exists()


def test_changed_resume_key_triggers_rebuild(spark, warehouse):
    for user_id in ("monday", "tuesday", "monday"):
        input_tables = {
            "raw_events": raw(spark, [make_event(user_id, "signup", "2024-01-01")])
        }
        tables = marts.write_marts(
            warehouse, input_tables, ["funnel_base"], resume_key=user_id
        )
        assert rows(tables["funnel_base"], "user_id") == [(user_id,)]


def test_write_marts_raises_on_missing_input_table(warehouse):
    with pytest.raises(ValueError, match="raw_events"):
        marts.write_marts(warehouse, {}, ["funnel_base"])


def test_log_run_preserves_existing_history(spark, warehouse, sample_dir):
    history_df = inputs.table(spark, sample_dir, "run_log")
    run_log.import_runs(warehouse, history_df)
    run_log.log_run(
        warehouse, events_generated=2, events_loaded=1, seconds=1.236, status="success"
    )
    run_log.import_runs(warehouse, history_df)
    log_df = warehouse.read(run_log.TABLE)
    new_run = collect_single_record(log_df.exceptAll(history_df))
    assert history_df.exceptAll(log_df).isEmpty()
    assert new_run["run_id"] == max(rows(history_df, "run_id"))[0] + 1
    assert new_run["duration_seconds"] == 1.24
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", new_run["run_at"])
