"""Queries that build the derived tables and the reports based on them."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekerlens.jobs import deliveries, exports, marts, refresh, reports
from seekerlens.plans.lineage import materialize, new_work_folder
from seekerlens.queries import inputs
from seekerlens.sources.replay import in_order_of_receipt
from seekerlens.sources.run_log import import_runs
from seekerlens.sources.warehouse import row_counts


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all raw and derived tables from the CSV exports, log the run and return row counts."""
    warehouse = inputs.new_warehouse(spark)
    import_runs(warehouse, inputs.table(spark, data_dir, "run_log"))
    return refresh.full_refresh(inputs.exports(spark, data_dir), warehouse)


def write_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twenty derived tables from the raw events and return their row counts."""
    input_tables = {"raw_events": inputs.raw_events(spark, data_dir)}
    published = marts.write_marts(inputs.new_warehouse(spark), input_tables)
    return row_counts(spark, {table: published[table] for table in marts.ALL_TABLES})


def rebuild_marts_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a rebuild after the funnel tables, then resume it."""
    raw_events = inputs.raw_events(spark, data_dir)
    warehouse = inputs.new_warehouse(spark)
    run_rebuild = partial(
        refresh.rebuild_marts, raw_events, warehouse, resume_key="rehearsal"
    )
    with suppress(refresh.RefreshStopped):
        run_rebuild(stop_after=marts.FUNNEL_TABLES)
    warehouse.require("stg_events", *marts.FUNNEL_TABLES)
    return run_rebuild()


def refresh_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables, update them from the feed, rebuild them and summarise each phase."""
    warehouse = inputs.new_warehouse(spark)
    input_tables = {"raw_events": inputs.raw_events(spark, data_dir)}

    def summarize_phase(phase: str) -> DataFrame:
        summary = deliveries.summarize_warehouse(warehouse)
        return materialize(summary.select(F.lit(phase).alias("phase"), "*"))

    marts.write_marts(warehouse, input_tables)
    load_summary = summarize_phase("loaded")
    for batch_id, batch_df in enumerate(
        in_order_of_receipt(inputs.deliveries(spark, data_dir), 2)
    ):
        deliveries.ingest_batch(warehouse, batch_id, batch_df)
    deliveries.catch_up(warehouse)
    merge_summary = summarize_phase("merged")
    marts.write_marts(warehouse, input_tables)
    return load_summary.union(merge_summary).union(summarize_phase("rebuilt"))


def build_funnel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six funnel tables and return the strict funnel."""
    return _build_marts(spark, data_dir, marts.FUNNEL_TABLES)["funnel_metrics"]


def build_user_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight user, KPI and value tables and return the platform KPI summary."""
    return _build_marts(spark, data_dir, marts.USER_TABLES)["kpi_summary"]


def build_cohort_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four cohort tables and return weekly retention per cohort."""
    return _build_marts(spark, data_dir, marts.COHORT_TABLES)["cohort_retention"]


def build_retention_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each cohort's health label and retention decay from week 1 to week 4."""
    return _build_marts(spark, data_dir, ["cohort_retention_health"])[
        "cohort_retention_health"
    ]


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the overview report and return its north star metric, KPIs and health score."""
    return _deliver_report_headline(spark, data_dir, reports.OVERVIEW)


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the funnel report and return the funnel for each device and source filter."""
    return _deliver_report_headline(spark, data_dir, reports.FUNNEL)


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the retention report and return its cohort-by-week matrix."""
    return _deliver_report_headline(spark, data_dir, reports.RETENTION)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and return the engagement segment comparison."""
    return _deliver_report_headline(spark, data_dir, reports.SEGMENTS)


def ghosting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ghosting report and return the churn lift among ghosted applicants."""
    return _deliver_report_headline(spark, data_dir, reports.GHOSTING)


def ltv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the revenue report and return total value and value at risk."""
    return _deliver_report_headline(spark, data_dir, reports.REVENUE)


def export_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all six reports and return funnel, dropout and retention rows with their positions."""
    warehouse = inputs.new_warehouse(spark)
    tables = {table for report in reports.REPORTS.values() for table in report.tables}
    marts.write_marts(warehouse, {"stg_events": inputs.events(spark, data_dir)}, tables)
    exported = exports.export_reports(
        warehouse, folder or new_work_folder(spark, "export")
    )

    def build_section(name: str, df: DataFrame, **columns: str) -> DataFrame:
        aliased_columns = (
            F.col(column).alias(alias) for alias, column in columns.items()
        )
        return df.select(F.lit(name).alias("section"), "position", *aliased_columns)

    funnels = build_section(
        "funnel",
        exported["funnel", reports.HEADLINE],
        device="device_filter",
        source="source_filter",
        label="step_name",
        step="step_num",
        users="users_reached",
        base_users="users_at_prev_step",
        pct="drop_off_rate_pct",
        **{name: name for name in ("severity", "waterfall_band", "is_worst_step")},
    )
    dropouts = build_section(
        "dropouts",
        exported["funnel", "dropout_profiles"],
        label="dropout_stage",
        **{name: name for name in ("device", "source", "users", "pct")},
    )
    retention = build_section(
        "retention",
        exported["retention", "all_cohorts"],
        label="cohort_week",
        step="week_number",
        users="active_users",
        base_users="cohort_size",
        pct="retention_rate_pct",
    )
    combined_df = funnels.unionByName(dropouts, allowMissingColumns=True)
    return combined_df.unionByName(retention, allowMissingColumns=True)


def _build_marts(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    input_tables = {"stg_events": inputs.events(spark, data_dir)}
    return marts.write_marts(inputs.new_warehouse(spark), input_tables, tables)


def _deliver_report_headline(
    spark: SparkSession, data_dir: str, report: reports.Report
) -> DataFrame:
    warehouse = inputs.new_warehouse(spark)
    marts.write_marts(
        warehouse, {"stg_events": inputs.events(spark, data_dir)}, report.tables
    )
    return report.deliver(warehouse)[reports.HEADLINE]
