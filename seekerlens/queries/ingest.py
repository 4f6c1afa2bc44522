"""Queries that load, stage and audit events."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekerlens.jobs import load, marts, refresh
from seekerlens.operators import staging
from seekerlens.queries import inputs
from seekerlens.sources import csv_exports, run_log


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports by header name, without storing the result."""
    return csv_exports.read_events_csv(inputs.exports(spark, data_dir))


def load_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the raw event table and read it back."""
    exports = inputs.exports(spark, data_dir)
    return load.load_exports(exports, inputs.new_warehouse(spark)).raw_events


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export's header and count its records before loading."""
    files = csv_exports.inspect_files(inputs.exports(spark, data_dir)).drop("positions")
    return files.withColumn("missing_columns", F.array_join("missing_columns", ", "))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the raw events, publish them partitioned by month and read them back."""
    sources = {"raw_events": inputs.raw_events(spark, data_dir)}
    return marts.write_marts(inputs.new_warehouse(spark), sources, ["stg_events"])[
        "stg_events"
    ]


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded, staged and rejected rows, and quarantine the rejected ones."""
    return load.audit_load(
        inputs.raw_events(spark, data_dir), inputs.new_warehouse(spark)
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by event id, so duplicates and retries do not inflate counts."""
    return staging.dedupe_events(inputs.events(spark, data_dir))


def log_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the current load in a copy of the run log and return the ten latest runs."""
    start_time = time.monotonic()
    warehouse = inputs.new_warehouse(spark)
    run_log.import_runs(warehouse, inputs.table(spark, data_dir, "run_log"))
    load_result = load.already_loaded(inputs.raw_events(spark, data_dir))
    refresh.log_load(warehouse, load_result, start_time, "success")
    return run_log.latest_runs(warehouse).drop("run_at", "duration_seconds")
