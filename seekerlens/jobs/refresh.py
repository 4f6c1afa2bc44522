"""Scheduled refresh job: rebuild every table and log the run."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from seekerlens.jobs.load import Load, already_loaded, load_exports
from seekerlens.jobs.marts import ALL_TABLES, write_marts
from seekerlens.jobs.steps import StepFailedError, step
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.sources.csv_exports import CsvExports
from seekerlens.sources.run_log import log_run
from seekerlens.sources.warehouse import Warehouse, row_counts


class RefreshStopped(Exception):
    """Raised when a refresh stops early due to `stop_after`. Tables it published are readable."""


def full_refresh(
    exports: CsvExports,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the raw table and all derived tables from CSV exports, and log the run.

    Returns the row count of each table. The first failing step aborts the run, logs it as failed
    and raises a `StepFailedError` that names the step. With `strict`, a rejected file or an empty
    load fails the run before any table is replaced.
    """
    tables = _refresh(
        lambda: load_exports(exports, warehouse, strict), warehouse, rules
    )
    return row_counts(
        warehouse.spark, {name: tables[name] for name in ("raw_events", *ALL_TABLES)}
    )


def rebuild_marts(
    raw_events: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    resume_key: str | None = None,
    stop_after: Sequence[str] = (),
) -> DataFrame:
    """Rebuild all derived tables from an already loaded raw table, and log the run.

    `resume_key` identifies the input and the rules. A retry reuses the tables completed by an
    earlier attempt with the same key. With `stop_after`, the attempt publishes only those tables
    and their dependencies, logs nothing and raises `RefreshStopped`.
    """
    tables = _refresh(
        lambda: already_loaded(raw_events), warehouse, rules, resume_key, stop_after
    )
    return row_counts(warehouse.spark, {name: tables[name] for name in ALL_TABLES})


def log_load(
    warehouse: Warehouse, load: Load | None, start_time: float, status: str
) -> None:
    """Log a run that began at `start_time` (monotonic clock). Counts are null if `load` is None."""
    log_run(
        warehouse,
        events_generated=load.records if load else None,
        events_loaded=load.loaded if load else None,
        seconds=time.monotonic() - start_time,
        status=status,
    )


def _refresh(
    load_fn: Callable[[], Load],
    warehouse: Warehouse,
    rules: Rules,
    resume_key: str | None = None,
    stop_after: Sequence[str] = (),
) -> dict[str, DataFrame]:
    start_time = time.monotonic()
    load = None
    try:
        with step("raw_events"):
            load = load_fn()
        sources = {"raw_events": load.raw_events}
        targets = stop_after or ALL_TABLES
        tables = write_marts(
            warehouse, sources, targets, rules, resume_key, release=not stop_after
        )
    except StepFailedError:
        log_load(warehouse, load, start_time, "failed")
        raise
    if stop_after:
        raise RefreshStopped(f"Stopped after {', '.join(stop_after)}")
    log_load(warehouse, load, start_time, "success")
    return tables
