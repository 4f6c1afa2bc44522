"""Update all published tables from a batch of deliveries, without reading the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.incremental.events import (
    AppendedEvents,
    batch_label,
    get_last_published_batch,
)
from seekerlens.jobs import reports
from seekerlens.jobs.marts import ROLLUP_TABLE, write_marts
from seekerlens.jobs.steps import step
from seekerlens.operators.user_days import merge_events
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.sources.warehouse import Warehouse


def ingest_batch(warehouse: Warehouse, batch_id: int, deliveries: DataFrame) -> None:
    """Store a batch's new events and append them to ``stg_events``. Replays are idempotent."""
    warehouse.require(AppendedEvents.TABLE)
    with step(AppendedEvents.TABLE):
        AppendedEvents(warehouse).merge(batch_id, deliveries)


def catch_up(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Merge batches ingested since the last call into the rollup and publish downstream tables.

    New events advance the as-of time and change every user's recency, so the per-user tables are
    fully rewritten. Safe to retry after an interruption.
    """
    events = AppendedEvents(warehouse)
    rollup = warehouse.read(ROLLUP_TABLE)
    last_batch_id = get_last_published_batch(warehouse, ROLLUP_TABLE)
    if pending := [
        batch_id for batch_id in events.accepted.batches() if batch_id > last_batch_id
    ]:
        with step(ROLLUP_TABLE):
            merged = merge_events(rollup, events.accepted.read_numbered(pending))
            rollup = warehouse.publish(
                ROLLUP_TABLE, merged, labels=[batch_label(pending[-1])]
            )
    return write_marts(
        warehouse, {events.TABLE: events.read(), ROLLUP_TABLE: rollup}, rules=rules
    )


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return a single-row summary of the currently published tables."""
    last_step_users = warehouse.read("funnel_metrics").agg(
        F.max_by("users_reached", "step_num")
    )
    return reports.OVERVIEW.sections(warehouse)[reports.HEADLINE].select(
        _row_count_literal(AppendedEvents(warehouse.for_counts).read()).alias(
            "staged_events"
        ),
        _row_count_literal(warehouse.for_counts.read("cohort_activity")).alias(
            "user_days"
        ),
        last_step_users.scalar().alias("funnel_finishers"),
        "total_users",
        "latest_week",
        "latest_count",
        "churn_rate_pct",
        "health_score",
        _scalar_column(reports.RETENTION.sections(warehouse)["means"], "week4_avg"),
        _scalar_column(
            reports.REVENUE.sections(warehouse)[reports.HEADLINE], "total_ltv"
        ),
    )


def _row_count_literal(df: DataFrame) -> Column:
    return F.lit(df.count()).cast("long")


def _scalar_column(single_row_df: DataFrame, col_name: str) -> Column:
    return single_row_df.select(col_name).scalar().alias(col_name)
