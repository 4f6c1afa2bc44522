"""Stage the raw text log as typed events, and audit the staged and rejected rows."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import clean_label, is_event_type
from seekerlens.functions.times import (
    month_label,
    parse_timestamp,
    utc_date,
    week_label,
)
from seekerlens.plans.lineage import materialize
from seekerlens.sources.schemas import EVENT_COLUMNS
from seekerlens.vocabulary import KNOWN_EVENT_TYPES, KNOWN_DEVICES, KNOWN_SOURCES

REQUIRED_COLUMNS = ("event_id", "user_id", "event_type", "created_at")

# Deduplication keeps the first row per event ID in this sort order, nulls last.
_DEDUPE_ORDER = ("created_at", "user_id", "event_type", "device", "city", "source")


@cache
def is_complete() -> Column:
    """Check that all required fields of a raw row are non-null. Empty strings count as present."""
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_COLUMNS))


def stage_events(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows, normalize categories, parse timestamps and add calendar columns.

    Duplicates and unknown event types are kept, and unparseable timestamps become null. Extra
    input columns pass through. `raw` may be a streaming DataFrame.
    """
    _validate_required_columns(raw)
    return with_calendar_columns(
        raw.filter(is_complete()).withColumns(_cleaning_expressions())
    )


def with_calendar_columns(events: DataFrame) -> DataFrame:
    """Add `event_date`, `event_week` and `event_month`, in UTC."""
    return events.withColumn("event_date", utc_date("created_at")).withColumns(
        _period_labels()
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null timestamp."""
    # A plain filter would be pushed below staging and parse each timestamp twice. The generator
    # blocks pushdown of this predicate only, so other time filters still reach the table scan.
    has_timestamp = F.explode(F.array(F.col("created_at").isNotNull()))
    return (
        events.withColumn("_readable", has_timestamp)
        .filter("_readable")
        .drop("_readable")
    )


def latest_event_time(events: DataFrame) -> Column:
    """Return the latest event timestamp as a scalar subquery."""
    return events.agg(F.max("created_at")).scalar()


def extract_with_latest_time(
    events: DataFrame, event_types: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return distinct timestamped events of `event_types` and the overall `latest_event_time`.

    The extract has `event_type`, `created_at` and `columns`. All other events are aggregated into
    one row that holds only their latest timestamp, so both results come from a single scan.
    """
    is_selected = is_event_type(*event_types)
    keys = [
        F.when(is_selected, F.col(name)).alias(name)
        for name in ("event_type", *columns)
    ]
    aggregated = materialize(
        events.groupBy(*keys, F.when(is_selected, F.col("created_at")).alias("_time"))
        .agg(F.max("created_at").alias("created_at"))
        .drop("_time")
    )
    return aggregated.dropna(subset=["event_type", "created_at"]), latest_event_time(
        aggregated
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that staging drops, listing null required fields in `missing_columns`."""
    _validate_required_columns(raw)
    missing = F.array(
        *(F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )
    return raw.filter(~is_complete()).withColumn(
        "missing_columns", F.array_compact(missing)
    )


def load_audit(raw: DataFrame) -> DataFrame:
    """Reconcile loaded, staged and rejected counts in one row, with staged data quality counts."""
    _validate_required_columns(raw)
    is_staged = F.col("staged")
    counts_by_id = (
        raw.withColumn("staged", is_complete())
        .withColumns(_cleaning_expressions())
        .groupBy("event_id")
        .agg(
            F.count("*").alias("events_loaded"),
            F.count_if(is_staged).alias("events_staged"),
            F.count_if(is_staged & F.col("created_at").isNull()).alias(
                "bad_timestamps"
            ),
            F.count_if(is_staged & ~is_event_type(*KNOWN_EVENT_TYPES)).alias(
                "unknown_types"
            ),
        )
    )
    counts = {
        "events_loaded": F.col("events_loaded"),
        "events_staged": F.col("events_staged"),
        "events_rejected": F.col("events_loaded") - F.col("events_staged"),
        "bad_timestamps": F.col("bad_timestamps"),
        "repeated_ids": F.greatest(F.col("events_staged") - 1, F.lit(0)),
        "unknown_types": F.col("unknown_types"),
    }
    return counts_by_id.agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in counts.items())
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID, keeping the earliest row intact and the row count in `copies`.

    Uses an aggregate rather than a window so partial aggregation can run before the shuffle.
    """
    sort_fields = [
        field
        for name in _DEDUPE_ORDER
        for field in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]
    earliest_per_id = events.groupBy("event_id").agg(
        F.min(F.struct(*sort_fields)).alias("survivor"), F.count("*").alias("copies")
    )
    deduplicated = with_calendar_columns(
        earliest_per_id.select("event_id", "survivor.*", "copies")
    )
    return deduplicated.select(
        *EVENT_COLUMNS, "event_date", "event_week", "event_month", "copies"
    )


@cache
def _cleaning_expressions() -> dict[str, Column]:
    """Build the cleaning expressions once; they are large and used by every job and micro-batch."""
    return {
        "event_type": clean_label("event_type", KNOWN_EVENT_TYPES),
        "created_at": parse_timestamp("created_at"),
        "device": clean_label("device", KNOWN_DEVICES),
        "source": clean_label("source", KNOWN_SOURCES),
    }


@cache
def _period_labels() -> dict[str, Column]:
    return {
        "event_week": week_label("event_date"),
        "event_month": month_label("event_date"),
    }


def _validate_required_columns(raw: DataFrame) -> None:
    missing = [name for name in EVENT_COLUMNS if name not in raw.columns]
    if missing:
        raise ValueError(f"The raw events lack these columns: {', '.join(missing)}")
