"""Published cohort retention, restated incrementally for new and late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.incremental.table import IncrementalTable
from seekerlens.operators.retention import (
    active_days,
    cohort_retention,
    count_weekly_cohort_users,
    with_cohort,
    with_retention_rate,
)
from seekerlens.operators.staging import stage_events
from seekerlens.sources.batched import (
    DELETED_COLUMN,
    KeyedTable,
    apply_deltas,
    hash_bucket,
)
from seekerlens.sources.warehouse import Warehouse

_CELL_KEYS = ["cohort_week", "week_number"]

# Maps each metric column to its column prefix in the diff output.
_METRIC_COLUMNS = {
    "active_users": "active_users",
    "cohort_size": "cohort_size",
    "retention_rate_pct": "rate_pct",
}


class RestatedRetention(IncrementalTable):
    """Incrementally maintained `cohort_retention` over the event log and all deliveries.

    A late event can move a user to an earlier cohort and shift all their week numbers, so active
    days are stored per user. For only the users in a batch, the old contribution to each retention
    cell is retracted and the new one is added.
    """

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        path = f"{warehouse.root}/active_days"
        bucket = hash_bucket(spark, path, "user_id")
        self.days = KeyedTable(spark, path, ["user_id", "active_date"], bucket)
        self.cells = KeyedTable(
            spark, f"{warehouse.root}/current_cohort_retention", _CELL_KEYS
        )

    def start_from(self, raw_events: DataFrame) -> None:
        self.days.create(active_days(stage_events(raw_events)))
        self.cells.create(cohort_retention(with_cohort(self.days.read())))

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Insert, update and delete the retention cells affected by `deliveries`."""
        self.days.upsert(batch_id, active_days(stage_events(deliveries)))
        incoming = self.days.upserted(batch_id)
        existing = self.days.read(before=batch_id, matching=incoming.select("user_id"))
        additions = count_weekly_cohort_users(
            with_cohort(existing.unionByName(incoming))
        )
        retractions = count_weekly_cohort_users(with_cohort(existing)).withColumn(
            "active_users", -F.col("active_users")
        )
        before = self.cells.read(before=batch_id)
        counts = apply_deltas(before, additions.unionByName(retractions), _CELL_KEYS)
        after = with_retention_rate(
            counts.filter(F.col("active_users") > 0), "cohort_week", "cohort_size"
        )
        changes = diff_retention_cells(before, after).select(
            *_CELL_KEYS,
            *(
                F.col(f"{prefix}_after").alias(name)
                for name, prefix in _METRIC_COLUMNS.items()
            ),
            F.col("active_users_after").isNull().alias(DELETED_COLUMN),
        )
        self.cells.upsert(batch_id, changes)

    def read(self) -> DataFrame:
        return self.cells.read()

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the cells that differ from their state before `batch_id`."""
        return diff_retention_cells(self.cells.read(before=batch_id), self.read())


def diff_retention_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cells that differ between two retention tables, with nulls for a missing side."""
    join_sides = (
        cells.select(*_CELL_KEYS, F.struct(*_METRIC_COLUMNS).alias(side))
        for side, cells in (("before", before), ("after", after))
    )
    metric_cols = (
        F.col(side)[name].alias(f"{prefix}_{side}")
        for name, prefix in _METRIC_COLUMNS.items()
        for side in ("before", "after")
    )
    return (
        DataFrame.join(*join_sides, _CELL_KEYS, "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(*_CELL_KEYS, *metric_cols)
    )
