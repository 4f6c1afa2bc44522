"""Merge deliveries into the staged events by upsert (latest wins) or append (first wins)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.times import parse_month_prefix
from seekerlens.incremental.table import IncrementalTable
from seekerlens.operators.staging import dedupe_events, stage_events
from seekerlens.plans.joins import filter_by_keys
from seekerlens.plans.lineage import materialize
from seekerlens.sources import folders, schemas
from seekerlens.sources.batched import (
    INITIAL_BATCH,
    BatchFolders,
    KeyedTable,
    hash_bucket,
)
from seekerlens.sources.warehouse import Warehouse

# Deliveries are ordered by these columns.
_DELIVERY_ORDER_COLUMNS = ("received_at", "delivery_id")

_BATCH_LABEL = "deliveries through "


class CorrectedEvents(IncrementalTable):
    """Staged events keyed by id, where a later delivery overwrites the entire stored row.

    Each row stores its delivery metadata, so batches can arrive in any order.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = _open_event_table(warehouse, "events_by_id")

    def start_from(self, raw_events: DataFrame) -> None:
        """Initialize from the log, deduplicated by event id. Any delivery supersedes these rows."""
        if self.table.exists():
            return
        null_delivery_cols = {
            "delivery_id": F.lit(None).cast("long"),
            "received_at": F.lit(None).cast("timestamp"),
        }
        events = dedupe_events(stage_events(raw_events)).drop("copies")
        row_count = folders.count_parquet_rows(raw_events)
        self.table.create(
            events.withColumns(null_delivery_cols), like=raw_events, size=row_count
        )

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Upsert the events in `deliveries` that are new or newer than the stored version."""
        if self.table.has(batch_id):
            return
        incoming = materialize(_deduplicate_events(stage_events(deliveries), F.max_by))
        # Only a previously merged delivery can take precedence, so skip the initial load.
        existing = self.table.without_start().read(matching=incoming.select("event_id"))
        if existing is None:
            self.table.upsert(batch_id, incoming.select(*self.table.read().columns))
            return
        existing_versions = existing.filter(F.col("delivery_id").isNotNull()).select(
            "event_id", F.struct(*_DELIVERY_ORDER_COLUMNS).alias("stored")
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*_DELIVERY_ORDER_COLUMNS) > F.col("stored")
        )
        upserts = incoming.join(existing_versions, "event_id", "left").filter(is_newer)
        self.table.upsert(batch_id, upserts.select(*existing.columns))

    def read(self) -> DataFrame:
        """Return the staged columns and latest `delivery_id`, which is null for initial load rows."""
        return self.table.read().drop("received_at")


class AppendedEvents(IncrementalTable):
    """Append-only staged events, partitioned by month. Only events with a new id are added.

    Existing files are never rewritten: a late event adds a file to its event month's partition. The
    `accepted` events are also stored per batch, so a rebuild from the raw table retains them.
    """

    TABLE = "stg_events"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.accepted = BatchFolders(
            warehouse.spark, f"{warehouse.root}/accepted_deliveries"
        )

    def start_from(self, raw_events: DataFrame) -> None:
        if not self.warehouse.has(self.TABLE):
            self.rebuild(raw_events)

    def rebuild(self, raw_events: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
        """Republish the table from the staged log plus any accepted events missing from it."""
        events, missing = stage_events(raw_events), None
        if batch_ids := self.accepted.batches():
            accepted = self.accepted.read_numbered(batch_ids).drop("batch")
            row_count = self.for_counts().accepted.read_numbered(batch_ids).count()
            matched_ids = filter_by_keys(
                events[["event_id"]], accepted[["event_id"]], "semi", row_count
            )
            logged_ids = materialize(matched_ids.distinct())
            missing = filter_by_keys(accepted, logged_ids, "anti", logged_ids.count())
            labels = [*labels, batch_label(batch_ids[-1])]
        df = _repartition_by_month(events, self._writing_tasks(raw_events), missing)
        return self.warehouse.publish(self.TABLE, df, ["event_month"], labels)

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Append the first delivery of each new id. Batches must be merged in the order received.

        A correction can move an event to another month, so ids are looked up in a bucketed index
        instead of the table. Each batch reads only the buckets for its own ids. The index is built
        by the first batch after a rebuild.
        """
        id_index = self.ids()
        if not id_index.exists():
            staged_ids = self.read().select("event_id")
            row_count = self.for_counts().read().count()
            id_index.create(staged_ids.distinct(), like=staged_ids, size=row_count)
        self._append_accepted(id_index, resuming=True)
        if not self.accepted.has(batch_id):
            incoming = materialize(
                _deduplicate_events(stage_events(deliveries), F.min_by)
            )
            new_events = incoming.join(
                id_index.read(matching=incoming[["event_id"]]), "event_id", "left_anti"
            )
            self.accepted.write(batch_id, new_events.select(self.read().columns))
            self._append_accepted(id_index, resuming=False)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.TABLE, schemas.STAGED_EVENTS_SCHEMA)

    def for_counts(self) -> "AppendedEvents":
        """Return a view of this table for total or per-month row counts without a scan."""
        return AppendedEvents(self.warehouse.for_counts)

    def ids(self) -> KeyedTable:
        """Return the event id index for the current table version."""
        return _open_event_table(
            self.warehouse, f"event_ids/v{self.warehouse.version(self.TABLE)}"
        )

    def _writing_tasks(self, raw_events: DataFrame) -> int | None:
        """Estimate the number of write tasks, cached per DataFrame. The raw month prefix is
        accurate enough for this, so only one column is read and no timestamps are parsed.
        """
        cache = self.warehouse.staging_tasks
        if raw_events not in cache:
            months = raw_events.select(parse_month_prefix("created_at"))
            cache[raw_events] = folders.estimate_write_tasks(months)
        return cache[raw_events]

    def _append_accepted(self, id_index: KeyedTable, resuming: bool) -> None:
        """Write pending accepted batches to the index and the table. An interrupted run may have
        appended a batch without recording its label, so `resuming` skips rows already in the table.
        """
        last_batch_id = get_last_published_batch(self.warehouse, self.TABLE)
        for batch_id in (
            batch_id for batch_id in self.accepted.batches() if batch_id > last_batch_id
        ):
            df = self.accepted.read(batch_id)
            id_index.upsert(batch_id, df.select("event_id"))
            if resuming:
                df = df.join(self.read(), "event_id", "left_anti")
            num_tasks = folders.estimate_write_tasks(df[["event_month"]])
            self.warehouse.append(
                self.TABLE, _repartition_by_month(df, num_tasks), ["event_month"]
            )
            self.warehouse.stamp(self.TABLE, batch_label(batch_id))


def batch_label(batch_id: int) -> str:
    """Return the label for a published table that includes accepted deliveries up to `batch_id`."""
    return f"{_BATCH_LABEL}{batch_id}"


def get_last_published_batch(warehouse: Warehouse, table: str) -> int:
    """Return the id of the last accepted batch in a published table, according to its labels."""
    labels = (
        label for label in warehouse.labels(table) if label.startswith(_BATCH_LABEL)
    )
    return max(
        (int(label.removeprefix(_BATCH_LABEL)) for label in labels),
        default=INITIAL_BATCH,
    )


def count_by_month(events: DataFrame) -> DataFrame:
    """Return the `count` of staged rows per `event_month`."""
    return events.groupBy("event_month").count()


def compare_monthly_counts(
    counts_before: DataFrame, counts_after: DataFrame
) -> DataFrame:
    """Compare two `count_by_month` results, returning rows before, added and after per month."""
    combined = counts_before.withColumnRenamed("count", "before").unionByName(
        counts_after.withColumnRenamed("count", "after"), allowMissingColumns=True
    )
    before, after = (F.coalesce(F.sum(side), F.lit(0)) for side in ("before", "after"))
    return combined.groupBy("event_month").agg(
        before.alias("rows_before"),
        (after - before).alias("rows_added"),
        after.alias("rows_after"),
    )


def _open_event_table(warehouse: Warehouse, name: str) -> KeyedTable:
    spark = warehouse.spark
    path = f"{warehouse.root}/{name}"
    return KeyedTable(spark, path, ["event_id"], hash_bucket(spark, path, "event_id"))


def _repartition_by_month(
    events: DataFrame, num_tasks: int | None, extra_events: DataFrame | None = None
) -> DataFrame:
    """Partition `events` for writing with `num_tasks`, adding the smaller `extra_events` if given."""
    df = events.coalesce(num_tasks) if num_tasks else events
    if extra_events is not None:
        df = df.unionByName(extra_events, allowMissingColumns=True)
    return folders.cluster_for_write(
        df, "event_month", "created_at", shuffle=not num_tasks
    )


def _deduplicate_events(
    deliveries: DataFrame, agg_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    fields = F.struct(*(name for name in deliveries.columns if name != "event_id"))
    deduped = deliveries.groupBy("event_id").agg(
        agg_fn(fields, F.struct(*_DELIVERY_ORDER_COLUMNS)).alias("row")
    )
    return deduped.select("event_id", "row.*")
