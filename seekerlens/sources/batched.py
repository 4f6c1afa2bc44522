"""Parquet tables that are updated incrementally in batches.

Each batch is written to a new numbered directory and committed by its success marker. Nothing is
rewritten in place, so a job can safely stop at any point and readers never see a partial batch.
Writes are idempotent: a replayed batch is detected by its ID.
"""

import json
from collections import defaultdict
from collections.abc import Sequence, Set
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seekerlens.plans.joins import filter_by_keys
from seekerlens.sources import folders

# Tombstone flag in a change batch: true if the row deletes its key.
DELETED_COLUMN = "_deleted"

# Change feed sign: 1 for an added row, -1 for a retracted row.
SIGN_COLUMN = "_sign"

# Batch ID of the initial load, which precedes batch 0.
INITIAL_BATCH = -1

BUCKETS_SETTING = "spark.seekerlens.buckets"
MIN_BUCKETS = 8

_BATCH, _PART = "batch", "part"
_SCHEMA_FILE = "_SCHEMA"
_BUCKETS_FILE = "_BUCKETS_"


class BatchFolders:
    """Storage for one DataFrame per batch ID, such as successive snapshots of a table.

    Assumes a single writer, so an instance caches the batch listing once it has written.
    """

    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._written: list[int] = []

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH}={batch_id}"

    def has(self, batch_id: int) -> bool:
        return batch_id in self.batches()

    def batches(self, before: int | None = None) -> list[int]:
        """List committed batch IDs in ascending order, optionally only those below `before`."""
        marker_glob = f"{_BATCH}=*/{folders.SUCCESS_MARKER}"
        batch_ids = self._written or map(
            int, folders.list_wildcard_values(self.spark, self.path, marker_glob)
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` as `batch_id`, unless that batch is already committed."""
        committed = self.batches()
        if batch_id in committed:
            return
        if committed and batch_id < committed[-1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {committed[-1]} in {self.path}."
            )
        folders.parquet_writer(df, self.partition_by).mode("overwrite").save(
            self.folder(batch_id)
        )
        self._schema, self._written = df.schema, [*committed, batch_id]

    def read(self, batch_id: int) -> DataFrame:
        return self.read_numbered([batch_id]).drop(_BATCH)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the `batch` column."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.option("basePath", self.path).parquet(
            *map(self.folder, batch_ids)
        )

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest batch, below `before` if given. Return None if there is none."""
        committed = self.batches(before)
        return self.read(committed[-1]) if committed else None


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    `partition_expr` maps each key to an integer, such as its day or a `hash_bucket`. Files are
    partitioned by that value and sorted by key. A batch writes only its own changes, and a lookup
    scans only the partitions of its keys. Reads merge the changes with each partition's latest
    snapshot. Every `compact_every` batches, changed partitions are compacted into new snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_expr: Column | int = 0,
        compact_every: int = 24,
    ):
        self.path = path
        self.keys = list(keys)
        self.part = F.lit(partition_expr).cast("int").alias(_PART)
        self.compact_every = compact_every
        self._snapshots = _PartitionedBatches(spark, f"{path}/snapshots")
        self._changes = _PartitionedBatches(spark, f"{path}/changes")

    def create(
        self, df: DataFrame, like: DataFrame | None = None, size: int | None = None
    ) -> None:
        """Write `df` as the initial snapshot, unless the table already exists.

        `like` is a cheap-to-read DataFrame with roughly the same keys, such as the input that `df`
        aggregates. It is used to estimate file sizes and skip the shuffle if they are large enough.
        Hash buckets are evenly sized, so for those, passing its row count as `size` avoids a scan.
        """
        if not self.exists():
            num_tasks = None if like is None else self._writing_tasks(like, size)
            self._snapshots.write(INITIAL_BATCH, self._arranged(df, num_tasks))

    def exists(self) -> bool:
        return bool(self._snapshots.batches() or self._changes.batches())

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Apply `changes` (at most one row per key), unless `batch_id` was already applied."""
        self._changes.write(batch_id, self._arranged(changes))
        if len(self._unfolded()) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact pending changes into new snapshots of the affected partitions only."""
        if uncompacted := self._unfolded():
            changed_partitions = {
                partition
                for batch_id in uncompacted
                for partition in self._changes.parts(batch_id)
            }
            # Keep new tombstones so an emptied partition still supersedes its previous snapshot.
            self._snapshots.write(
                uncompacted[-1],
                self._arranged(self._overlaid(None, changed_partitions, None)),
            )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the current state, or the state prior to batch `before`; None if there was none.

        `matching` filters the result by key. It may contain a subset of the key columns, provided
        they determine the partition. It is evaluated multiple times.
        """
        snapshot_ids = self._snapshots.batches(before)
        uncompacted = self._unfolded(before)
        if not (snapshot_ids or uncompacted):
            return None
        partitions = set().union(
            *map(self._snapshots.parts, snapshot_ids),
            *map(self._changes.parts, uncompacted),
        )
        key_count = None
        if matching is not None and partitions:
            existing_partition = F.when(
                F.expr(f"{_PART} IN ({','.join(map(str, partitions))})"), F.col(_PART)
            )
            partition_counts = dict(
                matching.select(self.part).groupBy(existing_partition).count().collect()
            )
            partitions = partitions.intersection(partition_counts)
            key_count = sum(partition_counts.values())
        merged_df = self._overlaid(before, partitions, matching, key_count)
        return merged_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def without_start(self) -> "KeyedTable":
        """Return a read view that excludes the initial rows until compaction copies them."""
        view = copy(self)
        view._snapshots = _IncrementalBatches(
            self._snapshots.spark, self._snapshots.path
        )
        return view

    def upserted(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by `batch_id`."""
        return (
            self._changes.read(batch_id)
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def change_feed(self, batch_id: int) -> DataFrame:
        """Return a batch's upserts (`SIGN_COLUMN` = 1) and the rows it replaced or deleted (-1)."""
        added_df = self.upserted(batch_id).withColumn(SIGN_COLUMN, F.lit(1))
        retracted_df = self.read(
            before=batch_id, matching=self._changes.read(batch_id).select(*self.keys)
        )
        return (
            added_df
            if retracted_df is None
            else added_df.unionByName(retracted_df.withColumn(SIGN_COLUMN, F.lit(-1)))
        )

    def superseded(self) -> list[str]:
        """List expirable directories: those not needed for reads or to replay the last batch."""
        last_batch_id = max(self._changes.batches(), default=INITIAL_BATCH)
        snapshot_ids = self._snapshots.batches(before=last_batch_id)
        active_snapshots = self._last_snapshots(last_batch_id)
        superseded_paths = [
            self._snapshots.part_folder(batch_id, partition)
            for batch_id in snapshot_ids
            for partition in sorted(self._snapshots.parts(batch_id))
            if batch_id < active_snapshots[partition]
        ]
        compacted = self._changes.batches(
            before=max(snapshot_ids, default=INITIAL_BATCH) + 1
        )
        return [*superseded_paths, *map(self._changes.folder, compacted)]

    def _writing_tasks(self, like: DataFrame, size: int | None) -> int | None:
        marker_values = folders.list_wildcard_values(
            like.sparkSession, self.path, f"{_BUCKETS_FILE}*"
        )
        num_buckets = int(marker_values[0]) if marker_values else None
        rows_per_partition = (
            [size // num_buckets] * num_buckets
            if num_buckets and size is not None
            else None
        )
        return folders.estimate_write_tasks(like.select(self.part), rows_per_partition)

    def _arranged(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        is_deleted = (
            F.col(DELETED_COLUMN)
            if DELETED_COLUMN in df.columns
            else F.lit(False).alias(DELETED_COLUMN)
        )
        data_columns = [name for name in df.columns if name != DELETED_COLUMN]
        output_df = (df.coalesce(num_tasks) if num_tasks else df).select(
            *data_columns, is_deleted, self.part
        )
        return folders.cluster_for_write(
            output_df, _PART, *self.keys, shuffle=not num_tasks
        )

    def _unfolded(self, before: int | None = None) -> list[int]:
        last_snapshot_id = max(self._snapshots.batches(before), default=INITIAL_BATCH)
        return [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > last_snapshot_id
        ]

    def _last_snapshots(self, before: int | None) -> dict[int, int]:
        snapshots = self._snapshots
        return {
            partition: batch_id
            for batch_id, partition in snapshots.pieces(snapshots.batches(before))
        }

    def _overlaid(
        self,
        before: int | None,
        partitions: Set[int],
        matching: DataFrame | None,
        key_count: int | None = None,
    ) -> DataFrame:
        """Return the latest row per selected key in `partitions`, with uncompacted tombstones."""

        def read_filtered(
            store: _PartitionedBatches, batch_partitions: list[tuple[int, int]]
        ) -> DataFrame:
            df = store.read_parts(
                [
                    (batch_id, partition)
                    for batch_id, partition in batch_partitions
                    if partition in partitions
                ]
            )
            return (
                df
                if matching is None
                else filter_by_keys(df, matching, "semi", key_count)
            )

        dfs, changes = [], None
        if uncompacted := self._unfolded(before):
            changes = read_filtered(self._changes, self._changes.pieces(uncompacted))
            dfs.append(
                changes if len(uncompacted) == 1 else self._latest_per_key(changes)
            )
        if self._snapshots.batches(before):
            active_snapshots = [
                (batch_id, partition)
                for partition, batch_id in self._last_snapshots(before).items()
            ]
            snapshot_df = read_filtered(self._snapshots, active_snapshots).filter(
                ~F.col(DELETED_COLUMN)
            )
            if changes is not None:
                # A key lookup leaves so few rows that counting to avoid a shuffle is not worth it.
                change_count = changes.count() if matching is None else None
                snapshot_df = filter_by_keys(
                    snapshot_df, changes[self.keys], "anti", change_count
                )
            dfs.append(snapshot_df)
        return reduce(DataFrame.unionByName, dfs).drop(_BATCH)

    def _latest_per_key(self, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
        ranked_df = changes.withColumn("_age", F.row_number().over(newest_first))
        return ranked_df.filter(F.col("_age") == 1).drop("_age")


class _PartitionedBatches(BatchFolders):
    """Batch storage with one subdirectory per partition. The schema is kept in a sidecar file
    because an empty batch has no data files to infer it from."""

    partition_by = (_PART,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._parts: dict[int, set[int]] = {}

    def write(self, batch_id: int, df: DataFrame) -> None:
        if not self.batches():
            folders.write_marker(self.spark, self.path, _SCHEMA_FILE, df.schema.json())
        super().write(batch_id, df)

    def part_folder(self, batch_id: int, partition: int) -> str:
        return f"{self.folder(batch_id)}/{_PART}={partition}"

    def parts(self, batch_id: int) -> set[int]:
        if batch_id not in self._parts:
            partition_values = folders.list_wildcard_values(
                self.spark, self.folder(batch_id), f"{_PART}=*"
            )
            self._parts[batch_id] = set(map(int, partition_values))
        return self._parts[batch_id]

    def pieces(self, batch_ids: Sequence[int]) -> list[tuple[int, int]]:
        return [
            (batch_id, partition)
            for batch_id in batch_ids
            for partition in self.parts(batch_id)
        ]

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_parts(self.pieces(batch_ids))

    def read_parts(self, batch_partitions: Sequence[tuple[int, int]]) -> DataFrame:
        """Read the given (batch ID, partition) pairs, including the `batch` column."""
        if not self._schema:
            schema_json = folders.read_marker(self.spark, self.path, _SCHEMA_FILE)
            self._schema = StructType.fromJson(json.loads(schema_json))
        by_batch = defaultdict(list)
        for batch_id, partition in batch_partitions:
            by_batch[batch_id].append(str(partition))
        predicates = (
            f"{_BATCH} = {n} AND {_PART} IN ({','.join(by_batch[n])})" for n in by_batch
        )
        return (
            self.spark.read.schema(StructType(list(self._schema)).add(_BATCH, "long"))
            .option("basePath", self.path)
            .parquet(*map(self.folder, by_batch))
            .filter(" OR ".join(predicates) or "false")
            .drop(_PART)
        )


class _IncrementalBatches(_PartitionedBatches):
    """A view of the batches that excludes the initial load."""

    def batches(self, before: int | None = None) -> list[int]:
        return [
            batch_id
            for batch_id in super().batches(before)
            if batch_id != INITIAL_BATCH
        ]


def hash_bucket(spark: SparkSession, path: str, column: str) -> Column:
    """Return a hash partition expression on `column`, for a table whose key is not time-based.

    A new table uses `BUCKETS_SETTING` if set, otherwise one bucket per cluster core (at least
    `MIN_BUCKETS`). The bucket count is persisted under `path` and never changes.
    """
    marker_values = folders.list_wildcard_values(spark, path, f"{_BUCKETS_FILE}*")
    if not marker_values:
        default_buckets = max(spark.sparkContext.defaultParallelism, MIN_BUCKETS)
        marker_values = [spark.conf.get(BUCKETS_SETTING, str(default_buckets))]
        folders.write_marker(spark, path, f"{_BUCKETS_FILE}{int(marker_values[0])}")
    return F.pmod(F.xxhash64(column), F.lit(int(marker_values[0])))


def apply_deltas(
    totals: DataFrame | None, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the signed `deltas` by key and add them to the same columns of `totals`, if given."""
    combined_df = (
        deltas if totals is None else deltas.unionByName(totals.select(*deltas.columns))
    )
    measure_columns = [name for name in deltas.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )
