"""A directory of versioned Parquet tables, laid out as ``<table>/v<number>``.

Readers see the latest committed version, so a table stays readable while it is being replaced and
a failed write leaves the previous version current.

Related tables share a release label. `Warehouse.read_all` skips those versions until the release
is committed, so it switches atomically from one run's tables to the next.
"""

import secrets
from collections.abc import Mapping, Sequence
from functools import cached_property
from urllib.parse import quote, unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seekerlens.plans.concurrency import run_concurrently
from seekerlens.sources import folders

_STAMP_PREFIX = "_STAMP_"
_RELEASE_PREFIX = "release-"


class MissingTableError(LookupError):
    """Raised when a requested table was never published or its write did not complete."""


class Warehouse:
    """Publishes and reads tables under `root`. Assumes one writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # `estimate_write_tasks` result per event log staged here, kept while its DataFrame is alive.
        self.staging_tasks: WeakKeyDictionary[DataFrame, int | None] = (
            WeakKeyDictionary()
        )
        self._schemas: dict[str, StructType] = {}

    @cached_property
    def for_counts(self) -> "Warehouse":
        """A view that reads total and per-partition row counts from footers, avoiding a scan."""
        count_warehouse = Warehouse(
            folders.create_footer_count_session(self.spark), self.root
        )
        count_warehouse._schemas = self._schemas
        return count_warehouse

    def has(self, table: str) -> bool:
        """Return whether `table` has a committed version."""
        return bool(self._finished(table))

    def version(self, table: str) -> int:
        """Return the current version number of `table`."""
        committed_versions = self._finished(table)
        if not committed_versions:
            raise self._missing([table])
        return committed_versions[-1]

    def path(self, table: str) -> str:
        """Return the path of the current version, which any Parquet reader can open."""
        return self._folder(table, self.version(table))

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a published table. Partitioned tables need `schema`, as they may have no files."""
        return self._read(self.path(table), schema)

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read each table's latest released version, or raise one error listing all missing tables.

        A table with no released version falls back to its current version.
        """
        self.require(*tables)
        committed_releases = self._releases()
        return [
            self._read(self._folder(name, self._released(name, committed_releases)))
            for name in tables
        ]

    def release(self, label: str) -> None:
        """Commit release `label` (from `new_release`), making its tables visible to `read_all`."""
        folders.write_marker(self.spark, f"{self.root}/_releases", label)

    def require(self, *tables: str) -> None:
        """Raise `MissingTableError` unless all `tables` are published."""
        if missing := [table for table in tables if not self.has(table)]:
            raise self._missing(missing)

    def publish(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        labels: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` as a new version of `table`, tagged with `labels`, and read it back."""
        all_versions = self._versions(table, "v*")
        version_path = self._folder(table, all_versions[-1] + 1 if all_versions else 0)
        for label in labels:
            folders.write_marker(self.spark, version_path, _stamp_file(label))
        self._write(version_path, df, partition_by)
        return self._read(version_path)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` to `table` as new files, creating the table if it does not exist."""
        if self.has(table):
            self._write(self.path(table), df, partition_by)
        else:
            self.publish(table, df, partition_by)

    def stamp(self, table: str, label: str) -> None:
        """Add `label` to the current version of `table`. Later versions do not inherit it."""
        folders.write_marker(self.spark, self.path(table), _stamp_file(label))

    def labels(self, table: str) -> set[str]:
        """Return the labels of `table`, or an empty set if it is not published."""
        if not self.has(table):
            return set()
        return set(
            map(
                unquote,
                folders.list_wildcard_values(
                    self.spark, self.path(table), f"{_STAMP_PREFIX}*"
                ),
            )
        )

    def superseded(self, table: str) -> list[str]:
        """Return the paths of superseded versions, which can be expired once readers finish."""
        self.require(table)
        released_version = self._released(table, self._releases())
        return [
            self._folder(table, v)
            for v in self._versions(table, "v*")
            if v < released_version
        ]

    def _releases(self) -> set[str]:
        return set(
            folders.list_wildcard_values(
                self.spark, f"{self.root}/_releases", f"{_RELEASE_PREFIX}*"
            )
        )

    def _released(self, table: str, committed_releases: set[str]) -> int:
        committed_versions = self._finished(table)
        for version in reversed(committed_versions):
            version_path = self._folder(table, version)
            release_ids = folders.list_wildcard_values(
                self.spark, version_path, f"{_STAMP_PREFIX}{_RELEASE_PREFIX}*"
            )
            if not release_ids or committed_releases.intersection(release_ids):
                return version
        return committed_versions[-1]

    def _folder(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version}"

    def _finished(self, table: str) -> list[int]:
        return self._versions(table, f"v*/{folders.SUCCESS_MARKER}")

    def _versions(self, table: str, pattern: str) -> list[int]:
        matches = folders.list_wildcard_values(
            self.spark, f"{self.root}/{table}", pattern
        )
        return sorted(int(version) for version in matches if version.isdecimal())

    def _read(self, path: str, schema: str | None = None) -> DataFrame:
        read_schema = schema or self._schemas.get(path)
        return (
            self.spark.read.schema(read_schema) if read_schema else self.spark.read
        ).parquet(path)

    def _write(self, path: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        # Use a unique attempt ID so this write does not commit pending files that a killed write
        # left in the same directory.
        folders.parquet_writer(df, partition_by).mode("append").option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(path)
        self._schemas[path] = df.schema

    def _missing(self, tables: Sequence[str]) -> MissingTableError:
        return MissingTableError(
            f"Not published in {self.root}: {', '.join(tables)}. Run a refresh first."
        )


def new_release() -> str:
    """Generate a label for tables that become visible together on `Warehouse.release`."""
    return f"{_RELEASE_PREFIX}{secrets.token_hex(16)}"


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    counts = run_concurrently(spark, lambda name: tables[name].count(), tables)
    counts_array = F.lit(list(counts.values())).cast("array<long>")
    counts_by_table = F.map_from_arrays(F.lit(list(counts)), counts_array)
    return spark.range(1).select(
        F.explode(counts_by_table).alias("table_name", "row_count")
    )


def _stamp_file(label: str) -> str:
    return f"{_STAMP_PREFIX}{quote(label, safe='')}"
