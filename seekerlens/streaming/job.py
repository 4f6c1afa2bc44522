"""Base classes for streaming jobs: landing directory ingestion, checkpointing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seekerlens.sources.batched import KeyedTable, hash_bucket
from seekerlens.sources.warehouse import Warehouse

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Streams Parquet files from a directory and stores its tables and checkpoints under `root`."""

    input_schema: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's sinks by name. Each runs as a separate streaming query."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Read the job's main output table, or return None before the first batch."""

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        max_files: int | None = None,
        max_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, reading at most `max_files` files per batch.

        With an `interval` such as ``"1 minute"``, the queries run until stopped. Otherwise they
        stop after processing all available files. Spark fixes a stream's shuffle partition count
        at the session's value on first start, regardless of data size; `max_partitions` caps it.
        """
        reader = _create_isolated_session(self.spark, max_partitions).readStream.schema(
            self.input_schema
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        sinks = self.sinks(reader.parquet(landing_path))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            sink.trigger(**trigger).start(
                checkpointLocation=f"{self.root}/progress/{name}"
            )
            for name, sink in sinks.items()
        ]

    def catch_up(
        self,
        landing_path: str,
        max_files: int | None = None,
        max_partitions: int | None = None,
    ) -> None:
        """Process all files that arrived since the last run, blocking until done."""
        await_queries(
            self.start(landing_path, max_files=max_files, max_partitions=max_partitions)
        )

    def backfill(self, batches: Sequence[DataFrame]) -> DataFrame:
        """Replay historical batches in order, resuming the stream for each; return the result."""
        num_partitions = choose_state_partitions(batches)
        warehouse = Warehouse(self.spark, self.root)
        for batch_df in batches:
            warehouse.append("landing", batch_df)
            await_queries(
                self.start(warehouse.path("landing"), max_partitions=num_partitions)
            )
        return self.result()


class AggregateJob(StreamJob):
    """Runs a streaming aggregation and upserts the updated rows into a keyed table."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        path = f"{root}/aggregate"
        self.table = KeyedTable(spark, path, self.keys, self.part(path))

    def part(self, path: str) -> Column:
        """Return the partition expression for `path`. Defaults to a hash bucket of `user_id`."""
        return hash_bucket(self.spark, path, "user_id")

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream by `keys`."""

    def after_batch(self, batch_id: int) -> None:
        """Update derived tables after a batch. Called again if the batch is replayed."""

    def result(self) -> DataFrame | None:
        return self.table.read()

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.aggregate(stream_df).writeStream.outputMode("update")
        return {"aggregate": writer.foreachBatch(self._store)}

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even on replay.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            self.table.upsert(batch_id, updates_df)
        self.after_batch(batch_id)


def choose_state_partitions(batches: Sequence[DataFrame]) -> int:
    """Return the greater of the default parallelism and the highest partition count in `batches`."""
    parallelism = batches[0].sparkSession.sparkContext.defaultParallelism
    return max(parallelism, *(df.rdd.getNumPartitions() for df in batches))


def await_queries(queries: list[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _create_isolated_session(
    spark: SparkSession, max_partitions: int | None
) -> SparkSession:
    """Cap shuffle partitions in a copy of `spark` if needed, leaving other queries unaffected."""
    if not max_partitions or max_partitions >= int(spark.conf.get(_PARTITIONS_SETTING)):
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(_PARTITIONS_SETTING, max_partitions)
    return session
