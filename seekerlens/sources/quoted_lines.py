"""Reassemble multiline CSV records (quoted fields containing line breaks) in parallel.

Whether a line starts inside quotes depends on all preceding lines. However, a line can only
preserve, toggle or reset that state, and the same holds for a block of lines. Each block is
therefore summarized independently, and only one row per block is combined across the file. A second
pass concatenates lines in the tasks that read them, so only records at run boundaries are shuffled.
A run is a sequence of consecutive lines in the same block and Arrow batch.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from seekerlens.functions.csv_fields import ends_inside_quotes
from seekerlens.plans.lineage import new_work_folder
from seekerlens.sources import folders

# Records that exceed this limit or have an unclosed quote are malformed; their lines stay separate.
MAX_LINES_PER_RECORD = 100_000

_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Combine `file, block, place, line_text` rows into `file, line_text, is_header` records.

    `block` orders the splits of a file, and `place` orders the lines within a split. A split's
    lines must be contiguous and ordered, as in a file scan. The input is read twice, and the
    records are written to a work folder, which uses far less space than a checkpoint.
    """
    spark = lines_df.sparkSession
    line_text = F.col("line_text")
    flagged_df = lines_df.withColumns(
        {
            "from_outside": ends_inside_quotes(line_text),
            "from_inside": ends_inside_quotes(F.concat(F.lit('"'), line_text)),
        }
    )
    work_path = new_work_folder(spark, "records")
    with _pin_file_splits(spark):
        start_states_df = F.broadcast(_compute_block_start_states(flagged_df))
        joined_df = _join_within_runs(
            flagged_df.join(start_states_df, ["file", "block"], "left")
        )
        folders.parquet_writer(joined_df).save(work_path)
    stored_df = spark.read.schema(joined_df.schema).parquet(work_path)
    interior_df = stored_df.filter("record IS NULL").select(
        "file", line_text, F.lit(False).alias("is_header")
    )
    return interior_df.unionByName(
        _join_by_record_number(stored_df.filter("record IS NOT NULL"))
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across scans. By default they vary with the executor count."""
    if spark.conf.get(_SPLITS_SETTING, None):
        yield
        return
    spark.conf.set(_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SPLITS_SETTING)


def _map_runs(
    lines_df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` to each run of consecutive lines in the same block and Arrow batch.

    `func` also receives a mask of the lines that end a record and the number of records completed
    earlier in the block, each for both block start states (outside and inside quotes). Executor
    functions are nested so they are serialized by value and executors do not need this package.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        for batch in batches:
            key_changes = (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("file", "block")
            )
            block_starts = np.flatnonzero(np.asarray(pc.or_(*key_changes))) + 1
            bounds = {
                *range(0, len(batch), MAX_LINES_PER_RECORD),
                *block_starts.tolist(),
                len(batch),
            }
            for run in (batch[start:end] for start, end in pairwise(sorted(bounds))):
                if (
                    block_key := (run["file"][0].as_py(), run["block"][0].as_py())
                ) != current_block:
                    current_block = block_key
                    in_quotes = np.array([[False], [True]])
                    prior_counts = np.zeros(2, "int64")
                from_outside = np.asarray(run["from_outside"])
                from_inside = np.asarray(run["from_inside"])
                toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
                last_reset = np.maximum.accumulate(
                    np.where(from_outside == from_inside, np.arange(len(run)), -1)
                )
                in_quotes = (
                    np.where(
                        last_reset < 0,
                        in_quotes[:, -1:],
                        (from_outside != toggled)[last_reset],
                    )
                    != toggled
                )
                yield from func(run, ~in_quotes, prior_counts)
                prior_counts = prior_counts + (~in_quotes).sum(axis=1)

    return lines_df.mapInArrow(process_batches, schema)


def _join_within_runs(lines_df: DataFrame) -> DataFrame:
    """Return each run's interior records (null `record`) and boundary lines (numbered `record`)."""

    def join_run(run: pa.RecordBatch, end_masks: np.ndarray, prior_counts: np.ndarray):
        if not run["starts_inside"][0].is_valid:
            raise RuntimeError(f"{run['file'][0]} changed while it was being read.")
        start_state = int(run["starts_inside"][0].as_py())
        ends_record = end_masks[start_state]
        first_record = run["records_before"][0].as_py() + prior_counts[start_state]
        passthrough_cols = {
            name: run[name] for name in ("file", "line_text", "block", "place")
        }
        record_numbers = first_record + ends_record.cumsum() - ends_record
        numbered_lines = pa.record_batch(
            {**passthrough_cols, "closes": ends_record, "record": record_numbers}
        )
        end_offsets = np.flatnonzero(ends_record) + 1
        if len(end_offsets) < 2:
            yield numbered_lines
            return
        record_lines = pa.LargeListArray.from_arrays(end_offsets, run["line_text"])
        records = pc.binary_join(record_lines, pa.scalar("\n", run["line_text"].type))
        null_cols = (
            pa.nulls(len(records), dtype) for dtype in numbered_lines.schema.types[2:]
        )
        interior_cols = [run["file"][: len(records)], records, *null_cols]
        boundary_lines = numbered_lines.take(
            np.r_[: end_offsets[0], end_offsets[-1] : len(run)]
        )
        columns = [
            pa.concat_arrays(pair)
            for pair in zip(interior_cols, boundary_lines.columns)
        ]
        yield pa.record_batch(columns, numbered_lines.schema.names)

    schema = "file string, line_text string, block long, place long, closes boolean, record long"
    return _map_runs(lines_df, join_run, schema)


def _join_by_record_number(lines_df: DataFrame) -> DataFrame:
    record_window = Window.partitionBy("file", "record")
    is_within_limit = F.count("*").over(record_window) <= MAX_LINES_PER_RECORD
    is_valid = F.bool_or("closes").over(record_window) & is_within_limit
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line_text")))
    is_header = (F.col("record") == 0) & F.col("apart").isNull()
    return (
        lines_df.withColumn("apart", F.when(~is_valid, F.struct("block", "place")))
        .groupBy("file", "record", "apart")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .select("file", "line_text", is_header.alias("is_header"))
    )


def _with_quote_state(
    df: DataFrame, from_outside: Column, from_inside: Column, window: WindowSpec
) -> DataFrame:
    """Add the columns `_is_inside_quotes` needs, given each row's end state per start state."""
    toggles_state = F.col("from_outside") & ~F.col("from_inside")
    resets_state = F.col("from_outside") == F.col("from_inside")
    base_state = F.when(resets_state, F.col("from_outside") != F.col("turned"))
    return (
        df.withColumns({"from_outside": from_outside, "from_inside": from_inside})
        .withColumn("turned", F.count_if(toggles_state).over(window) % 2 == 1)
        .withColumn("settled", F.last(base_state, ignorenulls=True).over(window))
    )


def _is_inside_quotes(initial_state: Column | bool) -> Column:
    """Return whether a `_with_quote_state` row ends inside quotes, given the initial state."""
    return F.coalesce("settled", F.lit(initial_state)) != F.col("turned")


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's quote state (`starts_inside`) and record offset (`records_before`)."""

    def summarize_run(
        run: pa.RecordBatch, end_masks: np.ndarray, prior_counts: np.ndarray
    ):
        last_line = {name: run[name][-1:] for name in ("file", "block", "place")}
        end_states = ~end_masks[:, -1]
        record_counts = prior_counts + end_masks.sum(axis=1)
        yield pa.record_batch(
            {
                **last_line,
                "ends": [end_states.tolist()],
                "records": [record_counts.tolist()],
            }
        )

    schema = (
        "file string, block long, place long, ends array<boolean>, records array<long>"
    )
    runs_df = _map_runs(lines_df.drop("line_text"), summarize_run, schema)
    blocks_df = runs_df.groupBy("file", "block").agg(
        F.max_by(F.col("ends")[0], "place").alias("ends_if_outside"),
        F.max_by(F.col("ends")[1], "place").alias("ends_if_inside"),
        F.max(F.col("records")[0]).alias("records_if_outside"),
        F.max(F.col("records")[1]).alias("records_if_inside"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    starts_inside = F.col("starts_inside")
    record_count = F.when(starts_inside, F.col("records_if_inside")).otherwise(
        F.col("records_if_outside")
    )
    return (
        _with_quote_state(
            blocks_df, F.col("ends_if_outside"), F.col("ends_if_inside"), file_window
        )
        .withColumn(
            "starts_inside",
            F.lag(_is_inside_quotes(False), default=False).over(file_window),
        )
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select("file", "block", starts_inside, "records_before")
    )
