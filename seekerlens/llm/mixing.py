"""Mix sources to target weights with a low-discrepancy schedule, entirely in Spark SQL.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into fixed-size blocks. Slot i is assigned to the source whose cumulative weight interval
contains the i-th van der Corput point, and a source's n-th slot holds its n-th block. This keeps
every contiguous range of the mix, as well as the total, within a few blocks of the target weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.llm.frames import (
    join_null_safe,
    checkpoint_and_cleanup,
    with_prefix_sums,
)
from seekerlens.llm.texts import WORD_PATTERN
from seekerlens.plans.joins import salted_join
from seekerlens.plans.lineage import materialize
from seekerlens.plans.ordering import with_row_number

# Documents and slots are numbered in slices of about this size to avoid skew from large sources.
ROWS_PER_SLICE = 1 << 16
MIN_SLICE_BITS = 8

# Bin size used to turn the range join between points and source intervals into an equi-join.
POINTS_PER_CELL = 256

# Texts are chunked into passages of this many words before joining with the schedule, so that a
# long text is not copied for every block.
WORDS_PER_PASSAGE = 512

_WORD_WITH_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: output size as a fraction of the corpus, maximum epochs per source, and
    block size in words."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "The share cannot be negative; epochs and blocks must be positive."
            )


class Mix(NamedTuple):
    """The result of `mix_sources`.

    `documents`: ``doc_id, source, size, source_size, target``, one row per input row.

    `schedule`: ``slot, offset, source, doc_id, size, epoch, first_word, n_words``, one row per
    document span in a block. Read it in ``slot, offset`` order. Slot numbers are not contiguous.
    """

    documents: DataFrame
    schedule: DataFrame


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning the weights in `cycle` round-robin to the sources in
    code point order, with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_row_number(sources, "number", [F.asc_nulls_last("source")])
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    weight_idx = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select("source", F.get(weights, weight_idx).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> Mix:
    """Schedule the words of `docs` (``doc_id, text, source``) by `weights` (``source, weight``).

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed
    to the other sources by weight. Each source contributes its target rounded to a whole word, so
    its last block may be partial. The result is deterministic for a given input and seed,
    regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. Null and empty texts have size 0 and are never
    scheduled. Long texts span multiple blocks. Duplicate rows are counted separately, and other
    columns are ignored.
    """
    # Encode the source as JSON to get a null-safe join key, since nulls never match in a join.
    join_key = F.to_json(F.struct("source")).alias("key")
    doc_sizes = materialize(
        docs.select("doc_id", join_key, "source", word_count().alias("size"))
    )
    source_totals = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(join_key)
        .agg(F.sum("weight").alias("weight"))
    )
    sources = _with_targets(
        materialize(source_totals.join(source_weights, "key", "left")), config
    )

    documents = checkpoint_and_cleanup(
        salted_join(doc_sizes, sources, "key", "source_rows")
    )
    schedule = _build_blocks(documents, config).join(
        _assign_slots(sources, config), ["key", "block"]
    )
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        schedule.select(
            "slot",
            "offset",
            "source",
            "doc_id",
            "size",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def count_scheduled_words(mix: Mix) -> DataFrame:
    """Return the mix's documents with ``taken``, their scheduled word count across all epochs.

    Rows with the same id, source and size are indistinguishable, so they are aggregated into one
    row with their count in ``n_rows``.
    """
    doc_keys = ["doc_id", "source", "size"]
    combined = mix.documents.unionByName(
        mix.schedule.select(*doc_keys, "n_words"), allowMissingColumns=True
    )
    return combined.groupBy(*doc_keys).agg(
        F.max("source_size").alias("source_size"),
        F.max("target").alias("target"),
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("taken"),
        F.count("target").alias("n_rows"),
    )


def resample_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of `docs` as many times as it is scheduled in the mix.

    Texts are never truncated. The partially scheduled document at the end of each source's target
    is included if at least half of it is scheduled.
    """
    repeat_count = F.try_divide(F.sum("taken"), F.sum(F.col("size") * F.col("n_rows")))
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    counts = (
        count_scheduled_words(mix)
        .groupBy("doc_id", "source")
        .agg(F.round(repeat_count).alias(temp_col))
    )
    sampled_docs = join_null_safe(
        docs,
        checkpoint_and_cleanup(counts.filter(F.col(temp_col) > 0)),
        ["doc_id", "source"],
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col(temp_col).cast("int")))
    return sampled_docs.withColumn(temp_col, copies).drop(temp_col)


def build_block_texts(docs: DataFrame, mix: Mix, separator: str = "\n\n") -> DataFrame:
    """Assemble the training text, one row per block: ``slot, source, n_words, doc_ids, text``.

    Read the blocks in ``slot`` order. Whitespace after each word is preserved, and `separator` is
    inserted between documents. Rows with the same id, source and size all resolve to a single text.
    """
    passage_size = WORDS_PER_PASSAGE
    doc_key = F.to_json(F.struct("doc_id", "source", "size")).alias("identity")
    passage_texts = F.regexp_extract_all(
        "text", F.lit(f"(?:{_WORD_WITH_SPACE_PATTERN}){{1,{passage_size}}}+"), 0
    )
    passages = (
        docs.select("doc_id", "source", "text", word_count().alias("size"))
        .select(doc_key, F.xxhash64("text").alias("choice"), "text")
        .select(
            "identity", "choice", F.posexplode(passage_texts).alias("passage", "text")
        )
        .groupBy("identity", "passage")
        .agg(F.min_by("text", "choice").alias("text"))
    )

    start = F.col("first_word")
    end = F.col("first_word") + F.col("n_words")
    passage_ids = F.sequence(
        _int_div(start, passage_size), _int_div(end - 1, passage_size)
    ).cast("array<int>")
    span_offset = F.greatest(start - F.col("passage") * passage_size, F.lit(0))
    span_length = (
        F.least(end - F.col("passage") * passage_size, F.lit(passage_size))
        - span_offset
    )
    passage_words = F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACE_PATTERN), 0)
    span_words = F.slice(
        passage_words, (span_offset + 1).cast("int"), span_length.cast("int")
    )
    needs_separator = (F.col("offset") > 0) & (
        F.col("passage") == _int_div(start, passage_size)
    )
    span_text = F.concat_ws("", F.when(needs_separator, separator), span_words)
    span = F.struct("offset", "passage", "doc_id", span_text.alias("text"))
    return (
        mix.schedule.select("*", doc_key, F.explode(passage_ids).alias("passage"))
        .join(passages, ["identity", "passage"])
        .groupBy("slot", "source")
        .agg(
            F.sum(span_length).alias("n_words"),
            F.sort_array(F.collect_list(span)).alias("parts"),
        )
        .select(
            "slot",
            "source",
            "n_words",
            F.array_distinct("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", "").alias("text"),
        )
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count and its rounded value, ``quota``.

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap.
    Each iteration runs one aggregation and collects only three values to the driver.
    """
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_words * config.share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(cap.cast("double"), weight * words_per_weight)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _build_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Shuffle each source's documents per epoch and split the first ``quota`` words into blocks."""
    block_size = config.block_words
    epochs = F.sequence(
        F.lit(0), _int_div(F.col("quota") - 1, F.col("source_size")).cast("int")
    )
    slice_bits = F.greatest(
        F.ceil(F.log2(F.col("source_rows") / ROWS_PER_SLICE)), F.lit(MIN_SLICE_BITS)
    )
    shuffled = (
        documents.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", "doc_id"))
        .withColumn(
            "slice",
            F.call_function("shiftright", F.col("draw"), (64 - slice_bits).cast("int")),
        )
        .select("key", "source", "doc_id", "size", "quota", "epoch", "draw", "slice")
    )
    doc_offsets = with_prefix_sums(
        shuffled,
        {"start": F.col("size")},
        keys=["key"],
        slice_by=["epoch", "slice"],
        order=["draw", "doc_id", "size"],
    ).filter(F.col("start") < F.col("quota"))

    end = F.least(F.col("start") + F.col("size"), F.col("quota"))
    block_ids = F.sequence(
        _int_div(F.col("start"), block_size), _int_div(end - 1, block_size)
    )
    span_start = F.greatest(F.col("start"), F.col("block") * block_size)
    return doc_offsets.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "offset": span_start - F.col("block") * block_size,
            "first_word": span_start - F.col("start"),
            "n_words": F.least(end, (F.col("block") + 1) * block_size) - span_start,
        }
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``slot, key, block``: each slot's source and its rank within that source.

    Weights are measured in blocks. The first 2^b van der Corput points, scaled by 2^b, are a
    permutation of the integers below 2^b, so each source gets exactly one slot per block. Points
    beyond the last block are unused.
    """
    block_size = config.block_words
    block_counts = sources.filter(F.col("quota") > 0).select(
        "key",
        _int_div(F.col("quota") + block_size - 1, block_size).alias("blocks"),
        F.pmod(F.xxhash64("key"), F.lit(1 << MIN_SLICE_BITS)).alias("slice"),
    )
    total_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 0
    source_intervals = with_prefix_sums(
        block_counts,
        {"low": F.col("blocks")},
        keys=[],
        slice_by=["slice"],
        order=["key"],
    ).select("key", "low", (F.col("low") + F.col("blocks") - 1).alias("high"))

    num_bits = max(total_blocks - 1, 1).bit_length()
    points = sources.sparkSession.range(1 << num_bits).select(
        F.col("id").alias("slot"), _reverse_bits(F.col("id"), num_bits).alias("point")
    )
    cell_size = max(POINTS_PER_CELL, total_blocks // ROWS_PER_SLICE)
    cell_ids = F.sequence(
        _int_div(F.col("low"), cell_size), _int_div(F.col("high"), cell_size)
    )
    slice_bits = min(max(num_bits - MIN_SLICE_BITS, 0), ROWS_PER_SLICE.bit_length())
    assigned_slots = (
        points.withColumn("cell", _int_div(F.col("point"), cell_size))
        .join(source_intervals.withColumn("cell", F.explode(cell_ids)), "cell")
        .filter(F.col("point").between(F.col("low"), F.col("high")))
        .select("key", "slot", F.shiftright("slot", slice_bits).alias("slice"))
    )
    ranked_slots = with_prefix_sums(
        checkpoint_and_cleanup(assigned_slots),
        {"block": F.lit(1)},
        keys=["key"],
        slice_by=["slice"],
        order=["slot"],
    )
    return ranked_slots.select("slot", "key", "block")


def _reverse_bits(value: Column, num_bits: int) -> Column:
    shifted_bits = (
        F.shiftleft(F.shiftright(value, bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted_bits)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
