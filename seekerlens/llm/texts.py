"""Utilities for running vectorised code over a text column in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seekerlens.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A task's working memory is a small multiple of one slice, or of one text if that is longer.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 512

# Spark's default allows 64 MB batches, each copied several times off-heap on the way to Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

TextBatchFn = Callable[[pa.Array], Mapping[str, Any]]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it. This does not affect results."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of bounded size, without splitting any individual text."""
    max_rows = max(SLICE_ROWS * max_bytes // SLICE_BYTES, 1)
    return slice_by_weight(np.asarray(pc.binary_length(texts)), max_bytes, max_rows)


def with_text_features(
    docs: DataFrame, feature_fn: TextBatchFn, schema: str, max_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `feature_fn` to each slice of texts.

    Only the text column is sent to Python, and nothing is shuffled.
    """
    limit_arrow_batch_size(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    @F.arrow_udf(struct_type)
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, max_bytes):
                features = feature_fn(texts[row_slice])
                columns = [
                    pa.array(features[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF as nondeterministic so that a filter on a new column does not evaluate it twice.
    return with_struct_fields(
        docs, extract_features.asNondeterministic()(sanitized_text()), struct_type.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: list[str]
) -> DataFrame:
    """Add the given fields of `struct` as top-level columns."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    columns = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(columns).drop(temp_col)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the byte length of each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def from_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array with the given value `lengths`, without copying `data`."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _build_shape_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = table[128:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("9")
    return table


BYTE_TO_SHAPE = _build_shape_table()


def to_word_shapes(texts: pa.Array) -> pa.Array:
    """Map A-Z to ``A``, digits to ``9``, and a-z and non-ASCII bytes to ``a`` in each text."""
    data, lengths = to_utf8_bytes(texts)
    return from_bytes(BYTE_TO_SHAPE.take(data), lengths).view(pa.large_string())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split on ASCII whitespace. `codes` index into `distinct`; `counts` are words per text."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        counts = np.asarray(word_lists.value_lengths()).astype(np.int64)
        non_empty = np.asarray(pc.binary_length(words)) > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            counts = run_sums(non_empty, counts)
        encoded = words.dictionary_encode()
        return Words(encoded.dictionary, np.asarray(encoded.indices), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return hash_strings(self.distinct).take(self.codes)


def window_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every sliding window of `width` words that lies within a single text.

    Returns the hashes, the index of each window's first word, and the number of windows per text.
    """
    window_counts = np.maximum(word_counts - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts)
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + word_hashes[shift : shift + len(hashes)])
    return hashes[starts], starts, window_counts
