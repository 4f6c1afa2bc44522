"""Word shingle sets for documents, pruned to the shingles shared with at least one other document.

Shingles unique to one document add to no intersection, so only their count matters. Finding the
shared ones requires shuffling all shingles. They are shuffled as 64-bit hashes, packed many per
row, into buckets of bounded size. Frequent shingles are spread across the buckets to avoid skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.llm.arrays import (
    find_equal_runs,
    lookup_sorted,
    from_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    mix64,
    to_list_array,
)
from seekerlens.llm.frames import (
    group_by_bucket,
    collect_most_frequent,
    checkpoint_and_cleanup,
)
from seekerlens.llm.texts import (
    Words,
    iter_slices,
    sanitized_text,
    window_hashes,
    with_text_features,
)

SLICE_BYTES = 4 << 20
SHINGLES_PER_BUCKET = 1 << 21

# A shingle is counted as frequent in each slice where at least this many texts contain it. The most
# frequent, up to the limit, are sent to all tasks. Any other is still joined exactly in one bucket.
FREQUENT_SHINGLE_MIN_COUNT = 3
MAX_FREQUENT_SHINGLES = 1 << 18

# A token is a shingle hash prefixed with seven bits of log-scaled document frequency, so that
# tokens sort from rare to common.
HASH_BITS = 56


class ShingleSets(NamedTuple):
    """`sizes`: ``doc_id, size`` for every shingle set.

    `shared`: ``doc_id, tokens`` for each document that shares a shingle, tokens sorted ascending.
    """

    sizes: DataFrame
    shared: DataFrame


def build_shingle_sets(
    docs: DataFrame, width: int, bucket_size: int = SHINGLES_PER_BUCKET
) -> ShingleSets:
    """Build shingle sets for `docs`, scanning the texts twice. Ids must be unique and non-null."""
    summaries = checkpoint_and_cleanup(_summarize_shingles(docs, width))
    num_buckets = (summaries.agg(F.sum("size")).first()[0] or 0) // bucket_size + 1
    by_shingle = summaries.select(F.inline("busy")).groupBy("shingle")
    frequent = collect_most_frequent(
        by_shingle.agg(F.sum("count").alias("count")), MAX_FREQUENT_SHINGLES
    )
    frequent = frequent.sort_by("shingle")
    frequent_shingles = np.asarray(frequent["shingle"])
    frequent_counts = np.asarray(frequent["count"])

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                shingles, sizes = _distinct_shingles(batch["text"][row_slice], width)
                doc_ids = np.repeat(np.asarray(batch["doc_id"][row_slice]), sizes)
                bucket_keys = np.where(
                    pc.is_in(shingles, frequent["shingle"]), doc_ids, shingles
                )
                yield from _pack_by_bucket(
                    bucket_keys, num_buckets, doc_ids, shingles
                ).to_batches()

    def find_shared_tokens(postings: pa.Table) -> pa.Table:
        doc_ids = from_list_array(postings["owners"])[0]
        shingles = from_list_array(postings["values"])[0]
        order = np.argsort(shingles)
        sorted_shingles = shingles[order]
        starts, lengths = find_equal_runs(sorted_shingles)
        positions, in_bucket = lookup_sorted(sorted_shingles[starts], frequent_shingles)
        doc_freqs = lengths.copy()
        doc_freqs[positions[in_bucket]] = frequent_counts[in_bucket]
        log_freqs = np.empty(len(order), np.int8)
        log_freqs[order] = np.repeat((2 * np.log2(doc_freqs)).astype(np.int8), lengths)
        shared = np.flatnonzero(log_freqs)
        tokens = log_freqs[shared].astype(np.int64) << HASH_BITS | shingles[shared] % (
            1 << HASH_BITS
        )
        return _pack_by_bucket(doc_ids[shared], num_buckets, doc_ids[shared], tokens)

    schema = "bucket int, owners array<long>, values array<long>"
    postings = docs.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        emit_postings, schema
    )
    shared_postings = checkpoint_and_cleanup(
        group_by_bucket(postings, num_buckets).applyInArrow(find_shared_tokens, schema)
    )
    doc_tokens = group_by_bucket(shared_postings, num_buckets).applyInArrow(
        _group_tokens_by_doc, "doc_id long, tokens array<long>"
    )
    return ShingleSets(summaries.drop("busy"), checkpoint_and_cleanup(doc_tokens))


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and set size. Pad short texts to one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(
        words.hashes(), np.repeat(lengths_to_offsets(words.counts)[1:], pad_lengths), 0
    )
    hashes, _, window_counts = window_hashes(padded, words.counts + pad_lengths, width)
    for text_hashes in np.split(hashes, lengths_to_offsets(window_counts)[1:-1]):
        text_hashes.sort()
    text_ids = lengths_to_run_ids(window_counts)
    starts, _ = find_equal_runs(hashes, text_ids)
    return hashes[starts].view(np.int64), np.bincount(
        text_ids[starts], minlength=len(texts)
    )


def _summarize_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Compute each set's size. The first row of each slice also lists its frequent shingles."""

    def summarize(texts: pa.Array) -> dict:
        shingles, sizes = _distinct_shingles(texts, width)
        sorted_shingles = np.sort(shingles)
        starts, counts = find_equal_runs(sorted_shingles)
        is_frequent = counts >= FREQUENT_SHINGLE_MIN_COUNT
        frequent = pa.record_batch(
            {
                "shingle": sorted_shingles[starts[is_frequent]],
                "count": counts[is_frequent],
            }
        )
        list_lengths = len(frequent) * (np.arange(len(texts)) == 0)
        return {
            "size": sizes,
            "busy": to_list_array(frequent.to_struct_array(), list_lengths),
        }

    schema = "size long, busy array<struct<shingle long, count long>>"
    return with_text_features(docs, summarize, schema, SLICE_BYTES).drop("text")


def _pack_by_bucket(
    keys: np.ndarray, num_buckets: int, doc_ids: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Hash-partition (document id, value) pairs by `keys` into one row per bucket. A document's
    pairs stay adjacent, so that its id compresses well."""
    bucket_ids = (mix64(keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_equal_runs(bucket_ids[order])
    return pa.table(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "owners": to_list_array(doc_ids[order], lengths),
            "values": to_list_array(values[order], lengths),
        }
    )


def _group_tokens_by_doc(answers: pa.Table) -> pa.Table:
    doc_ids = from_list_array(answers["owners"])[0]
    tokens = from_list_array(answers["values"])[0]
    order = np.lexsort((tokens, doc_ids))
    starts, lengths = find_equal_runs(doc_ids[order])
    return pa.table(
        {
            "doc_id": doc_ids[order[starts]],
            "tokens": to_list_array(tokens[order], lengths),
        }
    )
