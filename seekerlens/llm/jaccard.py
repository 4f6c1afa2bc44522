"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

1. Prune sets with too few shared shingles. Sets that differ only in shingles unique to them,
   including exact duplicates, have the same matches and form an equivalence class. Only one
   representative per class is joined.
2. Apply prefix filtering: similar sets must share one of their rarest tokens. The posting lists of
   those tokens are grouped by minimum document id, so near-duplicates are compared in a few groups
   rather than once per list.
3. Split large groups into tiles. Within each tile, `SkipIndex` generates candidates and
   `DerivedOverlaps` verifies them. A pair is counted only in the group that owns the posting list
   of its first common token.
4. Emit one row per set from each tile, rather than one per pair, and merge the results with
   `connected_components`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.llm.arrays import find_equal_runs, from_list_array, lengths_to_offsets
from seekerlens.llm.components import connected_components
from seekerlens.llm.frames import group_by_bucket, checkpoint_and_cleanup
from seekerlens.llm.set_skipping import (
    DerivedOverlaps,
    TokenSets,
    SkipIndex,
    min_required_overlap,
)
from seekerlens.llm.shingles import SHINGLES_PER_BUCKET, build_shingle_sets
from seekerlens.plans.joins import salted_join

# Fixed overhead added to each set's token count, which limits the number of small sets per tile.
SET_WEIGHT = 256


def find_similar_documents(
    docs: DataFrame,
    percent: int = 75,
    shingle_size: int = 5,
    task_tokens: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each integer ``doc_id``.

    Each document is represented by its distinct shingles of `shingle_size` words, with A-Z
    lowercased; a shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least `percent` / 100. ``component_id`` is the minimum id in the connected
    component. `task_tokens` limits how many shingles a task holds in memory and does not affect
    the result, which is exact up to hash collisions.

    Texts that are null or contain no words have an empty set and no links. Long texts are not
    truncated. Rows with a null id are ignored, and duplicate ids resolve to the lexicographically
    smallest text. Other columns are ignored.
    """
    if not 0 < percent <= 100 or shingle_size < 1:
        raise ValueError(
            "The threshold must be 1 to 100 percent, and a shingle needs a word."
        )
    sizes, shared_shingles = build_shingle_sets(
        _deduplicate_texts_by_id(docs), shingle_size, task_tokens
    )
    candidates = checkpoint_and_cleanup(
        _find_candidates(sizes, shared_shingles, percent)
    )
    equiv_classes = checkpoint_and_cleanup(
        candidates.groupBy("twins").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        )
    )
    representatives = equiv_classes.select("set_id", "twins.size", "copies")
    sets = checkpoint_and_cleanup(
        shared_shingles.withColumnRenamed("doc_id", "set_id").join(
            representatives, "set_id"
        )
    )
    components = checkpoint_and_cleanup(
        _resolve_components(
            equiv_classes,
            checkpoint_and_cleanup(_join_tiles(sets, percent, task_tokens)),
            percent,
        )
    )
    return sizes.join(
        salted_join(candidates, components, "twins", "copies"), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_size: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each component from `find_similar_documents`.

    Duplicate ids resolve to the lexicographically smallest text. Rows with a null id are dropped.
    """
    components = find_similar_documents(docs, percent, shingle_size)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return (
        _deduplicate_by_id(docs)
        .join(canonical_ids, "doc_id", "left_semi")
        .select(docs.columns)
    )


def _deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    return _deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``. Texts are shuffled only if duplicates exist."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    row = F.struct(*docs.columns)
    sort_key = F.struct(F.col("text").isNull(), "text", F.xxhash64(F.to_json(row)))
    return (
        docs.groupBy("doc_id").agg(F.min_by(row, sort_key).alias("row")).select("row.*")
    )


def _find_candidates(
    sizes: DataFrame, shared_shingles: DataFrame, percent: int
) -> DataFrame:
    """Return documents with enough shared shingles to reach the threshold. ``twins`` is the
    equivalence class key: set ``size``, ``shared`` shingle count, and a 128-bit hash of the shared
    shingles."""
    hashes = (
        F.xxhash64(F.lit(seed), "tokens").alias(f"hash{seed}") for seed in range(2)
    )
    return (
        shared_shingles.select(
            "doc_id", F.size("tokens").cast("long").alias("shared"), *hashes
        )
        .join(sizes, "doc_id")
        .filter(100 * F.col("shared") >= percent * F.col("size"))
        .select("doc_id", F.struct("size", "shared", "hash0", "hash1").alias("twins"))
    )


def _resolve_components(
    equiv_classes: DataFrame, tile_results: DataFrame, percent: int
) -> DataFrame:
    """Return ``twins, copies, component_id, n_links`` for each class with linked documents."""
    link_counts = tile_results.groupBy("set_id").agg(F.sum("links").alias("links"))
    components = connected_components(tile_results.select("set_id", "leader")).toDF(
        "set_id", "root"
    )
    num_shared = F.col("twins.shared")
    size = F.col("twins.size")
    intra_class_links = F.when(
        100 * num_shared >= percent * (2 * size - num_shared), F.col("copies") - 1
    ).otherwise(0)
    return (
        equiv_classes.join(link_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            "twins",
            "copies",
            F.coalesce("root", "set_id").alias("component_id"),
            (intra_class_links + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )


def _build_prefix_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``group, set_id, weight, lists``, where ``lists`` holds the set's prefix tokens that
    are owned by the group."""

    def prefix_length(numerator: int, denominator: int) -> Column:
        return (
            F.size("tokens")
            - F.ceil(F.col("size") * numerator / denominator).cast("int")
            + 1
        )

    postings = sets.select(
        "set_id",
        (F.size("tokens") + SET_WEIGHT).alias("weight"),
        prefix_length(2 * percent, 100 + percent).alias("indexed"),
        F.posexplode(F.slice("tokens", 1, prefix_length(percent, 100))).alias(
            "position", "token"
        ),
    )
    token_stats = postings.groupBy("token").agg(
        F.min("set_id").alias("group"),
        F.count("*").alias("length"),
        F.bool_or(F.col("position") < F.col("indexed")).alias("can_match"),
    )
    matchable_tokens = checkpoint_and_cleanup(
        token_stats.filter(F.col("can_match") & (F.col("length") > 1)).drop("can_match")
    )
    return (
        salted_join(
            postings.select("set_id", "weight", "token"),
            matchable_tokens,
            "token",
            "length",
        )
        .groupBy("group", "set_id", "weight")
        .agg(F.collect_list("token").alias("lists"))
    )


def _join_tiles(sets: DataFrame, percent: int, task_tokens: int) -> DataFrame:
    """Join each tile and return ``set_id, leader, links`` for every linked set in it.

    Each group is hash-partitioned into parts of bounded weight, and a tile is a pair of parts.
    Small tiles are batched into buckets to amortize Python UDF overhead. The task count scales with
    the bucket count.
    """
    part_weight = max(task_tokens // 4, 1)
    members = checkpoint_and_cleanup(_build_prefix_groups(sets, percent))
    group_stats = checkpoint_and_cleanup(
        members.groupBy("group").agg(
            F.count("*").alias("members"),
            F.sum("weight").alias("total"),
            F.least(F.ceil(F.sum("weight") / part_weight), F.count("*")).alias("parts"),
        )
    )
    estimated_cost = group_stats.agg(
        F.sum(F.col("total") / part_weight * F.col("parts"))
    ).first()[0]
    num_buckets = int(estimated_cost or 0) + 1

    tiles = (
        salted_join(members, group_stats, "group", "members")
        .join(sets, "set_id")
        .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "tile",
            F.least("part", "other") * F.col("parts") + F.greatest("part", "other"),
        )
        .withColumn(
            "bucket",
            F.pmod(F.xxhash64("group", "tile"), F.lit(num_buckets)).cast("int"),
        )
        .drop("weight", "members", "total", "parts")
    )

    def join_bucket(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("group", "tile", "size", "set_id")]
        )
        (rows,) = rows.combine_chunks().to_batches()
        starts, lengths = find_equal_runs(
            np.asarray(rows["group"]), np.asarray(rows["tile"])
        )
        tile_results = [
            _join_tile(rows.slice(*run), percent) for run in zip(starts, lengths)
        ]
        return pa.table(
            list(np.concatenate(tile_results, axis=1)), ["set_id", "leader", "links"]
        )

    bucketed = group_by_bucket(tiles, num_buckets)
    return bucketed.applyInArrow(join_bucket, "set_id long, leader long, links long")


def _join_tile(tile: pa.RecordBatch, percent: int) -> np.ndarray:
    """Return each linked set's id, the minimum id in its component, and its number of linked
    documents, all computed within this tile."""
    ids, sizes, copies, parts, other_parts = (
        np.asarray(tile[name]) for name in ("set_id", "size", "copies", "part", "other")
    )
    tokens, lengths = from_list_array(tile["tokens"])
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    is_group_token = np.zeros(len(vocabulary), bool)
    is_group_token[vocabulary.searchsorted(from_list_array(tile["lists"])[0])] = True
    sets = TokenSets(sizes, token_ids, lengths_to_offsets(lengths))
    index = SkipIndex(sets, percent)
    verifier = DerivedOverlaps(sets)

    component_ids = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for probe in range(1, len(ids)):
        candidates, first_tokens = index.candidates(probe)
        candidates = candidates[
            is_group_token[first_tokens] & (parts[candidates] == other_parts[probe])
        ]
        if len(candidates):
            min_overlap = min_required_overlap(sizes[probe], sizes[candidates], percent)
            matches = candidates[verifier.overlaps(probe, candidates) >= min_overlap]
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            merged_ids = np.unique(
                np.append(component_ids[matches], component_ids[probe])
            )
            component_ids[np.isin(component_ids, merged_ids)] = merged_ids[0]
    return np.stack([ids, component_ids, link_counts])[:, link_counts > 0]
