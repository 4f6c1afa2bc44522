"""Test source mixing targets against a Python reference, and check schedule order and coverage."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seekerlens.llm import queries
from seekerlens.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    resample_documents,
    count_scheduled_words,
)
from seekerlens.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan, records, rows

RECIPE = MixConfig(block_words=16)


def compute_reference_targets(docs):
    sizes = Counter()
    for doc in records(docs):
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if words_per_weight * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return sizes, {
                **capped,
                **{
                    source: words_per_weight * weight
                    for source, weight in uncapped.items()
                },
            }
        capped.update(newly_capped)


def assert_totals_match_targets(docs, word_counts_df):
    sizes, targets = compute_reference_targets(docs)
    totals = Counter()
    doc_records = records(word_counts_df)
    assert len(doc_records) == docs.count()
    for doc in doc_records:
        source = doc["source"]
        assert doc["source_size"] == sizes[source]
        assert doc["target"] == pytest.approx(targets[source])
        assert 0 <= doc["taken"] <= 3 * doc["size"]
        totals[source] += doc["taken"]
    assert all(
        abs(totals[source] - target) <= 0.5 for source, target in targets.items()
    )


def mix_with_cyclic_weights(docs, config=RECIPE):
    return mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), config)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 3000,
        *("w " * rng.randrange(40) for _ in range(300)),
    ]
    source_names = ["B", "a", "b10", "b2", "é", "", None]
    sampling_weights = [1, 30, 9, 1, 9, 1, 9]
    sources = rng.choices(source_names, sampling_weights, k=len(texts))
    df = documents(spark, [*texts, None], source=[*sources, "only empty"])
    return with_conflicting_columns(df, "key", "size", "weight", "slot", "taken")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_with_cyclic_weights(docs)


@pytest.fixture(scope="module")
def schedule(mix):
    return records(mix.schedule.orderBy("slot", "offset"))


def test_each_source_meets_its_word_target(docs, mix):
    sizes, targets = compute_reference_targets(docs)
    assert sum(targets[source] == 3 * size > 0 for source, size in sizes.items()) >= 2
    assert_totals_match_targets(docs, count_scheduled_words(mix))


def test_blocks_are_full_and_documents_are_read_sequentially(schedule):
    block_sizes = Counter()
    words_read = Counter()
    source_by_slot = {}
    for segment in schedule:
        assert segment["offset"] == block_sizes[segment["slot"]]
        assert segment["first_word"] == words_read[segment["doc_id"], segment["epoch"]]
        assert (
            source_by_slot.setdefault(segment["slot"], segment["source"])
            == segment["source"]
        )
        block_sizes[segment["slot"]] += segment["n_words"]
        words_read[segment["doc_id"], segment["epoch"]] += segment["n_words"]
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert {block_sizes[slot] for slot in block_sizes.keys() - last_slots} == {
        RECIPE.block_words
    }


def test_every_schedule_prefix_approximates_overall_source_proportions(schedule):
    block_sources = list(
        {segment["slot"]: segment["source"] for segment in schedule}.values()
    )
    total_counts = Counter(block_sources)
    prefix_counts = Counter()
    for length, source in enumerate(block_sources, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[s] - length * total_counts[s] / len(block_sources)) < 4
            for s in total_counts
        )


def test_each_epoch_is_reshuffled(schedule):
    epochs = defaultdict(list)
    for segment in schedule:
        if segment["source"] == "b10" and segment["first_word"] == 0:
            epochs[segment["epoch"]].append(segment["doc_id"])
    assert sorted(epochs[0]) != epochs[0] and epochs[0][:5] != epochs[1][:5] != []


def test_schedule_is_independent_of_partitioning(docs, schedule):
    assert (
        records(
            mix_with_cyclic_weights(docs.repartition(5)).schedule.orderBy(
                "slot", "offset"
            )
        )
        == schedule
    )


def test_resampling_repeats_or_drops_whole_documents(spark):
    docs = documents(
        spark, ["a b"] * 6, doc_id=[1, 1, None, 2, 3, 4], source=[*"xxxyyz"]
    )
    weights = spark.createDataFrame(
        [("x", 1), ("x", 1), ("y", 0), ("q", 5)], ["source", "weight"]
    )
    docs = with_conflicting_columns(docs, "taken")
    resampled_df = resample_documents(docs, mix_sources(docs, weights))
    assert resampled_df.columns == docs.columns
    assert rows(resampled_df, "doc_id") == [(None,)] * 2 + [(1,)] * 4


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_texts_schedule_no_words(spark, texts):
    word_counts_df = count_scheduled_words(
        mix_with_cyclic_weights(documents(spark, texts))
    )
    assert rows(word_counts_df, "target", "taken") == [(0, 0)] * len(texts)


def test_sample_data_is_mixed_without_python_udfs_or_cross_joins(spark, sample_dir):
    word_counts_df = queries.source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(word_counts_df)
    )
    assert_totals_match_targets(table(spark, sample_dir, "documents"), word_counts_df)
