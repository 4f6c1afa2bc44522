"""Test the shingle similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from seekerlens.llm import jaccard
from seekerlens.llm.arrays import lengths_to_offsets
from seekerlens.llm.components import connected_components
from seekerlens.llm.jaccard import drop_near_duplicates, find_similar_documents
from seekerlens.llm.set_skipping import DerivedOverlaps, TokenSets, SkipIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_jaccard_groups(texts, percent=75, width=5):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
        )
    groups, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), groups, degrees))


def generate_near_duplicate_texts(seed):
    """Generate texts with chains of small edits, a near-duplicate cluster and a shared prefix."""
    rng = random.Random(seed)

    def generate_words(count):
        return [f"w{rng.randrange(3000)}" for _ in range(count)]

    def apply_random_edit(words):
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        return (
            words[:position]
            + generate_words(rng.randrange(4))
            + words[position + rng.randrange(4) :]
        )

    shared_prefix = generate_words(40)
    cluster_template = generate_words(70)
    texts = [generate_words(rng.randrange(1, 90)) for _ in range(30)]
    texts += [shared_prefix + generate_words(rng.randrange(25)) for _ in range(60)]
    for _ in range(200):
        texts.append(apply_random_edit(rng.choice(texts)))
    texts += [apply_random_edit(cluster_template) for _ in range(130)] + [
        cluster_template
    ] * 30
    rng.shuffle(texts)
    return [rng.choice([" ", "\n "]).join(words) for words in texts]


@pytest.mark.parametrize(
    ("percent", "width", "task_tokens"),
    [(75, 5, 1 << 21), (75, 5, 24_000), (40, 1, 60_000)],
)
def test_groups_and_link_counts_match_brute_force(spark, percent, width, task_tokens):
    boundary_texts = [
        "a b c d e f g",
        "A B C D E F G h",
        "p q r s t u",
        "p q r s t u v",
        "É",
        "é",
    ]
    texts = [
        *generate_near_duplicate_texts(task_tokens),
        *EDGE_CASE_TEXTS,
        *boundary_texts,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "size", "tokens", "fingerprint", "count"
    )
    actual_df = find_similar_documents(docs, percent, width, task_tokens)
    assert rows(actual_df) == brute_force_jaccard_groups(texts, percent, width)


def test_documents_with_same_shared_shingles_are_collapsed_before_join(
    spark, monkeypatch
):
    def fill_template(template, length, copy, n_unique_words):
        unique_words = (f"{template}{copy}-{word}" for word in range(n_unique_words))
        return " ".join(
            [*(f"{template}{word}" for word in range(length)), *unique_words]
        )

    # Template variants that match directly, only through a third document, or not at all.
    texts = [fill_template("a", 40, copy, 1) for copy in range(300)]
    texts += [
        fill_template(template, 44, copy, 10) for template in "bc" for copy in range(5)
    ]
    texts.append(fill_template("b", 44, 0, 0))
    join_spy = Mock(wraps=jaccard._join_tiles)
    monkeypatch.setattr(jaccard, "_join_tiles", join_spy)
    assert rows(
        find_similar_documents(documents(spark, texts))
    ) == brute_force_jaccard_groups(texts)
    assert join_spy.call_args.args[0].count() == 4


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        VERY_LONG_TEXT,
        f"{VERY_LONG_TEXT} more",
        "z",
        "b",
        "b",
        None,
        None,
        "no id",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[2, 1, 3, 3, 4, 5, 6, None]), "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, texts[1]),
        (3, "b"),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_similar_documents(documents(spark, []))) == []


def test_long_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    actual = rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
    assert actual == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 200]
    ]


def build_sets(token_lists, unshared_counts):
    lengths = np.array([len(tokens) for tokens in token_lists])
    return TokenSets(
        lengths + unshared_counts,
        np.concatenate(token_lists),
        lengths_to_offsets(lengths),
    )


def test_probe_skips_rest_of_block():
    # Token 0 is the first shared token of all three sets. In the two sets of size 40, it follows
    # 0 and 4 unshared tokens respectively.
    index = SkipIndex(
        build_sets([range(40), range(36), range(48)], [0, 4, 0]), percent=75
    )
    assert 1 in index.members[index.tokens == 0]
    assert 1 not in index.members[index.entries(2)]
    assert [result.tolist() for result in index.candidates(2)] == [[0], [0]]


def test_overlaps_are_derived_from_small_set_differences():
    rng = random.Random(1)
    sets = [set(range(100)) ^ set(rng.sample(range(130), 4)) for _ in range(30)]
    derived = DerivedOverlaps(build_sets([sorted(tokens) for tokens in sets], 0))
    assert derived.lengths.max() <= 8
    for probe, tokens in enumerate(sets):
        assert derived.overlaps(probe, np.arange(30)).tolist() == [
            len(tokens & s) for s in sets
        ]
