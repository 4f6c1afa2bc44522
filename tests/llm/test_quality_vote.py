"""Test k-NN quality scoring against a brute-force vote and on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from seekerlens.llm import queries
from seekerlens.llm.quality_vote import fit_quality_model, score_quality, term_weights
from seekerlens.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    generate_labeled_texts,
    labels,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows


@pytest.fixture(scope="module")
def voters(spark):
    texts, true_labels = zip(*generate_labeled_texts(300, seed=1))
    return fit_quality_model(
        documents(spark, texts), labels(spark, enumerate(true_labels)), max_examples=100
    )


def collect_quality_scores(docs, model, **options):
    return [
        score
        for _, score in rows(score_quality(docs, model, **options), "doc_id", "score")
    ]


def test_training_sample_is_bounded_and_balanced(voters):
    assert (len(voters.good), voters.good.sum()) == (100, 50)


def test_classifies_unseen_texts_by_quality(spark, voters):
    texts, true_labels = zip(*generate_labeled_texts(200, seed=2))
    assert [
        round(score)
        for score in collect_quality_scores(documents(spark, texts), voters)
    ] == list(true_labels)


def test_scores_match_brute_force_cosine_vote(spark, voters):
    texts = [text for text, _ in generate_labeled_texts(700, seed=3)]
    embeddings = term_weights(pa.array(texts)).astype(float) @ voters.projection
    for vector, score in zip(
        embeddings,
        collect_quality_scores(documents(spark, texts), voters, neighbours=60),
    ):
        similarities = voters.vectors @ vector / np.linalg.norm(vector)
        weights = np.where(
            similarities >= np.sort(similarities)[-60] - 1e-6, similarities, 0
        ).clip(0)
        assert score == pytest.approx(weights @ voters.good / weights.sum(), abs=1e-4)


def test_includes_tied_neighbours_and_handles_label_edge_cases(spark):
    docs = documents(spark, ["same words"] * 6 + [None], doc_id=[0, 1, 2, 3, 3, 4, 5])
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (3, 0),
        (4, None),
        (5, 1),
        (None, 0),
        (77, 0),
    ]
    model = fit_quality_model(
        docs, with_conflicting_columns(labels(spark, label_rows), "good", "text")
    )
    assert collect_quality_scores(docs, model, neighbours=1) == [
        pytest.approx(0.75)
    ] * 6 + [0]


def test_scores_edge_case_texts(spark, voters):
    texts = [*EDGE_CASE_TEXTS, VERY_LONG_TEXT]
    scores = collect_quality_scores(
        with_conflicting_columns(documents(spark, texts), "score"), voters
    )
    for text, score in zip(texts, scores, strict=True):
        assert 0 <= score <= (1 if split_words(text) else 0)


def test_handles_missing_labels_and_empty_input(spark):
    empty_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert collect_quality_scores(documents(spark, ["words", ""]), empty_model) == [
        0.5,
        0,
    ]
    assert collect_quality_scores(documents(spark, []), empty_model) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scores = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    true_labels = rows(table(spark, sample_dir, "labels"), "doc_id", "quality")
    for label in (0, 1):
        held_out_rows = [
            scores[n]
            for n, quality in true_labels
            if quality == label and scores[n]["held_out"]
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.95
