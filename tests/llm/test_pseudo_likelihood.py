"""Test the masked language model's gradients, probabilities and training."""

import math
import random

import numpy as np
import pytest

from seekerlens.llm.pseudo_likelihood import score_documents, train_model
from seekerlens.llm.window_network import CONTEXT_OFFSETS, WindowNetwork
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows


def generate_context_dependent_text(rng, num_triples):
    """Generate text in which predicting each middle word requires both left and right context."""
    pairs = ((rng.randrange(3), rng.randrange(3)) for _ in range(num_triples))
    return " ".join(
        f"left{a} middle{a}{b} right{b} rare{rng.randrange(400)}" for a, b in pairs
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return documents(
        spark, [generate_context_dependent_text(rng, 200) for _ in range(300)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_model(corpus, epochs=2, merges=2)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(WindowNetwork(5, 4).weights))
    contexts = rng.integers(5, size=(9, len(CONTEXT_OFFSETS)))
    classes = rng.integers(4, size=9)
    gradient = WindowNetwork(5, 4, weights).gradient(contexts, classes)
    for perturbation in 1e-6 * rng.normal(size=(20, len(weights))):
        loss_plus, loss_minus = (
            -WindowNetwork(5, 4, perturbed_weights)
            .log_probabilities(contexts, classes)
            .mean()
            for perturbed_weights in (weights + perturbation, weights - perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ perturbation, rel=1e-4
        )


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(1).normal(size=len(WindowNetwork(5, 4).weights))
    contexts = np.tile([0, 3, 1, 1], (4, 1))
    log_probs = WindowNetwork(5, 4, weights).log_probabilities(contexts, np.arange(4))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_corrupted_context_increases_held_out_perplexity(spark, model):
    held_out = generate_context_dependent_text(random.Random(99), 100)
    texts = [
        held_out,
        held_out.replace("left0", "left1"),
        held_out.replace("right0", "right1"),
    ]
    texts.append(" ".join(random.Random(1).sample(held_out.split(), 400)))
    scores = rows(
        score_documents(documents(spark, texts), model), "doc_id", "pseudo_perplexity"
    )
    baseline, wrong_left, wrong_right, shuffled = (
        perplexity for _, perplexity in scores
    )
    assert (
        baseline < 6
        and 1.5 * baseline < min(wrong_left, wrong_right)
        and shuffled > 10 * baseline
    )


@pytest.mark.parametrize("frequent_words", [0, 20, 1000])
def test_untrained_model_matches_unigram_frequencies(spark, corpus, frequent_words):
    words = [word for (text,) in rows(corpus, "text") for word in split_words(text)]
    untrained_model = train_model(corpus, epochs=0, frequent_words=frequent_words)
    scored_df = score_documents(
        documents(spark, [" ".join(words[:40])]), untrained_model
    )
    ((score,),) = rows(scored_df, "log_likelihood")
    total = len(words) + len(untrained_model.lexicon.class_totals)
    assert score == pytest.approx(
        sum(math.log(words.count(w) / total) for w in words[:40]), 1e-5
    )


def test_scores_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, VERY_LONG_TEXT]
    docs = with_conflicting_columns(
        documents(spark, texts), "row", "rare", "partial", "count"
    )
    scores = collect_by_id(score_documents(docs, train_model(docs, merges=1)))
    for doc_id, text in enumerate(texts):
        _, num_tokens, log_likelihood, perplexity = scores[doc_id].values()
        assert num_tokens == len(split_words(text))
        assert (
            -math.inf < log_likelihood < 0
            if num_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_preserves_rows_with_duplicate_and_null_ids(spark, model):
    docs = documents(spark, ["left0 unseen"] * 3, doc_id=[1, 1, None])
    first, *others = (
        score for (score,) in rows(score_documents(docs, model), "log_likelihood")
    )
    assert others == [pytest.approx(first)] * 2


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_model = train_model(documents(spark, []), merges=1)
    assert rows(score_documents(documents(spark, []), empty_model)) == []
    assert rows(
        score_documents(documents(spark, ["a b"]), empty_model), "n_tokens"
    ) == [(2,)]
