"""Test rule statistics against a Python reference, and the isolation forest and its calibration."""

import random
from collections import Counter

import numpy as np
import pytest

from seekerlens.llm import queries
from seekerlens.llm.isolation import IsolationForest, average_path_length
from seekerlens.llm.quality_rules import (
    apply_rules,
    calibrate_threshold,
    rule_statistics,
)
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
from tests.support import records, rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "é#\n", "\n", " \n", "A\r\n", "<|>\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(900)]
    boundary_texts = [
        "a b c d e " * 2 + " ".join(map(str, range(num_unique)))
        for num_unique in (39, 40)
    ]
    texts += [*EDGE_CASE_TEXTS, *boundary_texts, VERY_LONG_TEXT]
    stats_df = rule_statistics(
        with_conflicting_columns(documents(spark, texts), "n_words", "base_failed")
    )
    assert [row[1:] for row in rows(stats_df, "doc_id", *BASE_COLUMNS)] == list(
        map(counted_plainly, texts)
    )


def test_outliers_have_the_shortest_paths():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    forest = IsolationForest.grow(points, trees=100, rows_per_tree=256, seed=0)
    centre_score, edge_score, outlier_score = forest.anomaly(
        np.array([[0, 0, 0], [2, 0, 0], [6, -6, 6]])
    )
    assert (
        centre_score < 0.45
        and centre_score < edge_score < outlier_score
        and outlier_score > 0.7
    )
    assert (average_path_length(1), average_path_length(2), average_path_length(3)) == (
        0,
        1,
        pytest.approx(5 / 3),
    )


@pytest.mark.parametrize("copies", [0, 1, 50])
def test_identical_training_rows_give_neutral_anomaly_scores(copies):
    forest = IsolationForest.grow(
        np.ones((copies, 2)), trees=3, rows_per_tree=16, seed=0
    )
    assert forest.anomaly(np.array([[1, 1], [9, 9]])) == pytest.approx(0.5)


def test_threshold_minimizes_misclassifications(spark):
    labelled_scores = [
        (0.3, True),
        (0.4, False),
        (0.5, True),
        (0.5, True),
        (0.7, False),
        (0.8, False),
    ]
    scored_df = spark.createDataFrame(labelled_scores, "anomaly double, good boolean")
    assert (
        calibrate_threshold(scored_df),
        calibrate_threshold(scored_df.filter("good")),
    ) == (pytest.approx(0.6), 1)


def test_filters_unlabelled_documents_by_quality(spark):
    texts, true_labels = zip(*generate_labeled_texts(800, seed=4))
    docs = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "kept", "ratios", "good"
    )
    results = collect_by_id(
        apply_rules(docs, labels(spark, [*enumerate(true_labels[:400]), (0, None)]))
    )
    assert (
        np.mean([results[n]["kept"] == true_labels[n] for n in range(400, 800)]) >= 0.98
    )
    assert not any(results[800 + n]["kept"] for n in range(len(EDGE_CASE_TEXTS)))


def test_falls_back_to_base_rules_without_labels(spark):
    low_quality_text = generate_labeled_texts(1, seed=0)[0][0]
    docs = documents(
        spark, [low_quality_text, low_quality_text, "short"], doc_id=[1, 1, None]
    )
    results = rows(apply_rules(docs, labels(spark, [])), "doc_id", "kept")
    assert results == [(None, False), (1, True), (1, True)]
    assert rows(apply_rules(documents(spark, []), labels(spark, []))) == []


def test_rule_statistics_and_accuracy_on_sample_data(spark, sample_dir):
    results = collect_by_id(queries.rule_verdicts(spark, sample_dir))
    for doc in records(table(spark, sample_dir, "documents")):
        assert tuple(map(results[doc["doc_id"]].get, BASE_COLUMNS)) == counted_plainly(
            doc["text"]
        )
    true_labels = rows(table(spark, sample_dir, "labels"), "doc_id", "quality")
    correct = [
        results[n]["kept"] == label
        for n, label in true_labels
        if not results[n]["base_failed"]
    ]
    assert np.mean(correct) >= 0.98
