"""Test PII detection and redaction. All addresses, numbers, names and credentials are fake."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from seekerlens.llm import crf, queries
from seekerlens.llm.pii import find_personal_data, redact
from seekerlens.llm.pii_examples import SCHEMA, generate_labelled_examples
from seekerlens.llm.pii_tagger import fit_tagger
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "card":
        luhn_terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return (
            12 <= len(digits) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def score_path(scores, transitions, path):
    tag_pairs = zip([crf.OUTSIDE_TAG, *path], [*path, crf.OUTSIDE_TAG])
    return sum(scores[np.arange(len(path)), path]) + sum(
        transitions[pair] for pair in tag_pairs
    )


def enumerate_paths(scores):
    return [list(path) for path in product(range(scores.shape[1]), repeat=len(scores))]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_labelled_examples(spark))


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 6, 150)
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal([1, 0, 0], 2, size=(lengths.sum(), 3))
    expected = []
    for seq_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        expected += max(
            enumerate_paths(seq_scores),
            key=lambda path: score_path(seq_scores, transitions, path),
        )
    assert (
        crf.viterbi(scores, np.insert(lengths, 3, 0), transitions).tolist() == expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 4, 2])
    tags = rng.integers(3, size=7)
    offsets = np.cumsum(lengths)[:-1]
    params = rng.normal(size=(10, 3))
    perturbation = 1e-6 * rng.normal(size=(10, 3))

    def compute_loss(scores, transitions):
        return sum(
            np.logaddexp.reduce(
                [
                    score_path(seq_scores, transitions, path)
                    for path in enumerate_paths(seq_scores)
                ]
            )
            - score_path(seq_scores, transitions, list(true_tags))
            for seq_scores, true_tags in zip(
                np.split(scores, offsets), np.split(tags, offsets)
            )
        )

    gradient = np.concatenate(crf.gradient(params[:7], lengths, params[7:], tags))
    loss_delta = compute_loss(*np.split(params + perturbation, [7])) - compute_loss(
        *np.split(params - perturbation, [7])
    )
    assert loss_delta / 2 == pytest.approx((gradient * perturbation).sum(), rel=1e-5)


def test_tagger_f1_on_held_out_examples(spark, tagger):
    held_out = generate_labelled_examples(spark, rows=500, seed=1).toArrow()
    indexed_spans = enumerate(held_out["spans"].to_pylist())
    expected = {(row, *span.values()) for row, spans in indexed_spans for span in spans}
    predicted = set(tagger.spans(held_out["text"].combine_chunks()))
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) >= 0.97


def test_validated_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        *"ab@@..--+ ()_é😀1",
        "25",
        "256",
        "0",
        "1.2.3.4",
        "x@y.z",
        "+49 30 123456",
    ]
    fragments.append("4242 " * 4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    texts += EDGE_CASE_TEXTS
    pq.write_table(documents(spark, texts).toArrow(), tmp_path / "documents.parquet")
    results = collect_by_id(queries.personal_data(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        matches = [
            (k, m)
            for k, p in REFERENCE_PATTERNS.items()
            for m in re.finditer(p, text or "")
        ]
        matches.sort(key=lambda pair: pair[1].start())
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, m in matches
            if is_valid(kind, m[0])
        ]
        row = results[doc_id]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert [span for span in row["spans"].split(",") if span in spans] == spans
        assert all(
            row[f"n_{kind}"] == "".join(spans).count(kind)
            for kind in REFERENCE_PATTERNS
        )


def test_redaction_masks_only_pattern_and_tagger_matches(spark, tagger):
    expected_redactions = {
        "À jo.doe@example.com, or call (555) 010-1234.": "À <EMAIL>, or call <TELEPHONE>.",
        "pay 4242424242424242 or 1234567812345678 now": "pay <CARD> or <ACCOUNT> now",
        'the token = "00aa11bb22cc33dd44ee55ff66aa77bb88cc99dd" is': 'the token = "<SECRET>" is',
        "use password=0a1b2c3d4e5f6a7b8c here": "use password=<SECRET> here",
        "ask Dr. Erika Muster about 000-12-3456": "ask Dr. <NAME> about <SSN>",
        "from 10.0.0.1@example.org on": "from <EMAIL> on",
        f"{VERY_LONG_TEXT} at 10.0.0.1": f"{VERY_LONG_TEXT} at <IP>",
    }
    clean_texts = [
        "Version 2.0, of 2024-01-31, costs $1,200.50 (12%).",
        "a" * 200_000 + "@",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*expected_redactions, *clean_texts]), "redacted", "n_spans"
    )
    redacted = [text for _, text in rows(redact(docs, tagger), "doc_id", "redacted")]
    for actual, expected in zip(
        redacted, [*expected_redactions.values(), *clean_texts], strict=True
    ):
        assert (actual[-80:], len(actual)) == (
            (expected or "")[-80:],
            len(expected or ""),
        )


def test_handles_missing_examples_and_empty_input(spark):
    for examples in ([], [(None, None), ("a b", [(None, 0, 1)])]):
        untrained_tagger = fit_tagger(spark.createDataFrame(examples, SCHEMA))
        docs = documents(spark, ["a@b.c"] * 2, doc_id=[None, None])
        assert (
            rows(redact(docs, untrained_tagger), "redacted", "n_spans")
            == [("<EMAIL>", 1)] * 2
        )
    assert find_personal_data(documents(spark, []), untrained_tagger).collect() == []
