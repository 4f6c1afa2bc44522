"""Quality filtering with fixed thresholds on text statistics and an isolation forest for outliers.

The texts are scanned once. The forest is trained on the statistics of a bounded sample of documents
labelled good, so that common low-quality patterns are not learned as normal. The anomaly threshold
above which a document is rejected is calibrated on all labelled documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.llm.arrays import (
    find_equal_runs,
    from_list_array,
    lengths_to_run_ids,
    run_sums,
    mix64,
)
from seekerlens.llm.frames import bounded_sample, quality_labels
from seekerlens.llm.isolation import IsolationForest
from seekerlens.llm.texts import (
    BYTE_TO_SHAPE,
    Words,
    to_utf8_bytes,
    window_hashes,
    with_text_features,
)
from seekerlens.plans.lineage import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_signs",
    "n_plain_words",
    "n_short_words",
)

# Isolation forest features, as (numerator, denominator) pairs. Repetition has its own base rule.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_signs", "word_chars"),
    ("n_plain_words", "n_words"),
    ("n_short_words", "n_words"),
)

# Ratios are noisy for short texts, so they are smoothed with a prior equivalent to this many words
# of average text.
SMOOTHING_WORDS = 20

# Decimal places for anomaly scores. Rounding bounds the number of rows that calibration collects.
SCORE_PLACES = 4


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns and ``base_failed``. Null text is treated as empty (counts 0).

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated 5-gram. ``n_signs`` counts ASCII punctuation. Plain words
    contain only lowercase letters, and short words have at most three characters.
    """
    stats = with_text_features(
        docs, _count, ", ".join(f"{name} long" for name in STATISTICS)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    rows_per_tree: int = 256,
    max_examples: int = 16384,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the `rule_statistics`, ``anomaly`` and ``kept`` for each row of `docs`.

    A document is kept if it passes the base rules and its anomaly score is at most the calibrated
    threshold. `labels` has columns ``doc_id, quality``, interpreted by `quality_labels`. The forest
    is trained on at most `max_examples` good documents. Unless at least one good and one bad
    document pass the base rules, only those rules apply. Identical texts get identical results,
    long texts are not truncated, and other columns are ignored.
    """
    stats = materialize(rule_statistics(docs.select("doc_id", "text")).drop("text"))
    totals = (
        stats.agg(*(F.sum(name).alias(name) for name in STATISTICS)).first().asDict()
    )
    features = stats.withColumn("ratios", _smoothed_ratios(totals))
    labelled = features.filter(~F.col("base_failed")).join(
        quality_labels(labels), "doc_id"
    )

    good_docs = labelled.filter("good").select("doc_id", "good", "ratios")
    sample = (
        bounded_sample(good_docs, max_examples, "good", seed)
        .toArrow()
        .sort_by("doc_id")
    )
    forest = IsolationForest.grow(
        _to_feature_matrix(sample["ratios"]), num_trees, rows_per_tree, seed
    )

    @F.arrow_udf("double")
    def anomaly_score(ratios: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_to_feature_matrix(ratios)).round(SCORE_PLACES))

    threshold = calibrate_threshold(
        labelled.withColumn("anomaly", anomaly_score("ratios"))
    )
    passes_rules = ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    scored = features.withColumn("anomaly", anomaly_score("ratios")).drop("ratios")
    return scored.withColumn("kept", passes_rules)


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the ``anomaly`` threshold that minimises misclassifications of the label ``good``.

    The threshold is the midpoint of two observed scores; ties go to the highest. Returns 1, which
    keeps every row, if either class is missing or no threshold does better.
    """
    is_good = F.col("good")
    histogram = (
        scored.groupBy("anomaly")
        .agg(F.count_if(is_good), F.count_if(~is_good))
        .collect()
    )
    scores, good_counts, bad_counts = (
        np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    if not good_counts.any() or not bad_counts.any():
        return 1.0
    gains = np.cumsum(good_counts - bad_counts)
    best = np.flatnonzero(gains == gains.max())[-1]
    return float(scores[best : best + 2].mean()) if best + 1 < len(scores) else 1.0


def _to_feature_matrix(ratios: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(ratios)[0].reshape(-1, len(RATIOS))


def _smoothed_ratios(totals: dict) -> Column:
    def smoothed_count(name: str) -> Column:
        mean_per_word = ((totals[name] or 0) + 1) / ((totals["n_words"] or 0) + 1)
        return F.col(name) + SMOOTHING_WORDS * mean_per_word

    return F.array(
        *(smoothed_count(num) / smoothed_count(denom) for num, denom in RATIOS)
    )


def _count(texts: pa.Array) -> dict:
    words = Words.of(texts)
    data, byte_lengths = to_utf8_bytes(words.distinct)
    shapes = BYTE_TO_SHAPE.take(data)
    char_lengths = np.asarray(pc.utf8_length(words.distinct))
    n_lower, n_upper, n_digits = (
        run_sums(shapes == shape, byte_lengths) for shape in b"aA9"
    )
    per_word = {
        "word_chars": char_lengths,
        "n_symbols": run_sums(
            np.isin(np.arange(256), list(SYMBOLS)).take(data), byte_lengths
        ),
        "n_capitals": n_upper,
        "n_signs": byte_lengths - n_lower - n_upper - n_digits,
        "n_plain_words": n_lower == byte_lengths,
        "n_short_words": char_lengths <= 3,
    }
    per_text = {
        name: run_sums(per_word[name].take(words.codes), words.counts)
        for name in per_word
    }
    return {
        **per_text,
        "n_words": words.counts,
        "n_dup_lines": _count_dup_lines(texts),
        "n_repeat_words": _count_repeat_words(words),
    }


def _count_dup_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    codes = np.asarray(lines.indices)
    non_blank = (
        np.asarray(pc.binary_length(pc.ascii_ltrim_whitespace(lines.dictionary))) > 0
    )
    text_ids = lengths_to_run_ids(np.asarray(line_lists.value_lengths()))[
        non_blank[codes]
    ]
    line_keys = np.sort(text_ids * len(non_blank) + codes[non_blank[codes]])
    return np.bincount(
        text_ids[1:][line_keys[1:] == line_keys[:-1]], minlength=len(texts)
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    # Salt each word hash with its text index, so that n-grams only match within the same text.
    word_hashes = mix64(
        lengths_to_run_ids(words.counts) * len(words.distinct) + words.codes + 1
    )
    ngram_hashes, starts, _ = window_hashes(word_hashes, words.counts, REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    _, ngram_counts = find_equal_runs(ngram_hashes[order])
    repeat_starts = starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    covered = np.zeros(len(word_hashes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeat_starts + shift] = True
    return run_sums(covered, words.counts)
