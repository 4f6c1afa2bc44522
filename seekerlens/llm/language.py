"""Language identification with error-correcting output codes.

Each language is assigned a codeword of +1 and -1 bits, and each bit is predicted by a logistic
classifier over hashed byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then
selects the codeword with the lowest loss, weighting each bit by its accuracy for that language.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seekerlens.llm.arrays import lengths_to_offsets
from seekerlens.llm.frames import bounded_sample
from seekerlens.llm.learning import Adam, Examples, fit_on_sample
from seekerlens.llm.texts import BYTE_TO_SHAPE, to_utf8_bytes, with_text_features

UNDETERMINED = "und"

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
MAX_NGRAM_LENGTH = 4

TRAINING_STEPS = 300
EXAMPLES_PER_STEP = 96
WEIGHT_DECAY = 1e-6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `codewords` and `trust` (the decoding weights) have shape
    (languages, bits); `weights` has shape (n-gram buckets, bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each row of bit margins against each codeword."""
        margins = np.clip(margins.astype(np.float64), -30, 30)
        positive_loss = np.exp(-margins) @ (self.trust * (self.codewords > 0)).T
        return positive_loss + np.exp(margins) @ (self.trust * (self.codewords < 0)).T


def codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix whose rows differ pairwise in about half of their bits.

    Uses an exhaustive code (one bit per binary split) for up to six languages, and rows of a
    Hadamard matrix otherwise.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        splits = np.arange(1, max(1 << max(num_languages - 1, 0), 2))
        return 2.0 * ((splits >> rows) & 1) - 1
    columns = np.arange(1, 1 << (num_languages - 1).bit_length())
    return 2.0 * (np.bitwise_count(rows & columns) & 1) - 1


def fit_languages(
    docs: DataFrame, max_examples: int = 6000, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most `max_examples` documents, sampled evenly across
    languages. Rows with a null id, a null language or no letters are ignored."""
    sample = bounded_sample(docs.select("doc_id", "lang"), max_examples, "lang", seed)
    return fit_on_sample(
        docs, sample, "lang", _extract_ngram_features, partial(_fit, seed=seed)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.05
) -> DataFrame:
    """Predict each document's language, adding ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Scores are inverse squared losses, normalized to sum to 1 across languages. A document is
    ambiguous if its top two scores differ by less than `min_score_gap`; ties go to the first
    language in code point order. If the text is null or has no letters, or the model has no
    languages, the prediction is ``und`` with score 0 and is marked ambiguous. Long texts are not
    truncated, and duplicate rows get the same prediction.
    """

    def predict_batch(texts: pa.Array) -> dict:
        scores = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            raw_scores = (
                model.losses(_extract_ngram_features(texts) @ model.weights) ** -2
            )
            scores[:, 1:-1] = raw_scores / raw_scores.sum(1, keepdims=True)
            scores[~_has_letter(texts)] = 0
        second_score, best_score = np.sort(scores)[:, -2:].T
        return {
            "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
                scores.argmax(1)
            ),
            "score": best_score,
            "ambiguous": (best_score - second_score < min_score_gap)
            | (best_score == 0),
        }

    return with_text_features(
        docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}"))


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative frequencies of hashed byte n-grams (n >= 2).

    Text is lowercased, and each run of non-letter ASCII characters is treated as one separator.
    """
    data, sizes = to_utf8_bytes(pc.utf8_lower(texts))
    letters = (
        np.where(BYTE_TO_SHAPE == ord("a"), np.arange(256), 0)
        .astype(np.uint8)
        .take(data)
    )
    # Pad each text with separators so that n-grams do not cross document boundaries.
    padding = MAX_NGRAM_LENGTH - 1
    letters = np.insert(letters, np.repeat(lengths_to_offsets(sizes), padding), 0)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, sizes + padding
    )
    ngrams = np.ndarray(len(row_offsets), ">u4", letters, strides=(1,)).astype(
        np.uint32
    )
    in_word = (ngrams & 0xFFFF) != 0
    ngrams = ngrams[in_word]
    row_offsets = row_offsets[in_word]
    # Mask out any bytes before the separator that precedes the current word.
    ngrams[(ngrams & 0xFF00) == 0] &= 0xFF
    ngrams[(ngrams & 0xFF0000) == 0] &= 0xFFFF

    counts = np.zeros(len(texts) * BUCKETS, np.float32)
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = ((ngrams << (32 - 8 * length)) + length) * np.uint32(0x9E3779B1)
        hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA77)
        np.add.at(counts, row_offsets | (hashes >> (32 - BUCKET_BITS)), np.float32(1))
    counts = counts.reshape(len(texts), BUCKETS)
    counts *= (_has_letter(texts) / np.maximum(counts.sum(1), 1))[:, None]
    return np.sqrt(counts, out=counts)


def _fit(examples: Examples, seed: int) -> LanguageModel:
    languages, labels = np.unique(examples.labels, return_inverse=True)
    code_matrix = codewords(len(languages))
    weights = _fit_bit_classifiers(examples, labels, code_matrix, seed)

    correct_counts = np.full(code_matrix.shape, 0.5)
    for start in range(0, len(labels), EXAMPLES_PER_STEP):
        row_idx = np.arange(start, min(start + EXAMPLES_PER_STEP, len(labels)))
        margins = examples.dense(row_idx, BUCKETS) @ weights
        np.add.at(
            correct_counts, labels[row_idx], margins * code_matrix[labels[row_idx]] > 0
        )
    return LanguageModel(
        tuple(languages),
        code_matrix,
        weights,
        correct_counts / correct_counts.sum(1, keepdims=True),
    )


def _fit_bit_classifiers(
    examples: Examples, labels: np.ndarray, code_matrix: np.ndarray, seed: int
) -> np.ndarray:
    """Fit logistic regression for all bits at once, using class-balanced mini-batches."""
    weights = np.zeros((BUCKETS, code_matrix.shape[1]), np.float32)
    if not len(labels):
        return weights
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(code_matrix))
    batches = np.random.default_rng(seed).choice(
        len(labels), (TRAINING_STEPS, EXAMPLES_PER_STEP), p=sampling_probs
    )
    optimizer = Adam(weights, rate=0.05)
    for row_idx in batches:
        features = examples.dense(row_idx, BUCKETS)
        targets = code_matrix[labels[row_idx]].astype(np.float32)
        errors = (np.tanh(features @ weights / 2) - targets) / (2 * len(row_idx))
        optimizer.step(features.T @ errors + WEIGHT_DECAY * weights)
    return weights
