"""A k-nearest-neighbours classifier for document quality.

Texts are encoded as TF-IDF vectors of hashed terms, then reduced to a few dimensions with latent
semantic analysis. A bounded sample of labelled vectors is broadcast. Each batch of documents runs
an exact search against all of them, and the neighbours' votes are weighted by cosine similarity.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seekerlens.llm.arrays import lengths_to_run_ids, mix64, normalize_rows
from seekerlens.llm.frames import bounded_sample, quality_labels
from seekerlens.llm.learning import Examples, fit_on_sample
from seekerlens.llm.texts import (
    SLICE_ROWS,
    Words,
    hash_strings,
    to_word_shapes,
    with_text_features,
)

WORD_BUCKETS = 1024
FORM_BUCKETS = 512
NUM_TERMS = WORD_BUCKETS + FORM_BUCKETS

# Similarities within this tolerance are tied, to absorb rounding error in a batch's matrix product.
TIE_TOLERANCE = 1e-6


class KnnQualityModel(NamedTuple):
    """The projection from term weights to latent space, with the training vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    seed: int = 0,
) -> KnnQualityModel:
    """Fit the model on at most `max_examples` labelled documents, each class capped at half that.
    `labels` has columns ``doc_id, quality``, interpreted by `quality_labels`. Labels are ignored
    for documents that are missing from `docs` or have no words."""
    matched_labels = quality_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = bounded_sample(matched_labels, max_examples, "good", seed)
    return fit_on_sample(
        docs, sample, "good", term_weights, partial(_fit, dimensions=dimensions)
    )


def score_quality(
    docs: DataFrame, model: KnnQualityModel, neighbours: int = 9
) -> DataFrame:
    """Add ``score``: the cosine-weighted fraction of the nearest `neighbours` labelled good.

    All neighbours tied for last place are included, and only positive similarities count. Null
    text or text with no words scores 0. Text with no similar training example, as with an empty
    model, scores 0.5. The score depends only on the full text, so duplicate rows score the same.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict:
        projection, vectors, is_good = broadcast_model.value
        features = term_weights(texts)
        scores = np.where(features.any(1), 0.5, 0.0)
        if len(is_good):
            cosines = normalize_rows(features @ projection) @ vectors.T
            kth = max(len(is_good) - neighbours, 0)
            cutoffs = np.maximum(
                np.partition(cosines, kth)[:, kth] - TIE_TOLERANCE, TIE_TOLERANCE
            )
            rows, neighbour_indices = np.nonzero(cosines >= cutoffs[:, None])
            weights = cosines[rows, neighbour_indices].astype(np.float64)
            total_weight = np.bincount(rows, weights, len(texts))
            good_weight = np.bincount(
                rows, weights * is_good[neighbour_indices], len(texts)
            )
            np.divide(good_weight, total_weight, out=scores, where=total_weight > 0)
        return {"score": scores}

    return with_text_features(docs, score_batch, "score double")


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed term counts for each text.

    Each word yields two terms: the word and its form. The form combines the word shape (case,
    digits and punctuation) with whether it repeats the previous word, which helps detect spam
    regardless of vocabulary.
    """
    words = Words.of(pc.ascii_lower(texts))
    shapes = Words.of(to_word_shapes(texts))
    text_ids = lengths_to_run_ids(words.counts)
    is_repeat = np.zeros(len(text_ids), np.uint64)
    is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    patterns = pc.replace_substring_regex(
        shapes.distinct, "(a)a+|(AA)A+|(9)9+", r"\1\2\3"
    )
    form_buckets = (
        mix64(hash_strings(patterns).take(shapes.codes) + is_repeat) % FORM_BUCKETS
    )
    word_buckets = (hash_strings(words.distinct) % WORD_BUCKETS).take(words.codes)

    counts = np.zeros(len(texts) * NUM_TERMS, np.float32)
    for term_ids in (word_buckets, WORD_BUCKETS + form_buckets):
        np.add.at(
            counts, text_ids * NUM_TERMS + term_ids.astype(np.int64), np.float32(1)
        )
    return np.sqrt(counts).reshape(len(texts), NUM_TERMS)


def _fit(examples: Examples, dimensions: int) -> KnnQualityModel:
    """Fit the LSA projection from the leading eigenvectors of the terms' Gram matrix."""
    num_examples = len(examples.labels)
    batches = np.array_split(np.arange(num_examples), num_examples // SLICE_ROWS + 1)

    doc_freqs = np.bincount(examples.columns, minlength=NUM_TERMS)
    idf = (1 + np.log((1 + num_examples) / (1 + doc_freqs))).astype(np.float32)
    gram = np.zeros((NUM_TERMS, NUM_TERMS), np.float32)
    for rows in batches:
        tfidf = normalize_rows(examples.dense(rows, NUM_TERMS) * idf)
        gram += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
    vectors = [
        normalize_rows(examples.dense(rows, NUM_TERMS) @ projection) for rows in batches
    ]
    return KnnQualityModel(
        projection, np.concatenate(vectors), examples.labels.astype(bool)
    )
