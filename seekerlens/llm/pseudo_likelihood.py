"""Document scoring by masked pseudo-likelihood: each word is predicted from bidirectional context.

    P(word | context) = P(class | context) * count(word) / (count(class) + 1)

A `WindowNetwork` predicts the first factor. The second comes from exact corpus-wide counts, so the
vocabulary size is unbounded; the added 1 accounts for a class's unseen words. The most frequent
words each have their own class, and the rest are bucketed by suffix and capitalisation. Counts of
frequent words are shipped in the task closure; all others are looked up with a join.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.llm.arrays import lookup_sorted, run_sums, pad_runs, to_list_array
from seekerlens.llm.frames import collect_most_frequent, checkpoint_and_cleanup
from seekerlens.llm.learning import Adam
from seekerlens.llm.texts import (
    Words,
    hash_strings,
    limit_arrow_batch_size,
    iter_slices,
    sanitized_text,
    with_text_features,
)
from seekerlens.llm.window_network import CONTEXT_RADIUS, CONTEXT_OFFSETS, WindowNetwork

# The number of top words with a dedicated embedding or class. The rest share word-form buckets.
OWN_INPUTS, FORMS = 1024, 2048
OWN_CLASSES, FORM_CLASSES = 32, 64
BOUNDARY_TOKEN_ID = OWN_INPUTS + FORMS
INPUTS = BOUNDARY_TOKEN_ID + 1
CLASSES = OWN_CLASSES + FORM_CLASSES

WORDS_PER_STEP = 2048
LEARNING_RATE = 0.01


class Vocabulary(NamedTuple):
    """Sorted hashes of the frequent words, their counts and ranks, and each class's count + 1."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    class_totals: np.ndarray


class MaskedModel(NamedTuple):
    """A trained model. `word_counts` holds corpus-wide ``word, form, count``; words are hashed."""

    word_counts: DataFrame
    lexicon: Vocabulary
    weights: np.ndarray


def train_model(
    docs_df: DataFrame,
    epochs: int = 1,
    merges: int = 3,
    frequent_words: int = 1 << 18,
    seed: int = 0,
) -> MaskedModel:
    """Count the words in ``text`` and train the network on every token once per epoch.

    Each epoch splits the texts into `merges` shards. For each shard, every task trains a replica of
    the network on its partition and Spark averages the replicas, so the weights depend slightly on
    the input partitioning. `frequent_words` limits how many word counts are collected to the
    driver. Null and empty texts are ignored, and texts are not deduplicated.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(sanitized_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word long, form int, count long"
    )
    word_counts_df = checkpoint_and_cleanup(
        partial_counts_df.groupBy("word", "form").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(word_counts_df, frequent_words)

    class_priors = vocabulary.class_totals / vocabulary.class_totals.sum()
    weights = WindowNetwork.untrained(INPUTS, class_priors, seed).weights
    for step in range(epochs * merges):
        in_shard = (
            F.pmod(F.xxhash64(F.lit(step // merges), "text"), F.lit(merges))
            == step % merges
        )
        shard_df = docs_df.filter(in_shard).select(sanitized_text().alias("text"))
        learning_rate = LEARNING_RATE / (step + 1) ** 0.5
        weights = _train_and_average(
            shard_df, vocabulary, weights, learning_rate, seed + step
        )
    return MaskedModel(word_counts_df, vocabulary, weights)


def score_documents(docs_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id, n_tokens, log_likelihood, pseudo_perplexity`` for each row of `docs_df`.

    ``log_likelihood`` sums the natural log-probabilities of all words, without truncation.
    A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. Duplicate rows
    are scored separately; other input columns are ignored.
    """
    vocabulary, weights = model.lexicon, model.weights

    def score_batch(texts: pa.Array) -> dict:
        encoded = _read(texts, vocabulary)
        network = WindowNetwork(INPUTS, CLASSES, weights)
        log_probs = encoded.within_class.copy()
        for token_indices in _iter_minibatches(np.arange(len(log_probs))):
            log_probs[token_indices] += network.log_probabilities(
                *encoded.masked(token_indices)
            )
        return {
            "n_tokens": encoded.counts,
            "partial": run_sums(log_probs, encoded.counts, np.float64),
            "rare": encoded.rare,
        }

    schema = "n_tokens long, partial double, rare array<long>"
    features_df = with_text_features(
        docs_df.select("doc_id", "text"), score_batch, schema
    ).drop("text")
    scored_df = checkpoint_and_cleanup(
        features_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_log_counts_df = (
        scored_df.select("row", F.explode("rare").alias("word"))
        .join(model.word_counts.filter(F.col("count") > 1), "word")
        .groupBy("row")
        .agg(F.sum(F.log("count")).alias("rest"))
    )
    log_likelihood = F.col("partial") + F.coalesce("rest", F.lit(0.0))
    return scored_df.join(rare_log_counts_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


class _EncodedTexts(NamedTuple):
    """Texts encoded as network inputs. `within_class` excludes the log-counts of `rare` words."""

    inputs: np.ndarray
    places: np.ndarray
    classes: np.ndarray
    within_class: np.ndarray
    counts: np.ndarray
    rare: pa.ListArray

    def masked(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context input ids and target classes of the given tokens."""
        return (
            self.inputs[self.places[token_indices, None] + CONTEXT_OFFSETS],
            self.classes[token_indices],
        )


def _read(texts: pa.Array, vocabulary: Vocabulary) -> _EncodedTexts:
    distinct_words, codes, token_counts = Words.of(texts)
    hashes = hash_strings(distinct_words).view(np.int64)
    forms = _word_form_buckets(distinct_words)
    vocab_indices, is_frequent = lookup_sorted(vocabulary.words, hashes)
    ranks = np.full(len(hashes), OWN_INPUTS)
    word_counts = np.ones(len(hashes))
    ranks[is_frequent] = vocabulary.ranks[vocab_indices[is_frequent]]
    word_counts[is_frequent] = vocabulary.counts[vocab_indices[is_frequent]]
    input_ids = np.where(ranks < OWN_INPUTS, ranks, OWN_INPUTS + forms)
    class_ids = np.where(ranks < OWN_CLASSES, ranks, _form_classes(forms))
    is_rare = ~is_frequent.take(codes)
    return _EncodedTexts(
        *pad_runs(
            input_ids.take(codes), token_counts, CONTEXT_RADIUS, BOUNDARY_TOKEN_ID
        ),
        class_ids.take(codes),
        np.log(word_counts / vocabulary.class_totals[class_ids]).take(codes),
        token_counts,
        to_list_array(hashes.take(codes[is_rare]), run_sums(is_rare, token_counts)),
    )


def _word_form_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word's last two characters to a bucket; the lowest bit flags a leading capital."""
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    buckets = (hash_strings(suffixes.dictionary) % (FORMS // 2)).astype(np.int32)
    is_capitalised = np.asarray(pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)))
    return 2 * buckets.take(np.asarray(suffixes.indices)) + is_capitalised


def _form_classes(forms: np.ndarray) -> np.ndarray:
    return OWN_CLASSES + forms % FORM_CLASSES


def _iter_minibatches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + WORDS_PER_STEP]
        for start in range(0, len(indices), WORDS_PER_STEP)
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (
            batch["text"][row_slice] for row_slice in iter_slices(batch["text"])
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_slices(batches):
        distinct_words, codes, _ = Words.of(texts)
        hashes = hash_strings(distinct_words).view(np.int64)
        word_counts = np.bincount(codes, minlength=len(distinct_words))
        yield pa.record_batch(
            {
                "word": hashes,
                "form": _word_form_buckets(distinct_words),
                "count": word_counts,
            }
        )


def _build_vocabulary(word_counts_df: DataFrame, max_words: int) -> Vocabulary:
    top_words = collect_most_frequent(word_counts_df, max_words)
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words, forms, counts = (
        np.asarray(top_words[name]) for name in ("word", "form", "count")
    )
    class_totals = np.ones(CLASSES)
    for form, count in word_counts_df.groupBy("form").sum("count").collect():
        class_totals[_form_classes(form)] += count
    dedicated_class_counts = counts[:OWN_CLASSES]
    class_totals[: len(dedicated_class_counts)] += dedicated_class_counts
    np.subtract.at(
        class_totals, _form_classes(forms[:OWN_CLASSES]), dedicated_class_counts
    )
    ranks = np.argsort(words)
    return Vocabulary(words[ranks], counts[ranks], ranks.astype(np.int32), class_totals)


def _train_and_average(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    initial_weights: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(INPUTS, CLASSES, initial_weights.copy())
        optimiser = Adam(network.weights, learning_rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for texts in _iter_text_slices(batches):
            encoded = _read(texts, vocabulary)
            n_tokens += len(encoded.classes)
            for token_indices in _iter_minibatches(
                rng.permutation(len(encoded.classes))
            ):
                optimiser.step(network.gradient(*encoded.masked(token_indices)))
        if n_tokens:
            weight_indices = np.arange(len(initial_weights))
            token_counts = np.full(len(initial_weights), float(n_tokens))
            yield pa.record_batch(
                {
                    "place": weight_indices,
                    "weight": network.weights,
                    "words": token_counts,
                }
            )

    weighted_mean = F.sum(F.col("weight") * F.col("words")) / F.sum("words")
    replica_weights_df = texts_df.mapInArrow(
        train_partition, "place long, weight float, words double"
    )
    averaged = (
        replica_weights_df.groupBy("place").agg(weighted_mean.alias("weight")).toArrow()
    )
    weights = initial_weights.copy()
    weights[np.asarray(averaged["place"])] = np.asarray(averaged["weight"])
    return weights
