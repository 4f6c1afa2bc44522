"""A conditional random field (CRF) that tags PII using word-shape features in a context window.

Tags use BIO encoding: tag 2k + 1 begins a span of the k-th kind, and tag 2k + 2 continues it.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.llm import crf
from seekerlens.llm.arrays import lengths_to_offsets, concat_ranges, run_sums, pad_runs
from seekerlens.llm.learning import Adam
from seekerlens.llm.texts import WORD_PATTERN, Words, to_word_shapes, sanitized_text

CONTEXT_RADIUS = 2
WINDOW_OFFSETS = np.arange(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)

# Context words that signal a kind of PII, and the four-character prefixes of common access keys.
CUE_WORDS = {
    "credential": "api_key apikey bearer passwd password pwd secret token",
    "calling": "call fax mobile phone tel",
    "banking": "account card iban",
    "insurance": "ssn",
    "title": "dr mr mrs ms prof",
}
KEY_PREFIXES = ("AKIA", "ghp_", "xoxb")
CUES = ("", *CUE_WORDS, "key")

TRAINING_STEPS = 300
EXAMPLES_PER_STEP = 64
WEIGHT_DECAY = 2e-4


class Tagger(NamedTuple):
    """A trained CRF tagger. `weights` has the axes (window position, feature, tag), and `features`
    maps feature names to indices."""

    kinds: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield (row index, kind, start, end) for each predicted span."""
        tokens = _tokenize(texts)
        type_scores = np.zeros(
            (len(WINDOW_OFFSETS), len(tokens.types), len(self.transitions)), np.float32
        )
        for type_id, feature_names in enumerate(tokens.types):
            feature_ids = [
                self.features[name] for name in feature_names if name in self.features
            ]
            type_scores[:, type_id] = self.weights[:, feature_ids].sum(1)
        tags = crf.viterbi(
            _emission_scores(type_scores, tokens.windows),
            tokens.counts,
            self.transitions,
        )
        offsets = lengths_to_offsets(tokens.counts)
        for row in np.flatnonzero(run_sums(tags, tokens.counts)):
            text = texts[row].as_py()
            row_tags = tags[offsets[row] : offsets[row + 1]]
            for kind_id, start, end in _tags_to_spans(text, row_tags):
                yield int(row), self.kinds[kind_id], *_trim_span(text, start, end)


def fit_tagger(
    examples_df: DataFrame, max_examples: int = 5000, seed: int = 0
) -> Tagger:
    """Train a tagger on at most `max_examples` rows of ``text`` and ``spans`` (kind, start, end).

    A word belongs to a span if they overlap. Null ``spans`` are treated as empty, and spans with a
    null field are ignored. A tagger trained without any spans predicts none.
    """
    valid_spans = F.filter(
        "spans", lambda span: (span.start < span.end) & span.kind.isNotNull()
    )
    cleaned_df = examples_df.select(
        sanitized_text().alias("text"), valid_spans.alias("spans")
    )
    table = (
        cleaned_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    spans_by_row = [spans or [] for spans in table["spans"].to_pylist()]
    kinds = tuple(sorted({span["kind"] for spans in spans_by_row for span in spans}))
    labelled_texts = zip(table["text"].to_pylist(), spans_by_row)
    tags = np.array(
        [
            tag
            for text, spans in labelled_texts
            for tag in _spans_to_tags(text, spans, kinds)
        ],
        int,
    )

    tokens = _tokenize(table["text"].combine_chunks())
    feature_names = sorted(
        {name for feature_names in tokens.types for name in feature_names}
    )
    feature_to_id = {name: feature_id for feature_id, name in enumerate(feature_names)}
    feature_matrix = np.zeros((len(tokens.types), len(feature_to_id)))
    for type_id, feature_names in enumerate(tokens.types):
        feature_matrix[type_id, [feature_to_id[name] for name in feature_names]] = 1
    return Tagger(
        kinds,
        feature_to_id,
        *_fit(tokens, feature_matrix, tags, 2 * len(kinds) + 1, seed),
    )


class _TokenBatch(NamedTuple):
    """Tokenized texts: features per word type, type ids per context window, and words per text."""

    types: list[tuple[str, ...]]
    windows: np.ndarray
    counts: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenBatch:
    words = Words.of(texts)
    shapes = Words.of(to_word_shapes(texts))
    shape_cue_keys = shapes.codes * np.int64(len(CUES)) + _lookup_cue_ids(
        words.distinct
    ).take(words.codes)
    encoded_keys = pa.array(shape_cue_keys).dictionary_encode()
    distinct_shapes = shapes.distinct.to_pylist()
    type_to_id = {("edge",): 0}
    type_ids = [
        type_to_id.setdefault(
            _extract_word_features(
                distinct_shapes[key // len(CUES)], CUES[key % len(CUES)]
            ),
            len(type_to_id),
        )
        for key in encoded_keys.dictionary.to_pylist()
    ]
    token_type_ids = np.array(type_ids, np.int32).take(np.asarray(encoded_keys.indices))
    padded, positions = pad_runs(token_type_ids, words.counts, CONTEXT_RADIUS, 0)
    return _TokenBatch(
        list(type_to_id), padded.take(positions + WINDOW_OFFSETS[:, None]), words.counts
    )


def _lookup_cue_ids(words: pa.Array) -> np.ndarray:
    """Return each word's index in `CUES`. For ``key=value``, only the key is looked up."""
    word_to_cue_id = {
        word: CUES.index(cue)
        for cue, group in CUE_WORDS.items()
        for word in group.split()
    }
    keys = pc.list_element(pc.split_pattern(words, "=", max_splits=1), 0)
    keys = pc.ascii_trim(keys, string.punctuation)
    match_indices = pc.index_in(
        pc.ascii_lower(keys), pa.array(list(word_to_cue_id), keys.type)
    )
    cue_ids = np.asarray(
        pa.array(word_to_cue_id.values()).take(match_indices).fill_null(0)
    )
    is_access_key = pc.is_in(
        pc.utf8_slice_codeunits(keys, 0, 4), pa.array(KEY_PREFIXES, keys.type)
    )
    return np.where(np.asarray(is_access_key), CUES.index("key"), cue_ids)


def _extract_word_features(shape: str, cue: str) -> tuple[str, ...]:
    """Return the features for a word's cue and shape, such as ``(999)`` or ``Aaaa,``."""
    right_trimmed = shape.rstrip(string.punctuation)
    trimmed = right_trimmed.lstrip(string.punctuation)
    short_shape = re.sub(r"(.)\1+", r"\1", trimmed)
    symbols = sorted(set(trimmed) - set("aA9"))
    char_classes = "".join(sorted(set(trimmed) & set("aA9")))
    features = [
        "word",
        f"pattern {short_shape if len(short_shape) <= 12 else 'long'}",
        f"classes {char_classes} length {len(trimmed).bit_length()}",
        f"opens {shape[: len(right_trimmed) - len(trimmed)][-1:]}",
        f"closes {shape[len(right_trimmed) :][:1]}",
        f"cue {cue}",
        f"cue {cue} signs {''.join(symbols)}",
        *(f"sign {symbol} times {min(trimmed.count(symbol), 5)}" for symbol in symbols),
    ]
    if char_classes == "9":
        features.append(f"number {trimmed if len(trimmed) <= 24 else 'long'}")
    elif "9" in char_classes:
        features.append(f"digit groups {min(short_shape.count('9'), 4)}")
    return tuple(features)


def _emission_scores(type_scores: np.ndarray, windows: np.ndarray) -> np.ndarray:
    scores = np.zeros((windows.shape[1], type_scores.shape[2]), type_scores.dtype)
    for position_scores, type_ids in zip(type_scores, windows):
        scores += position_scores.take(type_ids, axis=0)
    return scores


def _fit(
    tokens: _TokenBatch,
    feature_matrix: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of `tags`. `feature_matrix` has one multi-hot row per word type."""
    weights = np.zeros((len(WINDOW_OFFSETS), feature_matrix.shape[1], n_tags))
    transitions = np.zeros((n_tags, n_tags))
    optimisers = Adam(weights, rate=0.1), Adam(transitions, rate=0.1)
    non_empty_rows = np.flatnonzero(tokens.counts)
    offsets = lengths_to_offsets(tokens.counts)
    rng = np.random.default_rng(seed)
    for _ in range(TRAINING_STEPS if len(non_empty_rows) else 0):
        batch_rows = rng.choice(non_empty_rows, EXAMPLES_PER_STEP)
        lengths = tokens.counts[batch_rows]
        token_indices = concat_ranges(offsets[batch_rows], lengths)
        type_ids, windows = np.unique(
            tokens.windows[:, token_indices], return_inverse=True
        )
        scores = _emission_scores(feature_matrix[type_ids] @ weights, windows)
        emission_grad, transition_grad = crf.gradient(
            scores, lengths, transitions, tags[token_indices]
        )
        type_grad = np.zeros((len(WINDOW_OFFSETS), len(type_ids), n_tags))
        np.add.at(
            type_grad, (np.arange(len(WINDOW_OFFSETS))[:, None], windows), emission_grad
        )
        for optimiser, grad in zip(
            optimisers, (feature_matrix[type_ids].T @ type_grad, transition_grad)
        ):
            optimiser.step(grad / len(batch_rows) + WEIGHT_DECAY * optimiser.weights)
    return weights, transitions


def _spans_to_tags(
    text: str, spans: list[dict], kinds: tuple[str, ...]
) -> Iterator[int]:
    previous_span = None
    for word in re.finditer(WORD_PATTERN, text):
        overlapping_spans = (
            s for s in spans if s["start"] < word.end() and word.start() < s["end"]
        )
        span = next(overlapping_spans, None)
        yield (
            2 * kinds.index(span["kind"]) + 1 + (span is previous_span)
            if span
            else crf.OUTSIDE_TAG
        )
        previous_span = span


def _tags_to_spans(text: str, tags: np.ndarray) -> list[list[int]]:
    """Decode per-word BIO tags into [kind index, start, end] spans."""
    word_offsets = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    spans = []
    for position in np.flatnonzero(tags):
        kind_id, is_continuation = divmod(int(tags[position]) - 1, 2)
        if is_continuation and position and (tags[position - 1] - 1) // 2 == kind_id:
            spans[-1][2] = word_offsets[position][1]
        else:
            spans.append([kind_id, *word_offsets[position]])
    return spans


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim any ``key=`` prefix and surrounding punctuation from a span."""
    key_match = re.compile(r"[A-Za-z_]+=(?=[^=])").match(text, start, end)
    value_start = key_match.end() if key_match else start
    right_trimmed = text[value_start:end].rstrip(string.punctuation)
    trimmed = right_trimmed.lstrip(string.punctuation.replace("+", "").replace("(", ""))
    value_end = value_start + len(right_trimmed)
    return (value_end - len(trimmed), value_end) if trimmed else (start, end)
