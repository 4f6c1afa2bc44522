"""Byte-level BPE: encode text to token ids with offsets, and decode ids to bytes and text.

The `tokenizers` library applies the merges over Arrow batches. It operates on characters, so each
byte is mapped to a printable character, and decoding inverts that mapping. No shuffle is needed.
"""

import base64
import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from seekerlens.llm.arrays import (
    slice_by_weight,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from seekerlens.llm.texts import from_bytes, to_utf8_bytes, with_text_features

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex: splits text into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

OUTPUTS = {
    "ids": "array<int>",
    "starts": "array<int>",
    "ends": "array<int>",
    "n_tokens": "long",
    "packed": "binary",
    "decoded_bytes": "binary",
}

# Per-task memory limits: batch sizes for text and token ids, and the size of the word cache.
ENCODE_BYTES = 2 << 20
DECODE_TOKENS = 1 << 19
LIBRARY_CALL_BYTES = 1 << 12
WORD_CACHE_BYTES = 16 << 20


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise one from U+0100 upward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A JSON tokenizer definition, serialized with the tasks so that executors need no file."""

    definition: str

    @staticmethod
    def from_ranks(path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default from $TOKENIZER_DIR."""
        ranks_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        byte_encoder = dict(enumerate(bytes_to_unicode()))
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
            for token, rank in map(bytes.split, ranks_file.read_bytes().splitlines())
        }
        merges = [
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        ]
        model = models.BPE(
            ranks, [merge for merge in merges if merge], ignore_merges=True
        )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return Vocabulary(tokenizer.to_str())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token, indexed by id. Unused ids are null."""
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        ranks = self.tokenizer.get_vocab()
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token.translate(byte_decoder).encode("latin-1")
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        return np.asarray(pc.binary_length(self.token_bytes).fill_null(0))

    def decoded(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(in_range, ids, None))
        token_lists = to_list_array(
            tokens, np.asarray(id_lists.value_lengths().fill_null(0))
        )
        return pc.binary_join(token_lists, pa.scalar(b"", tokens.type))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
) -> DataFrame:
    """Tokenize each document and add the columns in `outputs`, a subset of `OUTPUTS`.

    ``starts`` and ``ends`` are each token's code point offsets, end exclusive. If a character is
    split across tokens, each of them covers it. ``packed`` holds the ids as little-endian uint32,
    the usual format of token files. ``decoded_bytes`` matches the output of `decode`, but avoids
    a second Python worker.

    Special tokens are treated as plain text. Null or empty text yields no tokens, long text is
    never truncated, and duplicate rows are encoded identically.
    """
    encode_words = _CachedWordEncoder(vocabulary)

    def tokenize(texts: pa.Array) -> dict:
        data, byte_lengths = to_utf8_bytes(texts)
        ids = encode_words(_split_words(data, byte_lengths))
        token_offsets = lengths_to_offsets(vocabulary.token_sizes.take(ids))
        counts = np.diff(
            np.searchsorted(token_offsets, lengths_to_offsets(byte_lengths))
        )
        features = {"ids": to_list_array(ids, counts), "n_tokens": counts}
        if "starts" in outputs or "ends" in outputs:
            char_offsets = np.zeros(len(data) + 1, np.int32)
            np.cumsum((data & 0xC0) != 0x80, out=char_offsets[1:])
            doc_starts = np.repeat(
                char_offsets[lengths_to_offsets(byte_lengths)[:-1]], counts
            )
            features["starts"] = to_list_array(
                char_offsets[1:].take(token_offsets[:-1]) - 1 - doc_starts, counts
            )
            features["ends"] = to_list_array(
                char_offsets.take(token_offsets[1:]) - doc_starts, counts
            )
        if "packed" in outputs:
            features["packed"] = from_bytes(
                ids.astype("<u4").view(np.uint8), 4 * counts
            )
        if "decoded_bytes" in outputs:
            features["decoded_bytes"] = vocabulary.decoded(features["ids"])
        return features

    schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return with_text_features(docs, tokenize, schema, ENCODE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column, adding ``decoded_bytes``, ``decoded`` and ``intact``.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are
    restored. If the ids start or end mid-character, the bytes are still exact, but the text has
    U+FFFD at that position and ``intact`` is false. A null or empty list decodes to an empty
    string; a list with a null or unknown id yields nulls.
    """

    @F.arrow_udf("binary")
    def decode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            counts = np.asarray(id_lists.value_lengths().fill_null(0))
            for chunk in slice_by_weight(counts, DECODE_TOKENS, len(id_lists)):
                yield vocabulary.decoded(id_lists[chunk]).cast(pa.binary())

    text = F.col("decoded_bytes").cast("string")
    return df.withColumn("decoded_bytes", decode_to_bytes("ids")).withColumns(
        {"decoded": F.make_valid_utf8(text), "intact": F.is_valid_utf8(text)}
    )


def _find_last_merge(token: str, ranks: Mapping[str, int]) -> tuple[str, str] | None:
    """Replay BPE merges, lowest rank first, and return the pair that forms `token`, if any."""
    parts = list(token)
    while len(parts) > 2:
        pairs = enumerate(map(str.__add__, parts, parts[1:]))
        candidates = [(ranks[pair], index) for index, pair in pairs if pair in ranks]
        if not candidates:
            return None
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts) if len(parts) == 2 else None


def _split_words(data: np.ndarray, byte_lengths: np.ndarray) -> pa.Array:
    """Split the texts before each space or newline that follows a visible character.

    `SPLIT_PATTERN` never matches or looks ahead across these boundaries. Outside ASCII, only
    two-byte characters from U+00C0 upward are treated as visible.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[lengths_to_offsets(byte_lengths)] = True
    return from_bytes(data, np.diff(np.flatnonzero(is_boundary))).view(
        pa.large_string()
    )


class _CachedWordEncoder:
    """Encodes words with `tokenizers`, keeping their ids in a size-limited, per-task cache."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of `words`."""
        dict_array = pa.concat_arrays([self.words, words]).dictionary_encode()
        uncached = dict_array.dictionary[len(self.words) :]
        chunks = slice_by_weight(
            np.asarray(pc.binary_length(uncached)), LIBRARY_CALL_BYTES, len(uncached)
        )
        ids = pa.concat_arrays(
            [self.ids, *(self._encode(uncached[chunk]) for chunk in chunks)]
        )
        indices = np.asarray(dict_array.indices)[len(self.words) :]
        if dict_array.dictionary.nbytes + ids.nbytes <= WORD_CACHE_BYTES:
            self.words, self.ids = dict_array.dictionary, ids
        values, counts = from_list_array(ids)
        return values.take(
            concat_ranges(
                lengths_to_offsets(counts).take(indices), counts.take(indices)
            )
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        (encoding,) = self.vocabulary.tokenizer.encode_batch_fast(
            [words.to_numpy(zero_copy_only=False).tolist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        token_offsets = lengths_to_offsets(self.vocabulary.token_sizes.take(ids))
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    token_offsets, lengths_to_offsets(to_utf8_bytes(words)[1])
                )
            ),
        )
