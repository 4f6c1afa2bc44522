"""PII detection and redaction using four validated regex patterns and a tagger for what they miss.

Each text is processed within its partition; no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from seekerlens.llm.pii_tagger import Tagger
from seekerlens.llm.texts import with_text_features


class Span(NamedTuple):
    """A code point range from `start` to `end` (exclusive). `validated` marks a regex match."""

    kind: str
    start: int
    end: int
    validated: bool


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_valid_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and validator for each kind of PII. (*SKIP) does not affect the matches: it stops a
# failed attempt from restarting inside the same character run, which would take quadratic time.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", _is_valid_ipv4),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}


def find_personal_data(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: a list of `Span`, sorted by start and then by kind in `PATTERNS` order.

    Every valid leftmost match of each pattern is a span, even where kinds overlap. Tagger spans are
    added after those, unless contained in a validated span. Null and empty texts have no spans,
    long texts are not truncated, and duplicate rows get the same spans.
    """
    schema = "spans array<struct<kind string, start int, end int, validated boolean>>"
    return with_text_features(
        docs_df, lambda texts: {"spans": _detect_spans(texts, tagger)}, schema
    )


def redact(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``redacted``, the text with placeholders such as ``<EMAIL>`` for PII, and ``n_spans``.

    Overlapping spans merge into one placeholder with the first span's kind. A null text becomes an
    empty string.
    """

    def redact_batch(texts: pa.Array) -> dict:
        spans_by_row = _detect_spans(texts, tagger)
        span_counts = np.array([len(spans) for spans in spans_by_row])
        replacements = [
            _mask_spans(texts[row].as_py(), spans_by_row[row])
            for row in np.flatnonzero(span_counts)
        ]
        redacted = pc.replace_with_mask(
            texts, span_counts > 0, pa.array(replacements, texts.type)
        )
        return {"redacted": redacted, "n_spans": span_counts}

    return with_text_features(docs_df, redact_batch, "redacted string, n_spans long")


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.asarray(pc.match_substring_regex(texts, "[0-9@]"))):
        spans_by_row[row] += _find_validated_spans(texts[row].as_py())
    for row, tagged_spans in groupby(tagger.spans(texts), key=lambda span: span[0]):
        max_ends = _cumulative_max_end(spans_by_row[row], len(texts[row].as_py()))
        spans = (Span(kind, start, end, False) for _, kind, start, end in tagged_spans)
        spans_by_row[row] += [span for span in spans if max_ends[span.start] < span.end]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _find_validated_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, is_valid) in PATTERNS.items():
        for match in regex.finditer(pattern, text):
            if is_valid(match[0]):
                yield Span(kind, *match.span(), True)


def _cumulative_max_end(spans: list[Span], text_length: int) -> np.ndarray:
    """For each text offset, return the maximum end of the spans that start at or before it."""
    ends = np.zeros(text_length, np.int32)
    for span in spans:
        ends[span.start] = max(ends[span.start], span.end)
    return np.maximum.accumulate(ends)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
