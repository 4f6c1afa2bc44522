"""Test byte-level BPE against tiktoken, and check encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from seekerlens.llm import bpe, queries
from seekerlens.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import records, rows

TEXT_FRAGMENTS = [
    *"  \n\n\t\r'sdé東😀\u05d01.\xa0\u3000\x85\x1f\u200b",
    "'ll",
    "the",
    "<|endoftext|>",
    "…",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_ids_offsets_and_round_trip_for_edge_case_texts(
    spark, vocabulary, expected_ids
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    texts += EDGE_CASE_TEXTS
    docs = with_conflicting_columns(documents(spark, texts), "ids", "starts", "decoded")
    actual = collect_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert row["ids"] == expected_ids(text), repr(text)
        offsets = vocabulary.tokenizer.encode(text or "").offsets
        assert list(zip(row["starts"], row["ends"])) == offsets
        assert (row["decoded"], row["intact"], row["extra"]) == (
            text or "",
            True,
            "in the way",
        )


def test_very_long_text_is_encoded_without_truncation(spark, vocabulary, expected_ids):
    encoded_df = bpe.encode(
        documents(spark, [VERY_LONG_TEXT, "after"]), vocabulary, ["packed"]
    )
    for doc_id, packed in rows(encoded_df, "doc_id", "packed"):
        ids = expected_ids([VERY_LONG_TEXT, "after"][doc_id])
        assert packed == struct.pack(f"<{len(ids)}I", *ids)


def test_decode_handles_partial_characters_and_unknown_ids(
    spark, vocabulary, expected_ids
):
    first, *rest = expected_ids("😀")
    id_lists = [[first, *rest], [first], rest, [], None, [first, None], [-1], [10**6]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    complete, head, tail, *others = rows(bpe.decode(df, vocabulary).drop("ids"))
    assert complete[1:] == (head[1] + tail[1], "😀", True)
    assert head[2:] == ("\ufffd", False)
    assert [row[1:] for row in others] == [(b"", "", True)] * 2 + [
        (None, None, None)
    ] * 3


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, expected_ids):
    actual = collect_by_id(queries.token_digests(spark, sample_dir))
    for doc in records(table(spark, sample_dir, "documents")):
        ids = expected_ids(doc["text"])
        assert list(actual.pop(doc["doc_id"]).values())[1:] == [
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        ]
    assert not actual
