"""Test the block texts of a source mix against documents sliced in plain Python."""

import random
import re
from collections import defaultdict

from seekerlens.llm import mixing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows


def mix_with_block_size(docs, block_words):
    weights = mixing.cyclic_weights(docs, (5, 2, 1))
    return mixing.mix_sources(docs, weights, mixing.MixConfig(block_words=block_words))


def test_blocks_contain_scheduled_words_and_preserve_whitespace(spark):
    rng = random.Random(3)
    sizes = [*range(1, 60), 512, 513, 1024, 30_000]
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng, size) for size in sizes)]
    sources = [("x", "y", None)[n % 3] for n in range(len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, source=sources), "size", "passage", "identity"
    )
    mix = mix_with_block_size(docs, block_words=700)

    expected = defaultdict(list)
    segments = rows(mix.schedule, "slot", "offset", "doc_id", "first_word", "n_words")
    for slot, _, doc_id, first_word, n_words in segments:
        words_with_whitespace = re.findall(r"\S+\s*", texts[doc_id], re.ASCII)
        expected[slot].append(
            (doc_id, "".join(words_with_whitespace[first_word : first_word + n_words]))
        )
    blocks = collect_by_id(mixing.build_block_texts(docs, mix), "slot")
    assert blocks.keys() == expected.keys()
    for slot, block in blocks.items():
        doc_ids, parts = zip(*expected[slot])
        assert block["text"] == "\n\n".join(parts)
        assert block["doc_ids"] == list(dict.fromkeys(doc_ids))
        assert block["n_words"] == len(split_words(block["text"]))
    assert sum(block["n_words"] != 700 for block in blocks.values()) <= len(
        set(sources)
    )


def test_duplicate_rows_with_null_ids_are_each_included_once(spark):
    docs = documents(spark, ["a b"] * 3, doc_id=[None] * 3)
    blocks = mixing.build_block_texts(
        docs, mix_with_block_size(docs, block_words=10), separator=" | "
    )
    assert rows(blocks, "n_words", "text") == [(6, "a b | a b | a b")]


def test_empty_input_returns_no_blocks(spark):
    docs = documents(spark, [])
    assert (
        rows(mixing.build_block_texts(docs, mix_with_block_size(docs, block_words=10)))
        == []
    )
