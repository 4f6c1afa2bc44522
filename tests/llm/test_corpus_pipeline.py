"""Test the pipeline end to end on a synthetic corpus with synthetic PII."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import records, rows


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output read back from Parquet, keyed by name."""
    rng = random.Random(0)
    work_dir = tmp_path_factory.mktemp("stages")
    langs = ["aa", "bb"] * 45
    texts = [generate_prose(rng, 80, lang) for lang in langs]
    texts[5] += " mail jo.doe@example.com"
    texts += [
        texts[0],
        f"{texts[2]} kari",
        None,
        "12 34",
        generate_prose(rng, 80, "bb"),
    ]
    columns = {
        "lang": [*langs, "aa", "aa", "aa", "bb", None],
        "source": [("x", "y", None)[n % 3] for n in range(len(texts))],
        "n_chars": [len(text or "") for text in texts],
    }
    conflicting_columns = ("score", "redacted", "row")
    results = {
        "input": with_conflicting_columns(
            documents(spark, texts, **columns), *conflicting_columns
        )
    }
    docs = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(work_dir)).write.parquet(str(work_dir / name))
        docs = results[name] = spark.read.parquet(str(work_dir / name))
    return results


def test_all_stages_except_last_preserve_schema(stages):
    *upstream_results, _ = stages.values()
    assert all(result.dtypes == stages["input"].dtypes for result in upstream_results)


def test_drops_documents_with_undetermined_language(stages):
    docs_by_id = collect_by_id(stages["language_id"])
    assert docs_by_id.keys() == {*range(92), 94} and docs_by_id[94]["lang"] == "bb"


def test_drops_exact_and_near_duplicates(stages):
    assert collect_by_id(stages["near_duplicates"]).keys() == {*range(90), 94}


def test_redaction_changes_only_pii(stages):
    before = collect_by_id(stages["near_duplicates"])
    after = collect_by_id(stages["personal_data"])
    text = before[5]["text"].replace("jo.doe@example.com", "<EMAIL>")
    assert after == {**before, 5: {**before[5], "text": text, "n_chars": len(text)}}


def test_source_word_counts_match_weights(stages):
    word_counts = Counter()
    for doc in records(stages["source_mix"]):
        word_counts[doc["source"]] += len(split_words(doc["text"]))
    for source, weight in {"x": 5, "y": 2, None: 1}.items():
        assert word_counts[source] == pytest.approx(91 * 80 * weight / 8, abs=45)


def test_every_mixed_row_round_trips_through_bpe(stages):
    assert rows(stages["byte_bpe"], "doc_id") == rows(stages["source_mix"], "doc_id")
    assert all(row["round_trip"] and row["ids"] for row in records(stages["byte_bpe"]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
