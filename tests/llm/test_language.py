"""Test language identification on held-out texts, and its error-correcting output codes."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from seekerlens.llm import queries
from seekerlens.llm.language import (
    LanguageModel,
    codewords,
    fit_languages,
    identify_languages,
)
from seekerlens.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows


def create_corpus_df(spark, seed, words):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [12, 3, 1, 1], k=300)
    return documents(
        spark, [generate_prose(rng, words, lang) for lang in langs], lang=langs
    )


def answers(docs, model):
    predictions = rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "ambiguous"
    )
    return [row[1:] for row in predictions]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        with_conflicting_columns(
            create_corpus_df(spark, 0, words=60), "columns", "values"
        ),
        100,
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 40])
def test_codewords_differ_in_more_than_half_of_their_bits(languages):
    code_matrix = codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(code_matrix, 2))
        > code_matrix.shape[1] / 2
    )
    assert (abs(code_matrix.sum(0)) < languages).all()


def test_decoding_corrects_bit_errors_and_ignores_zero_weight_bits():
    code_matrix = codewords(16)
    bit_weights = np.full(code_matrix.shape, 1 / 15)
    margins = 0.3 * code_matrix[[5]] * np.where(np.arange(15) < 3, -1, 1)
    assert (
        LanguageModel((), code_matrix, None, bit_weights).losses(margins).argmin() == 5
    )
    margins[0, :3] *= 10
    assert (
        LanguageModel((), code_matrix, None, bit_weights).losses(margins).argmin() != 5
    )
    bit_weights[5] = np.where(np.arange(15) < 3, 0, 1 / 12)
    assert (
        LanguageModel((), code_matrix, None, bit_weights).losses(margins).argmin() == 5
    )


def test_short_unseen_texts_are_identified(spark, model):
    predictions_df = identify_languages(create_corpus_df(spark, 1, words=6), model)
    predictions = rows(predictions_df, "lang", "lang_pred", "ambiguous")
    assert all(
        lang == predicted and not ambiguous
        for lang, predicted, ambiguous in predictions
    )


def test_long_text_is_scored_in_full_and_even_language_mix_is_ambiguous(spark, model):
    rng = random.Random(2)
    long_text = (
        f"{generate_prose(rng, 20_000, 'aa')} {generate_prose(rng, 200_000, 'bb')}"
    )
    aa_words = generate_prose(rng, 600, "aa").split()
    bb_words = generate_prose(rng, 600, "bb").split()
    mixed_texts = [
        " ".join(aa_words[:split] + bb_words[split:]) for split in range(601)
    ]
    long_prediction, *mixed_predictions = answers(
        documents(spark, [long_text, *mixed_texts]), model
    )
    ambiguous_splits = [
        split for split, (_, _, ambiguous) in enumerate(mixed_predictions) if ambiguous
    ]
    assert (
        long_prediction[0] == "bb"
        and 100 < min(ambiguous_splits) <= max(ambiguous_splits) < 500
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = answers(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
        ),
        model,
    )
    for text, (predicted, score, ambiguous) in zip(
        EDGE_CASE_TEXTS, predictions, strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert predicted in SYLLABLES and 0 < score <= 1
        else:
            assert (predicted, score, ambiguous) == ("und", 0, True)


def test_handles_single_language_and_empty_training_data(spark):
    docs = documents(
        spark, ["abc", "abc", "12", "def"], doc_id=[1, 1, 2, 3], lang=[*"xxy", None]
    )
    assert answers(docs.filter("doc_id = 3"), fit_languages(docs)) == [("x", 1, False)]
    empty_model = fit_languages(documents(spark, []))
    assert answers(docs.filter("doc_id = 3"), empty_model) == [("und", 0, True)]
    assert answers(documents(spark, []), empty_model) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    labels = rows(table(spark, sample_dir, "documents"), "doc_id", "lang")
    correct = [
        predictions[doc_id]["lang_pred"] == lang
        for doc_id, lang in labels
        if predictions[doc_id]["held_out"]
    ]
    assert np.mean(correct) > 0.98
