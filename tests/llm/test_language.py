"""Tests for language identification and its string kernel."""

import math
import re

import numpy as np
import pytest

from tallyhouse.llm import language
from tallyhouse.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tallyhouse.llm.texts import MAX_CHUNK_BYTES, TextBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.support.comparison import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = sorted(SYLLABLES)


def samples(doc_ids, num_words):
    return [
        (n, generate_text(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (0, generate_text(0), "aa"),
        (90, None, "aa"),
        (91, "", "bb"),
        (92, "kalo", None),
        (None, "x", "zz"),
    ]
    return fit_language_model(
        spark.createDataFrame(
            samples(range(90), 60) + edge_case_rows, DOCUMENTS_SCHEMA
        ),
        landmarks=24,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        normalized = "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", text.lower())
        )
        lengths = range(1, language.MAX_NGRAM_LENGTH + 1)
        return {
            normalized[i : i + n]
            for n in lengths
            for i in range(len(normalized) - n + 1)
        }

    texts = ["The cat, the hat.", "that  CAT", "жила 12 была", "a"]
    presence = language.build_ngram_presence(TextBatch(texts))
    landmarks = language.Landmarks.of(presence[:3])
    ngram_sets = [*map(extract_ngrams, texts)]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets[:3]]
        for a in ngram_sets
    ]
    kernel = landmarks.project(presence) @ landmarks.vectors
    assert kernel == pytest.approx(np.array(expected), abs=1e-6)


def test_preserves_ngrams_across_chunk_boundaries():
    long_presence, short_presence = language.build_ngram_presence(
        TextBatch(["a" * (MAX_CHUNK_BYTES - 2) + "wxyz", "aaaawxyz"])
    )
    assert np.array_equal(long_presence, short_presence)


def test_identifies_short_held_out_texts(table, model):
    predictions_df = identify_languages(
        table(DOCUMENTS_SCHEMA, samples(range(100, 160), 5)), model
    )
    assert model.languages == tuple(LANGUAGES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_only_texts_without_letters_are_undetermined(
    odd_documents, no_documents, model
):
    actual = collect_rows(
        identify_languages(odd_documents, model).select("doc_id", "lang_pred", "score")
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for *_, score in actual
    )
    assert {row for row in actual if row[1] == "und"} == {
        (n, "und", 0.0) for n in (1, 2, 3, -7)
    }
    assert identify_languages(no_documents, model).collect() == []


def test_filter_drops_unknown_and_unselected_languages(table, model):
    rows = samples(range(3), 30) + [(3, "καλημέρα κόσμε " * 9, None), (4, None, "aa")]
    documents_df = table(DOCUMENTS_SCHEMA, rows)
    assert sorted(collect_rows(filter_by_language(documents_df, model))) == rows[:3]
    assert collect_rows(filter_by_language(documents_df, model, languages=["bb"])) == [
        rows[1]
    ]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    table, odd_documents
):
    empty_model = fit_language_model(table(DOCUMENTS_SCHEMA, []))
    assert set(
        collect_rows(identify_languages(odd_documents, empty_model).select("lang_pred"))
    ) == {("und",)}
    assert (
        filter_by_language(odd_documents, empty_model).count()
        == len(EDGE_CASE_TEXTS) - 4
    )
