"""Tests for array-based text batches and classifier training samples."""

import pyarrow as pa

from tallyhouse.llm.texts import (
    MAX_CHUNK_BYTES,
    MAX_CHUNK_TEXTS,
    TextBatch,
    iter_text_chunks,
)
from tallyhouse.llm.training import sample_labelled_texts
from tests.llm.corpus import generate_text
from tests.support.comparison import assert_same_rows, collect_rows


def extract_words_and_hashes(texts):
    batch, joined = TextBatch(texts), "\n".join(texts)
    spans = batch.words()
    words = [joined[start:end] for start, end in zip(spans.start, spans.end)]
    return (
        spans.text.tolist(),
        words,
        batch.span_hashes(spans.start, spans.end).tolist(),
    )


def test_words_do_not_cross_text_boundaries():
    text_indices, words, _ = extract_words_and_hashes(
        ["a-b  Été9", "", "日本x", "!", "e\u0301z"]
    )
    assert words == ["a", "b", "Été9", "日", "本", "x", "e\u0301z"]
    assert text_indices == [0, 0, 0, 2, 2, 2, 4]


def test_word_hashes_are_case_insensitive_and_collision_free():
    _, words, hashes = extract_words_and_hashes(
        [generate_text(1, 70_000), "ab ba AB aab ÉTÉ été"]
    )
    pairs = {(word.lower(), word_hash) for word, word_hash in zip(words, hashes)}
    assert len(pairs) == len(set(hashes)) == len({word for word, _ in pairs})


def test_chunks_are_bounded_and_do_not_split_texts():
    texts = ["a"] * 600 + ["b" * (MAX_CHUNK_BYTES + 1), None]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk] == [*texts[:-1], ""]
    assert max(map(len, chunks)) == MAX_CHUNK_TEXTS and [texts[-2]] in chunks


def test_invalid_utf8_is_replaced():
    # The invalid byte is synthetic test data.
    assert list(iter_text_chunks(pa.array([b"a\xffb"]).view(pa.string()))) == [
        ["a\ufffdb"]
    ]


def test_sample_is_bounded_deterministic_and_keeps_all_minority_rows(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 20) AS rare"
    )

    def sample(documents):
        return sample_labelled_texts(
            documents, documents, "rare", 100, "doc_id", "text"
        )

    sampled_rows = collect_rows(sample(df))
    assert (
        len(sampled_rows) == 100 and sum(label for _, label, *_ in sampled_rows) == 20
    )
    assert_same_rows(sample(df.repartition(3)), sampled_rows)
    assert sample(df.union(df)).count() <= 100
