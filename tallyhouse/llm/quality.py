"""A text quality classifier using gradient-boosted trees over document-level statistics.

The features are language-agnostic. Scoring takes a single pass over the texts with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    list_array_to_matrix,
    matrix_to_list_array,
)
from tallyhouse.llm.boosted_trees import BoostedTrees, BoostingConfig, fit_boosted_trees
from tallyhouse.llm.texts import CharClass, TextBatch, WordSpans, map_texts
from tallyhouse.llm.training import (
    Examples,
    filter_binary_labels,
    sample_labelled_texts,
    sigmoid,
    with_prediction,
)

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Fit a binary quality classifier on up to ``max_rows`` labelled texts, with 1 as positive.

    See :func:`sample_labelled_texts` for null and duplicate handling. If there is no training
    data, the returned model scores every text 0.5.
    """
    valid_labels = filter_binary_labels(labels, label_column)
    sample = sample_labelled_texts(
        documents, valid_labels, label_column, max_rows, id_column, text_column
    )
    features = map_texts(
        "text",
        lambda texts: matrix_to_list_array(_extract_features(texts)),
        "array<float>",
    )
    examples = Examples.collect(sample, features)
    if not len(examples.labels):
        return BoostedTrees.constant(0.0)
    trees = fit_boosted_trees(
        list_array_to_matrix(examples.inputs), examples.labels, boosting
    )
    return replace(trees, bias=trees.bias + examples.prior_shift())


def score_quality(
    documents: DataFrame,
    model: BoostedTrees,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= threshold``.

    All rows are preserved, including duplicates. Scores depend only on the text, which is never
    truncated. Null texts are scored as empty strings. Existing ``score`` and ``predicted`` columns
    are overwritten.
    """
    return with_prediction(documents, _predict_quality(model, text_column), threshold)


def filter_by_quality(
    documents: DataFrame,
    model: BoostedTrees,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts 1. The schema is unchanged."""
    return documents.where(_predict_quality(model, text_column) >= threshold)


def compute_text_statistics(strings: Sequence[str]) -> dict[str, np.ndarray]:
    """Compute length, character, word, line and repetition statistics for each text.

    Shares and means over an empty set are 0.
    """
    texts = TextBatch(strings)
    num_texts, words = len(texts), texts.words()
    hashes = texts.span_hashes(words.start, words.end)
    lengths = words.end - words.start
    class_counts = _count_char_classes(texts)
    char_count = class_counts.sum(axis=1)
    word_count = np.bincount(words.text, minlength=num_texts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(words.text[: len(values)], values, num_texts), word_count
        )

    distinct_words, top_word_count = _count_distinct_and_most_frequent(
        words.text, hashes, num_texts
    )
    mean_length = average_over_words(lengths)
    return {
        "characters": char_count,
        "words": word_count,
        **{
            f"{char_class.name.lower()}_share": _safe_ratio(
                class_counts[:, char_class], char_count
            )
            for char_class in CharClass
        },
        "words_per_sentence": _safe_ratio(
            word_count, class_counts[:, CharClass.FULL_STOP]
        ),
        "mean_word_length": mean_length,
        "word_length_variance": average_over_words(
            (lengths - mean_length[words.text]) ** 2
        ),
        "short_word_share": average_over_words(lengths <= 3),
        "long_word_share": average_over_words(lengths > 20),
        "distinct_word_share": _safe_ratio(distinct_words, word_count),
        "vocabulary_growth": np.log(distinct_words + 2) / np.log(word_count + 2),
        "top_word_repeat_share": _safe_ratio(
            np.maximum(top_word_count - 1, 0), word_count
        ),
        "stutter_share": average_over_words(
            (np.diff(hashes) == 0) & (np.diff(words.text) == 0)
        ),
        "repeated_pair_share": _repeated_ngram_ratio(words, hashes, 2, num_texts),
        "repeated_phrase_share": _repeated_ngram_ratio(words, hashes, 5, num_texts),
        **_compute_line_statistics(texts, words, hashes),
    }


def _predict_quality(model: BoostedTrees, text_column: str) -> Column:
    def predict_batch(texts: list[str]) -> pa.Array:
        return pa.array(sigmoid(model.log_odds(_extract_features(texts))))

    return map_texts(text_column, predict_batch, "double")


def _extract_features(texts: Sequence[str]) -> np.ndarray:
    return np.stack([*compute_text_statistics(texts).values()], axis=1).astype(
        np.float32
    )


def _count_char_classes(texts: TextBatch) -> np.ndarray:
    flat_indices = np.repeat(
        np.arange(len(texts)) * len(CharClass), np.diff(texts.bounds)
    )
    flat_indices += texts.kinds
    counts = np.bincount(flat_indices, minlength=len(texts) * len(CharClass)).reshape(
        -1, len(CharClass)
    )
    counts[:, CharClass.LINE_FEED] -= 1
    return counts


def _compute_line_statistics(
    texts: TextBatch, words: WordSpans, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute statistics over lines that contain words. Lines with the same words are duplicates."""
    num_texts = len(texts)
    line_ends = np.flatnonzero(texts.kinds == CharClass.LINE_FEED.value)
    word_offsets = np.concatenate([[0], np.searchsorted(words.start, line_ends)])
    nonempty_lines = np.flatnonzero(np.diff(word_offsets))
    first_word = word_offsets[nonempty_lines]
    text_index = words.text[first_word]
    line_count = np.bincount(text_index, minlength=num_texts)
    distinct_lines, _ = _count_distinct_and_most_frequent(
        text_index, np.add.reduceat(hashes, first_word), num_texts
    )
    ends_with_full_stop = (
        texts.kinds[line_ends[nonempty_lines] - 1] == CharClass.FULL_STOP.value
    )
    return {
        "words_per_line": _safe_ratio(
            np.bincount(words.text, minlength=num_texts), line_count
        ),
        "repeated_line_share": _safe_ratio(line_count - distinct_lines, line_count),
        "finished_line_share": _safe_ratio(
            np.bincount(text_index, ends_with_full_stop, num_texts), line_count
        ),
    }


def _repeated_ngram_ratio(
    words: WordSpans, hashes: np.ndarray, width: int, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's ``width``-word n-grams that duplicate an earlier one."""
    ngram_hashes = hashes
    for shift in range(1, width):
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + hashes[shift:]
    end_text_index = words.text[width - 1 :]
    in_same_text = words.text[: len(ngram_hashes)] == end_text_index
    ngram_count = np.bincount(end_text_index[in_same_text], minlength=num_texts)
    return _safe_ratio(
        ngram_count
        - _count_distinct_and_most_frequent(
            end_text_index[in_same_text], ngram_hashes[in_same_text], num_texts
        )[0],
        ngram_count,
    )


def _count_distinct_and_most_frequent(
    text_index: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys, key_counts = np.unique(
        text_index.astype(np.uint64) << 44 | hashes >> 20, return_counts=True
    )
    key_text_index = (keys >> 44).astype(np.intp)
    max_counts = np.zeros(num_texts, np.intp)
    np.maximum.at(max_counts, key_text_index, key_counts)
    return np.bincount(key_text_index, minlength=num_texts), max_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
