"""Language identification using kernel ridge regression with a string kernel.

The kernel is a binary blended spectrum kernel: it counts the character n-grams of length 1 to
``MAX_NGRAM_LENGTH`` shared by two texts, normalized so that self-similarity is 1. The Nystrom
approximation represents each text by its kernel values against a small set of landmark texts. A
one-vs-rest ridge regression is fitted on those features for each language.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    list_array_to_matrix,
    matrix_to_list_array,
)
from tallyhouse.llm.texts import MAX_CHUNK_BYTES, CharClass, TextBatch, map_texts
from tallyhouse.llm.training import Examples, sample_labelled_texts
from tallyhouse.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4

_BUCKET_BITS = 15
# Inverse softmax temperature. Regression targets are 0 and 1, so at this scale a margin of 0.25
# makes one language about 12 times as likely as another.
_SCORE_SCALE = 10.0


@dataclass(frozen=True)
class Landmarks:
    """Bit-packed n-gram presence of the landmark texts, restricted to non-empty ``buckets``."""

    buckets: np.ndarray
    packed_bits: np.ndarray

    @classmethod
    def of(cls, presence: np.ndarray) -> "Landmarks":
        """Build bit-packed landmarks from the output of :func:`build_ngram_presence`."""
        buckets = np.flatnonzero(presence.any(axis=0))
        return cls(buckets, np.packbits(presence[:, buckets], axis=1))

    def __reduce__(self) -> tuple:
        """Serialize without the cached ``vectors``, which are much larger, for the executors."""
        return Landmarks, (self.buckets, self.packed_bits)

    @cached_property
    def vectors(self) -> np.ndarray:
        """Return a matrix with one L2-normalized column per landmark."""
        bits = np.unpackbits(self.packed_bits, axis=1, count=len(self.buckets))
        return (bits * _inverse_l2_norms(bits)).T

    def project(self, presence: np.ndarray) -> np.ndarray:
        """Return normalized rows whose product with ``vectors`` is the text-landmark kernel."""
        return presence.take(self.buckets, axis=1) * _inverse_l2_norms(presence)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with sorted ``languages`` and one coefficient per landmark and language."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    coefficients: np.ndarray


def fit_language_model(
    documents: DataFrame,
    *,
    max_rows: int = 8_000,
    landmarks: int = 256,
    ridge: float = 0.1,
    label_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a language classifier on up to ``max_rows`` texts, using the first sampled as landmarks.

    See :func:`sample_labelled_texts` for null and duplicate handling. If there is no training
    data, the returned model has no languages.
    """
    sample = materialize(
        sample_labelled_texts(
            documents, documents, label_column, max_rows, id_column, text_column
        )
    )
    selected_landmarks = _select_landmarks(sample, landmarks)
    if not len(selected_landmarks.packed_bits):
        return LanguageModel((), selected_landmarks, np.zeros((0, 0)))

    def compute_kernel_rows(texts: list[str]) -> pa.Array:
        return matrix_to_list_array(
            selected_landmarks.project(build_ngram_presence(TextBatch(texts)))
            @ selected_landmarks.vectors
        )

    examples = Examples.collect(
        sample, map_texts("text", compute_kernel_rows, "array<float>")
    )
    languages, label_indices = np.unique(
        examples.labels.astype(str), return_inverse=True
    )
    # Whiten with the landmark kernel matrix to get the Nystrom features. Redundant landmarks only
    # add components with near-zero eigenvalues, which are dropped.
    eigenvalues, eigenvectors = np.linalg.eigh(
        (selected_landmarks.vectors.T @ selected_landmarks.vectors).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = list_array_to_matrix(examples.inputs) @ whitening
    targets = label_indices[:, None] == np.arange(len(languages))
    regularized_gram = features.T @ features + ridge * np.eye(features.shape[1])
    coefficients = whitening @ np.linalg.solve(regularized_gram, features.T @ targets)
    return LanguageModel(tuple(languages.tolist()), selected_landmarks, coefficients)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language, and its confidence ``score`` from 0 to 1.

    All rows are preserved, including duplicates. Predictions depend only on the text, which is
    never truncated. Null texts and texts without letters get 'und' and 0, as do all texts if the
    model has no languages. Ties are broken alphabetically. Existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    prediction = _predict_language(model, text_column)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. The schema is unchanged. If the model
    has no languages and ``languages`` is not given, only texts without letters are dropped.
    """
    prediction = _predict_language(model, text_column)
    if languages is None and not model.languages:
        return documents.where(prediction["has_letter"])
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED_LANGUAGE
    }
    return documents.where(
        prediction["language"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def build_ngram_presence(texts: TextBatch) -> np.ndarray:
    """Return a boolean matrix marking the hashed character n-grams present in each text.

    Texts are treated as lowercase, with a single space between words.
    """
    presence = np.zeros((len(texts), 2**_BUCKET_BITS), bool)
    is_word_char = texts.kinds >= CharClass.MARK.value
    keep_mask = is_word_char | np.concatenate([[False], is_word_char[:-1]])
    symbols = np.empty(0, np.uint64)
    row_offsets = np.empty(0, np.int64)
    for start in range(0, len(keep_mask), MAX_CHUNK_BYTES):
        chunk = slice(start, start + MAX_CHUNK_BYTES)
        chunk_symbols = texts.character_hashes(start, chunk.stop) * is_word_char[
            chunk
        ] + np.uint64(1)
        span_lengths = np.diff(np.clip(texts.bounds, start, chunk.stop))
        chunk_row_offsets = np.repeat(
            np.arange(len(texts)) << _BUCKET_BITS, span_lengths
        )
        # Prepend the tail of the previous chunk so n-grams that cross the boundary are not lost.
        symbols = np.concatenate(
            [symbols[1 - MAX_NGRAM_LENGTH :], chunk_symbols[keep_mask[chunk]]]
        )
        row_offsets = np.concatenate(
            [row_offsets[1 - MAX_NGRAM_LENGTH :], chunk_row_offsets[keep_mask[chunk]]]
        )
        _mark_ngrams(presence.ravel(), symbols, row_offsets)
    return presence


def _mark_ngrams(
    flat_presence: np.ndarray, symbols: np.ndarray, row_offsets: np.ndarray
) -> None:
    ngram_hashes = np.zeros(len(symbols) + 1, np.uint64)
    for shift in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] + symbols[shift:]) * HASH_MULTIPLIER
        flat_indices = (ngram_hashes >> (64 - _BUCKET_BITS)).view(
            np.int64
        ) + row_offsets[shift:]
        flat_presence[
            flat_indices[row_offsets[: len(ngram_hashes)] == row_offsets[shift:]]
        ] = True


def _select_landmarks(sample: DataFrame, num_landmarks: int) -> Landmarks:
    def pack_presence_bits(texts: list[str]) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(build_ngram_presence(TextBatch(texts)), axis=1)),
            pa.binary(),
        )

    # Filter on a cutoff: Catalyst would move a limit above the Python UDF and then keep whichever
    # rows arrive first.
    cutoff = (
        sample.select("turn")
        .orderBy("turn")
        .limit(num_landmarks)
        .agg(F.max("turn"))
        .scalar()
    )
    landmark_df = sample.where(F.col("turn") <= cutoff)
    packed_rows = Examples.collect(
        landmark_df, map_texts("text", pack_presence_bits, "binary")
    ).inputs
    bits = np.unpackbits(np.frombuffer(b"".join(packed_rows.to_pylist()), np.uint8))
    return Landmarks.of(bits.reshape(-1, 2**_BUCKET_BITS))


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    # Outputs are (texts x landmarks) x coefficients. The last two factors are constant, so
    # precomputing their product leaves one matrix multiplication per batch.
    weights = (model.landmarks.vectors @ model.coefficients.astype(np.float32)).astype(
        np.float64
    )

    def predict_batch(strings: Sequence[str]) -> pa.Array:
        texts = TextBatch(strings)
        has_letter = np.logical_or.reduceat(
            texts.kinds >= CharClass.LETTER.value, texts.bounds[:-1]
        )
        best_index = np.zeros(len(texts), np.intp)
        score = np.zeros(len(texts))
        if model.languages:
            outputs = model.landmarks.project(build_ngram_presence(texts)) @ weights
            exp_scores = np.exp(
                _SCORE_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            )
            best_index = outputs.argmax(axis=1)
            score = 1 / exp_scores.sum(axis=1)
        language = labels.take(np.where(has_letter, best_index, len(labels) - 1))
        columns = {
            "language": language,
            "score": score * has_letter,
            "has_letter": has_letter,
        }
        return pa.record_batch(columns).to_struct_array()

    return map_texts(
        text_column, predict_batch, "language string, score double, has_letter boolean"
    )


def _inverse_l2_norms(presence: np.ndarray) -> np.ndarray:
    counts = np.fromiter(map(np.count_nonzero, presence), np.float32, len(presence))
    return 1 / np.sqrt(np.maximum(counts, 1))[:, None]
