"""Toxicity classification using a factorization machine over the hashed terms of each full text.

Terms are words and their prefixes, so unseen forms of a known word still match. In addition to a
weight per term, the model learns pairwise interactions, such as an insult combined with a mention
of a group. Scoring takes a single pass over the texts and requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import SortedHashIndex, sizes_to_offsets, sorted_distinct
from tallyhouse.llm.factorization import (
    FactorizationMachine,
    FactorizationConfig,
    fit_factorization_machine,
)
from tallyhouse.llm.texts import TextBatch, map_texts
from tallyhouse.llm.training import (
    Examples,
    filter_binary_labels,
    sample_labelled_texts,
    sigmoid,
    with_prediction,
)
from tallyhouse.workspace import materialize

_STEM_LENGTHS = (4, 5, 6, 7)
_TERM_BITS = 40
# Critical value at p = 0.001 for the G-test of independence between a term and the label.
_CHI_SQUARED_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and a factorization machine that uses their indices as features."""

    terms: SortedHashIndex
    machine: FactorizationMachine


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_significant_terms: int = 16_384,
    max_common_terms: int = 128,
    factorizing: FactorizationConfig = FactorizationConfig(),
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a binary toxicity classifier on at most ``max_rows`` labelled texts.

    The features are up to ``max_significant_terms`` terms that are significantly more frequent with
    label 1, plus the ``max_common_terms`` most frequent terms, which may matter only in interactions.
    See :func:`sample_labelled_texts` for how nulls and duplicates are handled. With no training
    data, every text scores 0.5.
    """
    valid_labels = filter_binary_labels(labels, label_column)
    sample = materialize(
        sample_labelled_texts(
            documents, valid_labels, label_column, max_rows, id_column, text_column
        )
    )
    terms = _select_terms(sample, max_significant_terms, max_common_terms)

    def extract_features(texts: list[str]) -> pa.Array:
        text_indices, term_indices = _find_known_terms(texts, terms)
        return _group_by_text(text_indices, term_indices.astype(np.int32), len(texts))

    examples = Examples.collect(
        sample, map_texts("text", extract_features, "array<int>")
    )
    bounds = sizes_to_offsets(pc.list_value_length(examples.inputs).to_numpy())
    feature_indices = pc.list_flatten(examples.inputs).to_numpy()
    machine = fit_factorization_machine(
        bounds, feature_indices, examples.labels, len(terms.keys), factorizing
    )
    return ToxicityModel(
        terms, replace(machine, bias=machine.bias + examples.prior_shift())
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if it is >= ``threshold``.

    All rows are kept, including duplicates, and the score depends only on the text. Each term counts
    once regardless of position, so a long text does not dilute it. Null and empty texts score the
    same as any text with no known terms. Existing ``score`` and ``predicted`` columns are replaced.
    """

    def predict_probabilities(texts: list[str]) -> pa.Array:
        text_indices, term_indices = _find_known_terms(texts, model.terms)
        return pa.array(
            sigmoid(model.machine.log_odds(text_indices, term_indices, len(texts)))
        )

    return with_prediction(
        documents, map_texts(text_column, predict_probabilities, "double"), threshold
    )


def _select_terms(
    sample: DataFrame, max_significant_terms: int, max_common_terms: int
) -> SortedHashIndex:
    def extract_terms(texts: list[str]) -> pa.Array:
        return _group_by_text(*_deduplicate_per_text(*_hash_terms(texts)), len(texts))

    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    term_counts = materialize(
        sample.select(
            "label",
            F.explode(map_texts("text", extract_terms, "array<long>")).alias("term"),
        )
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .where("texts > 1")
    )
    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.ln(F.try_divide(observed, text_count * rate)))
        for observed, rate in (
            (toxic_count, base_rate),
            (text_count - toxic_count, 1 - base_rate),
        )
    )
    significant = term_counts.where(
        (toxic_count > text_count * base_rate) & (g_statistic >= _CHI_SQUARED_THRESHOLD)
    )
    selected = significant.orderBy(g_statistic.desc(), "term").limit(
        max_significant_terms
    )
    selected = selected.union(
        term_counts.orderBy(text_count.desc(), "term").limit(max_common_terms)
    )
    return SortedHashIndex(np.unique(selected.toArrow()["term"].to_numpy()))


def _hash_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every term occurrence."""
    batch = TextBatch(texts)
    words = batch.words()
    ends = np.stack([words.end, *(words.start + length for length in _STEM_LENGTHS)])
    is_valid = ends < words.end
    is_valid[0] = True
    hashes = batch.span_hashes(words.start, np.minimum(ends, words.end))[is_valid]
    text_indices = np.broadcast_to(words.text, ends.shape)[is_valid]
    return text_indices, (hashes >> (64 - _TERM_BITS)).view(np.int64)


def _find_known_terms(
    texts: Sequence[str], terms: SortedHashIndex
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, hashes = _hash_terms(texts)
    match_indices, term_indices, _ = terms.find(hashes)
    return _deduplicate_per_text(text_indices[match_indices], term_indices)


def _deduplicate_per_text(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_distinct(text_indices << _TERM_BITS | values)
    return pairs >> _TERM_BITS, pairs & (2**_TERM_BITS - 1)


def _group_by_text(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> pa.Array:
    bounds = np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, values)
