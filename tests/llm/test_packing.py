"""Tests for sequence packing with patterns fitted by least squares."""

import math
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.packing_plan import (
    enumerate_exact_patterns,
    fit_pattern_counts,
    plan_packing,
)
from tallyhouse.llm.tokenization import Vocabulary
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, collect_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def assert_contiguous_packing(sequence_ids, offsets, lengths, capacity):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return len(token_counts)


def test_enumerates_all_exact_patterns_of_up_to_three_lengths():
    lengths = [12, 9, 8, 6, 4, 3, 2]
    expected = {
        p for p in combinations_with_replacement([*lengths, 0], 3) if sum(p) == 12
    }
    assert sorted(
        map(tuple, enumerate_exact_patterns(np.bincount(lengths)).T.tolist())
    ) == sorted(expected)


def test_pattern_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(1).integers(20, 200, 12)])
    patterns = enumerate_exact_patterns(histogram)
    packing_matrix = np.stack(
        [np.bincount(pattern, minlength=13) for pattern in patterns.T], axis=1
    )[1:]
    counts = fit_pattern_counts(patterns, histogram)
    gradient = packing_matrix.T @ (packing_matrix @ counts / histogram[1:] - 1)
    assert (
        counts.min() >= 0
        and gradient.min() > -0.01
        and np.abs(gradient[counts > 1]).max() < 0.05
    )


def test_pattern_packing_outperforms_best_fit():
    # Best-fit packing alone would pair up the length-4 chunks and need 1,167 sequences.
    assert plan_packing(np.bincount([4, 3, 3], minlength=11) * 1000).sequences == 1000


@pytest.mark.parametrize("typical", [3, 40, 100])
def test_plan_packs_all_chunks_within_one_percent_of_lower_bound(typical):
    lengths = (
        np.random.default_rng(1).lognormal(math.log(typical), 1, 20_000).astype(int)
    )
    lengths = np.sort(lengths % 256 + 1)
    plan = plan_packing(np.bincount(lengths, minlength=257))
    num_sequences = assert_contiguous_packing(
        *plan.place(np.arange(len(lengths)), lengths), lengths, 256
    )
    assert num_sequences == plan.sequences <= 1.01 * math.ceil(lengths.sum() / 256)


def test_plan_size_does_not_grow_with_corpus_size():
    plan = plan_packing(np.arange(65) % 7 * 10**10)
    assert plan.sequences > 10**11 and len(plan.first_rank) < 64**2


def test_chunks_and_sequences_contain_every_token_exactly_once(table):
    rows = [
        *EDGE_CASE_TEXTS,
        *((n, generate_text(n, n % 50)) for n in range(100, 400)),
        (99, "a " * 15),
    ]
    rows += [(500, "A hot length")] * 4000
    documents_df = with_conflicting_columns(table(TEXTS_SCHEMA, rows))
    packed_df = pack_documents(
        documents_df, Vocabulary.load(TOKENIZER_FILE, 0), sequence_length=16
    )
    chunks = collect_rows(packed_df)
    expected = [
        (
            doc_id,
            start // 16,
            start,
            len(chunk_tokens),
            np.array(chunk_tokens, "<u4").tobytes(),
        )
        for doc_id, token_ids in (
            (doc_id, encode_text(TOKENIZER_FILE, text, 0)) for doc_id, text in rows
        )
        for start in range(0, len(token_ids), 16)
        for chunk_tokens in [token_ids[start : start + 16]]
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    *_, lengths, _, sequence_ids, offsets = zip(*chunks)
    assert_contiguous_packing(sequence_ids, offsets, lengths, 16)

    expected_sequences = defaultdict(bytes)
    for *_, token_ids, sequence_id, _ in sorted(chunks, key=lambda chunk: chunk[-1]):
        expected_sequences[sequence_id] += token_ids
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"),
        expected_sequences.items(),
    )


def test_empty_input_returns_no_sequences(no_documents):
    assert (
        pack_documents(no_documents, Vocabulary.load(TOKENIZER_FILE, 0)).collect() == []
    )
