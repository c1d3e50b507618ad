"""Tests for near-duplicate embedding clustering, checked against an all-pairs comparison."""

from math import inf, nan

import numpy as np
import pytest

from tallyhouse.llm import embeddings
from tallyhouse.llm.embeddings import PivotIndexConfig, cluster_embeddings
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support.comparison import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_groups(table, vectors, labels, config):
    vectors = vectors.astype(np.float32)
    df = table(
        VECTORS_SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    roots = brute_force.connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in sorted(roots.items())
    ]
    return (
        sorted(
            collect_rows(cluster_embeddings(df, 0.93, config, label_column="label"))
        ),
        expected,
    )


@pytest.mark.parametrize("pivots", [None, 1500])
def test_high_recall_and_no_false_positives_near_threshold(table, pivots):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1500, 64)))
    neighbours = make_vectors_at_cosine(
        base, np.repeat([[0.931], [0.929]], [1000, 500], axis=0), rng
    )
    vectors = np.concatenate([base, 3 * neighbours])
    labels = np.arange(3000) % 2
    actual, expected = get_actual_and_expected_groups(
        table, vectors, labels, PivotIndexConfig(pivots=pivots)
    )
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 0


@pytest.mark.parametrize("closeness", [0.995, np.linspace(0.96, 0.999, 300)[:, None]])
def test_dense_cluster_split_into_blocks_counts_each_edge_once(table, closeness):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(600, 32)))
    cluster = make_vectors_at_cosine(
        np.repeat(background[:1], 300, axis=0), closeness, rng
    )
    vectors = np.concatenate([background, cluster, np.repeat(cluster[:2], 40, axis=0)])
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    actual, expected = get_actual_and_expected_groups(
        table, vectors, labels, PivotIndexConfig(block_rows=50)
    )
    assert actual == expected


def test_near_duplicates_are_clustered_without_pairwise_comparison(table, monkeypatch):
    original_tiles = embeddings._tiles
    shuffle_row_counts = []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        shuffle_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    rng = np.random.default_rng(3)
    config = PivotIndexConfig(block_rows=50)
    background = l2_normalize(rng.normal(size=(40, 32)))
    vectors = np.concatenate(
        [
            background,
            make_vectors_at_cosine(np.repeat(background[:1], 2000, 0), 0.99, rng),
        ]
    )
    actual, expected = get_actual_and_expected_groups(
        table, vectors, np.zeros(len(vectors), int), config
    )
    assert actual == expected
    assert shuffle_row_counts[0] < 2 * config.lists * len(vectors)


def test_handles_edge_case_vectors(table):
    cases = [
        (1, [1.0, 0.0], 0, 3, 1),
        (2, [5.0, 0.1], 0, 3, 1),
        (2, [5.0, 0.1], 0, 3, 1),
        (None, [3e38, -0.0], 0, 3, 1),
        (3, [1.0, 0.0], 1, 0, 3),
        (4, [1.0, 0.0, 0.0], 0, 1, 4),
        (5, [1e-40, 0.0, 0.0], 0, 1, 4),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]]
    cases += [(n, vector, 0, 0, n) for n, vector in enumerate(invalid_vectors * 2, 10)]
    cases += [(n, [1.0, 0.0], None, 0, n) for n in (30, 31)]
    df = with_conflicting_columns(table(VECTORS_SCHEMA, [case[:3] for case in cases]))
    expected = [(n, degree, root, n == root) for n, _, _, degree, root in cases]
    assert_same_rows(cluster_embeddings(df, 0.93, label_column="label"), expected)


def test_empty_input_returns_no_clusters(table):
    assert cluster_embeddings(table(VECTORS_SCHEMA, []), 0.93).collect() == []
