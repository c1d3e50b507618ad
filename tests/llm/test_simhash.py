"""Tests for SimHash clustering, the Gray code index and connected components."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import components
from tallyhouse.llm.gray_index import GrayCodeIndex, find_hamming_edges
from tallyhouse.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tallyhouse.session import temporary_settings
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_text
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.plans import NO_AUTO_BROADCAST


def generate_clustered_hashes():
    """Generate one dense cluster of hashes plus random walks, some starting at boundary values.

    Step sizes fall on both sides of the Hamming distance threshold.
    """
    rng, hashes = random.Random(1), set()

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for value in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        hashes |= {
            value,
            *(value := flip_random_bits(value, rng.randint(1, 6)) for _ in range(8)),
        }
    return sorted(
        hashes | {flip_random_bits(0xABCDEF0123456789, 3) for _ in range(400)}
    )


def test_gray_code_index_matches_brute_force_pairs():
    hashes = np.array(generate_clustered_hashes(), np.uint64)
    batches = GrayCodeIndex(hashes).search(
        hashes, 3, 0, np.full(len(hashes), len(hashes))
    )
    actual = sorted(
        pair for batch in batches for pair in np.stack(batch, axis=1).tolist()
    )
    assert actual == brute_force.find_hamming_pairs(hashes, 3)


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(3, 7), (3, 1000), (4, 50), (0, 50)]
)
def test_hamming_edges_preserve_connectivity_across_pages(
    table, max_distance, page_size
):
    hashes = generate_clustered_hashes()
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    edges = collect_rows(
        find_hamming_edges(table("bits long", zip(signed)), max_distance, page_size)
    )
    pairs = [
        (signed[a], signed[b])
        for a, b in brute_force.find_hamming_pairs(hashes, max_distance)
    ]
    assert brute_force.connected_components(
        signed, edges
    ) == brute_force.connected_components(signed, pairs)


def test_connected_components_handles_long_chains_and_hub_across_partitions(
    spark, table
):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9999, n) for n in range(5000, 5500)] + [
        (7000, 7000),
        (-5, 7001),
        (7001, -5),
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = components.connected_components(
            table("a long, b long", edges).repartition(8)
        )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_star_edge_batches_have_bounded_size(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 40)
    edges = np.random.default_rng(1).integers(0, 500, (30, 2, 10))
    batches = list(components.to_star_edge_batches(map(tuple, edges)))
    star_edges = [
        edge for batch in batches for edge in zip(*batch.to_pydict().values())
    ]
    assert len(batches) > 1 and max(map(len, batches)) < 50
    pairs = edges.transpose(0, 2, 1).reshape(-1, 2).tolist()
    assert brute_force.connected_components(
        range(500), star_edges
    ) == brute_force.connected_components(range(500), pairs)


def test_clusters_match_brute_force_with_skewed_duplicates(spark, table):
    rows = [
        (n, f"{generate_text(n % 9, 300)} {generate_text(n, n % 7)}")
        for n in range(100, 160)
    ]
    rows += [(n, "The same again") for n in range(200, 300)] + [
        r for r in EDGE_CASE_TEXTS if r[0]
    ]
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    roots = brute_force.connected_components(
        range(len(rows)), brute_force.find_hamming_pairs(fingerprints, 3)
    )
    cluster_sizes = Counter(roots.values())
    min_doc_ids = {
        root: min(rows[n][0] for n in roots if roots[n] == root)
        for root in cluster_sizes
    }
    expected = [
        (
            doc_id,
            f"{fingerprints[n]:016x}",
            min_doc_ids[roots[n]],
            cluster_sizes[roots[n]],
        )
        for n, (doc_id, _) in enumerate(rows)
    ]
    assert len(cluster_sizes) < len(set(fingerprints))
    with temporary_settings(spark, NO_AUTO_BROADCAST):
        assert_same_rows(cluster_by_simhash(table(TEXTS_SCHEMA, rows)), expected)


def test_deduplication_keeps_exactly_one_row_per_cluster(odd_documents):
    null_id_duplicate_df = odd_documents.where("doc_id = 4").replace(4, None, "doc_id")
    deduplicated_df = drop_near_duplicates(odd_documents.union(null_id_duplicate_df))
    assert deduplicated_df.dtypes == odd_documents.dtypes
    expected = {row for row in EDGE_CASE_TEXTS if row[0] not in (2, 3)}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
