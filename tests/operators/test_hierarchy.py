"""Tests comparing pointer doubling with a naive parent-by-parent traversal."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.operators import hierarchy
from tallyhouse.workspace import materialize
from tests.support.comparison import assert_same_rows


def _chain(start, length, first_parent):
    return {start + n: start + n - 1 if n else first_parent for n in range(length)}


def _random_graph(size):
    rng = Random(5)
    return {n: rng.choice([None, -1] + [rng.randrange(size)] * 60) for n in range(size)}


GRAPHS = {
    "deep chain beside a short cycle": {
        **_chain(0, 130, None),
        500: 501,
        501: 500,
        502: 501,
    },
    "long cycle and long tail beside a shallow tree": {
        **{0: None, 1: 0},
        **_chain(100, 37, 136),
        **_chain(200, 70, 110),
    },
    "long chain to an unknown parent": {0: None, **_chain(10, 33, 999), 50: 50},
    "random": _random_graph(400),
}


def _walk_ancestors(parents, node):
    """Return the path of known nodes from ``node`` upwards and why it has no root (None if it has one)."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    if node in parents:
        return path, "in_cycle" if node == path[0] else "below_cycle"
    return path, None if node is None else "missing_parent"


@pytest.mark.parametrize("parents", GRAPHS.values(), ids=GRAPHS)
def test_root_paths_subtree_sizes_and_unreachable_nodes(table, parents):
    nodes_df = table(
        "id int, up int, label string",
        [(n, parent, f"n{n}") for n, parent in parents.items()],
    )
    traversals = {node: _walk_ancestors(parents, node) for node in parents}
    root_paths = {
        node: path for node, (path, cause) in traversals.items() if cause is None
    }
    descendant_counts = Counter(
        ancestor for path in root_paths.values() for ancestor in path[1:]
    )
    child_counts = Counter(parents.values())

    assert_same_rows(
        hierarchy.compute_root_paths(nodes_df, "id", "up", "label", "/"),
        [
            (node, f"n{node}", len(path) - 1, "/".join(f"n{n}" for n in reversed(path)))
            for node, path in root_paths.items()
        ],
    )
    assert_same_rows(
        hierarchy.compute_subtree_sizes(nodes_df, "id", "up"),
        [(n, child_counts[n], descendant_counts[n]) for n in root_paths],
    )
    assert_same_rows(
        hierarchy.find_unreachable_nodes(nodes_df, "id", "up"),
        [
            (node, parents[node], cause)
            for node, (_, cause) in traversals.items()
            if cause
        ],
    )


def test_resolved_nodes_are_materialized_only_once(table, monkeypatch):
    parents = {**dict.fromkeys(range(100, 1100), 0), **_chain(0, 30, None)}
    nodes_df = table(
        "id int, up int, label string",
        [(n, parent, "n") for n, parent in parents.items()],
    )
    materialized_dfs = []

    def materialize_spy(*args, **kwargs):
        materialized_dfs.append(materialize(*args, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(hierarchy, "materialize", materialize_spy)
    assert hierarchy.compute_root_paths(nodes_df, "id", "up", "label").count() == len(
        parents
    )
    assert sum(df.where("state = 'rooted'").count() for df in materialized_dfs) == len(
        parents
    )
