"""Distributed connected components for graphs too large for a single machine.

Each iteration attaches every node to its neighbor's smallest neighbor, then reduces the edges in
each partition to star graphs. These are the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), with union-find as the second step. The edge
count never grows, and each iteration halves the length of a chain. Star edges are partitioned by
leaf node, which avoids the skew of sending a very large component to a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.workspace import RollingScratchTable, materialize, ship_package

LINK_SCHEMA = "node long, root long"

_LINKS_AT_ONCE = 2**19

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two non-null bigint columns. It is partitioned by the first, so
    high-degree nodes belong in the second, as in the output of :func:`to_star_edges`. Nodes that
    are their own root are omitted from the result.
    """
    ship_package(links.sparkSession)
    links = links.toDF("node", "root")
    edge_scratch = RollingScratchTable()
    unresolved_scratch = RollingScratchTable()
    while True:
        links = edge_scratch.materialize(
            _reduce_partitions_to_stars(links.repartition("node"))
        )
        unresolved_df = unresolved_scratch.materialize(
            links.selectExpr("stack(2, node, root, root, NULL) AS (member, above)")
            .groupBy(F.col("member").alias("root"))
            .agg(F.min("above").alias("above"), F.count("*").alias("links"))
            .where("above IS NOT NULL AND links > 1")
            .drop("links")
        )
        if unresolved_df.isEmpty():
            return links
        new_root = F.coalesce("above", "root").alias("root")
        links = _reduce_partitions_to_stars(
            lookup(links, unresolved_df, "root").select("node", new_root)
        )


def cluster_duplicate_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster linked groups of exact duplicates, keeping components with more than one row.

    ``classes`` is a materialized table with one row per group: a unique ``node``, the number of
    ``copies`` and their ``first_id``. The result adds ``component_id``, the minimum ``first_id``
    in the component, and ``component_size``, its total row count.
    """
    roots_df = connected_components(links)
    classes_with_root_df = materialize(
        classes.join(roots_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components_df = materialize(
        classes_with_root_df.groupBy("root")
        .agg(
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
        )
        .where("component_size > 1")
    )
    return lookup(classes_with_root_df, components_df, "root", "inner").drop("root")


def to_star_edges(first: np.ndarray, second: np.ndarray) -> Edges:
    """Use union-find to return one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([first, second]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def to_star_edge_batches(edge_chunks: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of edges to batches of star edges, using a bounded buffer."""
    buffer: list[Edges] = []
    num_buffered = 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        num_buffered += len(chunk[0])
        if num_buffered >= _LINKS_AT_ONCE:
            buffer = [to_star_edges(*map(np.concatenate, zip(*buffer)))]
            num_buffered = len(buffer[0][0])
            if num_buffered >= _LINKS_AT_ONCE // 2:
                yield pa.record_batch([*buffer.pop()], names=["node", "root"])
                num_buffered = 0
    if num_buffered:
        yield pa.record_batch(
            [*to_star_edges(*map(np.concatenate, zip(*buffer)))], names=["node", "root"]
        )


def _reduce_partitions_to_stars(links: DataFrame) -> DataFrame:
    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_star_edge_batches(
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )

    return links.mapInArrow(reduce_partition, LINK_SCHEMA)
