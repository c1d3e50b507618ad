"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-order index.

Fingerprints that are close in Gray order share most of their leading bits. Consecutive fingerprints
are grouped into tree nodes, and each node stores the bits common to its members that no ancestor
already stores. A search accumulates the Hamming distance as it descends and prunes a subtree once
the distance exceeds the limit. See Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015).

A single tree would have to be searched across its whole range. However, by the pigeonhole
principle, fingerprints within distance d agree on at least one of d + 1 bit blocks. The index
therefore uses one sort order per block, with that block rotated to the front, so that fingerprints
that agree on it form a contiguous run. Spark sorts each order and splits it into pages of bounded
size, which act as the top-level nodes. Each page is searched against itself and against the pages
it shares a run with, unless their common bits already exceed the distance limit. No matches are
missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import LINK_SCHEMA, Edges, to_star_edge_batches
from tallyhouse.sizing import get_shuffle_partitions
from tallyhouse.workspace import materialize, ship_package

PAGE_SIZE = 2**16

_BRANCHING_FACTOR = 4
_NODE_VISITS_PER_BATCH = 2**15
_PAGE_SCHEMA = (
    "block int, page long, runs array<long>, ones long, zeros long, codes binary"
)


class GrayCodeIndex:
    """A search tree whose leaves are unsigned codes sorted in Gray order."""

    def __init__(self, codes: np.ndarray) -> None:
        # Each level stores, per node, a mask of the bits the node covers and those bits' values.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = codes, ~codes
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _BRANCHING_FACTOR)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(b, starts) for b in (ones, zeros)
            )
            parent_mask = np.repeat(parent_ones | parent_zeros, _BRANCHING_FACTOR)[
                : len(ones)
            ]
            self._levels.append(((ones | zeros) & ~parent_mask, ones))
            ones, zeros = parent_ones, parent_zeros
        self._levels.append((ones | zeros, ones))

    def search(
        self,
        queries: np.ndarray,
        max_distance: int,
        equal_bits: int,
        upper_bounds: np.ndarray,
    ) -> Iterator[Edges]:
        """Yield chunks of (query index, code index) pairs within Hamming distance ``max_distance``.

        A pair must agree on every bit set in ``equal_bits``, and the code index must be less than
        the query's entry in ``upper_bounds``. Depth-first traversal keeps memory bounded regardless
        of the number of matches.
        """
        count = len(queries)
        equal_mask = np.uint64(equal_bits)
        root_state = (
            np.arange(count),
            np.zeros(count, np.intp),
            np.zeros(count, np.uint8),
        )
        stack = [(len(self._levels) - 1, root_state)]
        while stack:
            level, (query, node, distance) = stack.pop()
            masks, node_bits = self._levels[level]
            diff_bits = (queries[query] ^ node_bits[node]) & masks[node]
            distance = distance + np.bitwise_count(diff_bits)
            active = (distance <= max_distance) & (diff_bits & equal_mask == 0)
            active = np.flatnonzero(
                active & (node * _BRANCHING_FACTOR**level < upper_bounds[query])
            )
            if level == 0:
                yield query[active], node[active]
                continue
            for start in range(0, len(active), _NODE_VISITS_PER_BATCH):
                chunk = active[start : start + _NODE_VISITS_PER_BATCH]
                child = (
                    node[chunk, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR)
                ).ravel()
                exists = child < len(self._levels[level - 1][0])
                chunk = np.repeat(chunk, _BRANCHING_FACTOR)[exists]
                stack.append(
                    (level - 1, (query[chunk], child[exists], distance[chunk]))
                )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges that connect fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` must have a single column of distinct bigints. The edges produce the same
    connected components as the full set of matching pairs, but a dense cluster is represented by a
    few stars instead of all its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    ship_package(fingerprints.sparkSession)
    width = 64 // (max_distance + 1)
    pages = materialize(
        _compute_gray_ranks(fingerprints.toDF("bits"), max_distance + 1, width)
        .repartitionByRange("block", "rank")
        .sortWithinPartitions("block", "rank")
        .mapInArrow(
            partial(_split_into_pages, width=width, page_size=page_size), _PAGE_SCHEMA
        )
    )
    self_pairs = pages.select(
        "block", "codes", F.lit(None).cast("binary").alias("queries")
    )
    page_pairs = self_pairs.union(_find_candidate_page_pairs(pages, max_distance))
    search = partial(_search_pages, width=width, max_distance=max_distance)
    return page_pairs.mapInArrow(
        lambda batches: to_star_edge_batches(search(batches)), LINK_SCHEMA
    )


def _compute_gray_ranks(
    fingerprints: DataFrame, num_blocks: int, width: int
) -> DataFrame:
    """Return the Gray-order rank of each fingerprint with each bit block rotated to the front."""
    rotate_sql = f"shiftleft(bits, block * {width}) | shiftrightunsigned(bits, 64 - block * {width})"
    ranks = fingerprints.selectExpr(
        "bits", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    ranks = ranks.select("block", F.expr(rotate_sql).alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranks = ranks.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranks


def _split_into_pages(
    batches: Iterable[pa.RecordBatch], width: int, page_size: int
) -> Iterator[pa.RecordBatch]:
    def build_page(block: int, ranks: np.ndarray) -> pa.RecordBatch:
        codes = ranks ^ (ranks.view(np.uint64) >> 1).view(np.int64)
        return pa.record_batch(
            {
                "block": pa.array([block], pa.int32()),
                "page": [ranks[0]],
                "runs": [np.unique(codes[[0, -1]] >> (64 - width))],
                "ones": [np.bitwise_and.reduce(codes)],
                "zeros": [np.bitwise_and.reduce(~codes)],
                "codes": [codes.tobytes()],
            }
        )

    buffer, current_block = np.empty(0, np.int64), 0
    for batch in batches:
        blocks, ranks = batch["block"].to_numpy(), batch["rank"].to_numpy()
        for block in np.unique(blocks):
            if block != current_block and len(buffer):
                yield build_page(current_block, buffer)
                buffer = buffer[:0]
            buffer = np.concatenate([buffer, ranks[blocks == block]])
            current_block = block
            while len(buffer) >= page_size:
                yield build_page(block, buffer[:page_size])
                buffer = buffer[page_size:]
    if len(buffer):
        yield build_page(current_block, buffer)


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Self-join page summaries on shared runs, and prune the pairs before joining in the codes."""
    runs = pages.select(
        "block", F.explode("runs").alias("run"), "page", "ones", "zeros"
    )
    pairs = (
        runs.join(
            runs.toDF("block", "run", "other", "other_ones", "other_zeros"),
            ["block", "run"],
        )
        .where("page < other")
        .where(
            F.expr("bit_count(ones & other_zeros | zeros & other_ones)") <= max_distance
        )
        .join(pages.select("block", "page", "codes"), ["block", "page"])
        .join(
            pages.selectExpr("block", "page AS other", "codes AS queries"),
            ["block", "other"],
        )
    )
    num_partitions = get_shuffle_partitions(pages.sparkSession)
    return pairs.repartition(num_partitions, "page", "other").select(
        "block", "codes", "queries"
    )


def _search_pages(
    batches: Iterable[pa.RecordBatch], width: int, max_distance: int
) -> Iterator[Edges]:
    prefix_mask = (2**width - 1) << (64 - width)
    for batch in batches:
        for block, code_bytes, query_bytes in zip(*batch.columns):
            codes = np.frombuffer(code_bytes.as_py(), np.uint64)
            queries = codes
            upper_bounds = np.arange(len(codes))
            if query_bytes.is_valid:
                queries = np.frombuffer(query_bytes.as_py(), np.uint64)
                upper_bounds = np.full(len(queries), len(codes))
            index = GrayCodeIndex(codes)
            shift = block.as_py() * width
            for query, code in index.search(
                queries, max_distance, prefix_mask, upper_bounds
            ):
                yield _undo_rotation(queries[query], shift), _undo_rotation(
                    codes[code], shift
                )


def _undo_rotation(codes: np.ndarray, shift: int) -> np.ndarray:
    return (codes >> shift | codes << (64 - shift) % 64).view(np.int64)
