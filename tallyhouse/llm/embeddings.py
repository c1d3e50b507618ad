"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points, or pivots. Similar vectors
have similar signatures. Each vector is added to the inverted lists of its first few pivots. Two
vectors in a list are a candidate pair if their signatures share enough pivots, and every candidate
is verified by exact cosine similarity. There are no false positives, but a few pairs may be missed.
See Tellez, Chávez and Navarro, "Succinct Nearest Neighbor Search" (2013).

Long lists are split into blocks, and each task processes a tile of one or two blocks. A pair is
only compared in the first list that contains both vectors, so tasks can emit link counts and star
edges instead of all pairs.

A pivot's core is the set of vectors that have it as their nearest pivot and lie within half the
threshold angle of it. By the triangle inequality, all pairs in a core meet the threshold, so the
cost of a dense group of near-duplicates is linear in its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.llm.arrays import list_array_to_matrix, matrix_to_list_array
from tallyhouse.llm.components import cluster_duplicate_classes, to_star_edges
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import explode_by_count
from tallyhouse.workspace import materialize, ship_package

_LIST = ["label", "dimensions", "pivot"]
_CORE = ["label", "dimensions", "core"]
_CELLS_AT_ONCE = 2**20


@dataclass(frozen=True)
class PivotIndexConfig:
    """Index parameters. Raising ``lists`` or lowering ``min_shared`` increases recall and cost.

    Attributes:
        pivots: Number of vectors to sample as pivots. Defaults to twice the square root of the row
            count, with a minimum of 64.
        max_pivot_values: Maximum total number of elements across all pivots. Bounds the size of
            the sample that is collected and broadcast.
        nearest: Number of nearest pivots in a vector's signature.
        lists: Number of leading signature pivots whose inverted lists the vector is added to.
        min_shared: Minimum number of pivots two signatures must share to form a candidate pair.
        block_rows: Approximate maximum number of vectors per block of an inverted list.
    """

    pivots: int | None = None
    max_pivot_values: int = 2**23
    nearest: int = 16
    lists: int = 6
    min_shared: int = 4
    block_rows: int = 2048


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float,
    index: PivotIndexConfig = PivotIndexConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and find the connected components.

    Returns one row per input row, with its id, ``n_links`` (the number of other rows it links to),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is its own).
    Duplicate rows link to each other. ``component_id`` is null only if every id in the component
    is null.

    Vectors are only compared if they have the same dimension and, when ``label_column`` is given,
    the same non-null label. A vector that is null, empty or all zeros, or has a null or non-finite
    element, has no links. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    rows = embeddings.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).alias("vector"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
    ).withColumn("digest", _vector_digest())
    valid_rows = rows.dropna(subset="digest")
    signature = _assign_pivots(
        _select_pivots(valid_rows, threshold, index), threshold, index
    )
    classes = materialize(
        valid_rows.groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        )
        .withColumns({name: signature[name] for name in ("nearest", "core")})
        .withColumns(
            {"dimensions": F.size("vector"), "node": F.monotonically_increasing_id()}
        )
    )

    edges = materialize(
        _build_verified_edges(classes, threshold, index).union(
            _build_core_edges(classes)
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    members = classes.select("digest", "node", "first_id", "copies").join(
        degrees, "node", "left"
    )
    clusters = cluster_duplicate_classes(
        members, edges.select("node", "root")
    ).selectExpr("digest", "zeroifnull(links) + copies - 1 AS n_links", "component_id")
    component_id = F.coalesce("component_id", "id")
    return lookup(rows.select("id", "digest"), materialize(clusters), "digest").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash for exact deduplication, or null if the label or vector is invalid."""
    is_valid = (
        "label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('Infinity'))"
    )
    hash_parts = "hex(xxhash64(1, label, vector)), '-', hex(xxhash64(2, label, vector))"
    return F.expr(f"CASE WHEN {is_valid} THEN concat({hash_parts}) END")


def _select_pivots(
    rows: DataFrame, threshold: float, index: PivotIndexConfig
) -> dict[int, np.ndarray]:
    """Sample pivots by hash, group them by dimension, and merge any too close to an earlier one.

    Without merging, a dense cluster would contribute many near-identical pivots, which its members
    would rank in effectively random order.
    """
    row_count, max_dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not row_count:
        return {}
    num_pivots = min(
        index.pivots or max(64, 2 * math.isqrt(row_count)),
        index.max_pivot_values // max_dim,
    )
    sample = (
        rows.select(
            "vector",
            DeterministicRandom("digest").uniform("pivot", 0, row_count).alias("turn"),
        )
        .where(F.col("turn") < 4 * num_pivots)
        .dropDuplicates(["turn"])
        .orderBy("turn")
        .limit(num_pivots)
        .toArrow()
    )
    cos_double_angle = max(2 * threshold**2 - 1, 0.5)
    pivots = {}
    for _, vectors in _iter_unit_vectors(
        sample["vector"].combine_chunks(), max(num_pivots, 1)
    ):
        vectors, is_pivot = vectors.astype(np.float32), np.ones(len(vectors), bool)
        centroids = vectors.copy()
        step = max(1, _CELLS_AT_ONCE // len(vectors))
        for start in range(0, len(vectors), step):
            too_close = (
                vectors[start : start + step] @ vectors[: start + step].T
                > cos_double_angle
            )
            for row, is_close in enumerate(too_close, start):
                merge_target = np.flatnonzero(is_close[:row] & is_pivot[:row])[:1]
                centroids[merge_target] += vectors[row]
                is_pivot[row] = not len(merge_target)
        pivots[vectors.shape[1]] = _normalize(centroids[is_pivot]).astype(np.float32)
    return pivots


def _assign_pivots(
    pivots: dict[int, np.ndarray], threshold: float, index: PivotIndexConfig
) -> Column:
    """Return a struct of each vector's ordered ``nearest`` pivots and its ``core`` pivot, or -1.

    Vectors whose dimension is too rare to have a sampled pivot share a placeholder with no core.
    """
    chunk_size = max(
        64,
        _CELLS_AT_ONCE // max([64, *(max(matrix.shape) for matrix in pivots.values())]),
    )
    # The margin allows for rounding the pivots to single precision.
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-6

    def encode_chunk(vectors: np.ndarray) -> pa.Array:
        pivot_matrix = pivots.get(vectors.shape[1], np.zeros_like(vectors[:1]))
        distance = -vectors.astype(np.float32) @ pivot_matrix.T
        k = min(index.nearest, len(pivot_matrix))
        nearest = np.argpartition(distance, k - 1, axis=1)[:, :k].astype(np.int32)
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(distance, nearest, 1).argsort(), 1
        )
        in_core = np.vecdot(vectors, pivot_matrix[nearest[:, 0]]) >= cos_half_angle
        columns = {
            "nearest": matrix_to_list_array(nearest),
            "core": np.where(in_core, nearest[:, 0], -1),
        }
        return pa.record_batch(columns).to_struct_array()

    def compute_signatures(batch: pa.Array) -> pa.Array:
        chunks = [
            (idx, encode_chunk(vectors))
            for idx, vectors in _iter_unit_vectors(batch, chunk_size)
        ]
        indices, signatures = zip(*chunks)
        return pa.concat_arrays(signatures).take(np.concatenate(indices).argsort())

    return F.arrow_udf(compute_signatures, "nearest array<int>, core int")("vector")


def _build_core_edges(classes: DataFrame) -> DataFrame:
    """Return each core ``node`` with its number of ``links`` in the core and the core ``root``."""
    members = classes.where("core >= 0").select("node", "copies", *_CORE)
    cores = members.groupBy(*_CORE).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    joined = lookup(members, materialize(cores), _CORE, "inner")
    return joined.selectExpr("node", "size - copies AS links", "root")


def _tiles(classes: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Replicate each list entry to every block pair (``low``, ``high``) that includes its block.

    In a long list, the last blocks are reserved for the largest core and are never paired with
    each other.
    """
    entries = classes.drop("digest", "first_id").withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.lists))
    )
    sizes = entries.groupBy(*_LIST, "core").agg(F.count("*").alias("size"))
    long_lists = materialize(
        sizes.withColumn("core_size", F.expr("if(core >= 0, size, 0)"))
        .groupBy(*_LIST)
        .agg(
            F.expr("nullif(max_by(core, core_size), -1) AS largest_core"),
            F.ceil(F.max("core_size") / index.block_rows).alias("core_blocks"),
            F.ceil((F.sum("size") - F.max("core_size")) / index.block_rows).alias(
                "blocks"
            ),
            F.sum("size").alias("size"),
        )
        .where(F.col("size") > index.block_rows)
        .drop("size")
    )
    block_sql = """if(core = largest_core,
        blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), blocks))"""
    num_tiles = F.expr("blocks + if(core = largest_core, 0, core_blocks)")
    joined = lookup(entries, long_lists, _LIST).fillna({"blocks": 1, "core_blocks": 0})
    replicated = explode_by_count(
        joined.withColumn("block", F.expr(block_sql) + 1), num_tiles, "other"
    )
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return replicated.withColumns(tile_keys).select(
        *entries.columns, "block", *tile_keys
    )


def _build_verified_edges(
    classes: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return, per tile, each linked ``node`` with its number of ``links`` and a local ``root``."""

    def process_tile(tile: pa.Table) -> pa.Table:
        node = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.zeros(len(node), np.int64)
        root = np.arange(len(node))
        for src, dst in _find_similar_pairs(tile, threshold, index):
            np.add.at(links, src, copies[dst])
            np.add.at(links, dst, copies[src])
            children, parents = to_star_edges(
                np.append(src, range(len(node))), np.append(dst, root)
            )
            root[children] = parents
        return pa.table({"node": node, "links": links, "root": node[root]}).filter(
            links > 0
        )

    tiles = _tiles(classes, index).groupBy(*_LIST, "low", "high")
    return tiles.applyInArrow(process_tile, "node long, links long, root long")


def _find_similar_pairs(
    tile: pa.Table, threshold: float, index: PivotIndexConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices for the similar pairs assigned to this tile."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    vectors = _normalize(list_array_to_matrix(tile["vector"]))
    core = tile["core"].to_numpy()
    pivots, nearest = np.unique(
        list_array_to_matrix(tile["nearest"]), return_inverse=True
    )

    # Store the right block's inverted lists as boolean masks, with one row per pivot.
    in_signature, in_earlier_list = np.zeros((2, len(pivots), len(right)), bool)
    in_signature[nearest[right].T, np.arange(len(right))] = True
    in_earlier_list[nearest[right, : index.lists].T, np.arange(len(right))] = True
    in_earlier_list[pivots >= pivot] = False

    for chunk in np.array_split(left, 1 + len(left) * len(right) * 4 // _CELLS_AT_ONCE):
        shared_counts = in_signature[nearest[chunk].T].sum(axis=0, dtype=np.uint16)
        candidates = shared_counts >= min(index.min_shared, nearest.shape[1])
        candidates &= ~in_earlier_list[nearest[chunk, : index.lists].T].any(axis=0)
        candidates &= (core[chunk, None] != core[right]) | (core[right] < 0)
        if low == high:
            candidates &= chunk[:, None] < right
        rows, columns = (np.flatnonzero(candidates.any(axis=axis)) for axis in (1, 0))
        is_similar = vectors[chunk[rows]] @ vectors[right[columns]].T >= threshold
        row, column = np.nonzero(is_similar & candidates[np.ix_(rows, columns)])
        if len(row):
            yield chunk[rows[row]], right[columns[column]]


def _iter_unit_vectors(
    vectors: pa.Array, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and normalized vectors, in chunks of vectors with the same dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
            yield chunk, _normalize(list_array_to_matrix(vectors.take(chunk)))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, rescaling first so that squaring cannot overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
