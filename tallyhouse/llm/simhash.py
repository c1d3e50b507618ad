"""Near-duplicate document detection using SimHash over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.functions.text import quote_name
from tallyhouse.llm.components import cluster_duplicate_classes
from tallyhouse.llm.gray_index import PAGE_SIZE, find_hamming_edges
from tallyhouse.llm.texts import map_texts
from tallyhouse.operators.joins import lookup
from tallyhouse.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def simhash(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text, as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text or one with no words yields 0.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text_column, compute_fingerprints, "long")


def cluster_by_simhash(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates, with its id, its ``fingerprint`` as 16 hex
    digits, the smallest id in its cluster as ``component_id``, and the cluster's row count as
    ``component_size``. Null and empty texts have fingerprint 0 and are clustered like any other.
    ``component_id`` is null only if every id in the cluster is null. Other columns are ignored.
    Identical fingerprints are deduplicated before the neighbor search.
    """
    fingerprint = simhash(text_column, shingle_words)
    fingerprints = materialize(
        documents.select(F.col(id_column).alias("id"), fingerprint.alias("node"))
    )
    duplicate_classes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = find_hamming_edges(
        duplicate_classes.select("node"), max_distance, page_size
    )
    clusters = materialize(
        cluster_duplicate_classes(duplicate_classes, edges).drop("first_id", "copies")
    )
    return lookup(fingerprints, clusters, "node").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per :func:`cluster_by_simhash` cluster, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Exactly one row per cluster
    remains, even if rows are duplicated or share an id.
    """
    document_id = F.col(id_column)
    text = F.col(text_column)
    key = F.concat_ws(":", F.xxhash64(text), document_id.cast("string")).alias("key")
    rank = F.struct(document_id.isNull().alias("unnamed"), document_id.alias("id"), key)
    clusters = cluster_by_simhash(
        documents.select(rank.alias("rank"), text.alias("text")),
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column="rank",
    )
    keyed_rows = documents.select(
        key, F.struct(*map(quote_name, documents.columns)).alias("row")
    )
    canonical_keys = clusters.where("rank = component_id").select("rank.key").distinct()
    # Catalyst would push a semi-join below the deduplication and shuffle the texts for both steps.
    return (
        keyed_rows.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")
    )


def _compute_fingerprint(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
