"""Pack documents into as few training sequences as possible, without unnecessary splits.

Only the histogram of chunk lengths is passed to the planner in :mod:`packing_plan`. Each chunk then
looks up its position in the plan by its length rank, so the result equals a single global packing.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    to_binary_array,
    from_binary_array,
    slice_by_total_size,
    expand_counts,
)
from tallyhouse.llm.packing_plan import plan_packing
from tallyhouse.llm.tokenization import Vocabulary
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sizing import get_shuffle_partitions
from tallyhouse.workspace import materialize, ship_package

_IDS_PER_BATCH = 2**20
# Ranges are hashed to shuffle partitions, so each partition needs several ranges to avoid skew.
_RANGES_PER_PARTITION = 8


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document in full and assign each of its chunks a position in a sequence.

    Only documents longer than ``sequence_length`` are split, into full-length chunks and a final
    one that may be shorter. Each output row has the document id, the zero-based chunk index
    ``piece``, its ``start`` in the document, its ``length``, its token ``ids`` as little-endian
    unsigned 32-bit integers, the zero-based ``sequence_id`` and the ``offset`` in that sequence.
    Chunks within a sequence are contiguous.

    A null or empty text yields one chunk containing only the end token. Duplicate rows are packed
    separately, null ids are passed through, and other columns are ignored. Chunks of equal length
    are assigned in document id order. Planning memory is quadratic in ``sequence_length``, at 10 MB
    per copy for a length of 2,048.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    chunks = materialize(
        _tokenize_and_chunk(texts, vocabulary, sequence_length).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_packing(histogram)
    id_type = vocabulary.id_type

    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(documents.sparkSession)
    sort_columns = ["length", "id", "piece", "row"]
    ranked = with_row_number(chunks, sort_columns, "rank", ranges=num_ranges).drop(
        "row"
    )
    position_fields = StructType.fromDDL("sequence_id long, offset long")
    schema = StructType([*ranked.drop("rank").schema, *position_fields])

    def assign_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_total_size(batch["length"].to_numpy(), _IDS_PER_BATCH):
                *key_columns, length, compact_ids, rank = batch[rows].columns
                ids, bounds = from_binary_array(compact_ids, id_type)
                uint32_ids = to_binary_array(ids.astype("<u4"), bounds)
                positions = plan.place(rank.to_numpy() - 1, length.to_numpy())
                yield pa.record_batch(
                    [*key_columns, length, uint32_ids, *positions], names=schema.names
                )

    return ranked.mapInArrow(assign_positions, schema).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(chunks: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids`` and ``documents``.

    ``documents`` lists each chunk's id, piece, offset and length, for building attention masks.
    """
    chunk_struct = F.struct(
        "offset", "length", F.col(id_column).alias("id"), "piece", "ids"
    )
    grouped = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk_struct)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("documents"),
    )


def _tokenize_and_chunk(
    texts: DataFrame, vocabulary: Vocabulary, sequence_length: int
) -> DataFrame:
    chunk_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([texts.schema["id"], *chunk_fields])

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, bounds in vocabulary.encoder().encode(batch["text"]):
                doc_index, chunk_index = expand_counts(
                    -(-np.diff(bounds) // sequence_length)
                )
                start = chunk_index * sequence_length
                chunk_bounds = np.append(bounds[doc_index] + start, len(ids))
                columns = [
                    batch["id"][rows].take(doc_index),
                    chunk_index.astype(np.int32),
                    start,
                ]
                columns += [np.diff(chunk_bounds), to_binary_array(ids, chunk_bounds)]
                yield pa.record_batch(columns, names=schema.names)

    return texts.mapInArrow(split_into_chunks, schema)
