"""Sharded binary storage for token ids, with constant-time lookup by document key.

A store is a directory. Documents are sorted by key and range-partitioned into shards of three files:

``NAME.ids``
    The concatenated token ids, as little-endian unsigned integers of 2 bytes, or 4 if needed.
``NAME.npz``
    The ``words`` and ``bounds`` of a minimal perfect hash function, using under 4 bits per key.
``NAME.slots``
    The raw slots that the hash function indexes. Each holds a document's offset and length in tokens.
    Keys are not stored. A fingerprint in the slot distinguishes the stored key from unknown keys.

Once a shard's hash function is loaded, a lookup takes two reads: one page of slots and the token ids.

The ``manifest`` Parquet table lists the shards and their key ranges. Each task attempt writes to
unique file names, and Spark commits the manifest rows of only one attempt. A failed or retried task
therefore leaves orphaned files at worst, and a store with a manifest is complete.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, chain
from typing import Any, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tallyhouse.errors import OutputExistsError
from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    slice_by_total_size,
    sizes_to_offsets,
    expand_counts,
)
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.tokenization import Vocabulary
from tallyhouse.operators.joins import build_hot_key_predicate
from tallyhouse.operators.ranges import Ranges, SortKey, sample_range_boundaries
from tallyhouse.sizing import get_shuffle_partitions
from tallyhouse.sources import files, filesystem
from tallyhouse.workspace import ship_package

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<i4"), ("copies", "<i4")]
)

# "tie" is a salt that is set only for hot keys, so that their rows can be split across shards.
_SORT_KEYS = [SortKey("key"), SortKey("tie")]
_SEED = 42
_IDS_PER_BATCH = 2**21
_SLOTS_PER_PAGE = 2**10


class Shard(NamedTuple):
    """A manifest row. ``last_key`` is the JSON-encoded upper bound, or null for the final shard."""

    number: int
    name: str
    last_key: str | None
    id_type: str
    documents: int
    tokens: int


_MANIFEST_SCHEMA = "number long, name string, last_key string, id_type string, documents long, tokens long"


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    documents_per_shard: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> "TokenStore":
    """Tokenize each full text and write a new store, keyed by an integer or string id.

    A null or empty text is stored as just the end-of-document token. A null id is a valid key and
    sorts first. Rows with duplicate ids are all stored, ordered by text hash, and a hot key may span
    multiple shards. Other columns are ignored, and empty input produces a store with no shards.
    There is at least one shard per shuffle partition, and shards grow beyond
    ``documents_per_shard`` only once their count reaches ``ranges.MAX_RANGES``.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, f"{path}/manifest"):
        raise OutputExistsError(f"Output already exists: {path}")
    store_dir = filesystem.ensure_directory(spark, path)
    rows = documents.select(
        F.col(id_column).alias("key"), F.col(text_column).alias("text")
    )
    partitioned, boundaries = _partition_into_shards(rows, documents_per_shard)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            shard_number = first_batch["_range"][0].as_py()
            name = f"shard-{shard_number:05d}-{uuid4().hex[:12]}"
            counts = _write_shard(
                f"{store_dir}/{name}", chain([first_batch], batches), vocabulary
            )
            shard = Shard(
                shard_number,
                name,
                [*boundaries, None][shard_number],
                vocabulary.id_type,
                *counts,
            )
            types = [
                pa.int64() if isinstance(value, int) else pa.string() for value in shard
            ]
            yield pa.record_batch(
                [[value] for value in shard], pa.schema(zip(Shard._fields, types))
            )

    ship_package(spark)
    sorted_rows = partitioned.sortWithinPartitions("key", F.xxhash64("text"))
    manifest = sorted_rows.select("_range", _key_hash(), "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    files.store(manifest, f"{store_dir}/manifest")
    return TokenStore.open(spark, store_dir)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. It holds no SparkSession, so it can be passed to a training process."""

    folder: str
    shards: tuple[Shard, ...]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open a store by collecting its manifest, which has at most ``ranges.MAX_RANGES`` rows."""
        manifest_path = filesystem.require_path(spark, f"{path}/manifest")
        rows = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path).collect()
        return cls(
            filesystem.glob_paths(spark, path)[0], tuple(sorted(map(Shard._make, rows)))
        )

    def get(self, key: int | str | None) -> list[np.ndarray]:
        """Look up a key without Spark, returning one array of token ids per matching document."""
        first_shard = bisect_left(self._last_keys, _to_sort_key(key))
        last_shard = bisect_right(self._last_keys, _to_sort_key(key), first_shard)
        key_hash = _SEED if key is None else xxh64_intdigest(str(key).encode(), _SEED)
        return [
            document
            for shard in self.shards[first_shard : last_shard + 1]
            for *_, ids, bounds in self._read(shard, np.array([key_hash], np.uint64))
            for document in np.split(ids, bounds[1:-1])
        ]

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the keys in a single-column DataFrame, returning each matching document once.

        The result has the key column, ``start`` (the document's token offset in the whole store),
        ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. Unknown keys produce
        no rows.
        """
        shard_offsets = [0, *accumulate(shard.tokens for shard in self.shards)]
        schema = StructType(
            [*keys.schema, *StructType.fromDDL("start long, n_tokens long")]
        )
        schema = schema.add("ids", "binary").toNullable()

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_number = batch["_range"][0].as_py()
                hashes = batch["hash"].to_numpy().view("u8")
                for key_indices, offsets, ids, bounds in self._read(
                    self.shards[shard_number], hashes
                ):
                    columns = [
                        batch["key"].take(key_indices),
                        shard_offsets[shard_number] + offsets,
                    ]
                    columns += [np.diff(bounds), to_binary_array(ids, bounds)]
                    yield pa.record_batch(columns, names=schema.names)

        ship_package(keys.sparkSession)
        routed = self._route(keys.toDF("key").distinct()).sortWithinPartitions("key")
        return routed.select("_range", "key", _key_hash()).mapInArrow(
            read_partition, schema
        )

    def _route(self, keys: DataFrame) -> DataFrame:
        """Route each key to the partition of every shard that may contain it."""
        for bound_column, salt in (("first", None), ("last", 2**63 - 1)):
            salted = keys.withColumn("tie", F.lit(salt).cast("long"))
            keys = Ranges.at(salted, _SORT_KEYS, self._cuts).rows.withColumnRenamed(
                "_range", bound_column
            )
        exploded = keys.select(
            "key", F.explode(F.sequence("first", "last")).alias("_range")
        )
        in_range = exploded.where(F.col("_range") < len(self.shards))
        return in_range.repartitionById(len(self._cuts) + 1, "_range")

    def _read(
        self, shard: Shard, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (matched key indices, offsets in the shard, token ids, document bounds)."""
        base = f"{self.folder}/{shard.name}"
        item_size = np.dtype(shard.id_type).itemsize
        key_indices, slots = _find_in_shard(base, hashes)
        arrow_fs, file_path = _resolve_filesystem(f"{base}.ids")
        with arrow_fs.open_input_file(file_path) as ids_file:
            for batch_slice in slice_by_total_size(slots["length"], _IDS_PER_BATCH):
                starts, lengths = (
                    slots["offset"][batch_slice],
                    slots["length"][batch_slice],
                )
                # Coalesce reads of adjacent documents into a single request.
                ends = starts + lengths
                gaps = np.flatnonzero(starts[1:] != ends[:-1])
                spans = zip(starts[[0, *gaps + 1]].tolist(), ends[[*gaps, -1]].tolist())
                raw = b"".join(
                    ids_file.read_at((end - start) * item_size, start * item_size)
                    for start, end in spans
                )
                ids = np.frombuffer(raw, shard.id_type).astype("<u4")
                yield key_indices[batch_slice], starts, ids, sizes_to_offsets(lengths)

    @property
    def _cuts(self) -> list[str]:
        return [shard.last_key for shard in self.shards if shard.last_key]

    @cached_property
    def _last_keys(self) -> list[tuple]:
        return [_to_sort_key(json.loads(boundary).get("k0")) for boundary in self._cuts]


def _partition_into_shards(
    rows: DataFrame, rows_per_shard: int
) -> tuple[DataFrame, list[str]]:
    """Range-partition the rows into one partition per shard and return them with the boundaries."""
    num_shards = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / rows_per_shard),
    )
    # Put the partition id in the low bits so that even identical rows are spread across shards.
    salt = F.expr(
        "shiftleft(shiftright(xxhash64(text), 16), 16) + spark_partition_id() % 65536"
    )
    salted = rows.withColumn(
        "tie", F.when(build_hot_key_predicate(rows, ["key"]), salt)
    )
    # Sampling is over distinct keys, so add a row id to sample rows instead. The boundaries ignore it.
    with_row_id = salted.withColumn("row", F.monotonically_increasing_id())
    boundaries = sample_range_boundaries(
        with_row_id, [*_SORT_KEYS, SortKey("row")], num_shards
    )
    return (
        Ranges.at(salted, _SORT_KEYS, boundaries).rows.repartitionById(
            len(boundaries) + 1, "_range"
        ),
        boundaries,
    )


def _write_shard(
    base: str, batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> tuple[int, int]:
    """Stream the token ids to their file, write the index, and return the document and token counts."""
    (arrow_fs, file_path), encoder = _resolve_filesystem(base), vocabulary.encoder()
    hashes, lengths = [], []
    with arrow_fs.open_output_stream(f"{file_path}.ids") as ids_file:
        for batch in batches:
            hashes.append(batch["hash"].to_numpy().astype(np.uint64))
            for _, ids, bounds in encoder.encode(batch["text"]):
                ids_file.write(ids)
                lengths.append(np.diff(bounds))
    perfect_hash, slots = _build_index(np.concatenate(hashes), np.concatenate(lengths))
    with arrow_fs.open_output_stream(f"{file_path}.npz") as stream:
        np.savez(stream, words=perfect_hash.words, bounds=perfect_hash.bounds)
    with arrow_fs.open_output_stream(f"{file_path}.slots") as stream:
        stream.write(slots.tobytes())
    return len(slots), int(slots["length"].sum())


def _build_index(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[PerfectHash, np.ndarray]:
    """Build a shard's index from its documents' key hashes and lengths, given in write order."""
    order = np.argsort(hashes, kind="stable")
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    key_indices, entry_hashes = _derive_duplicate_hashes(unique_hashes, counts)
    perfect_hash = PerfectHash.of(entry_hashes)
    slots = np.zeros(len(entry_hashes), SLOT_DTYPE)
    columns = [
        entry_hashes,
        sizes_to_offsets(lengths)[order],
        lengths[order],
        counts[key_indices],
    ]
    slots[perfect_hash.slots(entry_hashes)] = np.rec.fromarrays(
        columns, dtype=SLOT_DTYPE
    )
    return perfect_hash, slots


def _find_in_shard(base: str, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``hashes`` and the slot of each matching document in a shard."""
    first_slots = _read_slots(base, hashes)
    key_indices, entry_hashes = _derive_duplicate_hashes(
        hashes, np.where(first_slots["fingerprint"] == hashes, first_slots["copies"], 0)
    )
    return key_indices, _read_slots(base, entry_hashes)


def _derive_duplicate_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive a distinct hash for each occurrence of a duplicate key from its occurrence number."""
    key_indices, occurrences = expand_counts(counts)
    return (
        key_indices,
        hashes[key_indices] + occurrences.astype(np.uint64) * HASH_MULTIPLIER,
    )


def _read_slots(base: str, hashes: np.ndarray) -> np.ndarray:
    """Read the slot for each hash. An unknown hash maps to another key's slot."""
    page_numbers, page_offsets = np.divmod(
        _load_perfect_hash(base).slots(hashes).clip(0), _SLOTS_PER_PAGE
    )
    unique_pages, page_indices = np.unique(page_numbers, return_inverse=True)
    loaded_pages = [
        np.empty(0, SLOT_DTYPE),
        *(_load_page(base, page) for page in unique_pages.tolist()),
    ]
    return np.concatenate(loaded_pages)[page_indices * _SLOTS_PER_PAGE + page_offsets]


@lru_cache(maxsize=64)
def _load_perfect_hash(base: str) -> PerfectHash:
    arrow_fs, file_path = _resolve_filesystem(f"{base}.npz")
    with arrow_fs.open_input_file(file_path) as stream, np.load(stream) as arrays:
        return PerfectHash(arrays["words"], arrays["bounds"])


@lru_cache(maxsize=2048)
def _load_page(base: str, page: int) -> np.ndarray:
    (arrow_fs, file_path), page_bytes = (
        _resolve_filesystem(f"{base}.slots"),
        _SLOTS_PER_PAGE * SLOT_DTYPE.itemsize,
    )
    with arrow_fs.open_input_file(file_path) as stream:
        return np.frombuffer(stream.read_at(page_bytes, page * page_bytes), SLOT_DTYPE)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop path to a PyArrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _key_hash() -> Column:
    return F.xxhash64(F.col("key").cast("string")).alias("hash")


def _to_sort_key(key: Any) -> tuple:
    return () if key is None else (key,)
