"""Benchmark decontamination: find benchmark items in documents by approximate string matching.

Texts are compared word by word, ignoring case and non-alphanumeric characters. An item that allows
k edits is split into k + 1 n-grams, so any match must contain at least one of them unchanged.
Documents are scanned for these n-grams, and the window around each hit is verified with the
bit-parallel edit distance of Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching"
(1999).

Documents are never shuffled. Items are sent to the executors in blocks of bounded size, with one
scan of the documents per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    SortedHashIndex,
    slice_by_total_size,
    sizes_to_offsets,
    expand_counts,
)
from tallyhouse.llm.texts import TextBatch, map_texts, iter_text_chunks
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.workspace import RollingScratchTable, materialize

_AT_ONCE = 2**17


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and block size for the contamination search.

    Attributes:
        error_rate: Allowed word insertions, deletions and substitutions per word of the item.
        min_words: The edit budget is capped so that at least this many of an item's words remain.
            A shorter item could occur anywhere by chance, so it only matches a document that has
            no other words.
        block_characters: Number of characters at which a block of items is closed.
    """

    error_rate: float = 0.25
    min_words: int = 8
    block_characters: int = 2**24

    def __post_init__(self) -> None:
        if self.error_rate < 0 or self.min_words < 1:
            raise ValueError("Expected error_rate >= 0 and min_words >= 1")

    def budgets(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for items with the given word counts."""
        excess_words = np.maximum(word_counts - self.min_words, 0)
        return np.minimum(
            (word_counts * self.error_rate).astype(np.int64), excess_words
        )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching row of ``items`` (``item_id``, ``text``).

    The output columns are the document id, ``item_id``, the item's word count (``words``), the
    minimum edit distance (``edits``), and the zero-based character offsets ``start`` and ``end`` of
    the best passage. Ties go to the passage that ends first, then to the shortest.

    Texts are never truncated. Texts that are null or have no words match nothing. Duplicate rows
    in either input each produce their own result, null ids are preserved, and other columns are
    ignored.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    block_dfs: list[DataFrame] = []
    for matches in _iter_block_matches(items, config, "text"):
        # Materialize the previous block so that only one index is in memory at a time.
        block_dfs[-1:] = map(materialize, block_dfs[-1:])
        block_dfs.append(texts.select(F.col("id").alias(id_column), F.inline(matches)))
    return reduce(DataFrame.union, block_dfs)


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would match, preserving the schema."""
    scratch_table = RollingScratchTable()
    for block_id, matches in enumerate(_iter_block_matches(items, config, text_column)):
        if block_id:
            documents = scratch_table.materialize(documents)
        documents = documents.where(F.size(matches) == 0)
    return documents


class ContaminationMatch(NamedTuple):
    """A match of an item in a text. ``text`` and ``item`` are positional indices."""

    text: int
    item: int
    words: int
    edits: int
    start: int
    end: int


class NgramIndex:
    """An index of benchmark items: their word hashes and a lookup table of their n-gram hashes."""

    def __init__(self, items: Iterable[Sequence[str]], config: MatchConfig) -> None:
        hash_chunks = [np.empty(0, np.uint64)]
        size_chunks = [np.empty(0, np.int64)]
        for batch in map(TextBatch, items):
            words = batch.words()
            hash_chunks.append(batch.span_hashes(words.start, words.end))
            size_chunks.append(np.bincount(words.text, minlength=len(batch)))
        self._sizes = sizes = np.concatenate(size_chunks)
        self._words = np.concatenate(hash_chunks)
        self._bounds = sizes_to_offsets(sizes)
        self._budgets = config.budgets(sizes)
        self._min_words = config.min_words

        ngram_counts = np.where(sizes > 0, self._budgets + 1, 0)
        item, ngram_idx = expand_counts(ngram_counts)
        start, end = (
            (ngram_idx + step) * sizes[item] // ngram_counts[item] for step in (0, 1)
        )
        self._widths = set((end - start).tolist())
        keys = np.empty(len(item), np.uint64)
        for n, ngram_hashes in _iter_ngram_hashes(self._words, self._widths):
            keys[end - start == n] = ngram_hashes[
                (self._bounds[item] + start)[end - start == n]
            ]
        order = np.argsort(keys)
        self._pieces = SortedHashIndex(keys[order])
        self._item = item[order]
        self._first = start[order]

    def search(self, texts: Sequence[str]) -> list[ContaminationMatch]:
        """Return the best match for each (text, item) pair, sorted by text and then item."""
        batch = TextBatch(texts)
        words = batch.words()
        hashes = batch.span_hashes(words.start, words.end)
        offsets = np.searchsorted(words.text, np.arange(len(batch) + 1))
        candidates = {
            tuple(window)
            for windows in self._windows(hashes, words.text, offsets)
            for window in self._with_enough_words(windows, hashes)
        }
        best: dict[tuple[int, int], ContaminationMatch] = {}
        for text, item, low, high in sorted(candidates):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            max_edits = (
                best[text, item].edits - 1
                if (text, item) in best
                else int(self._budgets[item])
            )
            if passage := find_closest_passage(
                pattern, hashes[low:high].tolist(), max_edits
            ):
                edits, first, last = passage
                span = (words.start[low + first], words.end[low + last]) - batch.bounds[
                    text
                ]
                best[text, item] = ContaminationMatch(
                    text, item, len(pattern), edits, *span.tolist()
                )
        return list(best.values())

    def _windows(
        self, hashes: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate windows around n-gram hits, as rows of (text, item, start, end word).

        Windows are yielded in chunks of bounded size because many items may share a common n-gram.
        """
        for _, ngram_hashes in _iter_ngram_hashes(hashes, self._widths):
            positions, first_entry, entry_counts = self._pieces.find(ngram_hashes)
            for chunk in slice_by_total_size(entry_counts, _AT_ONCE):
                hit, entry_offset = expand_counts(entry_counts[chunk])
                pos = positions[chunk][hit]
                entry = first_entry[chunk][hit] + entry_offset
                text = text_indices[pos]
                item = self._item[entry]
                start = pos - self._first[entry]
                size = self._sizes[item]
                max_edits = self._budgets[item]
                low = np.maximum(start - max_edits, offsets[text])
                high = np.minimum(start + size + max_edits, offsets[text + 1])
                eligible = (size >= self._min_words) | (
                    size == offsets[text + 1] - offsets[text]
                )
                yield _merge_overlapping_windows(
                    np.stack([text, item, low, high], axis=1)[eligible]
                )

    def _with_enough_words(
        self, windows: np.ndarray, hashes: np.ndarray
    ) -> Iterator[list[int]]:
        """Filter out windows that share too few words with their item to contain a match."""
        for chunk in slice_by_total_size(windows[:, 3] - windows[:, 2], _AT_ONCE):
            _, item, low, high = windows[chunk].T
            window, offset = expand_counts(high - low)
            shared, _, _ = self._item_words.find(
                _salt_hashes_by_item(hashes[low[window] + offset], item[window])
            )
            counts = np.bincount(window[shared], minlength=len(item))
            yield from windows[chunk][
                counts >= self._sizes[item] - self._budgets[item]
            ].tolist()

    @cached_property
    def _item_words(self) -> SortedHashIndex:
        return SortedHashIndex(
            np.sort(_salt_hashes_by_item(self._words, expand_counts(self._sizes)[0]))
        )


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, first index, last index) of the closest passage, or None if over the limit."""
    if max_edits < 0:
        return None
    distances = list(_iter_edit_distances(pattern, text, anchored=False))
    if (edits := min(distances)) > max_edits:
        return None
    last = distances.index(edits)
    reverse_distances = _iter_edit_distances(
        pattern[::-1], text[last::-1], anchored=True
    )
    return (
        edits,
        last - next(i for i, dist in enumerate(reverse_distances) if dist == edits),
        last,
    )


def _iter_edit_distances(
    pattern: Sequence[int], text: Sequence[int], anchored: bool
) -> Iterator[int]:
    """Yield the edit distance from the pattern to the best passage ending at each text position.

    Each column of the edit matrix is encoded as two bit vectors, ``vp`` and ``vn``, which mark the
    positive and negative vertical deltas. ``hp`` and ``hn`` mark the horizontal deltas, and ``d0``
    the zero diagonal deltas. If ``anchored``, the passage must start at the beginning of the text.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    for symbol in text:
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = ((xv & vp) + vp ^ vp | xv) & full_mask
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        distance += (hp >> last_row) - (hn >> last_row)
        hp = (hp << 1 | anchored) & full_mask
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0
        yield distance


def _iter_ngram_hashes(
    word_hashes: np.ndarray, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the hashes of the n-grams starting at every position."""
    ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for n in range(1, max(ngram_sizes, default=0) + 1):
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[n - 1 :]
        if n in ngram_sizes:
            yield n, ngram_hashes


def _salt_hashes_by_item(
    word_hashes: np.ndarray, item_indices: np.ndarray
) -> np.ndarray:
    return word_hashes + item_indices.astype(np.uint64) * HASH_MULTIPLIER


def _merge_overlapping_windows(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping windows per (text, item). Assumes sorting by start also sorts the ends."""
    windows = windows[np.lexsort(windows.T[::-1])]
    is_break = np.ones(len(windows) + 1, bool)
    is_break[1:-1] = np.diff(windows[:, :2], axis=0).any(axis=1) | (
        windows[1:, 2] > windows[:-1, 3]
    )
    return np.column_stack([windows[is_break[:-1], :3], windows[is_break[1:], 3]])


def _iter_block_matches(
    items: DataFrame, config: MatchConfig, text_column: str
) -> Iterator[Column]:
    """Yield an array column of matches for each block of items. There is always at least one."""
    hashed = items.select(
        "item_id", "text", F.xxhash64("item_id", "text").alias("order")
    )
    with_offsets = with_running_totals(
        hashed.where(F.length("text") > 0), ["order"], {"end": F.length("text")}
    )
    block_expr = F.expr(f"(end - length(text)) div {config.block_characters:d}")
    blocks = materialize(
        with_offsets.select(block_expr.alias("block"), "item_id", "text")
    )
    for block_id in range(1 + (blocks.agg(F.max("block")).first()[0] or 0)):
        yield _find_matches(
            blocks.where(F.col("block") == block_id).toArrow(), config, text_column
        )


def _find_matches(items: pa.Table, config: MatchConfig, text_column: str) -> Column:
    index = NgramIndex(iter_text_chunks(items["text"].combine_chunks()), config)
    item_ids = items["item_id"].combine_chunks()

    def search_batch(texts: list[str]) -> pa.Array:
        results = np.array(index.search(texts), np.int32).reshape(
            -1, len(ContaminationMatch._fields)
        )
        columns = dict(zip(ContaminationMatch._fields, results.T))
        offsets = np.searchsorted(
            columns.pop("text"), np.arange(len(texts) + 1)
        ).astype(np.int32)
        matches = pa.record_batch(
            {"item_id": item_ids.take(columns.pop("item")), **columns}
        )
        return pa.ListArray.from_arrays(offsets, matches.to_struct_array())

    return map_texts(text_column, search_batch, from_arrow_type(search_batch([]).type))
