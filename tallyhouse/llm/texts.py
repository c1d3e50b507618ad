"""NumPy representations of texts for vectorized character and word processing in Spark tasks."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    slice_by_total_size,
    sizes_to_offsets,
    splitmix64_mix,
)
from tallyhouse.workspace import ship_package

# A chunk ends at whichever limit is reached first. This bounds a task's working arrays regardless
# of Spark's Arrow batch size and keeps them in the CPU cache.
MAX_CHUNK_BYTES = 2**18
MAX_CHUNK_TEXTS = 256

_SPANS_PER_BATCH = 2**16
_CODE_POINT_TABLE_SIZE = 0x40000
_INVERSE_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class CharClass(IntEnum):
    """Character class. Values >= DIGIT are word characters, and values >= LETTER are letters."""

    SPACE = 0
    LINE_FEED = 1
    FULL_STOP = 2
    PUNCTUATION = 3
    SYMBOL = 4
    DIGIT = 5
    MARK = 6
    LETTER = 7
    CAPITAL = 8
    IDEOGRAPH = 9


@dataclass(frozen=True)
class WordSpans:
    """The text index and the start and end offsets of each word in a batch, in order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


class TextBatch:
    """A batch of texts stored as one array of code points, each text followed by a line feed.

    Attributes:
        bounds: Text offsets. Text i spans ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
        kinds: The :class:`CharClass` of each character.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        self.kinds = _build_character_tables()[0].take(self.codes, mode="clip")

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> WordSpans:
        """Find the runs of letters and digits. Each East Asian character is a separate word."""
        is_word_char = self.kinds >= CharClass.DIGIT.value
        is_joinable = is_word_char & (self.kinds != CharClass.IDEOGRAPH.value)
        is_boundary = np.concatenate(
            [[True], ~(is_joinable[1:] & is_joinable[:-1]), [True]]
        )
        start = np.flatnonzero(is_word_char & is_boundary[:-1])
        last = np.flatnonzero(is_word_char & is_boundary[1:])
        word_counts = np.diff(np.searchsorted(start, self.bounds))
        return WordSpans(np.repeat(np.arange(len(self)), word_counts), start, last + 1)

    def character_hashes(self, start: int, end: int) -> np.ndarray:
        """Return a case-insensitive 64-bit hash for each character in a span."""
        return _build_character_tables()[1].take(self.codes[start:end], mode="clip")

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash spans case-insensitively. Spans must be sorted, and ``end`` may have multiple rows."""
        hashes = np.empty(end.shape, np.uint64)
        for first in range(0, len(start), _SPANS_PER_BATCH):
            batch_slice = slice(first, first + _SPANS_PER_BATCH)
            local_start = start[batch_slice] - start[first]
            local_end = end[..., batch_slice] - start[first]
            # A span's polynomial hash is a difference of prefix sums, rescaled to start at power 1.
            terms = self.character_hashes(start[first], start[first] + local_end.max())
            terms *= np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(terms)))
            prefix_sums = np.cumulative_sum(terms, include_initial=True)
            inverse_powers = np.cumprod(
                np.broadcast_to(_INVERSE_MULTIPLIER, len(terms))
            )[local_start]
            hashes[..., batch_slice] = splitmix64_mix(
                (prefix_sums[local_end] - prefix_sums[local_start]) * inverse_powers
            )
        return hashes


def map_texts(
    text_column: str, func: Callable[[list[str]], pa.Array], return_type: DataType | str
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF, producing one value per text."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for texts in iter_text_chunks(batch)])

    ship_package(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)(F.col(text_column).cast("string"))


def iter_text_chunks(batch: pa.Array) -> Iterator[list[str]]:
    """Split a batch into chunks of whole texts. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    sizes = pc.binary_length(batch).fill_null(0).to_numpy()
    for chunk in slice_by_total_size(
        np.maximum(sizes, MAX_CHUNK_BYTES // MAX_CHUNK_TEXTS), MAX_CHUNK_BYTES
    ):
        encoded = batch[chunk].cast(pa.large_binary()).to_pylist()
        yield [(text or b"").decode(errors="replace") for text in encoded]


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the class and hash lookup tables by code point. Higher Unicode planes have no letters."""
    characters = [chr(code) for code in range(_CODE_POINT_TABLE_SIZE)]
    casefolded = np.fromiter(
        (ord(character.casefold()[0]) for character in characters), np.uint64
    )
    return np.fromiter(map(_classify_character, characters), np.uint8), splitmix64_mix(
        casefolded + 1
    )


def _classify_character(character: str) -> CharClass:
    if character.isalpha():
        if unicodedata.east_asian_width(character) == "W":
            return CharClass.IDEOGRAPH
        return CharClass.CAPITAL if character.isupper() else CharClass.LETTER
    if character.isspace():
        return CharClass.LINE_FEED if character == "\n" else CharClass.SPACE
    if character in ".!?。！？":
        return CharClass.FULL_STOP
    if character in ",;:'\"()-–—‘’“”«»¿¡、，":
        return CharClass.PUNCTUATION
    return {"N": CharClass.DIGIT, "M": CharClass.MARK}.get(
        unicodedata.category(character)[0], CharClass.SYMBOL
    )
