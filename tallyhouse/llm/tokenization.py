"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library.

The library spends most of its time re-encoding words it has already seen. When a tokenizer is known
never to merge characters across certain boundaries, texts are split at those boundaries and each
worker caches the token ids of the fragments. The result is identical to encoding the unsplit text.
For any other tokenizer, texts are encoded without splitting.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.errors import ConfigurationError
from tallyhouse.functions.text import WHITESPACE
from tallyhouse.llm.arrays import (
    to_binary_array,
    from_binary_array,
    slice_by_total_size,
    sizes_to_offsets,
)

# Together, these limits keep a worker's memory usage for fragments at about 80 MB.
_CHUNK_BYTES = 2**20
_REMEMBERED_BYTES = 24 * 2**20
_HASH_CELLS = 2**22
_BYTES_PER_CALL = 2**12

_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Matches a run of these letters in UTF-8, with an optional leading space.
_LATIN_WORD = r"^ ?([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
_WHITE_SPACE_ENDS = [character.encode()[-1] for character in WHITESPACE]

# Normalizers and pre-tokenizers that respect the split points. These cover byte-level BPE with its
# default pattern and lowercased word-level BPE.
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SAFE_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    It holds the contents of the tokenizer file, so executors do not need access to the file.

    Attributes:
        id_type: The narrowest little-endian unsigned NumPy dtype that fits every token id.
        special_as_text: Encode special token strings in the input as ordinary text. By default
            they are encoded as special tokens, matching the library's behavior.
    """

    definition: str = field(repr=False)
    end_id: int
    id_type: str
    cuts_safely: bool
    special_as_text: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        *,
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ConfigurationError(
                f"Set TOKENIZER_DIR to the folder that holds {name}."
            )
        definition = Path(folder, name).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = "<u2" if max_id < 2**16 else "<u4"
        return cls(
            definition,
            end_id,
            id_type,
            _supports_safe_splitting(definition),
            special_as_text,
        )

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _get_encoder(self)


class Encoder:
    """Encodes texts as token ids, using a bounded cache of encoded fragments."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.special_as_text
        self._spelling = (
            _get_normalization_map(self._tokenizer) if vocabulary.cuts_safely else {}
        )
        # Each hash bucket holds the cache index of the most recent fragment that hashed to it.
        self._cells = np.zeros(_HASH_CELLS, np.int32)
        self._fragments = self._ids = pa.array([b""], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode a batch in chunks, yielding each chunk's row slice, token ids and text offsets.

        The end-of-document token is appended to every text. Nulls are treated as empty, and invalid
        UTF-8 becomes U+FFFD.
        """
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for row_slice in slice_by_total_size(sizes, _CHUNK_BYTES):
            yield row_slice, *self._encode_chunk(
                texts[row_slice].cast(pa.binary()).fill_null(b"")
            )

    def _encode_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = from_binary_array(texts)
        is_fragment_start = np.append(
            _find_safe_split_points(data) & self._vocabulary.cuts_safely, False
        )
        is_fragment_start[bounds] = True
        split_points = np.flatnonzero(is_fragment_start)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary).take(fragments.indices)
        ids, fragment_bounds = from_binary_array(encoded, self._vocabulary.id_type)
        bounds = fragment_bounds[np.searchsorted(split_points, bounds)]
        return np.insert(ids, bounds[1:], self._vocabulary.end_id), bounds + np.arange(
            len(bounds)
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct fragments, tokenizing only the cache misses."""
        hashes = np.fromiter(
            map(hash, fragments.to_numpy(zero_copy_only=False)), np.int64
        )
        buckets = hashes % len(self._cells)
        cache_indices = self._cells[buckets].clip(max=len(self._fragments) - 1)
        misses = np.flatnonzero(
            pc.not_equal(self._fragments.take(cache_indices), fragments)
        )
        is_word = np.asarray(
            pc.match_substring_regex(fragments.take(misses), _LATIN_WORD)
        )
        is_word = is_word & self._vocabulary.cuts_safely
        words = fragments.take(misses[is_word])
        other_fragments = fragments.take(misses[~is_word])

        misses = np.concatenate([misses[is_word], misses[~is_word]])
        self._cells[buckets[misses]] = cache_indices[misses] = len(
            self._fragments
        ) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, words, other_fragments])
        self._ids = pa.concat_arrays(
            [self._ids, *self._ask_model(words), *self._ask_all(other_fragments)]
        )
        fragment_ids = self._ids.take(cache_indices)
        # Evict the newest entries, because the fragments seen first are the most likely to recur.
        while self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            num_retained = max(1, len(self._ids) * 7 // 8)
            self._fragments, self._ids = (
                self._fragments[:num_retained],
                self._ids[:num_retained],
            )
        return fragment_ids

    def _ask_model(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode Latin words with only the tokenizer's model; see :func:`_get_normalization_map`."""
        for batch in _iter_decoded_batches(words):
            normalized = "\n".join(batch).translate(self._spelling).split("\n")
            tokens = list(map(self._tokenizer.model.tokenize, normalized))
            ids = [token.id for word in tokens for token in word]
            bounds = sizes_to_offsets([len(word) for word in tokens])
            yield to_binary_array(np.array(ids, self._vocabulary.id_type), bounds)

    def _ask_all(self, fragments: pa.Array) -> Iterator[pa.Array]:
        """Encode arbitrary fragments with the full tokenizer pipeline."""
        for batch in _iter_decoded_batches(fragments):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield to_binary_array(
                np.array(encoding.ids, self._vocabulary.id_type), bounds
            )


_get_encoder = lru_cache(maxsize=1)(Encoder)


def _iter_decoded_batches(fragments: pa.Array) -> Iterator[list[str]]:
    raw = fragments.to_numpy(zero_copy_only=False)
    for batch_slice in slice_by_total_size(
        pc.binary_length(fragments).to_numpy(), _BYTES_PER_CALL
    ):
        yield [fragment.decode(errors="replace") for fragment in raw[batch_slice]]


def _get_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each character of a Latin word to its normalized, pre-tokenized form.

    The tokenizer must support safe splitting. It then keeps such a word intact and transforms it
    character by character, so this table can replace normalization and pre-tokenization, which cost
    three times as much as the model itself.
    """

    def preprocess(word: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        ((piece, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return piece

    letter_map = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
    return {**letter_map, ord(" "): preprocess(" a").removesuffix("a")}


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which a text can be split safely.

    A split point is the start of a whitespace run, a period or comma after a Latin letter, or an
    ASCII letter after a lone line feed.
    """
    is_split_point = (
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    is_split_point[:2] = False
    candidates = np.flatnonzero(is_split_point)
    is_space = (data[candidates] <= ord(" ")).view(np.uint8)
    is_split_point[candidates] = _build_split_table()[
        is_space, data[candidates - 2], data[candidates - 1]
    ]
    line_starts = np.flatnonzero(is_split_point[:-1] & (data[:-1] == ord("\n"))) + 1
    is_split_point[line_starts] = _build_split_table()[0, 0, data[line_starts]]
    return is_split_point


@cache
def _build_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs that end a Latin letter (row 0) or non-whitespace (row 1)."""
    table = np.zeros((2, 256, 256), bool)
    for letter in _LATIN_LETTERS:
        table[0, ..., *letter.encode()] = True
    table[1] = ~np.isin(np.arange(256), _WHITE_SPACE_ENDS)
    table[1, 0xC3:0xE0, 0x80:0xC0] = True
    return table


def _supports_safe_splitting(definition: str) -> bool:
    """Return whether encoding fragments separately is guaranteed to match encoding the full text."""
    config = json.loads(definition)

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return (
            config[name].get(sequence_key, [config[name]]) if config.get(name) else []
        )

    def matches_any(step: dict, safe_steps: tuple[dict, ...]) -> bool:
        return any(safe_step.items() <= step.items() for safe_step in safe_steps)

    def is_safe_added_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        spans_split_point = set(token["content"]) & set(WHITESPACE + ".,")
        return not (
            is_context_sensitive or spans_split_point or token["content"].isalpha()
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        matches_any(splitter, _SAFE_SPLITTERS)
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and all(
            matches_any(step, _SAFE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_safe_added_token, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )
