"""A minimal perfect hash function that maps n known keys to distinct slots from 0 to n - 1.

It uses a cascade of bit arrays, following Limasset et al., "Fast and Scalable Minimal Perfect
Hashing for Massive Key Sets" (2017). A key with no collision sets its bit, and colliding keys fall
through to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before
it. This takes under 4 bits per key and under 2 probes on average, regardless of the key count.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, splitmix64_mix, sorted_distinct

_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class PerfectHash:
    """Bit arrays concatenated as 64-bit ``words``, with each level's word offsets in ``bounds``."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from unsigned 64-bit keys, ignoring duplicates."""
        pending_keys, levels = sorted_distinct(keys), []
        while len(pending_keys):
            num_bits = 64 * -(-len(pending_keys) // _KEYS_PER_WORD)
            positions = _cells(pending_keys, len(levels), num_bits)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            pending_keys = pending_keys[~is_singleton[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            sizes_to_offsets([*map(len, levels)]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to the slot of some known key."""
        key_slots = np.full(len(keys), -1)
        pending_indices = np.arange(len(keys))
        for level, num_words in enumerate(np.diff(self.bounds).tolist()):
            if not len(pending_indices):
                break
            word_index, bit_index = np.divmod(
                _cells(keys[pending_indices], level, 64 * num_words), 64
            )
            word_index += self.bounds[level]
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            rank = self._bits_before[word_index] + np.bitwise_count(prefix_bits) - 1
            key_slots[pending_indices[found]] = rank[found]
            pending_indices = pending_indices[~found]
        return key_slots

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))


def _cells(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        splitmix64_mix(splitmix64_mix(keys) + np.uint64(level)) % np.uint64(num_bits)
    ).astype(np.intp)
