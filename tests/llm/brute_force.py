"""Brute-force reference implementations of the corpus operators."""

import os
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def fingerprint(text: str | None) -> int:
    """Compute the SimHash of a text's three-word shingles, one bit at a time."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_hamming_pairs(hashes: Iterable[int], max_distance: int) -> list[list[int]]:
    """Return the index pairs of all unsigned hashes within the given Hamming distance."""
    array = np.array([*hashes], np.uint64)
    return np.argwhere(
        np.bitwise_count(array[:, None] ^ array) <= max_distance
    ).tolist()


def encode_text(file: str, text: str | None, eos_id: int) -> list[int]:
    """Encode a whole text in a single call to the tokenizers library and append the EOS token."""
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, eos_id]


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
