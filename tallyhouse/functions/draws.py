"""Deterministic, hash-based random column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class DeterministicRandom:
    """Generates pseudorandom values by hashing the row key, the seed and a salt.

    Unlike ``rand``, the values are stable across repartitioning, row reordering and task retries.
    Different salts produce independent values.
    """

    key: str
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return a random 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.key, F.lit(salt))

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        return F.shiftrightunsigned(self.bits(salt), 11) * ((high - low) / 2**53) + low

    def chance(self, salt: str, probability: Column | float) -> Column:
        """Return true with the given probability."""
        return self.uniform(salt) < probability

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random int between ``low`` and ``high``, inclusive."""
        return (F.pmod(self.bits(salt), high - low + 1) + low).cast("int")

    def choice(self, salt: str, values: Sequence[Any]) -> Column:
        """Sample one of ``values`` uniformly."""
        return F.get(F.lit(list(values)), self.integer(salt, 0, len(values) - 1))

    def weighted(self, salt: str, weights: Mapping[Any, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        *values, last_value = weights
        sample = self.uniform(salt, 0.0, sum(weights.values()))
        cumulative_weights = accumulate(weights.values())
        cases = [
            F.when(sample < upper_bound, value)
            for value, upper_bound in zip(values, cumulative_weights)
        ]
        return F.coalesce(*cases, F.lit(last_value))
