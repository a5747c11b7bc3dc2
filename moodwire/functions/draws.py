"""Deterministic random sampling based only on a seed and a row key.

Unlike ``rand``, which depends on partitioning, these expressions give the same results across
clusters and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 2**40


@dataclass(frozen=True)
class SeededSampler:
    """Samples values by hashing the ``key`` column. Different salts give independent samples."""

    key: str
    seed: int

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        key_hash = F.xxhash64(F.lit(self.seed).cast("bigint"), F.lit(salt), self.key)
        return F.pmod(key_hash, F.lit(high - low + 1)) + low

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Sample uniformly from ``values``, or return null if it is empty."""
        if not values:
            return F.lit(None).cast("string")
        return F.get(
            F.lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        bounds = list(accumulate(weights.values()))
        if not bounds or bounds[-1] <= 0 or min(weights.values()) < 0:
            raise ValueError(
                f"weights must be non-negative and not all zero: {dict(weights)}"
            )
        uniform = self.integer(salt, 0, _RESOLUTION - 1) / _RESOLUTION
        cases = [
            F.when(uniform < upper / bounds[-1], key)
            for key, upper in zip(weights, bounds)
        ]
        return F.coalesce(*cases)
