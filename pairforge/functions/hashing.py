"""Seeded, partition-independent pseudo-randomness.

``rand()`` depends on partitioning and on task retries, so every random choice
in the library (template draws, example samples, record shuffles) is a hash of
the row's own key, a run seed and a purpose tag instead.  The same input and
seed give the same draw on any cluster layout and on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(*cols: Column | str, seed: int = DEFAULT_SEED, purpose: str = "") -> Column:
    """64-bit hash of the given columns, a seed and a purpose tag."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *parts)
