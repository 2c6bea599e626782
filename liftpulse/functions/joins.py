"""Dimension joins with a checked broadcast.

The lift and sensor tables grow with the fleet, so they are broadcast only
when the optimizer's size estimate of the (already filtered and pruned) side
is below a limit.  Beyond it the join stays a shuffle join, which AQE may still
turn into a broadcast once runtime sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` in bytes (after pruning)."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size.toString())
    except Exception:
        return 1 << 62


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting it only when proven small."""
    if estimated_bytes(dim) <= limit:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
