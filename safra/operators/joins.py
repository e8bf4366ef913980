"""Join helpers for the one join shape the operators use: many quotes against a
small per-group table of figures (fences, statistics, bounds).

A broadcast is only requested once the small side has been materialised in the
checkpoint folder and counted; beyond the bound it stays a shuffle join, where
adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.session import checkpoint_root

# Rows a side may have and still be shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000


def bounded_small_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise ``small`` reliably and mark it for broadcast if its count is within bound."""
    checkpoint_root(small.sparkSession)
    fixed = small.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return F.broadcast(fixed)
    return fixed


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a per-group table, broadcasting the latter when it is proven small."""
    return big.join(bounded_small_side(small, max_rows), on, how)
