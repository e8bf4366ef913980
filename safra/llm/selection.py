"""The k largest values of a distributed column, found without sorting or gathering it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1024


def in_top(rows: DataFrame, k: int, key: str, id_col: str) -> Column:
    """A condition that holds for the ``k`` rows with the largest ``key``; among equal keys, for the smallest ids.

    The range that holds the k-th key is narrowed by counting rows in ``CELLS`` cells until it holds one
    value; ties at that value are settled the same way on the id. ``rows`` is read a few times and should be
    stored. Null keys are never among the largest.
    """
    if k <= 0:
        return F.lit(False)
    if k >= rows.where(F.col(key).isNotNull()).count():
        return F.col(key).isNotNull()
    cut, above = _kth_largest(rows, k, key)
    tied = rows.where(F.col(key) == cut)
    if tied.count() == k - above:
        return F.col(key) >= cut
    last, _ = _kth_largest(tied.select((-F.col(id_col)).alias("order")), k - above, "order")
    return (F.col(key) > cut) | (F.col(key) == cut) & (-F.col(id_col) >= last)


def _kth_largest(rows: DataFrame, k: int, key: str) -> tuple[float, int]:
    """The k-th largest value, and how many rows lie above it."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    above = 0
    while low < high:
        width = (high - low) / CELLS
        cell = F.least(F.lit(CELLS - 1), F.floor((F.col(key) - low) / width)) if width > 0 else F.lit(0)
        cells = rows.where(F.col(key).between(low, high)).groupBy(cell.alias("cell")) \
            .agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy(F.desc("cell")).collect()
        for found in cells:  # at most CELLS rows
            if above + found.n >= k:
                low, high = found.low, found.high
                break
            above += found.n
        if len(cells) == 1 and low < high:  # neighbouring floating-point numbers
            below = rows.where(F.col(key) == high).count()
            low, high, above = (high, high, above) if above + below >= k else (low, low, above + below)
    return low, above
