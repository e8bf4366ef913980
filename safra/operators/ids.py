"""Dense surrogate ids for new rows, assigned without a single-partition sort.

The rows are first materialised in the checkpoint folder so their partitioning
is fixed; each partition's row count is then turned into a starting offset
(one small row per partition), and a row's id is its partition's offset plus
its position inside the partition. Recomputing after a lost executor yields
the same ids because the materialised partitions do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_dense_ids(df: DataFrame, id_col: str, start_after) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1, + 2, ... over the rows of ``df`` (any order).

    ``start_after`` is an int or a one-row, one-column DataFrame holding it.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    tagged = fixed.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_row", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    if isinstance(start_after, DataFrame):
        base = start_after.first()[0]
    else:
        base = start_after
    base = int(base or 0)
    position = F.col("_row") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    out = tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(id_col, F.lit(base) + F.col("_offset") + position + 1) \
        .drop("_pid", "_row", "_offset")
