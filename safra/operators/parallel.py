"""Parallelism floor for CPU-heavy row work (JSON records, HTML pages).

A large table arrives as many file splits and is already spread over the
cluster. A small table stored as one file (one row group) would be parsed by a
single task, and Catalyst pushes filters below a plain repartition, so the
expensive expressions would still run before it. Such inputs are therefore
spread over the session's default parallelism and materialised in the
checkpoint folder (a cheap copy, since they are small); inputs that already
have enough splits pass through untouched, so nothing is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from safra.session import checkpoint_root


# Inputs with at most this many splits (a few row groups, at most a few GB) count as small.
SMALL_SPLITS = 16


def spread(df: DataFrame) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < target and splits <= SMALL_SPLITS:
        checkpoint_root(df.sparkSession)
        return df.repartition(target).checkpoint(eager=True)
    return df
