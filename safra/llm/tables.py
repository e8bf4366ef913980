"""Intermediate tables kept in the shared folder, so that lost executors cost no more than their own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from safra.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
