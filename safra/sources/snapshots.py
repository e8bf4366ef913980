"""Processed snapshots: one Parquet and one CSV copy of the clean quotes per run stamp.

Layout under a snapshot root::

    <root>/parquet/snapshot_id=<YYYYMMDD_HHMMSS>/part-*.parquet
    <root>/csv/snapshot_id=<YYYYMMDD_HHMMSS>/part-*.csv   (with a header)

Stamps sort in time order, so the latest snapshot is the greatest stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.operators.aggregates import latest_snapshot_rows
from safra.schemas import SNAPSHOT, SNAPSHOT_COLUMNS
from safra.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from safra.sources.files import list_dirs, path_exists


class SnapshotExists(RuntimeError):
    """A snapshot with this stamp was already published; stamps are never overwritten."""


def parquet_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/parquet/snapshot_id={snapshot_id}"


def csv_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/csv/snapshot_id={snapshot_id}"


def write_snapshot(clean: DataFrame, root: str, snapshot_id: str) -> bool:
    """Publish clean quotes under ``snapshot_id`` as Parquet and CSV; False when there are none.

    The rows are materialised once, so both copies hold the same rows even if
    the input would be recomputed differently.
    """
    spark = clean.sparkSession
    if path_exists(spark, parquet_path(root, snapshot_id)) or path_exists(spark, csv_path(root, snapshot_id)):
        raise SnapshotExists(snapshot_id)
    rows = clean.select(*SNAPSHOT_COLUMNS).checkpoint(eager=True)
    if rows.isEmpty():
        return False
    rows.write.mode("errorifexists").parquet(parquet_path(root, snapshot_id))
    rows.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(csv_path(root, snapshot_id))
    return True


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str, fmt: str = "parquet") -> DataFrame:
    """One published snapshot with its ``snapshot_id`` column."""
    if fmt == "csv":
        df = spark.read.schema(SNAPSHOT).options(**READ_OPTIONS).csv(csv_path(root, snapshot_id))
    else:
        df = spark.read.schema(SNAPSHOT).parquet(parquet_path(root, snapshot_id))
    return df.select(F.lit(snapshot_id).alias("snapshot_id"), *SNAPSHOT_COLUMNS)


def snapshot_ids(spark: SparkSession, root: str) -> list[str]:
    """Published stamps in time order."""
    return sorted(d.split("=", 1)[1] for d in list_dirs(spark, f"{root.rstrip('/')}/parquet")
                  if d.startswith("snapshot_id="))


def read_latest_snapshot_dir(spark: SparkSession, root: str) -> DataFrame:
    """The most recent published snapshot, without its stamp; no snapshots give no rows."""
    ids = snapshot_ids(spark, root)
    if not ids:
        return spark.createDataFrame([], SNAPSHOT)
    return read_snapshot(spark, root, ids[-1]).select(*SNAPSHOT_COLUMNS)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of a stacked snapshot table with the greatest ``snapshot_id``, without the stamp."""
    return latest_snapshot_rows(snapshots).select(*SNAPSHOT_COLUMNS)
