"""Readers for the warehouse tables kept as one Parquet data set per table.

A warehouse folder holds ``quotes``, ``raw_quotes``, ``fetched_pages``,
``processed_snapshots``, ``commodity_dim`` and ``region_dim``; each is read as
``<folder>/<name>.parquet`` so filters and projections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes")


def raw_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_quotes")


def fetched_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetched_pages")


def processed_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "processed_snapshots")


def commodity_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "commodity_dim")


def region_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "region_dim")
