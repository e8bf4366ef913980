"""Analysis input from the first source that exists: the quote table, the
latest processed snapshot, or the raw records, with the source named."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra import tables
from safra.operators.cleaning import coerce_types
from safra.sources.files import path_exists
from safra.sources.snapshots import latest_snapshot

COLUMNS = "source string, product string, region string, ref_date date, price double"


def read_first_available(spark: SparkSession, base_dir: str, with_ids: bool = False) -> DataFrame:
    """Positive-price rows of the first existing source among quotes, snapshot and raw records.

    ``with_ids`` adds ``quote_id`` where the source has one, which is the quote table only.
    """
    def has(name):
        return path_exists(spark, tables.table_path(base_dir, name))

    def shaped(df, source):
        return df.filter(F.col("price") > 0).select(
            F.lit(source).alias("source"), "product", "region", "ref_date",
            F.col("price").cast("double").alias("price"), *["quote_id"] * (with_ids and "quote_id" in df.columns))

    if has("quotes"):
        return shaped(tables.quotes(spark, base_dir), "quotes")
    if has("processed_snapshots"):
        snaps = tables.processed_snapshots(spark, base_dir)
        if not snaps.limit(1).isEmpty():
            return shaped(latest_snapshot(snaps), "snapshot")
    if has("raw_quotes"):
        raw = coerce_types(tables.raw_quotes(spark, base_dir)).select(
            F.lit(None).cast("string").alias("product"), F.lit(None).cast("string").alias("region"),
            "ref_date", "price")
        return shaped(raw, "raw")
    return spark.createDataFrame([], COLUMNS)
