"""Rankings and chart series: busiest and priciest regions, evolution points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.functions.decimals import cents


def top_regions_by_count(quotes: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` non-null regions with most quotes, ties by region, rank 1 the busiest."""
    counts = quotes.filter(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n_quotes"))
    top = counts.orderBy(F.desc("n_quotes"), F.asc("region")).limit(k)
    w = Window.orderBy(F.desc("n_quotes"), F.asc("region"))
    return top.select("region", "n_quotes", F.row_number().over(w).cast("int").alias("rank"))


def top_regions_by_price(quotes: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` regions with the highest mean price, ranked from lowest (1) to highest (k).

    Means come from exact sums of cents, so regions with the same prices tie whatever their order.
    """
    means = quotes.filter(F.col("region").isNotNull()).groupBy("region") \
        .agg((F.sum(cents(F.col("price"))) / F.count("price") / 100).cast("double").alias("mean_price"))
    top = means.orderBy(F.desc("mean_price"), F.asc("region")).limit(k)
    w = Window.orderBy(F.asc("mean_price"), F.desc("region"))
    return top.select("region", "mean_price", F.row_number().over(w).cast("int").alias("rank"))


def busiest_region_quotes(quotes: DataFrame, k: int = 15) -> DataFrame:
    """Quotes whose region is one of the ``k`` busiest; the top list has at most ``k`` rows."""
    top = top_regions_by_count(quotes, k).select("region")
    return quotes.join(F.broadcast(top), "region", "left_semi").select(*quotes.columns)


def price_series(quotes: DataFrame) -> DataFrame:
    """Dated price points ordered by product, date and id, for the evolution chart."""
    return quotes.filter(F.col("ref_date").isNotNull()) \
        .select("quote_id", "product", "ref_date", "price") \
        .orderBy("product", "ref_date", "quote_id")


# Expected results as DuckDB SQL over the quote table, for tests of the rankings above.
TOP_REGIONS_BY_COUNT_SQL = """
SELECT region, n_quotes, CAST(row_number() OVER (ORDER BY n_quotes DESC, region ASC) AS INTEGER) AS rank
FROM (SELECT region, count(*) AS n_quotes FROM quotes WHERE region IS NOT NULL GROUP BY region
      ORDER BY n_quotes DESC, region ASC LIMIT 15)
"""

TOP_REGIONS_BY_PRICE_SQL = """
SELECT region, mean_price, CAST(row_number() OVER (ORDER BY mean_price ASC, region DESC) AS INTEGER) AS rank
FROM (SELECT region, CAST(sum(CAST(price * 100 AS BIGINT)) AS DOUBLE) / count(*) / 100 AS mean_price FROM quotes WHERE region IS NOT NULL
      GROUP BY region ORDER BY mean_price DESC, region ASC LIMIT 15)
"""

BUSIEST_REGION_QUOTES_SQL = """
SELECT * FROM quotes WHERE region IN (
  SELECT region FROM quotes WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region ASC LIMIT 15)
"""

PRICE_SERIES_SQL = """
SELECT quote_id, product, ref_date, price FROM quotes WHERE ref_date IS NOT NULL
ORDER BY product, ref_date, quote_id
"""
