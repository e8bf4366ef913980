"""Grouped figures over quotes and snapshots.

Every aggregate here is algebraic (sum, count, min, max, moments) or a
distinct-values sketch, so Spark combines it map-side before the shuffle and a
hot product or region costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.functions.dates import month_start
from safra.functions.decimals import cents, mean_price
from safra.functions.text import region_state
from safra.operators.filters import positive_prices, trailing_year, valid_quotes

# Relative standard deviation of the HLL sketch behind approximate region counts.
HLL_LG_K = 12


def _exact_money(df: DataFrame, keys: list[str], extra=()) -> DataFrame:
    """Group by ``keys``: exact half-up mean, min, max and row count of ``price``."""
    agg = df.groupBy(*keys).agg(
        F.sum(cents(F.col("price"))).alias("_sum"), F.count("price").alias("_n"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("n_quotes"), *extra)
    return agg.withColumn("avg_price", mean_price("_sum", "_n")).drop("_sum", "_n")


def monthly_average(quotes: DataFrame) -> DataFrame:
    """Per product and calendar month: exact half-up mean of positive prices and row count."""
    base = valid_quotes(quotes).select("product", month_start(F.col("ref_date")).alias("month"), "price")
    agg = base.groupBy("product", "month").agg(F.sum(cents(F.col("price"))).alias("_sum"),
                                               F.count("price").alias("n_quotes"))
    return agg.select("product", "month", mean_price("_sum", "n_quotes").alias("avg_price"), "n_quotes")


def product_activity(quotes: DataFrame, as_of) -> DataFrame:
    """Trailing-year activity per product: rows, distinct regions, exact mean, min, max of positive prices."""
    base = positive_prices(trailing_year(quotes, as_of))
    agg = _exact_money(base, ["product"], [F.count_distinct("region").alias("n_regions")])
    return agg.select("product", "n_quotes", "n_regions", "avg_price", "min_price", "max_price")


def approx_product_activity(quotes: DataFrame, as_of) -> DataFrame:
    """As :func:`product_activity`, counting regions with an HLL sketch (exact for small counts)."""
    base = positive_prices(trailing_year(quotes, as_of))
    # The sketch ignores empty strings, which count as a region of their own.
    regions = F.expr(f"hll_sketch_estimate(hll_sketch_agg(region, {HLL_LG_K}))") \
        + F.max(F.when(F.col("region") == "", 1).otherwise(0))
    agg = _exact_money(base, ["product"], [regions.alias("n_regions")])
    return agg.select("product", "n_quotes", F.col("n_regions").cast("bigint").alias("n_regions"),
                      "avg_price", "min_price", "max_price")


def top_products(quotes: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The ``k`` most-quoted products of the trailing year; ties by product name."""
    return product_activity(quotes, as_of).orderBy(F.desc("n_quotes"), F.asc("product")).limit(k)


def product_sigma(quotes: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each product's positive prices."""
    p = F.col("price").cast("double")
    return positive_prices(quotes).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.avg(p).alias("mean_price"), F.stddev_samp(p).alias("sd_price"))


def sample_deviation(n, total, squares):
    """Sample deviation from exact whole-number sums, subtracted before anything is rounded; null for a single value."""
    n = n.cast("decimal(20,0)")
    return F.when(n > 1, F.sqrt((n * squares - total * total).cast("double") / n.cast("double") / (n - 1).cast("double")))


def describe_prices(quotes: DataFrame) -> DataFrame:
    """Count, mean, median, sample deviation, min and max of positive prices per product.

    All figures come from the number of quotes at each price, with exact sums of cents.
    """
    p, n = F.col("price").cast("double"), F.col("n")
    c = (F.col("price") * 100).cast("decimal(20,0)")
    counted = positive_prices(quotes).groupBy("product", "price").agg(F.count(F.lit(1)).alias("n"))
    total = counted.groupBy("product").agg(
        F.sum("n").alias("n_quotes"), F.sum(c * n).alias("s1"), F.sum((c * c).cast("decimal(38,0)") * n).alias("s2"),
        F.percentile(p, 0.5, n).alias("median_price"), F.min(p).alias("min_price"), F.max(p).alias("max_price"))
    return total.select("product", "n_quotes", (F.col("s1").cast("double") / F.col("n_quotes") / 100).alias("mean_price"), "median_price",
                        (sample_deviation(F.col("n_quotes"), F.col("s1"), F.col("s2")) / 100).alias("sd_price"), "min_price", "max_price")


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of the processed snapshot with the greatest ``snapshot_id``. It is looked up first, so the scan skips other snapshots by their statistics."""
    return snapshots.where(F.col("snapshot_id") == F.lit(snapshots.agg(F.max("snapshot_id")).first()[0]))


def summarise(clean: DataFrame) -> DataFrame:
    """Per product and region (both non-null): exact half-up mean, min, max and count of prices."""
    base = clean.filter(F.col("product").isNotNull() & F.col("region").isNotNull())
    agg = _exact_money(base, ["product", "region"])
    return agg.select("product", "region", "avg_price", "min_price", "max_price", "n_quotes")


def price_summary(snapshots: DataFrame) -> DataFrame:
    """The curated summary of the latest processed snapshot."""
    return summarise(latest_snapshot_rows(snapshots))


def headline_metrics(quotes: DataFrame) -> DataFrame:
    """One row: rows, distinct products, distinct regions and mean price (all prices)."""
    return quotes.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("product").alias("n_products"),
        F.count_distinct("region").alias("n_regions"),
        F.avg(F.col("price").cast("double")).alias("mean_price"))


def dashboard_totals(quotes: DataFrame) -> DataFrame:
    """Count, exact mean, minimum and maximum of all prices by product, state and month, by each combination of them, and overall.

    ``by_product``, ``by_state`` and ``by_month`` tell which columns a row is grouped by; a null in one of these is a group of its own. The quotes are grouped once, and all
    levels are totals of these groups.
    """
    groups = quotes.groupBy("product", F.when(F.col("region") != "", region_state(F.col("region"))).alias("state"), month_start(F.col("ref_date")).alias("month")).agg(
        F.sum(cents(F.col("price"))).alias("_sum"), F.count("*").alias("n_quotes"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    keys = ["product", "state", "month"]
    totals = groups.cube(*keys).agg(*((F.grouping(k) == 0).alias(f"by_{k}") for k in keys), F.sum("_sum").alias("_sum"), F.sum("n_quotes").alias("n_quotes"),
                                    F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))
    return totals.select(*(f"by_{k}" for k in keys), *keys, "n_quotes", mean_price("_sum", "n_quotes").alias("avg_price"), "min_price", "max_price")


def price_vs_volume(quotes: DataFrame) -> DataFrame:
    """Per product and region: number of positive quotes and their mean, the activity stand-in."""
    base = positive_prices(quotes).filter(F.col("product").isNotNull() & F.col("region").isNotNull())
    return base.groupBy("product", "region").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.avg(F.col("price").cast("double")).alias("mean_price"))


def approx_regional_median(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median positive price per product and region (rank error about n / accuracy)."""
    base = positive_prices(quotes).filter(F.col("product").isNotNull() & F.col("region").isNotNull())
    return base.groupBy("product", "region").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.percentile_approx("price", 0.5, accuracy).cast("decimal(12,2)").alias("median_price"))


# Expected results as DuckDB SQL over the same tables, for tests of the aggregates above.
# Means of money are exact: integer cents, rounded half away from zero once.
MONTHLY_AVERAGE_SQL = """
SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month,
       CAST(sign(sum(price)) * CAST((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(*))
            // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price,
       count(*) AS n_quotes
FROM quotes WHERE price > 0 AND ref_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_ACTIVITY_SQL = """
SELECT product, count(*) AS n_quotes, count(DISTINCT region) AS n_regions,
       CAST(sign(sum(price)) * CAST((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(*))
            // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM quotes
WHERE ref_date >= DATE '2026-12-31' - INTERVAL 1 YEAR AND price > 0
GROUP BY product
"""

TOP_PRODUCTS_SQL = PRODUCT_ACTIVITY_SQL.rstrip() + "\nORDER BY n_quotes DESC, product ASC LIMIT 5\n"

PRODUCT_SIGMA_SQL = """
SELECT product, count(*) AS n_quotes, avg(CAST(price AS DOUBLE)) AS mean_price,
       stddev_samp(CAST(price AS DOUBLE)) AS sd_price
FROM quotes WHERE price > 0 GROUP BY product
"""

DESCRIBE_PRICES_SQL = """
SELECT product, count(*) AS n_quotes, avg(CAST(price AS DOUBLE)) AS mean_price,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
       stddev_samp(CAST(price AS DOUBLE)) AS sd_price,
       min(CAST(price AS DOUBLE)) AS min_price, max(CAST(price AS DOUBLE)) AS max_price
FROM quotes WHERE price > 0 GROUP BY product
"""

PRICE_SUMMARY_SQL = """
SELECT product, region,
       CAST(sign(sum(price)) * CAST((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(*))
            // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, count(*) AS n_quotes
FROM processed_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM processed_snapshots)
  AND product IS NOT NULL AND region IS NOT NULL
GROUP BY product, region
"""

HEADLINE_METRICS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT product) AS n_products, count(DISTINCT region) AS n_regions,
       avg(CAST(price AS DOUBLE)) AS mean_price
FROM quotes
"""

PRICE_VS_VOLUME_SQL = """
SELECT product, region, count(*) AS n_quotes, avg(CAST(price AS DOUBLE)) AS mean_price
FROM quotes WHERE price > 0 AND product IS NOT NULL AND region IS NOT NULL
GROUP BY product, region
"""

DASHBOARD_TOTALS_SQL = """
WITH g AS (
  SELECT product, date_trunc('month', ref_date)::DATE AS month, price,
         CASE WHEN region <> '' AND contains(region, ' - ') THEN left(trim(regexp_extract(region, '(?s)^(.*) - (.*)$', 2)), 2) END AS state
  FROM quotes)
SELECT grouping(product) = 0 AS by_product, grouping(state) = 0 AS by_state, grouping(month) = 0 AS by_month, product, state, month, count(*) AS n_quotes,
       CAST(sign(sum(price)) * CAST((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM g GROUP BY CUBE (product, state, month) HAVING count(*) > 0
"""
