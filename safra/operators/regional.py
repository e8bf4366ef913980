"""Regional figures: region text split into town and state, macro-regions,
same-day spreads between regions and gaps to the producing region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.functions.dates import month_start
from safra.functions.decimals import cents, mean_price
from safra.functions.regions import PRODUCING_REGION, macro_region
from safra.functions.text import region_name, region_state
from safra.operators.filters import valid_quotes


def split_regions(quotes: DataFrame) -> DataFrame:
    """Distinct non-empty regions split into town name and two-letter state."""
    regions = quotes.select("region").filter(F.col("region").isNotNull() & (F.col("region") != "")).distinct()
    return regions.select("region", region_name(F.col("region")).alias("name"),
                          region_state(F.col("region")).alias("state"))


def assign_macro_regions(region_dim: DataFrame) -> DataFrame:
    """Macro-region derived from each dimension row's state, and whether the stored value disagrees."""
    derived = macro_region(F.col("state"))
    return region_dim.select(
        "region_id", "name", "state", F.col("macro_region").alias("stored"), derived.alias("macro_region"),
        F.coalesce(F.col("macro_region") != derived, F.lit(False)).alias("conflict"))


def same_day_regional_spread(quotes: DataFrame) -> DataFrame:
    """Per product and day quoted by two or more regions: min, max and spread of positive prices."""
    base = valid_quotes(quotes).filter(F.col("region").isNotNull() & (F.col("region") != ""))
    agg = base.groupBy("product", "ref_date").agg(
        F.count_distinct("region").alias("n_regions"), F.count(F.lit(1)).alias("n_quotes"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    spread = (F.col("max_price") - F.col("min_price")).cast("decimal(12,2)")
    return agg.filter(F.col("n_regions") >= 2).select(
        "product", "ref_date", "n_regions", "n_quotes", "min_price", "max_price", spread.alias("spread"),
        F.try_divide(spread.cast("double") * 100.0, F.col("min_price").cast("double")).alias("spread_pct"))


def macro_region_price_gap(quotes: DataFrame) -> DataFrame:
    """Monthly mean price per product and macro-region, and its percent gap to Centro-Oeste."""
    base = valid_quotes(quotes).select(
        "product", month_start(F.col("ref_date")).alias("month"),
        macro_region(region_state(F.col("region"))).alias("macro_region"), "price")
    agg = base.filter(F.col("macro_region").isNotNull()).groupBy("product", "month", "macro_region").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.sum(cents(F.col("price"))).alias("_sum"))
    agg = agg.withColumn("mean_price", F.col("_sum").cast("double") / 100.0 / F.col("n_quotes"))
    w = Window.partitionBy("product", "month")
    base_mean = F.max(F.when(F.col("macro_region") == PRODUCING_REGION, F.col("mean_price"))).over(w)
    return agg.select("product", "month", "macro_region", "n_quotes", "mean_price",
                      ((F.try_divide(F.col("mean_price"), base_mean) - 1) * 100).alias("gap_pct"))


# Expected results as DuckDB SQL over the same tables, for tests of the regional figures above.
SPLIT_REGIONS_SQL = """
SELECT region,
       CASE WHEN contains(region, ' - ') THEN trim(regexp_extract(region, '(?s)^(.*) - (.*)$', 1))
            ELSE trim(region) END AS name,
       CASE WHEN contains(region, ' - ') THEN left(trim(regexp_extract(region, '(?s)^(.*) - (.*)$', 2)), 2)
       END AS state
FROM (SELECT DISTINCT region FROM quotes WHERE region IS NOT NULL AND region <> '')
"""

MACRO_REGION_CASE_SQL = """
CASE upper(trim(st))
  WHEN 'AC' THEN 'Norte' WHEN 'AM' THEN 'Norte' WHEN 'AP' THEN 'Norte' WHEN 'PA' THEN 'Norte'
  WHEN 'RO' THEN 'Norte' WHEN 'RR' THEN 'Norte' WHEN 'TO' THEN 'Norte'
  WHEN 'AL' THEN 'Nordeste' WHEN 'BA' THEN 'Nordeste' WHEN 'CE' THEN 'Nordeste' WHEN 'MA' THEN 'Nordeste'
  WHEN 'PB' THEN 'Nordeste' WHEN 'PE' THEN 'Nordeste' WHEN 'PI' THEN 'Nordeste' WHEN 'RN' THEN 'Nordeste'
  WHEN 'SE' THEN 'Nordeste'
  WHEN 'DF' THEN 'Centro-Oeste' WHEN 'GO' THEN 'Centro-Oeste' WHEN 'MS' THEN 'Centro-Oeste'
  WHEN 'MT' THEN 'Centro-Oeste'
  WHEN 'ES' THEN 'Sudeste' WHEN 'MG' THEN 'Sudeste' WHEN 'RJ' THEN 'Sudeste' WHEN 'SP' THEN 'Sudeste'
  WHEN 'PR' THEN 'Sul' WHEN 'RS' THEN 'Sul' WHEN 'SC' THEN 'Sul'
END
"""

ASSIGN_MACRO_REGIONS_SQL = """
SELECT region_id, name, state, stored, macro_region,
       coalesce(stored <> macro_region, false) AS conflict
FROM (SELECT region_id, name, state, macro_region AS stored, """ + MACRO_REGION_CASE_SQL + \
    """ AS macro_region FROM (SELECT *, state AS st FROM region_dim))
"""

SAME_DAY_REGIONAL_SPREAD_SQL = """
SELECT product, ref_date, count(DISTINCT region) AS n_regions, count(*) AS n_quotes,
       min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread,
       CAST(max(price) - min(price) AS DOUBLE) * 100 / CAST(min(price) AS DOUBLE) AS spread_pct
FROM quotes WHERE price > 0 AND ref_date IS NOT NULL AND region IS NOT NULL AND region <> ''
GROUP BY product, ref_date HAVING count(DISTINCT region) >= 2
"""

MACRO_REGION_PRICE_GAP_SQL = """
WITH q AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month, price,
         CASE WHEN contains(region, ' - ')
              THEN left(trim(regexp_extract(region, '(?s)^(.*) - (.*)$', 2)), 2) END AS st
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL),
m AS (
  SELECT product, month, """ + MACRO_REGION_CASE_SQL + """ AS macro_region, price FROM q),
a AS (
  SELECT product, month, macro_region, count(*) AS n_quotes, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price
  FROM m WHERE macro_region IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.*, (a.mean_price / max(CASE WHEN macro_region = 'Centro-Oeste' THEN mean_price END)
             OVER (PARTITION BY product, month) - 1) * 100 AS gap_pct
FROM a
"""


def stale_regions(quotes: DataFrame, as_of, max_days: int = 90) -> DataFrame:
    """Regions whose latest dated quote is more than ``max_days`` before ``as_of``: sources gone quiet."""
    from safra.operators.filters import _date
    dated = quotes.filter(F.col("region").isNotNull() & F.col("ref_date").isNotNull())
    last = dated.groupBy("region").agg(F.max("ref_date").alias("last_ref_date"),
                                       F.count(F.lit(1)).alias("n_quotes"))
    days = F.datediff(_date(as_of), F.col("last_ref_date"))
    return last.select("region", "last_ref_date", "n_quotes", days.alias("days_since")) \
        .filter(F.col("days_since") > max_days)


STALE_REGIONS_SQL = """
SELECT region, max(ref_date) AS last_ref_date, count(*) AS n_quotes,
       CAST(date_diff('day', max(ref_date), DATE '2026-12-31') AS INTEGER) AS days_since
FROM quotes WHERE region IS NOT NULL AND ref_date IS NOT NULL
GROUP BY region HAVING date_diff('day', max(ref_date), DATE '2026-12-31') > 90
"""


def regional_price_rank(quotes: DataFrame) -> DataFrame:
    """Each region's rank by monthly mean price within its product and month, 1 for the dearest market.

    Means are exact half-up means of positive dated prices; regions tied on the
    rounded mean share a rank. The window runs over the monthly aggregates, so a
    partition holds at most one row per region of a product and month.
    """
    base = valid_quotes(quotes).filter(F.col("region").isNotNull() & (F.col("region") != "")) \
        .select("product", month_start(F.col("ref_date")).alias("month"), "region", "price")
    agg = base.groupBy("product", "month", "region").agg(
        F.sum(cents(F.col("price"))).alias("_sum"), F.count(F.lit(1)).alias("n_quotes"))
    means = agg.select("product", "month", "region", "n_quotes",
                       mean_price("_sum", "n_quotes").alias("mean_price"))
    market = Window.partitionBy("product", "month")
    return means.select("product", "month", "region", "n_quotes", "mean_price",
                        F.rank().over(market.orderBy(F.desc("mean_price"))).cast("int").alias("price_rank"),
                        F.count(F.lit(1)).over(market).alias("n_regions"))


REGIONAL_PRICE_RANK_SQL = """
WITH a AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month, region, count(*) AS n_quotes,
         CAST(sign(sum(price)) * CAST((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(*))
              // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS mean_price
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL AND region IS NOT NULL AND region <> ''
  GROUP BY 1, 2, 3)
SELECT product, month, region, n_quotes, mean_price,
       CAST(rank() OVER (PARTITION BY product, month ORDER BY mean_price DESC) AS INTEGER) AS price_rank,
       count(*) OVER (PARTITION BY product, month) AS n_regions
FROM a
"""
