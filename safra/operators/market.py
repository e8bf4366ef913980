"""Market comparisons: volume-weighted prices, like-for-like indices and gaps between states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.functions.dates import month_start
from safra.functions.decimals import cents
from safra.functions.regions import macro_region
from safra.functions.text import region_state
from safra.operators.filters import valid_quotes
from safra.operators.joins import join_small


def price_volume_points(trades: DataFrame, products: DataFrame) -> DataFrame:
    """Price and volume of every trade with a positive price and a reported volume, zero included."""
    names = products.select("product_id", F.col("name").alias("product"))
    return join_small(trades.filter((F.col("price") > 0) & F.col("volume").isNotNull()), names, "product_id", "left") \
        .select("trade_id", "product", "volume", "price")


def volume_weighted_prices(trades: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly price per product and macro-region weighted by volume, its plain mean, and the macro-region's share of the volume.

    Trades without a known macro-region form a group of their own.
    """
    place = regions.select("region_id", macro_region(F.col("state")).alias("macro_region"))
    sold = trades.filter((F.col("price") > 0) & (F.col("volume") > 0)).select("product_id", "region_id", month_start(F.col("ref_date")).alias("month"), "price", "volume")
    groups = join_small(sold, place, "region_id", "left").groupBy("product_id", "month", "macro_region").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("_paid"), F.sum(cents(F.col("price"))).alias("_cents"))
    total = F.sum("volume").over(Window.partitionBy("product_id", "month"))
    return join_small(groups, products.select("product_id", F.col("name").alias("product")), "product_id", "left").select(
        "product_id", "product", "month", "macro_region", "n_trades", F.col("volume").cast("decimal(24,2)").alias("volume"),
        (F.col("_paid").cast("double") / F.col("volume").cast("double")).alias("weighted_price"),
        (F.col("_cents").cast("double") / F.col("n_trades") / 100).alias("mean_price"),
        (F.col("volume").cast("double") / total.cast("double")).alias("volume_share"))


def matched_region_index(quotes: DataFrame) -> DataFrame:
    """Monthly price index per product over regions quoted both in the month and in the product's month before.

    Each such region's price ratio weighs the same, so a change in which regions report doesn't move the index.
    """
    monthly = valid_quotes(quotes).filter(F.col("region").isNotNull() & (F.col("region") != "")) \
        .groupBy("product", month_start(F.col("ref_date")).alias("month"), "region") \
        .agg((F.sum(cents(F.col("price"))).cast("double") / F.count(F.lit(1))).alias("price"))
    by_month = Window.partitionBy("product").orderBy("month")
    months = monthly.select("product", "month").distinct().withColumn("before", F.lag("month").over(by_month))
    earlier = monthly.select("product", F.col("month").alias("before"), "region", F.col("price").alias("old"))
    ratios = monthly.join(months.filter(F.col("before").isNotNull()), ["product", "month"]).join(earlier, ["product", "before", "region"]) \
        .groupBy("product", "month").agg(F.count(F.lit(1)).alias("n_regions"), F.avg(F.log(F.col("price") / F.col("old"))).alias("_log"))
    return months.join(ratios, ["product", "month"], "left").select(
        "product", "month", F.coalesce("n_regions", F.lit(0)).cast("bigint").alias("n_regions"), F.exp("_log").alias("change_ratio"),
        (100 * F.exp(F.sum(F.coalesce("_log", F.lit(0.0))).over(by_month))).alias("price_index"))


def state_arbitrage(quotes: DataFrame) -> DataFrame:
    """How much more one state pays than another for a product on the days both have prices.

    The country has 27 states, so a product's day gives at most 702 ordered pairs.
    """
    daily = valid_quotes(quotes).select("product", "ref_date", region_state(F.col("region")).alias("state"), "price") \
        .filter(F.col("state").isNotNull()).groupBy("product", "ref_date", "state") \
        .agg(F.sum(cents(F.col("price"))).cast("decimal(20,0)").alias("sum"), F.count(F.lit(1)).cast("decimal(18,0)").alias("n"))
    side = lambda name: daily.select("product", "ref_date", *[F.col(c).alias(f"{name}_{c}") for c in ("state", "sum", "n")])
    price = lambda name: F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n").cast("double") / 100
    higher = F.col("sell_sum") * F.col("buy_n") > F.col("buy_sum") * F.col("sell_n")
    pairs = side("buy").join(side("sell"), ["product", "ref_date"]).filter(F.col("buy_state") != F.col("sell_state")) \
        .groupBy("product", "buy_state", "sell_state").agg(
            F.count(F.lit(1)).alias("n_days"), F.avg(price("buy")).alias("buy_price"), F.avg(price("sell")).alias("sell_price"),
            F.avg(higher.cast("double")).alias("share_higher"))
    return pairs.select("product", "buy_state", "sell_state", "n_days", "buy_price", "sell_price",
                        ((F.col("sell_price") / F.col("buy_price") - 1) * 100).alias("gap_pct"), "share_higher")


# Expected results as DuckDB SQL over the same tables.
PRICE_VOLUME_POINTS_SQL = """
SELECT trade_id, name AS product, volume, price FROM traded_prices LEFT JOIN commodity_dim USING (product_id)
WHERE price > 0 AND volume IS NOT NULL
"""

STATE_ARBITRAGE_SQL = """
WITH r AS (
  SELECT product, ref_date, price,
         CASE WHEN contains(region, ' - ') THEN left(trim(regexp_extract(region, '(?s)^(.*) - (.*)$', 2)), 2) END AS state
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL),
d AS (
  SELECT product, ref_date, state, CAST(sum(price * 100) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS n
  FROM r WHERE state IS NOT NULL GROUP BY ALL)
SELECT b.product, b.state AS buy_state, x.state AS sell_state, count(*) AS n_days,
       avg(CAST(b.s AS DOUBLE) / b.n / 100) AS buy_price, avg(CAST(x.s AS DOUBLE) / x.n / 100) AS sell_price,
       (avg(CAST(x.s AS DOUBLE) / x.n / 100) / avg(CAST(b.s AS DOUBLE) / b.n / 100) - 1) * 100 AS gap_pct,
       avg(CASE WHEN x.s * b.n > b.s * x.n THEN 1.0 ELSE 0.0 END) AS share_higher
FROM d b JOIN d x ON b.product = x.product AND b.ref_date = x.ref_date AND b.state <> x.state
GROUP BY b.product, b.state, x.state
"""
