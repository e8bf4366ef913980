"""Trades set against the bulletins of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.functions.text import region_name, region_state
from safra.operators.filters import valid_quotes
from safra.operators.joins import join_small


def trade_bulletin_price(trades: DataFrame, quotes: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Each trade with the latest positive quote of its product and region on or before its day; of several that day, the one with the greatest id.

    Quotes are first reduced to one for each product, region and day, and trades to the distinct days they ask for, so the search runs over
    days and not over rows, however many quotes or trades a region has. The answers then go back to the trades. Trades without a region, with an unknown product or region, or older
    than all quotes have nulls.
    """
    asked = trades.select("product_id", "region_id", "ref_date").where("region_id is not null").distinct()
    asked = join_small(asked, products.select("product_id", F.col("name").alias("product")), "product_id")
    asked = join_small(asked, regions.select("region_id", F.col("name").alias("town"), "state"), "region_id")
    place = ["product", "town", "state"]
    daily = valid_quotes(quotes).where("region != ''").groupBy("product", region_name(F.col("region")).alias("town"), region_state(F.col("region")).alias("state"), "ref_date") \
        .agg(F.max(F.struct("quote_id", "price", F.col("ref_date").alias("day"))).alias("quote"))
    days = daily.unionByName(asked.select(*place, "ref_date").distinct(), allowMissingColumns=True).groupBy(*place, "ref_date").agg(F.max("quote").alias("quote"))
    latest = days.select(*place, "ref_date", F.last("quote", ignorenulls=True).over(Window.partitionBy(*place).orderBy("ref_date")).alias("quote")).where("quote is not null").alias("l")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"l.{c}")) for c in (*place, "ref_date")]
    answers = asked.alias("a").join(latest, same).select("a.product_id", "a.region_id", "a.ref_date", "l.quote")
    return join_small(trades, answers, ["product_id", "region_id", "ref_date"], "left").select(
        "trade_id", "quote.quote_id", F.col("quote.day").alias("bulletin_date"), F.col("quote.price").alias("bulletin_price"),
        F.date_diff("ref_date", "quote.day").alias("age_days"), (F.col("price").cast("double") / F.col("quote.price").cast("double")).alias("price_ratio"))


# Expected result as DuckDB SQL over the same tables, for tests of trade_bulletin_price.
TRADE_BULLETIN_PRICE_SQL = r"""
WITH q AS (
  SELECT quote_id, product, ref_date, price,
         CASE WHEN contains(region, ' - ') THEN trim(regexp_extract(region, '(?s)^(.*) - (.*)$', 1)) ELSE trim(region) END AS town,
         CASE WHEN contains(region, ' - ') THEN left(trim(regexp_extract(region, '(?s)^(.*) - (.*)$', 2)), 2) END AS state
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL AND region <> ''),
m AS (
  SELECT t.trade_id, max(struct_pack(day := q.ref_date, id := q.quote_id, price := q.price)) AS b
  FROM traded_prices t JOIN commodity_dim c USING (product_id) JOIN region_dim r USING (region_id)
  JOIN q ON q.product = c.name AND q.town = r.name AND q.state IS NOT DISTINCT FROM r.state AND q.ref_date <= t.ref_date
  GROUP BY t.trade_id)
SELECT t.trade_id, b.id AS quote_id, b.day AS bulletin_date, b.price AS bulletin_price, CAST(t.ref_date - b.day AS INTEGER) AS age_days,
       CAST(t.price AS DOUBLE) / CAST(b.price AS DOUBLE) AS price_ratio
FROM traded_prices t LEFT JOIN m USING (trade_id)
"""
