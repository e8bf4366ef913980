"""How price spikes spread from region to region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.operators.anomalies import ABOVE, sigma_anomalies


def price_spike_spread(quotes: DataFrame, days: int = 14) -> DataFrame:
    """Each spike with the number of other regions that followed within ``days`` days and of those that came before, and the first follower's date.

    Spikes are prices more than three deviations above their product's mean; those of one region and day count once. A wave began where ``n_before`` is 0 and
    ``n_followers`` is not. Spikes are dealt to the days around them on which the product has others, and regions are counted there once for all spikes of the day; whether a spike's own
    region is among them is known from its own neighbours in time. So the work grows with the spikes, not with their pairs.
    """
    spikes = sigma_anomalies(quotes).where((F.col("anomaly") == ABOVE) & F.col("ref_date").isNotNull() & (F.col("region") != "")).select("product", "region", "ref_date").distinct()
    counts = spikes.groupBy("product", "ref_date").agg(F.count("*").alias("n"), F.min("region").alias("one"))
    active = counts.select("product", F.col("ref_date").alias("day"))

    def around(first: int, last: int) -> DataFrame:
        """Spikes that lie from ``first`` to ``last`` days after a day with spikes, as (product, day, region, ref_date)."""
        reach = F.explode(F.sequence(F.date_sub("ref_date", last), F.date_sub("ref_date", first))).alias("day")
        return spikes.select("product", reach, "region", "ref_date").join(active, ["product", "day"], "left_semi")

    after = around(1, days).groupBy("product", "day").agg(F.count_distinct("region").alias("n_after"))
    before = around(-days, -1).groupBy("product", "day").agg(F.count_distinct("region").alias("n_before"))
    # The next days with spikes, at most ``days``, each with the number of its regions and one of them.
    ahead = F.collect_list(F.struct("ref_date", "n", "one")).over(Window.partitionBy("product").orderBy(F.unix_date("ref_date")).rangeBetween(1, days))
    coming = counts.select("product", F.col("ref_date").alias("day"), ahead.alias("ahead"))
    by_region = Window.partitionBy("product", "region").orderBy("ref_date")
    own = spikes.select("product", "region", "ref_date", F.col("ref_date").alias("day"),
                        F.coalesce(F.date_diff(F.lead("ref_date").over(by_region), "ref_date") <= days, F.lit(False)).cast("int").alias("own_after"),
                        F.coalesce(F.date_diff("ref_date", F.lag("ref_date").over(by_region)) <= days, F.lit(False)).cast("int").alias("own_before"))
    for figures in (after, before, coming):
        own = own.join(figures, ["product", "day"], "left")
    first = F.array_min(F.transform(F.filter("ahead", lambda x: (x["n"] > 1) | (x["one"] != F.col("region"))), lambda x: x["ref_date"]))
    return own.select("product", "region", "ref_date", (F.coalesce("n_after", F.lit(0)) - F.col("own_after")).cast("bigint").alias("n_followers"),
                      first.alias("first_follower_date"), (F.coalesce("n_before", F.lit(0)) - F.col("own_before")).cast("bigint").alias("n_before"))


# Expected result as DuckDB SQL over the quote table, for tests of price_spike_spread.
PRICE_SPIKE_SPREAD_SQL = """
WITH s AS (SELECT product, avg(CAST(price AS DOUBLE)) AS m, stddev_samp(CAST(price AS DOUBLE)) AS sd FROM quotes WHERE price > 0 GROUP BY product),
x AS (SELECT DISTINCT product, region, ref_date FROM quotes JOIN s USING (product)
      WHERE CAST(price AS DOUBLE) > m + 3 * sd AND price >= 0 AND ref_date IS NOT NULL AND region <> '')
SELECT a.product, a.region, a.ref_date, count(DISTINCT b.region) FILTER (WHERE b.ref_date > a.ref_date) AS n_followers,
       min(b.ref_date) FILTER (WHERE b.ref_date > a.ref_date) AS first_follower_date, count(DISTINCT b.region) FILTER (WHERE b.ref_date < a.ref_date) AS n_before
FROM x a LEFT JOIN x b ON a.product = b.product AND a.region <> b.region AND abs(a.ref_date - b.ref_date) BETWEEN 1 AND 14
GROUP BY ALL
"""
