"""Daily price summaries, kept as a table, from which quantiles of any period are answered.

A summary holds at most ``POINTS`` prices of a product's day with the number of quotes each stands for. Fewer than a ``POINTS``-th of the day's quotes
are moved to a lower price at any place, so in every period, however many days it joins, a quantile's rank is off by less than a ``POINTS``-th of the period's quotes.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safra.operators.filters import valid_quotes

POINTS = 200
SCHEMA = "product string, ref_date date, price double, n bigint, version bigint"


def store_daily_summaries(quotes: DataFrame, path: str) -> None:
    """Summarise the days that ``quotes`` holds and append them to the table at ``path``. A day summarised before counts by its newest version from then on.

    For a new day, or one with late quotes, pass all of that day's quotes and no others; nothing else is read or written.
    """
    by_day = Window.partitionBy("product", "ref_date")
    counted = valid_quotes(quotes).groupBy("product", "ref_date", "price").agg(F.count("*").alias("n"))
    cell = F.floor((F.sum("n").over(by_day.orderBy("price")) - 1) * POINTS / F.sum("n").over(by_day))
    points = counted.withColumn("cell", cell).groupBy("product", "ref_date", "cell").agg(F.min(F.col("price").cast("double")).alias("price"), F.sum("n").alias("n"))
    points.select("product", "ref_date", "price", "n", F.lit(time.time_ns()).alias("version")).sortWithinPartitions("ref_date").write.mode("append").parquet(path)


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each day."""
    summaries = spark.read.schema(SCHEMA).parquet(path)
    return summaries.join(summaries.groupBy("ref_date").agg(F.max("version").alias("version")), ["ref_date", "version"], "left_semi")


def period_price_quantiles(summaries: DataFrame, periods: Sequence[tuple[date, date]], probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Quantiles of the positive prices of each period (both ends included) and product, from daily summaries alone; ``n_quotes`` is exact."""
    names = ["median" if p == 0.5 else f"p{round(100 * p)}" for p in probabilities]
    bounds = F.array(*(F.struct(F.lit(a).alias("date_from"), F.lit(b).alias("date_to")) for a, b in periods))
    wanted = summaries.where(F.col("ref_date").between(min(a for a, _ in periods), max(b for _, b in periods))) \
        .select("product", "price", "n", F.explode(F.filter(bounds, lambda p: F.col("ref_date").between(p["date_from"], p["date_to"]))).alias("period"))
    return wanted.groupBy("period.date_from", "period.date_to", "product").agg(F.sum("n").alias("n_quotes"), F.percentile("price", list(probabilities), F.col("n")).alias("q")) \
        .select("date_from", "date_to", "product", "n_quotes", *(F.col("q")[i].alias(name) for i, name in enumerate(names)))
