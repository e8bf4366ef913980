"""The dashboard and exploratory-analysis jobs: one input, many report tables.

Each job loads its input once, computes every view from it and writes each
view as its own Parquet table under an output folder, returning an index of
(view, rows). Views are aggregates, so each is one scan with map-side
combining over the (filter-pushed) quote table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.functions.money import format_brl
from safra.operators import aggregates, distribution, filters, rankings, trends
from safra.operators.filters import positive_prices
from safra.operators.ids import with_dense_ids
from safra.operators.joins import join_small
from safra.operators.market import price_volume_points
from safra.session import checkpoint_root


def _write_views(spark: SparkSession, views: dict[str, DataFrame], out: str) -> DataFrame:
    counts = []
    for name, df in views.items():
        path = f"{out.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "view string, n_rows bigint")


def summary_as_quotes(summary: DataFrame) -> DataFrame:
    """Rows of the curated summary in the form of quotes, with the mean price as the price and no dates."""
    absent = {"quote_id": "bigint", "ref_date": "date", "unit": "string", "collected_at": "timestamp_ntz"}
    return summary.select("product", "region", F.col("avg_price").alias("price"), *(F.lit(None).cast(kind).alias(name) for name, kind in absent.items()))


def dashboard_from_summary(summary: DataFrame) -> DataFrame:
    """The dashboard's figures when there are no quotes, one row each: (view, region, product, bin, measure, value).

    The curated summary stands in for the quotes, so counts are of its rows. Charts over time have no rows, as it has no dates.
    """
    checkpoint_root(summary.sparkSession)
    rows = summary_as_quotes(summary).checkpoint(eager=True)

    def figures(view: str, table: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
        values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))).alias("v")
        kinds = {"region": "string", "product": "string", "bin": "int"}
        return table.select(F.lit(view).alias("view"), *((F.col(k) if k in keys else F.lit(None)).cast(kind).alias(k) for k, kind in kinds.items()), values).select("view", *kinds, "v.*")

    views = [
        ("headline", aggregates.headline_metrics(rows).where("n_rows > 0"), [], ["n_rows", "n_products", "n_regions", "mean_price"]),
        ("regions", rankings.top_regions_by_price(rows), ["region"], ["mean_price"]),
        ("boxes", distribution.box_stats(rankings.busiest_region_quotes(rows), ["region", "product"]), ["region", "product"], ["n_quotes", "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers"]),
        ("histogram", distribution.adaptive_histogram(rows), ["product", "bin"], ["lower", "upper", "n"]),
    ]
    return reduce(DataFrame.unionByName, (figures(*view) for view in views))


def dashboard_views(quotes: DataFrame, out: str, term: str | None = None, products=None, regions=None,
                    date_from=None, date_to=None, more: dict[str, DataFrame] | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Headline figures over the whole table, then every chart dataset over the filtered quotes, and ``more`` tables.

    Without any quotes the curated ``summary`` feeds the figures and charts that need no dates.
    """
    spark = quotes.sparkSession
    if summary is not None and quotes.isEmpty():
        quotes, date_from, date_to = summary_as_quotes(summary), None, None
    shown = filters.dashboard_filter(quotes, term, False, products, regions, date_from, date_to)
    views = {
        "headline_metrics": aggregates.headline_metrics(quotes),
        "filter_domains": filters.filter_domains(quotes),
        "price_series": rankings.price_series(shown),
        "moving_average_3m": trends.moving_average_3m(shown),
        "top_regions_by_price": rankings.top_regions_by_price(shown),
        "adaptive_histogram": distribution.adaptive_histogram(shown),
        "box_stats_by_region": distribution.box_stats(rankings.busiest_region_quotes(shown),
                                                      ["region", "product"]),
        **(more or {}),
    }
    return _write_views(spark, views, out)


def dashboard_table(quotes: DataFrame, summary: DataFrame, term: str | None = None, products=None, regions=None,
                    date_from=None, date_to=None) -> DataFrame:
    """The filtered quotes with amounts written for people, or the curated summary when there are no quotes at all.

    ``source`` names which of the two it is. The summary has no dates, so the period doesn't filter it.
    """
    from_quotes = not quotes.isEmpty()
    if from_quotes:
        shown = filters.dashboard_filter(quotes, term, False, products, regions, date_from, date_to)
    else:
        shown = filters.dashboard_filter(summary.withColumnRenamed("avg_price", "price"), term, False, products, regions, None, None)
    kinds = {"quote_id": "bigint", "product": "string", "region": "string", "ref_date": "date", "price": "money", "min_price": "money", "max_price": "money",
             "n_quotes": "bigint", "unit": "string", "collected_at": "timestamp_ntz"}

    def column(name: str, kind: str):
        if name not in shown.columns:
            return F.lit(None).cast("string" if kind == "money" else kind).alias(name)
        return (format_brl(F.col(name)) if kind == "money" else F.col(name)).alias(name)

    return shown.select(F.lit("quotes" if from_quotes else "summary").alias("source"), *[column(*item) for item in kinds.items()])


def exploratory_report(data: DataFrame, out: str, histogram_product: str = "soja") -> DataFrame:
    """Descriptive statistics, IQR outliers, box plot, histogram and price-versus-activity tables."""
    spark = data.sparkSession
    # Sources without ids (snapshots, raw records) get dense ids fixed by materialisation.
    quotes = with_dense_ids(data, "quote_id", 0) if "quote_id" not in data.columns else data
    quotes = quotes.withColumn("price", F.col("price").cast("decimal(12,2)"))
    views = {
        "describe_prices": aggregates.describe_prices(quotes),
        "iqr_fences": distribution.iqr_fences(quotes),
        "iqr_outliers": distribution.iqr_outliers(quotes),
        "box_stats_by_product": distribution.box_stats_by_product(quotes),
        "price_histogram": distribution.price_histogram(quotes, histogram_product),
        "price_vs_volume": aggregates.price_vs_volume(quotes),
    }
    return _write_views(spark, views, out)


def trade_report(trades: DataFrame, products: DataFrame, out: str, histogram_product: str = "soja") -> DataFrame:
    """The exploratory analysis over trades: statistics per product, how price moves with volume, and the outliers and charts behind them, each written below ``out``.

    Returns the statistics. ``volume_corr`` is the correlation of volume and price over the ``n_with_volume`` trades with a volume; null where either never changes.
    """
    spark = trades.sparkSession
    sold = positive_prices(trades)
    names = products.select("product_id", F.col("name").alias("product"))
    volume, price = F.col("volume").cast("double"), F.col("price").cast("double")
    moving = (F.min("volume") < F.max("volume")) & (F.min("price") < F.max("price"))
    by_volume = sold.where("volume is not null").groupBy("product_id").agg(F.count("*").alias("n_with_volume"), F.when(moving, F.corr(volume, price)).alias("volume_corr"))
    statistics = distribution.trade_statistics(trades)
    report = join_small(statistics.join(by_volume, "product_id", "left"), names, "product_id", "left").select(
        "product_id", "product", *(c for c in statistics.columns[1:] if not c.endswith("fence")), F.coalesce("n_with_volume", F.lit(0)).cast("bigint").alias("n_with_volume"), "volume_corr")
    outside = join_small(sold, statistics.select("product_id", "lower_fence", "upper_fence"), "product_id").where((price < F.col("lower_fence")) | (price > F.col("upper_fence")))
    _write_views(spark, {
        "statistics": report,
        "outliers": outside.select(*trades.columns),
        "box_stats": distribution.box_stats(sold, ["product_id"]),
        "price_histogram": distribution.price_histogram(join_small(sold, names, "product_id"), histogram_product),
        "price_and_volume": price_volume_points(trades, products),
    }, out)
    return spark.read.parquet(f"{out.rstrip('/')}/statistics")
