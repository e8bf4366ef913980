"""Price distributions: quartile fences, outliers, box-plot figures,
histograms, iterative sigma clipping and arrival lateness.

Exact quartiles count the rows of each price first, spread over all tasks, and
then take ``percentile`` over the counted prices, of which a product has far fewer
than rows. Figures are then
joined back to the quotes through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.operators.aggregates import sample_deviation
from safra.operators.filters import positive_prices
from safra.operators.joins import bounded_small_side, join_small
from safra.session import checkpoint_root

def _price():
    return F.col("price").cast("double")


def _counted(df: DataFrame, keys: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """The number of rows ``n`` at each price of each group, beside the group's linear-interpolated quantiles ``_q``.

    ``df`` is read once; a group's distinct prices, not its rows, meet in one task.
    """
    counted = df.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("_q", F.percentile(_price(), list(probs), F.col("n")).over(Window.partitionBy(*keys)))


def _with_fences(df: DataFrame) -> DataFrame:
    """Q1 and Q3, the first and last of ``_q``, and the fences 1.5 times their distance beyond them."""
    q1, q3 = F.col("_q")[0], F.element_at("_q", -1)
    return df.withColumns({"q1": q1, "q3": q3, "lower_fence": q1 - 1.5 * (q3 - q1), "upper_fence": q3 + 1.5 * (q3 - q1)})


def iqr_fences(quotes: DataFrame) -> DataFrame:
    """Per product: linear-interpolated Q1 and Q3 of positive prices, 1.5 IQR fences, outlier count."""
    outside = (_price() < F.col("lower_fence")) | (_price() > F.col("upper_fence"))
    return _with_fences(_counted(positive_prices(quotes), ["product"], (0.25, 0.75))).groupBy("product").agg(
        *(F.first(c).alias(c) for c in ("q1", "q3", "lower_fence", "upper_fence")), F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("n_outliers"))


def trade_statistics(trades: DataFrame) -> DataFrame:
    """Per product id of trades with a positive price: count, mean, median, sample deviation, least and greatest price, and prices outside the 1.5 IQR fences."""
    cents, n = (F.col("price") * 100).cast("decimal(20,0)"), F.col("n")
    outside = (_price() < F.col("lower_fence")) | (_price() > F.col("upper_fence"))
    total = _with_fences(_counted(positive_prices(trades), ["product_id"])).groupBy("product_id").agg(
        F.sum("n").alias("n_trades"), F.sum(cents * n).alias("s1"), F.sum((cents * cents).cast("decimal(38,0)") * n).alias("s2"), F.first(F.col("_q")[1]).alias("median_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.sum(F.when(outside, n).otherwise(0)).alias("n_outliers"),
        F.first("lower_fence").alias("lower_fence"), F.first("upper_fence").alias("upper_fence"))
    return total.select("product_id", "n_trades", (F.col("s1").cast("double") / F.col("n_trades") / 100).alias("mean_price"), "median_price",
                        (sample_deviation(F.col("n_trades"), F.col("s1"), F.col("s2")) / 100).alias("sd_price"), "min_price", "max_price", "n_outliers", "lower_fence", "upper_fence")


def iqr_outliers(quotes: DataFrame) -> DataFrame:
    """Positive-price quotes strictly outside their product's IQR fences, with the side."""
    base = positive_prices(quotes)
    joined = join_small(base, iqr_fences(quotes).select("product", "lower_fence", "upper_fence"), "product")
    side = F.when(_price() < F.col("lower_fence"), "low").when(_price() > F.col("upper_fence"), "high")
    return joined.withColumn("side", side).filter(F.col("side").isNotNull()) \
        .select("quote_id", "product", "region", "ref_date", "price", "side")


def approx_iqr_fences(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """IQR fences from approximate quartiles (rank error about n / accuracy); exact outlier counts."""
    base = positive_prices(quotes)
    q = base.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.percentile_approx(_price(), [0.25, 0.75], accuracy).alias("_q"))
    fences = q.select("product", "n_quotes", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")) \
        .withColumn("lower_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("upper_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fences = bounded_small_side(fences)
    outside = (_price() < F.col("lower_fence")) | (_price() > F.col("upper_fence"))
    counts = base.select("product", "price").join(fences, "product") \
        .groupBy("product").agg(F.count_if(outside).alias("n_outliers"))
    return fences.join(counts, "product").select(
        "product", "n_quotes", "q1", "q3", "lower_fence", "upper_fence", "n_outliers")


def box_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Box-plot figures per group: quartiles, whiskers at the furthest prices inside the fences, fliers."""
    inside = (_price() >= F.col("lower_fence")) & (_price() <= F.col("upper_fence"))
    return _with_fences(_counted(df, keys)).groupBy(*keys).agg(
        F.sum("n").alias("n_quotes"), F.first("q1").alias("q1"), F.first(F.col("_q")[1]).alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(inside, _price())).alias("whisker_low"), F.max(F.when(inside, _price())).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("n_fliers"))


def box_stats_by_product(quotes: DataFrame) -> DataFrame:
    """Box-plot figures of positive prices per product."""
    return box_stats(positive_prices(quotes), ["product"])


def _bounds(df: DataFrame):
    """Minimum and maximum price of ``df`` and its row count (one aggregate row)."""
    row = df.agg(F.min(_price()).alias("lo"), F.max(_price()).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def histogram(df: DataFrame, bins: int, by_product: bool, lo: float, hi: float) -> DataFrame:
    """Equal-width bins over [lo, hi], empty bins included.

    Bin b covers [lower, upper); the last bin also holds ``hi``. Rows are dealt to
    bins in whole cents, so a price on an edge never falls below it. Equal bounds
    widen to lo - 0.5 .. hi + 0.5. With ``by_product`` every non-null product
    gets the full set of bins.
    """
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    keys = ["product"] if by_product else []
    src = df.filter(F.col("product").isNotNull()) if by_product else df
    low, high = round(lo * 100), round(hi * 100)
    steps = (F.col("price") * 100).cast("bigint") - low
    binned = src.select(*keys, F.least(F.floor(steps * bins / F.lit(high - low)).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    bin_ids = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    if by_product:
        grid = src.select("product").distinct().select("product", bin_ids)
    else:
        grid = df.sparkSession.range(1).select(bin_ids)
    grid = grid.select(*keys, "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                       F.when(F.col("bin") == bins, F.lit(hi))
                       .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"))
    return grid.join(counts, [*keys, "bin"], "left") \
        .select(*keys, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def price_histogram(quotes: DataFrame, product: str = "soja", bins: int = 30) -> DataFrame:
    """Histogram of one product's positive prices with its mean and median on every row."""
    base = positive_prices(quotes).filter(F.col("product") == product).select("price")
    counted = base.groupBy("price").agg(F.count(F.lit(1)).alias("n"))
    centre = counted.agg(F.min(_price()).alias("lo"), F.max(_price()).alias("hi"), (F.sum(F.col("price") * F.col("n")).cast("double") / F.sum("n")).alias("mean"),
                         F.percentile(_price(), 0.5, F.col("n")).alias("median")).first()
    if centre["lo"] is None:
        return base.sparkSession.createDataFrame(
            [], "bin int, lower double, upper double, n bigint, mean_price double, median_price double")
    hist = histogram(base, bins, False, centre["lo"], centre["hi"])
    return hist.select("bin", "lower", "upper", "n", F.lit(centre["mean"]).alias("mean_price"),
                       F.lit(centre["median"]).alias("median_price"))


def adaptive_histogram(quotes: DataFrame) -> DataFrame:
    """Histogram with max(5, min(30, rows // 3)) bins over all prices, per product when there are several."""
    row = quotes.agg(F.min(_price()).alias("lo"), F.max(_price()).alias("hi"), F.count(F.lit(1)).alias("n"),
                     F.count_distinct("product").alias("np")).first()
    if not row["n"]:
        return quotes.sparkSession.createDataFrame(
            [], "product string, bin int, lower double, upper double, n bigint")
    bins = max(5, min(30, row["n"] // 3))
    several = row["np"] > 1
    hist = histogram(quotes.select("product", "price"), bins, several, row["lo"], row["hi"])
    if several:
        return hist.select("product", "bin", "lower", "upper", "n")
    return hist.select(F.lit(None).cast("string").alias("product"), "bin", "lower", "upper", "n")


def _moments(h: DataFrame) -> DataFrame:
    """Count, mean and sample deviation per product of a (product, cents, weight) table, from exact sums."""
    agg = h.groupBy("product").agg(
        F.sum("w").alias("n"), F.sum(F.col("c") * F.col("w")).alias("s1"),
        F.sum(F.col("c") * F.col("c") * F.col("w")).alias("s2"))
    mean = F.col("s1").cast("double") / F.col("n")
    var = F.when(F.col("n") > 1, (F.col("s2").cast("double") - F.col("s1").cast("double") * mean)
                 / (F.col("n") - 1))
    return agg.select("product", F.col("n").cast("bigint").alias("n"), (mean / 100.0).alias("m"),
                      F.when(var.isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0))) / 100.0).alias("s"))


def _kept_moments(hist: DataFrame, live: DataFrame, k: float) -> DataFrame:
    """Moments of each live product's prices lying within ``k`` deviations of all its listed bounds."""
    price = F.col("c").cast("double") / 100.0
    live = live.withColumnRenamed("product", "_p")
    kept = hist.join(live,
                     F.col("product").eqNullSafe(F.col("_p"))).filter(
        F.forall("_b", lambda b: F.abs(price - b["m"]) <= k * b["s"]))
    return _moments(kept.select("product", "c", "w"))


def iterative_sigma_clipping(quotes: DataFrame, k: float = 3.0, max_rounds: int = 20) -> DataFrame:
    """Per product, repeatedly drop positive prices more than ``k`` sample deviations from the mean.

    Only the multiset of prices matters, so the quotes are reduced once to
    (product, price in cents, count). The kept set after a round is the prices
    within ``k`` deviations of every earlier round's mean, so the state is a table
    of (mean, deviation) pairs per product and each round is a single
    aggregation of the compact table against it, with exact integer sums. A
    product stops when a round removes nothing, its deviation is null or zero,
    or after ``max_rounds`` rounds.
    """
    checkpoint_root(quotes.sparkSession)
    cents = (F.col("price") * 100).cast("decimal(38,0)")
    hist = positive_prices(quotes).groupBy("product", cents.alias("c")) \
        .agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)
    first = _moments(hist).checkpoint(eager=True)
    usable = F.col("s").isNotNull() & (F.col("s") > 0)
    bound_type = "array<struct<m:double,s:double>>"
    state = first.select("product", F.col("n").alias("n_initial"), "n", "m", "s", F.lit(0).alias("rounds"),
                         usable.alias("active"), F.array().cast(bound_type).alias("bounds")).checkpoint(eager=True)
    for _ in range(max_rounds):
        if state.filter("active").isEmpty():
            break
        live = state.filter("active").select(
            "product", F.concat("bounds", F.array(F.struct("m", "s"))).alias("_b"))
        new = _kept_moments(hist, live, k).select(
            F.col("product").alias("_p"), F.col("n").alias("n2"), F.col("m").alias("m2"), F.col("s").alias("s2"))
        removed = F.col("active") & F.col("n2").isNotNull() & (F.col("n2") < F.col("n"))
        state = state.join(new, F.col("product").eqNullSafe(F.col("_p")), "left").select(
            "product", "n_initial",
            F.when(removed, F.col("n2")).otherwise(F.col("n")).alias("n"),
            F.when(removed, F.col("m2")).otherwise(F.col("m")).alias("m"),
            F.when(removed, F.col("s2")).otherwise(F.col("s")).alias("s"),
            F.when(removed, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
            (removed & F.col("s2").isNotNull() & (F.col("s2") > 0)).alias("active"),
            F.when(removed, F.concat("bounds", F.array(F.struct("m", "s")))).otherwise(F.col("bounds"))
            .alias("bounds")).checkpoint(eager=True)
    return state.select("product", F.col("n_initial").cast("bigint"), F.col("n").cast("bigint").alias("n_kept"),
                        F.col("rounds").cast("int"), F.col("m").alias("mean_price"), F.col("s").alias("sd_price"))


def late_arrival_profile(quotes: DataFrame) -> DataFrame:
    """Days from reference date to collection per product: percentiles, maximum, share over 30 days."""
    lag = F.datediff(F.to_date("collected_at"), F.col("ref_date"))
    base = quotes.filter(F.col("ref_date").isNotNull() & F.col("collected_at").isNotNull()) \
        .select("product", lag.alias("lag_days"))
    counted = base.groupBy("product", "lag_days").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy("product").orderBy("lag_days")
    counted = counted.withColumns({"_up_to": F.sum("n").over(up_to), "_all": F.sum("n").over(Window.partitionBy("product"))})
    first_at = lambda p: F.min(F.when(F.col("_up_to") >= p * F.col("_all"), F.col("lag_days")))
    return counted.groupBy("product").agg(
        F.sum("n").alias("n_quotes"), first_at(0.5).alias("p50_days"), first_at(0.9).alias("p90_days"),
        first_at(0.99).alias("p99_days"), F.max("lag_days").alias("max_days"),
        (F.sum(F.when(F.col("lag_days") > 30, F.col("n")).otherwise(0)) / F.sum("n")).alias("share_over_30"))


# Expected results as DuckDB SQL over the quote table, for tests of the figures above.
IQR_FENCES_SQL = """
WITH p AS (SELECT product, CAST(price AS DOUBLE) AS x FROM quotes WHERE price > 0),
f AS (
  SELECT product, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p GROUP BY product),
g AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM f)
SELECT g.product, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS n_outliers
FROM g JOIN p USING (product)
GROUP BY g.product, q1, q3, lower_fence, upper_fence
"""

IQR_OUTLIERS_SQL = """
WITH p AS (SELECT *, CAST(price AS DOUBLE) AS x FROM quotes WHERE price > 0),
f AS (
  SELECT product, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p GROUP BY product),
g AS (SELECT product, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM f)
SELECT quote_id, product, region, ref_date, price, CASE WHEN x < lf THEN 'low' ELSE 'high' END AS side
FROM p JOIN g USING (product) WHERE x < lf OR x > uf
"""

BOX_STATS_BY_PRODUCT_SQL = """
WITH p AS (SELECT product, CAST(price AS DOUBLE) AS x FROM quotes WHERE price > 0),
f AS (
  SELECT product, count(*) AS n_quotes, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM p GROUP BY product),
g AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM f)
SELECT g.product, any_value(n_quotes) AS n_quotes, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       min(x) FILTER (WHERE x >= lf AND x <= uf) AS whisker_low,
       max(x) FILTER (WHERE x >= lf AND x <= uf) AS whisker_high,
       count(*) FILTER (WHERE x < lf OR x > uf) AS n_fliers
FROM g JOIN p USING (product) GROUP BY g.product
"""

BOX_STATS_BY_REGION_SQL = """
WITH top AS (
  SELECT region FROM quotes WHERE region IS NOT NULL GROUP BY region
  ORDER BY count(*) DESC, region ASC LIMIT 15),
p AS (SELECT region, product, CAST(price AS DOUBLE) AS x FROM quotes WHERE region IN (SELECT region FROM top)),
f AS (
  SELECT region, product, count(*) AS n_quotes, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM p GROUP BY region, product),
g AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM f)
SELECT g.region, g.product, any_value(n_quotes) AS n_quotes, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (WHERE x >= lf AND x <= uf) AS whisker_low,
       max(x) FILTER (WHERE x >= lf AND x <= uf) AS whisker_high,
       count(*) FILTER (WHERE x < lf OR x > uf) AS n_fliers
FROM g JOIN p ON p.region = g.region AND p.product IS NOT DISTINCT FROM g.product
GROUP BY g.region, g.product
"""

PRICE_HISTOGRAM_SQL = """
WITH p AS (SELECT CAST(price AS DOUBLE) AS x FROM quotes WHERE price > 0 AND product = 'soja'),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
         avg(x) AS mean_price, quantile_cont(x, 0.5) AS median_price
  FROM p HAVING count(*) > 0),
bins AS (SELECT unnest(range(1, 31)) AS bin, lo, hi, mean_price, median_price FROM b),
c AS (
  SELECT least(CAST(CAST(round((x - (SELECT lo FROM b)) * 100) AS BIGINT) * 30
                    // CAST(round(((SELECT hi FROM b) - (SELECT lo FROM b)) * 100) AS BIGINT) AS INTEGER) + 1, 30) AS bin, count(*) AS n
  FROM p GROUP BY 1)
SELECT CAST(bins.bin AS INTEGER) AS bin, lo + (bins.bin - 1) * ((hi - lo) / 30) AS lower,
       CASE WHEN bins.bin = 30 THEN hi ELSE lo + bins.bin * ((hi - lo) / 30) END AS upper,
       coalesce(c.n, 0) AS n, mean_price, median_price
FROM bins LEFT JOIN c ON c.bin = bins.bin
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (
  SELECT product, CAST(date_diff('day', ref_date, CAST(collected_at AS DATE)) AS INTEGER) AS lag_days
  FROM quotes WHERE ref_date IS NOT NULL AND collected_at IS NOT NULL)
SELECT product, count(*) AS n_quotes, quantile_disc(lag_days, 0.5) AS p50_days,
       quantile_disc(lag_days, 0.9) AS p90_days, quantile_disc(lag_days, 0.99) AS p99_days,
       max(lag_days) AS max_days, count(*) FILTER (WHERE lag_days > 30) / count(*) AS share_over_30
FROM l GROUP BY product
"""
