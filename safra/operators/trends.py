"""Time-series figures over monthly means: changes, moving averages,
seasonality, correlations, trends and forecasts.

Quotes are first reduced to one row per product and month (map-side combined),
so every window and fit below runs over products x months, a table that grows
with the calendar, not with the number of quotes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.functions.dates import month_start
from safra.functions.decimals import cents, pct_change
from safra.operators.aggregates import monthly_average
from safra.operators.filters import valid_quotes
from safra.session import checkpoint_root

# Month numbering origin for trend fits: January 2019 is t = 0.
TREND_ORIGIN_YEAR = 2019


def monthly_price_change(quotes: DataFrame) -> DataFrame:
    """Monthly mean per product with the previous observed month's mean and the percent change."""
    return changes_from_monthly(monthly_average(quotes))


def changes_from_monthly(monthly: DataFrame) -> DataFrame:
    """Add the previous observed month's mean and the exact percent change to monthly means.

    The window runs over products x months, never over individual quotes.
    """
    w = Window.partitionBy("product").orderBy("month")
    with_prev = monthly.withColumn("prev_avg_price", F.lag("avg_price").over(w))
    return with_prev.select("product", "month", "avg_price", "n_quotes", "prev_avg_price",
                            pct_change("avg_price", "prev_avg_price").alias("change_pct"))


def monthly_means(quotes: DataFrame, positive_only: bool = True) -> DataFrame:
    """Unrounded mean price per product and month, with the number of quotes behind it.

    With ``positive_only`` the quotes are those with a positive price and a
    date; otherwise every dated quote counts, whatever its price.
    """
    base = valid_quotes(quotes) if positive_only else quotes.filter(F.col("ref_date").isNotNull())
    agg = base.groupBy("product", month_start(F.col("ref_date")).alias("month")).agg(
        F.sum(cents(F.col("price"))).alias("_sum"), F.count(F.lit(1)).alias("n_quotes"))
    return agg.select("product", "month", (F.col("_sum").cast("double") / 100.0 / F.col("n_quotes")).alias("mean_price"),
                      "n_quotes")


def moving_average_3m(quotes: DataFrame) -> DataFrame:
    """Monthly mean (all prices) and the mean of it over this and up to two earlier observed months."""
    monthly = monthly_means(quotes, positive_only=False)
    w = Window.partitionBy("product").orderBy("month").rowsBetween(-2, 0)
    return monthly.select("product", "month", F.col("mean_price").alias("avg_price"),
                          F.avg("mean_price").over(w).alias("moving_avg_3m"))


def month_index(month) -> F.Column:
    """Months since January of the trend origin year."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.year(m) - TREND_ORIGIN_YEAR) * 12 + F.month(m) - 1


def seasonality_by_month(quotes: DataFrame) -> DataFrame:
    """Per product and calendar month: mean of its monthly means against the product's overall monthly mean."""
    monthly = monthly_means(quotes)
    by_cal = monthly.groupBy("product", F.month("month").alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("n_months"), F.sum("n_quotes").alias("n_quotes"),
        F.avg("mean_price").alias("mean_price"))
    overall = monthly.groupBy("product").agg(F.avg("mean_price").alias("_overall"))
    return by_cal.join(overall, "product").select(
        "product", F.col("calendar_month").cast("int").alias("calendar_month"), "n_months", "n_quotes",
        "mean_price", F.try_divide(F.col("mean_price"), F.col("_overall")).alias("seasonal_index"))


def lagged_product_correlation(quotes: DataFrame, lags=(0, 1, 2)) -> DataFrame:
    """Pearson correlation of product a's monthly mean in month m with b's in month m + lag.

    The pairing is an equi-join on month of the monthly-means table. The full
    list of ordered product pairs, needed to report pairs that never overlap,
    comes from the distinct products, a set that does not grow with the data.
    """
    monthly = monthly_means(quotes).select("product", "month", "mean_price")
    a = monthly.select(F.col("product").alias("product_a"), F.col("month").alias("month_a"),
                       F.col("mean_price").alias("x"))
    lag_values = F.array(*[F.lit(int(k)) for k in lags])
    b = monthly.withColumn("lag", F.explode(lag_values)).select(
        F.col("product").alias("product_b"), "lag",
        F.add_months(F.col("month"), -F.col("lag")).alias("month_a"), F.col("mean_price").alias("y"))
    paired = a.join(b, "month_a").filter(F.col("product_a") != F.col("product_b"))
    stats = paired.groupBy("product_a", "product_b", "lag").agg(
        F.count(F.lit(1)).alias("n_months"), F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    corr = F.when((F.col("n_months") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    product_set = monthly.agg(F.collect_set("product").alias("_ps"))
    pairs = (product_set.select(F.explode("_ps").alias("product_a"), "_ps")
             .select("product_a", F.explode("_ps").alias("product_b"))
             .filter(F.col("product_a") != F.col("product_b"))
             .withColumn("lag", F.explode(lag_values)))
    out = pairs.join(stats, ["product_a", "product_b", "lag"], "left")
    return out.select("product_a", "product_b", "lag",
                      F.coalesce(F.col("n_months"), F.lit(0)).cast("bigint").alias("n_months"),
                      F.when(F.col("n_months").isNotNull(), corr).alias("corr"))


def monthly_coverage_gaps(quotes: DataFrame) -> DataFrame:
    """Months strictly between a product's first and last quoted months with no usable quote."""
    present = valid_quotes(quotes).select("product", month_start(F.col("ref_date")).alias("month")).distinct()
    span = present.groupBy("product").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    every = span.select("product", F.explode(
        F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    return every.join(present, ["product", "month"], "left_anti") \
        .join(span, "product").filter((F.col("month") > F.col("lo")) & (F.col("month") < F.col("hi"))) \
        .select("product", "month")


def product_price_trend(quotes: DataFrame) -> DataFrame:
    """Least-squares line through each product's monthly means: intercept, slope per month, r2."""
    monthly = monthly_means(quotes).withColumn("t", month_index("month").cast("double"))
    agg = monthly.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("t").alias("_mt"), F.avg("mean_price").alias("_my"),
        F.covar_pop("t", "mean_price").alias("_cov"), F.var_pop("t").alias("_vt"),
        F.var_pop("mean_price").alias("_vy"))
    slope = F.try_divide(F.col("_cov"), F.col("_vt"))
    r2 = F.when(F.col("_vy") > 0, F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_vt") * F.col("_vy")))
    return agg.filter(F.col("n_months") >= 2).select(
        "product", "n_months", (F.col("_my") - slope * F.col("_mt")).alias("intercept"),
        slope.alias("slope"), r2.alias("r2"))


def seasonal_price_forecast(quotes: DataFrame, as_of, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` monthly means from a linear trend plus calendar-month effects.

    The model ``mean = a + b*t + s[month]`` with the twelve ``s`` summing to zero
    is fitted by least squares. Its slope is the pooled within-calendar-month
    slope, and ``a + s[m]`` equals the month's mean minus ``b`` times its mean
    ``t``, so the fit needs only per-(product, calendar month) sums.
    """
    return _forecast(monthly_means(quotes), as_of, horizon)


def _forecast(monthly: DataFrame, as_of, horizon: int) -> DataFrame:
    from safra.operators.filters import _date
    as_of_month = month_start(_date(as_of))
    monthly = monthly.filter(F.col("month") <= as_of_month) \
        .withColumn("t", month_index("month").cast("double")) \
        .withColumn("cal", F.month("month"))
    cal = monthly.groupBy("product", "cal").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("t").alias("_mt"), F.avg("mean_price").alias("_my"),
        (F.covar_pop("t", "mean_price") * F.count(F.lit(1))).alias("_sxy"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("_sxx"))
    per_product = cal.groupBy("product").agg(
        F.count(F.lit(1)).alias("_months_covered"), F.sum("_sxy").alias("_sxy"), F.sum("_sxx").alias("_sxx"))
    span = monthly.groupBy("product").agg((F.max("t") - F.min("t") + 1).alias("_span"))
    fit = per_product.join(span, "product").filter(
        (F.col("_months_covered") == 12) & (F.col("_span") >= 24)) \
        .select("product", F.try_divide(F.col("_sxy"), F.col("_sxx")).alias("_b"))
    effects = cal.join(fit, "product").select(
        "product", "cal", "_b", (F.col("_my") - F.col("_b") * F.col("_mt")).alias("_c"))
    future = fit.select("product", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        "product", F.add_months(as_of_month, F.col("step")).alias("month"))
    return future.join(effects, (future.product == effects.product) & (F.month(future.month) == effects.cal)) \
        .select(future.product, future.month,
                (F.col("_c") + F.col("_b") * month_index(future.month)).alias("forecast"))


def forecast_backtest(quotes: DataFrame, years=(2024, 2025, 2026)) -> DataFrame:
    """How well the seasonal forecast would have done in past ``years``, beside repeating the year before.

    Each year is forecast from earlier quotes only. One row per product and ``as_of`` (the last day before the
    year): the months with a quote that year and the year before, and over them the mean absolute error in percent of the
    forecast and of last year's price. Products whose slope no month repeats to determine are left out.
    """
    checkpoint_root(quotes.sparkSession)
    monthly = monthly_means(quotes).select("product", "month", "mean_price").checkpoint(eager=True)  # products x months
    days = [dt.date(year - 1, 12, 31) for year in years]
    forecasts = reduce(DataFrame.unionByName, [_forecast(monthly, day, 12).withColumn("as_of", F.lit(day)) for day in days])
    actual = monthly.withColumnRenamed("mean_price", "actual")
    naive = monthly.select("product", F.add_months("month", 12).alias("month"), F.col("mean_price").alias("naive"))

    def error(guess):
        return F.avg(F.abs(F.col(guess) - F.col("actual")) / F.col("actual") * 100)
    return forecasts.where("forecast IS NOT NULL").join(actual, ["product", "month"]).join(naive, ["product", "month"]) \
        .groupBy("as_of", "product").agg(F.count("*").alias("n_months"), error("forecast").alias("mape"), error("naive").alias("naive_mape"))


# Expected results as DuckDB SQL over the quote table, for tests of the trend figures above.
MONTHLY_PRICE_CHANGE_SQL = """
WITH monthly AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month,
         CAST(sign(sum(price)) * CAST((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(*))
              // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price,
         count(*) AS n_quotes
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL GROUP BY 1, 2),
lagged AS (
  SELECT *, lag(avg_price) OVER (PARTITION BY product ORDER BY month) AS prev_avg_price FROM monthly),
parts AS (
  SELECT *, CAST((avg_price - prev_avg_price) * 1000000 AS HUGEINT) AS num,
            CAST(prev_avg_price * 100 AS HUGEINT) AS den FROM lagged)
SELECT product, month, avg_price, n_quotes, prev_avg_price,
       CASE WHEN den IS NULL OR den = 0 THEN NULL
            ELSE CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DOUBLE) / 100
       END AS change_pct
FROM parts
"""

MOVING_AVERAGE_3M_SQL = """
WITH monthly AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month,
         CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
  FROM quotes WHERE ref_date IS NOT NULL GROUP BY 1, 2)
SELECT product, month, avg_price,
       avg(avg_price) OVER (PARTITION BY product ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_avg_3m
FROM monthly
"""

SEASONALITY_BY_MONTH_SQL = """
WITH monthly AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month,
         CAST(sum(price) AS DOUBLE) / count(*) AS mean_price, count(*) AS n_quotes
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL GROUP BY 1, 2),
overall AS (SELECT product, avg(mean_price) AS overall FROM monthly GROUP BY product)
SELECT m.product, CAST(month(m.month) AS INTEGER) AS calendar_month, count(*) AS n_months,
       sum(m.n_quotes) AS n_quotes, avg(m.mean_price) AS mean_price,
       avg(m.mean_price) / any_value(o.overall) AS seasonal_index
FROM monthly m JOIN overall o USING (product)
GROUP BY m.product, month(m.month)
"""

MONTHLY_COVERAGE_GAPS_SQL = """
WITH present AS (
  SELECT DISTINCT product, CAST(date_trunc('month', ref_date) AS DATE) AS month
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL),
span AS (SELECT product, min(month) AS lo, max(month) AS hi FROM present GROUP BY product),
every AS (
  SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT e.product, e.month FROM every e JOIN span s USING (product)
WHERE e.month > s.lo AND e.month < s.hi
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.product = e.product AND p.month = e.month)
"""

PRODUCT_PRICE_TREND_SQL = """
WITH monthly AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month,
         CAST(sum(price) AS DOUBLE) / count(*) AS y
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT product, y, CAST((year(month) - 2019) * 12 + month(month) - 1 AS DOUBLE) AS x FROM monthly)
SELECT product, count(*) AS n_months,
       avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept,
       covar_pop(x, y) / var_pop(x) AS slope,
       CASE WHEN var_pop(y) > 0 THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM t GROUP BY product HAVING count(*) >= 2
"""

LAGGED_PRODUCT_CORRELATION_SQL = """
WITH monthly AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month,
         CAST(sum(price) AS DOUBLE) / count(*) AS m
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL GROUP BY 1, 2),
product_set AS (SELECT list(DISTINCT product) AS ps FROM monthly),
firsts AS (SELECT unnest(ps) AS product_a, ps FROM product_set),
pairs AS (
  SELECT product_a, product_b, unnest([0, 1, 2]) AS lag
  FROM (SELECT product_a, unnest(ps) AS product_b FROM firsts) WHERE product_a <> product_b),
paired AS (
  SELECT p.product_a, p.product_b, p.lag, x.m AS x, y.m AS y
  FROM pairs p
  JOIN monthly x ON x.product = p.product_a
  JOIN monthly y ON y.product = p.product_b AND y.month = x.month + to_months(p.lag)),
stats AS (
  SELECT product_a, product_b, lag, count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy
  FROM paired GROUP BY 1, 2, 3)
SELECT p.product_a, p.product_b, CAST(p.lag AS INTEGER) AS lag, coalesce(s.n, 0) AS n_months,
       CASE WHEN s.n >= 3 AND s.vx > 0 AND s.vy > 0 THEN s.c / sqrt(s.vx * s.vy) END AS corr
FROM pairs p LEFT JOIN stats s USING (product_a, product_b, lag)
"""


def price_volatility(quotes: DataFrame) -> DataFrame:
    """Rolling three-observed-month volatility of each product's monthly mean price.

    Over the current and up to two earlier observed months: the mean and the
    sample deviation of the monthly means and their ratio, the coefficient of
    variation (null until two months are available or when the mean is zero).
    """
    monthly = monthly_means(quotes).select("product", "month", "mean_price")
    w = Window.partitionBy("product").orderBy("month").rowsBetween(-2, 0)
    rolled = monthly.select("product", "month", "mean_price", F.avg("mean_price").over(w).alias("rolling_mean"),
                            F.stddev_samp("mean_price").over(w).alias("rolling_sd"))
    return rolled.withColumn("cv", F.try_divide(F.col("rolling_sd"), F.col("rolling_mean")))


PRICE_VOLATILITY_SQL = """
WITH monthly AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month,
         CAST(sum(price) AS DOUBLE) / count(*) AS mean_price
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL GROUP BY 1, 2),
rolled AS (
  SELECT product, month, mean_price,
         avg(mean_price) OVER w AS rolling_mean, stddev_samp(mean_price) OVER w AS rolling_sd
  FROM monthly WINDOW w AS (PARTITION BY product ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN rolling_mean <> 0 THEN rolling_sd / rolling_mean END AS cv FROM rolled
"""

FORECAST_BACKTEST_SQL = """
WITH monthly AS (
  SELECT product, CAST(date_trunc('month', ref_date) AS DATE) AS month, CAST(sum(price) AS DOUBLE) / count(*) AS y,
         year(ref_date) * 12 + month(ref_date) AS t, month(ref_date) AS cal
  FROM quotes WHERE price > 0 AND ref_date IS NOT NULL GROUP BY ALL),
past AS (SELECT a.as_of, m.* FROM monthly m JOIN (VALUES (DATE '2023-12-31'), (DATE '2024-12-31'), (DATE '2025-12-31')) a(as_of) ON m.month <= a.as_of),
centred AS (
  SELECT *, t - avg(t) OVER c AS dt, y - avg(y) OVER c AS dy, avg(t) OVER c AS mt, avg(y) OVER c AS my
  FROM past WINDOW c AS (PARTITION BY as_of, product, cal)),
slopes AS (
  SELECT as_of, product, sum(dt * dy) / sum(dt * dt) AS b FROM centred GROUP BY ALL
  HAVING count(DISTINCT cal) = 12 AND max(t) - min(t) >= 23 AND count(*) > 12),
forecasts AS (
  SELECT DISTINCT as_of, product, cal, my + b * ((year(as_of) + 1) * 12 + cal - mt) AS forecast FROM centred JOIN slopes USING (as_of, product))
SELECT f.as_of, f.product, count(*) AS n_months, avg(abs(forecast - m.y) / m.y * 100) AS mape, avg(abs(n.y - m.y) / m.y * 100) AS naive_mape
FROM forecasts f JOIN monthly m ON m.product = f.product AND m.t = (year(as_of) + 1) * 12 + f.cal
JOIN monthly n ON n.product = f.product AND n.t = m.t - 12
GROUP BY f.as_of, f.product
"""
