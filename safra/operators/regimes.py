"""Price levels that last, and prices far from the level of their time."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.functions.dates import month_start
from safra.functions.decimals import cents
from safra.operators.filters import valid_quotes
from safra.operators.joins import join_small

# Ship this module's code with its functions, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a further regime must save in squared differences of log prices.
REGIME_COST = 0.1
#: A deviation in units of the median absolute deviation, for normally distributed prices.
MAD_TO_SD = 1.4826


def best_cut(values: np.ndarray, cost: float) -> list[int]:
    """Where to begin new runs so that squared differences from the runs' means plus ``cost`` for each run are least; the first begins at 0."""
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    least, begin = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        size = end - np.arange(end)
        total = least[:end] + (squares[end] - squares[:end]) - (sums[end] - sums[:end]) ** 2 / size + cost
        begin[end] = total.argmin()
        least[end] = total[begin[end]]
    cuts = [int(begin[-1])]
    while cuts[-1]:
        cuts.append(int(begin[cuts[-1]]))
    return cuts[::-1]


def price_regimes(quotes: DataFrame, cost: float = REGIME_COST) -> DataFrame:
    """Runs of months in which a product's price kept its level, with that level and its ratio to the one before.

    A month's value is the logarithm of its median price. Of all ways to cut a product's months into runs, the one with the least squared
    differences from the runs' means plus ``cost`` for each run is taken. Medians come from the number of quotes at each price, so a product's single task sees one row a month.
    """
    counted = valid_quotes(quotes).groupBy("product", month_start(F.col("ref_date")).alias("month"), "price").agg(F.count("*").alias("n"))
    monthly = counted.groupBy("product", "month").agg(F.ln(F.percentile(F.col("price").cast("double"), 0.5, F.col("n"))).alias("value"))

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month", ignore_index=True)
        begins = best_cut(months["value"].to_numpy(), cost)
        runs = [months.iloc[a:b] for a, b in zip(begins, [*begins[1:], len(months)], strict=True)]
        levels = np.exp([run["value"].mean() for run in runs])
        return pd.DataFrame({"product": months["product"][0], "regime": range(1, len(runs) + 1), "first_month": [run["month"].iloc[0] for run in runs], "last_month": [run["month"].iloc[-1] for run in runs],
                             "n_months": [len(run) for run in runs], "price_level": levels, "change_ratio": [None, *(levels[1:] / levels[:-1])]})

    return monthly.groupBy("product").applyInPandas(cut, "product string, regime int, first_month date, last_month date, n_months bigint, price_level double, change_ratio double")


def _middle(values: np.ndarray, counts: np.ndarray) -> int:
    """The sum of the two middle ones of the sorted ``values``, each taken as often as ``counts`` says."""
    ends = np.cumsum(counts)
    return int(values[np.searchsorted(ends, [(ends[-1] + 1) // 2, ends[-1] // 2 + 1])].sum())


def rolling_median_outliers(quotes: DataFrame, days: int = 30, least: int = 10, k: float = 3.0) -> DataFrame:
    """Quotes whose price lies more than ``k`` scaled median absolute deviations from the median of their product's last ``days`` days.

    The quote's own day isn't among these, and at least ``least`` quotes must be. All quotes of a product and day share one median. Quotes are first counted by day and price; the counts go
    to spans of ``days`` days, each with the span before it, so a task holds the distinct prices of two spans, not the quotes. Medians are exact.
    """
    valid = valid_quotes(quotes)
    span = F.floor(F.unix_date("ref_date") / days)
    counted = valid.groupBy("product", "ref_date", cents(F.col("price")).alias("cents")).agg(F.count("*").alias("n")) \
        .select("product", F.unix_date("ref_date").alias("day"), "cents", "n", F.explode(F.array(span, span + 1)).alias("span"))

    def windows(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cents")
        day, price, n = (rows[c].to_numpy() for c in ("day", "cents", "n"))
        found = []
        for today in np.unique(day[day // days == rows["span"].iloc[0]]):
            within = (day >= today - days) & (day < today)
            total = n[within].sum()
            if total >= least:
                median = _middle(price[within], n[within])  # twice the median
                off = np.abs(2 * price[within] - median)
                order = np.argsort(off)
                found.append((rows["product"].iloc[0], today, total, median, _middle(off[order], n[within][order])))
        return pd.DataFrame(found, columns=["product", "day", "n_window", "median2", "mad4"])

    medians = counted.groupBy("product", "span").applyInPandas(windows, "product string, day int, n_window bigint, median2 bigint, mad4 bigint") \
        .select("product", F.date_from_unix_date("day").alias("ref_date"), "n_window", "median2", "mad4")
    far = 2 * F.abs(2 * cents(F.col("price")) - F.col("median2")) > k * MAD_TO_SD * F.col("mad4")
    return join_small(valid, medians, ["product", "ref_date"]).where(far).select(
        "quote_id", "product", "region", "ref_date", "price", "n_window", (F.col("median2") / 200).alias("median_price"), (F.col("mad4") / 400).alias("mad"))
