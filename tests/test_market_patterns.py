"""Trades against bulletins, misread towns, spreading spikes, price regimes, rolling medians, stored quantiles and totals.

Expected values come from DuckDB SQL or from plain Python over the same rows. Rows written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from conftest import QUOTE_DDL, assert_same_rows, quote_rows

from safra import jobs, tables
from safra.operators import aggregates, regimes, spikes, towns, trades
from safra.sources import daily_quantiles

SQL = {"trade_bulletin_price": trades.TRADE_BULLETIN_PRICE_SQL, "price_spike_spread": spikes.PRICE_SPIKE_SPREAD_SQL, "dashboard_totals": aggregates.DASHBOARD_TOTALS_SQL}


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_jobs_equal_their_sql(spark, request, name, folder_name):
    base = request.getfixturevalue(folder_name)
    assert_same_rows(getattr(jobs, name)(spark, base), SQL[name], base)


def usable(spark, base):
    return [r for r in tables.quotes(spark, base).collect() if r.price > 0 and r.ref_date]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_towns_equal_a_comparison_with_every_region(spark):
    rng = random.Random(3)
    names = ["", "A", "AB", "ABC", "ABCD", "SAO É", "BOA VISTA", "BOA VISTO", "NOVA SERRA AZUL DO NORTE", *("".join(rng.choice("ABC") for _ in range(rng.randrange(1, 10))) for _ in range(80))]
    regions = [(i, name, rng.choice(["MT", "GO", None])) for i, name in enumerate(names)]

    def misread(name):
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randrange(2)] = rng.choice(["", "A", "É", "BC"])
        return "".join(letters)

    scans = [(i, misread(rng.choice(names)), rng.choice(["MT", "GO", "", None])) for i in range(600)]
    want = {}
    for i, town, state in scans:
        near = [(d, r) for r, name, s in regions if (state is None or s == state) and (d := distance(town, name)) <= min(2, len(town) // 4)]
        best = min(near, default=(None, None))
        want[i] = (best[1], best[0], sum(d == best[0] for d, _ in near))
    got = towns.match_misread_towns(spark.createDataFrame(scans, "scan_id bigint, town string, state string"), spark.createDataFrame(regions, "region_id bigint, name string, state string"))
    assert {r.scan_id: (r.region_id, r.distance, r.n_nearest) for r in got.collect()} == want


def test_spikes_of_own_region_and_day_do_not_count(spark):
    # One price in thousands is a spike; days and towns are chosen to lie at the edges of the 14 days.
    plain = [("soja", "X - MT", "2024-01-01", "10.00")] * 300
    days = [("A - MT", "2024-03-01"), ("A - MT", "2024-03-05"), ("B - MT", "2024-03-01"), ("B - MT", "2024-03-15"), ("C - MT", "2024-03-30"), ("C - MT", "2024-03-30")]
    quotes = spark.createDataFrame(quote_rows(plain + [("soja", r, d, "900.00") for r, d in days]), QUOTE_DDL)
    got = {(r.region[0], r.ref_date.day): (r.n_followers, r.first_follower_date and r.first_follower_date.day, r.n_before) for r in spikes.price_spike_spread(quotes).collect()}
    assert got == {("A", 1): (1, 15, 0), ("A", 5): (1, 15, 1), ("B", 1): (1, 5, 0), ("B", 15): (0, None, 1), ("C", 30): (0, None, 0)}


def test_best_cut_of_all():
    rng = np.random.default_rng(1)
    for n in (1, 2, 9):
        values = np.repeat(rng.normal(0, 0.4, 3), 3)[:n] + rng.normal(0, 0.05, n)

        def price(cut):
            runs = np.split(values, cut[1:])
            return sum(((r - r.mean()) ** 2).sum() for r in runs) + 0.1 * len(runs)

        every = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        assert regimes.best_cut(values, 0.1) == min(every, key=price)


def test_regimes_cover_all_months(spark, sf001):
    months = defaultdict(lambda: defaultdict(list))
    for r in usable(spark, sf001):
        months[r.product][r.ref_date.replace(day=1)].append(float(r.price))
    got = defaultdict(list)
    for r in jobs.price_regimes(spark, sf001).orderBy("product", "regime").collect():
        got[r.product].append(r)
    assert got.keys() == months.keys()
    for product, runs in got.items():
        before = None
        assert [r.regime for r in runs] == list(range(1, len(runs) + 1)) and sum(r.n_months for r in runs) == len(months[product])
        for r in runs:
            values = [math.log(statistics.median(p)) for m, p in months[product].items() if r.first_month <= m <= r.last_month]
            assert len(values) == r.n_months and math.isclose(r.price_level, math.exp(statistics.fmean(values)))
            assert r.change_ratio is None if before is None else math.isclose(r.change_ratio, r.price_level / before)
            before = r.price_level


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_rolling_medians_equal_those_of_each_day(spark, request, folder_name):
    base = request.getfixturevalue(folder_name)
    rows, by_day, want = usable(spark, base), defaultdict(list), {}
    for r in rows:
        by_day[r.product, r.ref_date].append(r.price)
    for r in rows:
        window = [p for back in range(1, 31) for p in by_day.get((r.product, r.ref_date - dt.timedelta(back)), ())]
        if len(window) >= 10:
            median = statistics.median(window)
            mad = statistics.median(abs(p - median) for p in window)
            if abs(r.price - median) > Decimal("4.4478") * mad:
                want[r.quote_id] = (len(window), float(median), float(mad))
    got = {r.quote_id: (r.n_window, r.median_price, r.mad) for r in jobs.rolling_median_outliers(spark, base).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[i] == pytest.approx(want[i]) for i in got)


def within_error(got, prices, p):
    at, n = p * (len(prices) - 1), len(prices)
    low, high = max(0, math.ceil(at - 0.01 * n - 1)), min(n - 1, math.floor(at + 0.01 * n + 1))
    return prices[low] - 1e-9 <= got <= prices[high] + 1e-9


def test_period_quantiles_from_stored_days(spark, folder, monkeypatch):
    rng = random.Random(9)
    day = dt.date(2024, 1, 1)
    rows = [("soja", "A - MT", str(day + dt.timedelta(rng.randrange(5))), f"{rng.lognormvariate(4, 1):.2f}") for _ in range(9000)]
    rows += [("soja", "A - MT", str(day), "50.00")] * 3000 + [("milho", "A - MT", str(day), "7.00"), ("milho", "A - MT", None, "9.00"), ("milho", "A - MT", str(day), "-9.00")]
    late = [("soja", "A - MT", str(day + dt.timedelta(4)), "900.00")] * 2000
    quotes = spark.createDataFrame(quote_rows(rows + late), QUOTE_DDL)
    path = f"{folder}/summaries"
    daily_quantiles.store_daily_summaries(spark.createDataFrame(quote_rows(rows), QUOTE_DDL), path)
    daily_quantiles.store_daily_summaries(quotes.where(f"ref_date = date'{day}' + 4"), path)  # late quotes of one day
    summaries = daily_quantiles.read_daily_summaries(spark, path)
    assert summaries.groupBy("product", "ref_date").count().agg({"count": "max"}).first()[0] <= daily_quantiles.POINTS
    periods = [(day, day + dt.timedelta(4)), (day, day), (day + dt.timedelta(2), day + dt.timedelta(9))]
    got = daily_quantiles.period_price_quantiles(summaries, periods).collect()
    assert len(got) == 5
    for r in got:
        prices = sorted(float(x) for p, _, d, x in rows + late if p == r.product and d and float(x) > 0 and str(r.date_from) <= d <= str(r.date_to))
        found = [r.p10, r.p25, r["median"], r.p75, r.p90]
        assert r.n_quotes == len(prices) and found == sorted(found)
        assert all(within_error(x, prices, p) for x, p in zip(found, (0.1, 0.25, 0.5, 0.75, 0.9), strict=True))
