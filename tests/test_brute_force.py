"""Jobs without reference SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import statistics
import math
from collections import defaultdict

import numpy as np
import pytest

from safra import jobs


def positive(spark, base):
    return [r for r in spark.read.parquet(f"{base}/quotes.parquet").collect() if r["price"] > 0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_figures_within_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in positive(spark, base):
        if r["region"] is not None:
            groups[(r["product"], r["region"])].append(float(r["price"]))
    for r in jobs.approx_regional_median(spark, base).collect():
        xs = sorted(groups[(r["product"], r["region"])])
        n = len(xs)
        assert r["n_quotes"] == n
        ranks = [i for i, x in enumerate(xs) if x == float(r["median_price"])]
        assert ranks and min(abs(i - (n - 1) / 2) for i in ranks) <= 0.01 * n + 1
    by_product = defaultdict(list)
    for r in positive(spark, base):
        by_product[r["product"]].append(float(r["price"]))
    for r in jobs.approx_iqr_fences(spark, base).collect():
        xs = sorted(by_product[r["product"]])
        n = len(xs)
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            ranks = [i for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.001 * n + 1
        assert r["n_outliers"] == sum(1 for x in xs if x < r["lower_fence"] or x > r["upper_fence"])
    exact = {r["product"]: r["n_regions"] for r in jobs.product_activity(spark, base).collect()}
    for r in jobs.approx_product_activity(spark, base).collect():
        true = exact[r["product"]]
        assert r["n_regions"] == true if true < 100 else abs(r["n_regions"] - true) <= 0.05 * true


def clip(xs, k=3.0, max_rounds=20):
    cur, rounds = list(xs), 0
    for _ in range(max_rounds):
        n = len(cur)
        m = sum(cur) / n
        s = math.sqrt(sum((x - m) ** 2 for x in cur) / (n - 1)) if n > 1 else None
        if not s:
            break
        kept = [x for x in cur if abs(x - m) <= k * s]
        if len(kept) == n:
            break
        cur, rounds = kept, rounds + 1
    n = len(cur)
    m = sum(cur) / n
    s = math.sqrt(sum((x - m) ** 2 for x in cur) / (n - 1)) if n > 1 else None
    return len(xs), n, rounds, m, s


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_iterative_sigma_clipping(spark, request, folder):
    base = request.getfixturevalue(folder)
    by_product = defaultdict(list)
    for r in positive(spark, base):
        by_product[r["product"]].append(float(r["price"]))
    got = {r["product"]: r for r in jobs.iterative_sigma_clipping(spark, base).collect()}
    assert set(got) == set(by_product)
    for p, xs in by_product.items():
        n0, n, rounds, m, s = clip(xs)
        g = got[p]
        assert (g["n_initial"], g["n_kept"], g["rounds"]) == (n0, n, rounds), p
        assert math.isclose(g["mean_price"], m, rel_tol=1e-9)
        assert (g["sd_price"] is None) == (s is None) and (s is None or math.isclose(g["sd_price"], s, rel_tol=1e-6))


def monthly_means(spark, base):
    sums = defaultdict(lambda: [0.0, 0])
    for r in positive(spark, base):
        if r["ref_date"] is not None:
            key = (r["product"], r["ref_date"].year, r["ref_date"].month)
            sums[key][0] += float(r["price"])
            sums[key][1] += 1
    return {k: s / n for k, (s, n) in sums.items()}


def test_seasonal_forecast_matches_least_squares(spark, sf001):
    means = monthly_means(spark, sf001)
    got = defaultdict(dict)
    for r in jobs.seasonal_price_forecast(spark, sf001).collect():
        got[r["product"]][(r["month"].year, r["month"].month)] = r["forecast"]
    products = {p for p, _, _ in means}
    for p in products:
        pts = [((y - 2019) * 12 + m - 1, m, v) for (q, y, m), v in means.items() if q == p and (y, m) <= (2026, 12)]
        ts = [t for t, _, _ in pts]
        eligible = len({m for _, m, _ in pts}) == 12 and max(ts) - min(ts) + 1 >= 24
        assert (p in got) == eligible, p
        if not eligible:
            continue
        x = np.array([[t] + [1.0 if m == c else 0.0 for c in range(1, 13)] for t, m, _ in pts])
        y = np.array([v for _, _, v in pts])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        for (yy, mm), f in got[p].items():
            t = (yy - 2019) * 12 + mm - 1
            assert math.isclose(f, coef[0] * t + coef[mm], rel_tol=1e-6, abs_tol=1e-6)
        assert sorted(got[p]) == [(2027, m) for m in range(1, 13)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_adaptive_histogram(spark, request, folder):
    base = request.getfixturevalue(folder)
    quotes = spark.read.parquet(f"{base}/quotes.parquet").collect()
    prices = [float(r["price"]) for r in quotes]
    n = len(prices)
    bins = max(5, min(30, n // 3))
    lo, hi = min(prices), max(prices)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    products = {r["product"] for r in quotes if r["product"] is not None}
    expected = defaultdict(int)
    for r in quotes:
        if len(products) > 1 and r["product"] is None:
            continue
        b = min(int(math.floor((float(r["price"]) - lo) / width)) + 1, bins)
        expected[(r["product"] if len(products) > 1 else None, b)] += 1
    got = {(r["product"], r["bin"]): r["n"] for r in jobs.adaptive_histogram(spark, base).collect()}
    assert len(got) == bins * (len(products) if len(products) > 1 else 1)
    assert {k: v for k, v in got.items() if v} == dict(expected)


def test_latest_page_versions(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet").collect()
    by_url = defaultdict(list)
    for p in pages:
        by_url[p["url"]].append(p)
    got = {r["url"]: r for r in jobs.latest_page_versions(spark, sf001).collect()}
    assert set(got) == set(by_url)
    for url, fetches in by_url.items():
        fetches.sort(key=lambda p: (p["fetched_at"], p["page_id"]))
        g = got[url]
        assert (g["page_id"], g["n_fetches"]) == (fetches[-1]["page_id"], len(fetches))
        assert g["changed"] == (None if len(fetches) == 1 else bytes(fetches[-1]["body"]) != bytes(fetches[-2]["body"]))


def test_iterative_sigma_clipping_equals_plain_loops(spark, odd):
    from safra.operators.distribution import iterative_sigma_clipping
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    prices = defaultdict(list)
    for r in quotes.filter("price > 0").collect():
        prices[r["product"]].append(float(r["price"]))
    for r in iterative_sigma_clipping(quotes).collect():
        kept, rounds = prices[r["product"]], 0
        while len(kept) > 1 and statistics.stdev(kept) > 0 and rounds < 20:
            mean, sd = statistics.fmean(kept), statistics.stdev(kept)
            inside = [p for p in kept if abs(p - mean) <= 3 * sd]
            if len(inside) == len(kept):
                break
            kept, rounds = inside, rounds + 1
        assert (r["n_initial"], r["n_kept"], r["rounds"]) == (len(prices[r["product"]]), len(kept), rounds)
        assert math.isclose(r["mean_price"], statistics.fmean(kept))
