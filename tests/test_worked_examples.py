"""Figures worked out by hand for a few made-up quotes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import QUOTE_DDL, quote_rows
from safra.operators import aggregates, distribution, filters, rankings, regional, trends, warehouse

NORTH, SOUTH, EAST = "Vila Norte", "Porto do Sul", "Leste (novo)"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def quotes(spark):
    return spark.createDataFrame(quote_rows([
        ("soja", NORTH, "2024-01-10", "100.00"), ("soja", SOUTH, "2024-01-10", "110.00"), ("soja", NORTH, "2024-01-20", "120.00"),
        ("soja", NORTH, "2024-02-05", "130.00"), ("soja", SOUTH, "2024-04-01", "150.00"), ("soja", SOUTH, "2025-01-15", "170.00"),
        ("milho", NORTH, "2024-01-31", "40.00"), ("milho", None, "2024-03-01", "60.00"), ("milho", EAST, None, "50.00"),
        ("milho", NORTH, "2024-03-02", "0.00")]), QUOTE_DDL).cache()


def ids(df) -> list[int]:
    return sorted(r.quote_id for r in df.collect())


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_search_and_members(quotes):
    assert ids(filters.search_quotes(quotes, "PORTO")) == [2, 5, 6]
    assert ids(filters.search_quotes(quotes, "^mil|sul$")) == [2, 5, 6, 7, 8, 9, 10]
    assert ids(filters.search_quotes(quotes, "(novo)", literal=True)) == [9]
    assert ids(filters.search_quotes(quotes, "")) == list(range(1, 11))
    assert ids(filters.filter_members(quotes, ["milho"], [NORTH, EAST])) == [7, 9, 10]
    assert ids(filters.filter_members(quotes, [], None)) == list(range(1, 11))


def test_periods_include_both_ends(quotes):
    assert ids(filters.filter_period(quotes, "2024-01-20", "2024-03-01")) == [3, 4, 7, 8]
    assert ids(filters.filter_period(quotes, "2024-01-20", None)) == list(range(1, 11))
    assert ids(filters.dashboard_filter(quotes, "vila", products=["soja"], date_from="2024-01-11", date_to="2024-12-31")) == [3, 4]


def test_filter_choices(quotes):
    assert [tuple(r) for r in filters.filter_domains(quotes).collect()] == [
        ("first_date", "2024-01-10"), ("last_date", "2025-01-15"), ("product", "milho"), ("product", "soja"),
        ("region", EAST), ("region", SOUTH), ("region", NORTH)]


def test_spread_of_a_product(quotes):
    found = {r["product"]: r for r in aggregates.product_sigma(quotes).collect()}
    assert (found["soja"].n_quotes, found["soja"].mean_price) == (6, 130.0)
    assert found["soja"].sd_price == pytest.approx(680 ** 0.5)  # squares of 30, 20, 10, 0, 20 and 40 over 5
    assert (found["milho"].n_quotes, found["milho"].mean_price, found["milho"].sd_price) == (3, 50.0, 10.0)


def test_activity_of_regions(quotes):
    found = {(r["product"], r.region): (r.n_quotes, round(r.mean_price, 6)) for r in aggregates.price_vs_volume(quotes).collect()}
    assert found == {("soja", NORTH): (3, 116.666667), ("soja", SOUTH): (3, 143.333333), ("milho", NORTH): (1, 40.0), ("milho", EAST): (1, 50.0)}
    assert [tuple(r) for r in rankings.top_regions_by_count(quotes, 2).orderBy("rank").collect()] == [(NORTH, 5, 1), (SOUTH, 3, 2)]
    assert ids(rankings.busiest_region_quotes(quotes, 1)) == [1, 3, 4, 7, 10]


def test_box_figures(quotes):
    soja = {r["product"]: r for r in distribution.box_stats_by_product(quotes).collect()}["soja"].asDict()
    assert (soja["q1"], soja["q3"]) == (112.5, 145.0)  # of 100, 110, 120, 130, 150 and 170


def test_calendar_months(quotes):
    """Monthly means of soja: 110 in January 2024, 130, 150 in April and 170 in January 2025; 140 over all."""
    found = {(r["product"], r.calendar_month): (r.n_months, r.n_quotes, r.mean_price, r.seasonal_index) for r in trends.seasonality_by_month(quotes).collect()}
    assert found == {("soja", 1): (2, 4, 140.0, 1.0), ("soja", 2): (1, 1, 130.0, 130 / 140), ("soja", 4): (1, 1, 150.0, 150 / 140),
                     ("milho", 1): (1, 1, 40.0, 0.8), ("milho", 3): (1, 1, 60.0, 1.2)}


def test_months_without_quotes(quotes):
    gaps = {("soja", day("2024-03-01")), ("milho", day("2024-02-01"))} | {("soja", day(f"2024-{m:02}-01")) for m in range(5, 13)}
    assert rows(trends.monthly_coverage_gaps(quotes)) == gaps


def test_trend_and_volatility(quotes):
    milho = {r["product"]: r for r in trends.product_price_trend(quotes).collect()}["milho"]
    assert (milho.n_months, milho.slope, milho.r2) == (2, pytest.approx(10.0), pytest.approx(1.0))  # from 40 to 60 in two months
    found = {r.month: r for r in trends.price_volatility(quotes).where("product = 'soja'").collect()}
    assert found[day("2024-01-01")].rolling_sd is None
    april = found[day("2024-04-01")]
    assert (april.rolling_mean, april.rolling_sd, april.cv) == (130.0, pytest.approx(20.0), pytest.approx(20 / 130))


def test_regions_on_the_same_day(quotes):
    assert rows(regional.same_day_regional_spread(quotes)) == {("soja", day("2024-01-10"), 2, 2, Decimal("100.00"), Decimal("110.00"), Decimal("10.00"), 10.0)}


def test_quiet_regions_and_ranks(quotes):
    assert rows(regional.stale_regions(quotes, "2025-01-16")) == {(NORTH, day("2024-03-02"), 5, 320)}
    january = regional.regional_price_rank(quotes).where("month = '2024-01-01' and product = 'soja'")
    assert rows(january.select("region", "price_rank", "n_regions")) == {(NORTH, 1, 2), (SOUTH, 1, 2)}  # both at 110


def test_days_until_collection(spark, quotes):
    late = quotes.where("quote_id = 1").selectExpr("quote_id", "product", "region", "ref_date", "price", "unit", "collected_at + interval 40 days as collected_at")
    soja = {r["product"]: r for r in distribution.late_arrival_profile(quotes.where("quote_id <> 1").unionByName(late)).collect()}["soja"]
    assert (soja.n_quotes, soja.p50_days, soja.p90_days, soja.max_days, soja.share_over_30) == (6, 2, 42, 42, pytest.approx(1 / 6))


def test_changes_between_snapshots(spark):
    rows_of = lambda stamp, prices: [(stamp, "soja", NORTH, day("2024-01-10"), Decimal(p)) for p in prices]
    ddl = "snapshot_id string, product string, region string, ref_date date, price decimal(12,2)"
    one, two, three = rows_of("20240101_000000", ["9.00"]), rows_of("20240102_000000", ["1.00", "2.00", "2.00"]), rows_of("20240103_000000", ["2.00", "3.00"])
    changed = warehouse.snapshot_diff(spark.createDataFrame(one + two + three, ddl))
    assert {(r.change, str(r.price)) for r in changed.collect()} == {("added", "3.00"), ("removed", "1.00")}
    assert warehouse.snapshot_diff(spark.createDataFrame(one, ddl)).count() == 0
