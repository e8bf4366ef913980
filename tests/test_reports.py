"""Reports over trades and the curated summary, and folders of landed files. Rows written out here are made up."""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import QUOTE_DDL, quote_rows

from safra import jobs, tables
from safra.operators import aggregates
from safra.plans import curation, reporting


def test_trade_report_equals_plain_statistics(spark, sf001, folder):
    trades, names = tables.read_table(spark, sf001, "traded_prices"), {r.product_id: r.name for r in tables.commodity_dim(spark, sf001).collect()}
    by_product = defaultdict(list)
    for r in trades.collect():
        if r.price > 0:
            by_product[r.product_id].append((float(r.price), None if r.volume is None else float(r.volume)))
    got = {r.product_id: r for r in reporting.trade_report(trades, tables.commodity_dim(spark, sf001), folder).collect()}
    assert got.keys() == by_product.keys()
    for product, rows in by_product.items():
        r, prices = got[product], [p for p, _ in rows]
        with_volume = [(p, v) for p, v in rows if v is not None]
        q1, _, q3 = statistics.quantiles(prices, n=4, method="inclusive") if len(prices) > 1 else prices * 3
        assert (r["product"], r.n_trades, float(r.min_price), float(r.max_price), r.n_with_volume) == (names.get(product), len(prices), min(prices), max(prices), len(with_volume))
        assert r.n_outliers == sum(p < q1 - 1.5 * (q3 - q1) or p > q3 + 1.5 * (q3 - q1) for p in prices)
        assert [r.mean_price, r.median_price] == pytest.approx([statistics.fmean(prices), statistics.median(prices)])
        assert r.sd_price is None if len(prices) < 2 else math.isclose(r.sd_price, statistics.stdev(prices))
        if len({p for p, _ in with_volume}) > 1 < len({v for _, v in with_volume}):
            assert r.volume_corr == pytest.approx(statistics.correlation(*zip(*with_volume, strict=True)), abs=1e-9)
        else:
            assert r.volume_corr is None
    assert spark.read.parquet(f"{folder}/outliers").count() == sum(r.n_outliers for r in got.values())
    assert spark.read.parquet(f"{folder}/price_and_volume").count() == sum(r.n_with_volume for r in got.values())


def test_equal_prices_have_no_deviation(spark):
    quotes = spark.createDataFrame(quote_rows([("soja", "A - MT", "2024-01-01", "1234567.89")] * 700), QUOTE_DDL)
    assert aggregates.describe_prices(quotes).first().sd_price == 0


def test_dashboard_without_quotes(spark, sf001, folder):
    summary = aggregates.price_summary(tables.processed_snapshots(spark, sf001)).collect()
    figures = {tuple(r)[:5]: r.value for r in jobs.dashboard_from_summary(spark, sf001).collect()}
    means = [float(r.avg_price) for r in summary]
    assert figures["headline", None, None, None, "n_rows"] == len(summary) == sum(v for k, v in figures.items() if k[0] == "histogram" and k[4] == "n")
    assert figures["headline", None, None, None, "mean_price"] == pytest.approx(statistics.fmean(means))
    by_region = defaultdict(list)
    for r in summary:
        by_region[r.region].append(float(r.avg_price))
    dearest = sorted((statistics.fmean(p) for p in by_region.values()), reverse=True)[:15]
    assert sorted((v for k, v in figures.items() if k[0] == "regions"), reverse=True) == pytest.approx(dearest)
    empty = spark.createDataFrame([], aggregates.price_summary(tables.processed_snapshots(spark, sf001)).schema)
    assert reporting.dashboard_from_summary(empty).isEmpty()
    none = tables.quotes(spark, sf001).limit(0)
    views = {r.view: r.n_rows for r in reporting.dashboard_views(none, folder, summary=spark.createDataFrame(summary)).collect()}
    assert views["top_regions_by_price"] == len(dearest) and views["price_series"] == views["moving_average_3m"] == 0


def test_a_folder_of_landed_files(spark, tmp_path):
    def record(region, price):
        return {"produto": " Soja ", "regiao": region, "data_referencia": "01/02/2024", "preco": price, "unidade": None, "data_coleta": "2024-02-02T10:00:00"}

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "one.json").write_text(json.dumps([record("a b - MT", "R$ 1.234,56"), record("C - MT", 10)], ensure_ascii=False, indent=1), "utf-8")
    (folder / "two.json").write_text("\n".join(json.dumps(record(r, p), ensure_ascii=False) for r, p in [("a b - MT", 1.0), ("C - MT", "10,00"), ("c\x85d - MT", 5)]) + "\n", "utf-8")
    (folder / "notes.txt").write_text("no record")
    got = curation.curate_landed_files(spark, str(folder), f"{tmp_path}/out", "20240301_000000").collect()
    assert sorted((r["product"], r.region, r.avg_price, r.n_quotes) for r in got) == sorted([
        ("soja", "A B - MT", Decimal("617.78"), 2), ("soja", "C - MT", Decimal("10.00"), 1), ("soja", "C\x85D - MT", Decimal("5.00"), 1)])
    (tmp_path / "none").mkdir()
    assert curation.curate_landed_files(spark, f"{tmp_path}/none", f"{tmp_path}/out2", "20240301_000000").isEmpty()
    assert not (tmp_path / "out2").exists()
