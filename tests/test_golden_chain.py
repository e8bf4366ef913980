"""The soybean sample: ten quotes from January to May 2024 through the monthly,
distribution and summary jobs, checked against hand-derived figures."""

from __future__ import annotations

from decimal import Decimal

import pytest

from safra import jobs
from safra.operators import aggregates
from conftest import QUOTE_DDL, quote_rows, write_table

# Ten soybean quotes; towns and days are invented, SORRISO - MT has three quotes.
SAMPLE = [
    ("soja", "VILA DO IPE - PA", "2024-01-09", "128.40"), ("soja", "SORRISO - MT", "2024-01-17", "117.50"),
    ("soja", "MORRO CLARO - SC", "2024-01-30", "122.80"), ("soja", "LAGOA FUNDA - PI", "2024-02-06", "119.20"),
    ("soja", "SORRISO - MT", "2024-02-27", "115.00"), ("soja", "MORRO CLARO - SC", "2024-03-11", "121.30"),
    ("soja", "PORTO DAS GARCAS - TO", "2024-03-22", "126.90"), ("soja", "CAMPO LARANJA - SP", "2024-04-10", "124.60"),
    ("soja", "BARRA NOVA DO SOL - MA", "2024-04-25", "131.75"), ("soja", "SORRISO - MT", "2024-05-20", "112.35"),
]


@pytest.fixture()
def sample(spark, folder):
    write_table(spark, folder, "quotes", quote_rows(SAMPLE), QUOTE_DDL)
    return folder


def test_monthly_change_and_moving_average(spark, sample):
    got = {r["month"].month: r for r in jobs.monthly_price_change(spark, sample).collect()}
    assert [got[m]["avg_price"] for m in range(1, 6)] == [
        Decimal("122.90"), Decimal("117.10"), Decimal("124.10"), Decimal("128.18"), Decimal("112.35")]
    assert [got[m]["n_quotes"] for m in range(1, 6)] == [3, 2, 2, 2, 1]
    assert [got[m]["change_pct"] for m in range(1, 6)] == [None, -4.72, 5.98, 3.29, -12.35]
    ma = {r["month"].month: r["moving_avg_3m"] for r in jobs.moving_average_3m(spark, sample).collect()}
    assert [round(ma[m], 4) for m in range(1, 6)] == [122.9, 120.0, 121.3667, 123.125, 121.5417]


def test_distribution_figures(spark, sample):
    d = jobs.describe_prices(spark, sample).first()
    assert (d["n_quotes"], round(d["mean_price"], 2), round(d["median_price"], 3), round(d["sd_price"], 2)) == \
        (10, 121.98, 122.05, 6.13)
    f = jobs.iqr_fences(spark, sample).first()
    assert [round(f[c], 3) for c in ("q1", "q3", "lower_fence", "upper_fence")] == \
        [117.925, 126.325, 105.325, 138.925]
    assert f["n_outliers"] == 0
    assert jobs.iqr_outliers(spark, sample).count() == 0


def test_summary_of_sorriso(spark, sample):
    q = spark.read.parquet(f"{sample}/quotes.parquet")
    rows = {r["region"]: r for r in aggregates.summarise(q).collect()}
    assert len(rows) == 7
    s = rows["SORRISO - MT"]
    assert (s["avg_price"], s["min_price"], s["max_price"], s["n_quotes"]) == \
        (Decimal("114.95"), Decimal("112.35"), Decimal("117.50"), 3)


def test_trailing_year_and_top_k_ties(spark, folder):
    rows = [("b", "R1 - MT", "2024-05-01", "10.00"), ("a", "R1 - MT", "2024-05-01", "10.00"),
            ("c", "R1 - MT", "2023-01-01", "10.00"), ("a", "R2 - MT", "2024-06-01", "-1.00"),
            ("d", "R2 - MT", None, "5.00")]
    write_table(spark, folder, "quotes", quote_rows(rows), QUOTE_DDL)
    top = jobs.top_products(spark, folder, as_of="2024-12-31", k=1).collect()
    assert [r["product"] for r in top] == ["a"]  # tie at one quote each, broken by name
    assert {r["product"] for r in jobs.product_activity(spark, folder, as_of="2024-12-31").collect()} == {"a", "b"}


def test_sigma_anomalies_labels(spark, folder):
    rows = [("soja", f"R{i} - MT", "2024-01-01", "100.00") for i in range(11)] + \
        [("soja", "R99 - MT", "2024-01-02", "10000.00"), ("soja", "R98 - MT", "2024-01-03", "-5.00"),
         ("only", "R1 - MT", "2024-01-01", "50.00"), ("neg", "R1 - MT", "2024-01-01", "-3.00"),
         ("soja", "R97 - MT", "2024-01-04", "0.00")]
    write_table(spark, folder, "quotes", quote_rows(rows), QUOTE_DDL)
    got = {r["quote_id"]: r["anomaly"] for r in jobs.sigma_anomalies(spark, folder).collect()}
    # the spike exceeds mean + 3 sd of 12 positive prices; a product with only negatives has no statistics
    assert got[12] == "outlier_acima_3sigma" and got[13] == "preco_negativo"
    assert 15 not in got and 14 not in got
    assert 16 not in got  # zero is flagged only when mean - 3 sd > 0, which the spike prevents here
