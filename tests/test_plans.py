"""Physical-plan checks: pushed filters, pruned columns, broadcasts, no Python in the analytics."""

from __future__ import annotations

from pyspark.sql import functions as F

from safra import jobs
from safra.operators import trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(jobs.valid_quotes(spark, sf001))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.00), IsNotNull(ref_date)]" in p
    p = plan(jobs.monthly_price_change(spark, sf001))
    assert "ReadSchema: struct<product:string,ref_date:date,price:decimal(12,2)>" in p
    p = plan(jobs.trailing_year(spark, sf001))
    assert "GreaterThanOrEqual(ref_date,2025-12-31)" in p


def test_analytics_stay_in_the_jvm(spark, sf001):
    for name in ("monthly_price_change", "product_activity", "sigma_anomalies", "describe_prices",
                 "moving_average_3m", "same_day_regional_spread", "clean_quotes", "check_constraints"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in p, name


def test_small_sides_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(jobs.sigma_anomalies(spark, sf001))
    assert "BroadcastHashJoin" in plan(jobs.iqr_outliers(spark, sf001))
    assert "BroadcastHashJoin" in plan(jobs.busiest_region_quotes(spark, sf001))


def test_result_does_not_depend_on_partitioning(spark, sf001):
    q = spark.read.parquet(f"{sf001}/quotes.parquet")
    a = trends.monthly_price_change(q)
    b = trends.monthly_price_change(q.repartition(7, F.col("region")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_join_beyond_the_broadcast_bound_gives_the_same_rows(spark, sf001):
    from safra.operators.aggregates import product_sigma
    from safra.operators.joins import join_small
    q = spark.read.parquet(f"{sf001}/quotes.parquet")
    stats = product_sigma(q).select("product", "mean_price")
    small = join_small(q, stats, "product")
    large = join_small(q, stats, "product", max_rows=0)
    assert "BroadcastHashJoin" in plan(small)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
