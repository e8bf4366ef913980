"""Source fallback, the full backfill and the report jobs."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from safra import jobs
from safra.plans.reporting import dashboard_views
from safra.sources.raw_json import read_landed_json_dir


def copy_tables(src: str, dst: Path, names):
    dst.mkdir(parents=True, exist_ok=True)
    for n in names:
        shutil.copytree(Path(src) / f"{n}.parquet", dst / f"{n}.parquet") if (Path(src) / f"{n}.parquet").is_dir() \
            else shutil.copy(Path(src) / f"{n}.parquet", dst / f"{n}.parquet")
    return str(dst)


def test_read_first_available_falls_back(spark, sf001, tmp_path):
    full = jobs.read_first_available(spark, sf001)
    assert {r["source"] for r in full.collect()} == {"quotes"}
    assert full.count() == spark.read.parquet(f"{sf001}/quotes.parquet").filter("price > 0").count()
    snap_only = copy_tables(sf001, tmp_path / "a", ["processed_snapshots", "raw_quotes"])
    got = jobs.read_first_available(spark, snap_only)
    assert {r["source"] for r in got.collect()} == {"snapshot"}
    raw_only = copy_tables(sf001, tmp_path / "b", ["raw_quotes"])
    got = jobs.read_first_available(spark, raw_only)
    assert {r["source"] for r in got.collect()} == {"raw"}
    assert got.filter(F.col("product").isNotNull() | (F.col("price") <= 0)).count() == 0
    assert jobs.read_first_available(spark, str(tmp_path / "none")).count() == 0


def test_dashboard_views_match_the_single_jobs(spark, sf001, tmp_path):
    quotes = spark.read.parquet(f"{sf001}/quotes.parquet")
    index = {r["view"]: r["n_rows"] for r in dashboard_views(quotes, str(tmp_path / "views")).collect()}
    assert index["headline_metrics"] == 1
    assert index["price_series"] == jobs.price_series(spark, sf001).count()
    assert index["top_regions_by_price"] == jobs.top_regions_by_price(spark, sf001).count()
    assert index["box_stats_by_region"] == jobs.box_stats_by_region(spark, sf001).count()
    assert index["moving_average_3m"] == jobs.moving_average_3m(spark, sf001).count()


def landed_tables(spark, raw, folder):
    read_landed_json_dir(spark, raw).write.parquet(str(folder / "raw_quotes.parquet"))
    return str(folder)
