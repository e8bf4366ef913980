"""Write-then-read and rerun checks for the sinks and the warehouse load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from safra import jobs
from safra.operators import aggregates, cleaning
from safra.plans.curation import raw_to_curated, summary_path
from safra.schemas import SNAPSHOT_COLUMNS
from safra.sources import raw_json, snapshots
from conftest import assert_same_rows

RAW_DDL = "file_name string, file_pos int, record string"


def test_snapshot_round_trip_and_refusal(spark, sf001, tmp_path):
    clean = cleaning.clean_quotes(spark.read.parquet(f"{sf001}/raw_quotes.parquet")).drop("file_name", "file_pos")
    root = str(tmp_path / "snap")
    assert snapshots.write_snapshot(clean, root, "20240101_000000")
    pq = snapshots.read_snapshot(spark, root, "20240101_000000").drop("snapshot_id")
    csv = snapshots.read_snapshot(spark, root, "20240101_000000", fmt="csv").drop("snapshot_id")
    assert pq.exceptAll(csv).count() == 0 and csv.exceptAll(pq).count() == 0
    assert pq.count() == clean.count()
    with pytest.raises(snapshots.SnapshotExists):
        snapshots.write_snapshot(clean, root, "20240101_000000")
    assert not snapshots.write_snapshot(clean.limit(0), root, "20240102_000000")
    assert snapshots.snapshot_ids(spark, root) == ["20240101_000000"]


def test_raw_json_arrays_and_lines(spark, tmp_path):
    d = tmp_path / "landed"
    d.mkdir()
    (d / "b_array.json").write_text('[{"produto": "soja", "preco": 1.5}, {"produto": "Milho", "preco": "R$ 2,00"}]',
                                    encoding="utf-8")
    (d / "a_lines.json").write_text('{"produto": "café", "preco": 3}\n{"produto": "x"}\n', encoding="utf-8")
    (d / "notes.txt").write_text("ignored")
    got = raw_json.read_raw_json(raw_json.read_landed_json_dir(spark, str(d))).collect()
    assert sorted((r["file_name"], r["file_pos"], r["produto"], r["price_number"], r["price_text"]) for r in got) == [
        ("a_lines.json", 0, "café", 3.0, None), ("a_lines.json", 1, "x", None, None),
        ("b_array.json", 0, "soja", 1.5, None), ("b_array.json", 1, "Milho", None, "R$ 2,00")]
    assert raw_json.read_landed_json_dir(spark, str(tmp_path / "none")).count() == 0


def test_raw_to_curated_writes_and_skips_empty(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_quotes.parquet")
    root = str(tmp_path / "out")
    summary = raw_to_curated(raw, root, "20240101_000000")
    expected = aggregates.summarise(cleaning.clean_quotes(raw))
    assert summary.exceptAll(expected).count() == 0 and expected.exceptAll(summary).count() == 0
    audit = spark.read.parquet(f"{root}/audit/20240101_000000")
    assert audit.filter(F.col("file_name").isNull()).first()["rows_in"] == raw.count()
    empty_root = str(tmp_path / "empty")
    assert raw_to_curated(raw.limit(0), empty_root, "20240101_000000").count() == 0
    assert not (tmp_path / "empty").exists()


def test_warehouse_jobs_read_tables_in_place(spark, sf001, tmp_path):
    folder = str(tmp_path / "wh")
    first = {r["table_name"]: r for r in jobs.load_warehouse(spark, sf001, warehouse=folder).collect()}
    added = spark.read.parquet(f"{folder}/quotes").count()
    assert added == first["quotes"]["rows_added"] > 0
    assert first["quotes"]["rows_total"] == added + spark.read.parquet(f"{sf001}/quotes.parquet").count()
    again = {r["table_name"]: r for r in jobs.load_warehouse(spark, sf001, warehouse=folder).collect()}
    assert [again[n]["rows_added"] for n in ("quotes", "commodity_dim", "region_dim")] == [0, 0, 0]
    assert again["quotes"]["rows_total"] == first["quotes"]["rows_total"]


def test_append_new_quotes_keys(spark, sf001):
    appended = jobs.append_new_quotes(spark, sf001)
    q = spark.read.parquet(f"{sf001}/quotes.parquet")
    max_id = q.agg(F.max("quote_id")).first()[0]
    assert appended.filter(F.col("quote_id") <= max_id).count() == 0
    assert appended.select("quote_id").distinct().count() == appended.count()
    keys = ["product", "region", "ref_date", "price"]
    cond = [appended[c].eqNullSafe(q[c]) for c in keys]
    assert appended.join(q, cond, "left_semi").count() == 0
    latest = snapshots.latest_snapshot(spark.read.parquet(f"{sf001}/processed_snapshots.parquet"))
    cand = latest.filter("product IS NOT NULL").select(*keys).distinct()
    expected = cand.join(q, [cand[c].eqNullSafe(q[c]) for c in keys], "left_anti")
    assert expected.count() == appended.count()


def test_dimension_and_fact_builds(spark, sf001):
    pdim = jobs.build_product_dim(spark, sf001)
    assert pdim.filter("NOT is_new").count() == spark.read.parquet(f"{sf001}/commodity_dim.parquet").count()
    assert pdim.select("product_id").distinct().count() == pdim.count()
    assert pdim.select("name").distinct().count() == pdim.count()
    rdim = jobs.build_region_dim(spark, sf001)
    assert rdim.select("region_id").distinct().count() == rdim.count()
    fact = jobs.build_price_fact(spark, sf001)
    assert fact.filter("product_id IS NULL OR ref_date IS NULL").count() == 0
    keys = ["product_id", "region_id", "ref_date", "price"]
    assert fact.select(*keys).distinct().count() == fact.count()
