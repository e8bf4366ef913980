"""The streams give the batch results however the input is split and restarted."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from safra import jobs
from safra.operators import cleaning
from safra.streaming import ingest, monthly_change
from conftest import QUOTE_DDL, assert_same_rows

N_SLICES = 4


def slices(df, order_col):
    """``df`` cut into ordered ranges of ``order_col``, fixed once so later landings complete it."""
    return df.repartitionByRange(N_SLICES, order_col).withColumn("_s", F.spark_partition_id()).checkpoint()


def land_slices(ranked, landing, which):
    for i in which:
        ranked.filter(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(f"{landing}/part={i}")


def quote_stream(spark, landing):
    return spark.readStream.schema(QUOTE_DDL).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(landing)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_monthly_change_stream_equals_batch(spark, sf001, tmp_path):
    quotes = spark.read.parquet(f"{sf001}/quotes.parquet")
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    cut = slices(quotes, "quote_id")
    land_slices(cut, landing, [0, 1])
    monthly_change.start(quote_stream(spark, landing), root, ckpt).awaitTermination()
    land_slices(cut, landing, [2, 3])  # a restart picks up the rest
    monthly_change.start(quote_stream(spark, landing), root, ckpt).awaitTermination()
    assert rows(monthly_change.current_changes(spark, root)) == rows(jobs.monthly_price_change(spark, sf001))


def test_late_quote_updates_old_month(spark, folder, tmp_path):
    from conftest import quote_rows, write_table
    early = quote_rows([("soja", "A - MT", "2024-01-10", "100.00"), ("soja", "A - MT", "2024-02-10", "110.00")])
    late = [(3, "soja", "A - MT", early[0][3], early[0][4] * 3, "saca", None)]  # arrives last, for January
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(early, QUOTE_DDL).coalesce(1).write.parquet(f"{landing}/part=0")
    monthly_change.start(quote_stream(spark, landing), root, ckpt).awaitTermination()
    spark.createDataFrame(late, QUOTE_DDL).coalesce(1).write.parquet(f"{landing}/part=1")
    monthly_change.start(quote_stream(spark, landing), root, ckpt).awaitTermination()
    got = {r["month"].month: r for r in monthly_change.current_changes(spark, root).collect()}
    assert float(got[1]["avg_price"]) == 200.0 and got[2]["change_pct"] == -45.0


def brute_force_flags(quotes):
    import math
    seen, out = {}, []
    for q in sorted(quotes, key=lambda r: r["quote_id"]):
        xs = seen.setdefault(q["product"], [])
        n = len(xs)
        mean = sum(xs) / n if n else None
        sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1)) if n > 1 else None
        p = float(q["price"])
        label = None
        if p < 0:
            label = "preco_negativo"
        elif sd is not None and p > mean + 3 * sd:
            label = "outlier_acima_3sigma"
        elif sd is not None and p < max(mean - 3 * sd, 0.0):
            label = "outlier_abaixo_3sigma"
        if label:
            out.append((q["quote_id"], label, n))
        if p > 0:
            xs.append(p)
    return sorted(out)


def test_ingest_stream_appends_once(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_quotes.parquet")
    base_quotes = f"{sf001}/quotes.parquet"
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "file_name string, file_pos int, record string"

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)
    cut = slices(raw, "file_name")
    land_slices(cut, landing, [0, 1])
    ingest.start(stream(), base_quotes, root, ckpt).awaitTermination()
    ingest.start(stream(), base_quotes, root, ckpt).awaitTermination()  # restart with nothing new
    land_slices(cut, landing, [2, 3])
    ingest.start(stream(), base_quotes, root, ckpt).awaitTermination()
    appended = ingest.appended_quotes(spark, root)
    keys = ["product", "region", "ref_date", "price"]
    quotes = spark.read.parquet(base_quotes)
    clean = cleaning.clean_quotes(raw).filter("product IS NOT NULL")
    expected = clean.join(quotes, [clean[c].eqNullSafe(quotes[c]) for c in keys], "left_anti") \
        .select(*keys, "unit", "collected_at")
    assert rows(appended.drop("quote_id")) == rows(expected)
    assert appended.select("quote_id").distinct().count() == appended.count()
    assert appended.agg(F.min("quote_id")).first()[0] > quotes.agg(F.max("quote_id")).first()[0]
    assert ingest.quarantined(spark, root).count() == cleaning.quarantine_raw_records(raw).count()
