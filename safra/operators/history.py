"""Views across processing runs and lake layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.operators.aggregates import latest_snapshot_rows
from safra.operators.cleaning import KEY

QUOTE = ["product", "region", "ref_date", "price", "unit", "collected_at"]


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """From which run to which each quote was held: one row per quote and unbroken stretch of runs.

    ``valid_to`` is the first run without it again, null if the latest run still has it.
    """
    in_order = Window.orderBy("valid_from")  # over the few runs only
    runs = snapshots.select(F.col("snapshot_id").alias("valid_from")).distinct() \
        .select("valid_from", F.row_number().over(in_order).alias("run"))
    numbered = snapshots.join(F.broadcast(runs), F.col("snapshot_id") == F.col("valid_from")).groupBy(*QUOTE, "run").agg(F.lit(1).alias("_one"))
    stretch = F.col("run") - F.row_number().over(Window.partitionBy(*QUOTE).orderBy("run"))
    held = numbered.withColumn("_stretch", stretch).groupBy(*QUOTE, "_stretch").agg(
        F.min("run").alias("run"), (F.max("run") + 1).alias("_end"), F.count(F.lit(1)).alias("n_runs"))
    ends = runs.select(F.col("run").alias("_end"), F.col("valid_from").alias("valid_to"))
    return held.join(F.broadcast(runs), "run").join(F.broadcast(ends), "_end", "left").select(*QUOTE, "valid_from", "valid_to", "n_runs")


def reconcile_layers(cleaned: DataFrame, snapshots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per product, the distinct quotes in the cleaned raw records, the latest snapshot and the warehouse, and those lost between them."""
    layers = {"raw": cleaned, "snapshot": latest_snapshot_rows(snapshots), "warehouse": quotes}
    tagged = None
    for layer, rows in layers.items():
        own = rows.select(*KEY, *[F.lit(layer == other).alias(other) for other in layers])
        tagged = own if tagged is None else tagged.unionByName(own)
    keys = tagged.groupBy(*KEY).agg(*[F.bool_or(layer).alias(layer) for layer in layers])
    return keys.groupBy("product").agg(
        *[F.count_if(layer).alias(f"n_{layer}") for layer in layers],
        F.count_if(F.col("raw") & ~F.col("snapshot")).alias("not_in_snapshot"),
        F.count_if(F.col("snapshot") & ~F.col("warehouse")).alias("not_in_warehouse"))


# Expected result as DuckDB SQL over the snapshot table.
SNAPSHOT_HISTORY_SQL = """
WITH runs AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS run FROM (SELECT DISTINCT snapshot_id FROM processed_snapshots)),
d AS (SELECT DISTINCT product, region, ref_date, price, unit, collected_at, run FROM processed_snapshots JOIN runs USING (snapshot_id)),
g AS (SELECT *, run - row_number() OVER (PARTITION BY product, region, ref_date, price, unit, collected_at ORDER BY run) AS stretch FROM d),
h AS (SELECT product, region, ref_date, price, unit, collected_at, min(run) AS a, max(run) + 1 AS b, count(*) AS n_runs FROM g
      GROUP BY product, region, ref_date, price, unit, collected_at, stretch)
SELECT product, region, ref_date, price, unit, collected_at, x.snapshot_id AS valid_from, y.snapshot_id AS valid_to, n_runs
FROM h JOIN runs x ON x.run = a LEFT JOIN runs y ON y.run = b
"""
