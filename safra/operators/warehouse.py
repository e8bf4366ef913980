"""Warehouse operators: natural-key merges, dimensions, the price fact,
constraint reports, snapshot differences and batch unions.

Natural keys compare null-safe.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.functions.text import region_name, region_state
from safra.operators.ids import with_dense_ids
from safra.operators.joins import bounded_small_side
from safra.schemas import KEY_COLUMNS
from safra.session import checkpoint_root
from safra.sources.snapshots import latest_snapshot


def new_quotes(snapshot: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distinct snapshot keys (non-null product and price) absent from ``quotes``, without ids.

    Unit and collection time come from the snapshot row that sorts first. The quote table is not shuffled
    while the snapshot's keys are few enough to broadcast, and only quotes from the snapshot's range of dates
    are read, as no others can share a key with it.
    """
    checkpoint_root(snapshot.sparkSession)
    found = bounded_small_side(snapshot.filter(F.col("product").isNotNull() & F.col("price").isNotNull())
                               .groupBy(*KEY_COLUMNS).agg(F.min(F.struct("collected_at", "unit")).alias("_rest")))
    first, last = found.agg(F.min("ref_date"), F.max("ref_date")).first()
    in_range = F.col("ref_date").isNull() if first is None else F.col("ref_date").isNull() | F.col("ref_date").between(first, last)
    old = quotes.filter(in_range).select([F.col(c).alias(f"_{c}") for c in KEY_COLUMNS])
    same_key = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY_COLUMNS])
    known = old.join(found.select(*KEY_COLUMNS), same_key, "left_semi").distinct()
    return found.join(known, same_key, "left_anti").select(
        *KEY_COLUMNS, F.col("_rest.unit").alias("unit"), F.col("_rest.collected_at").alias("collected_at"))


def extend_product_dim(snapshot: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """The product dimension plus products first seen in ``snapshot`` (``is_new`` marks them)."""
    names = snapshot.filter(F.col("product").isNotNull() & (F.col("product") != "")) \
        .groupBy(F.col("product").alias("name")).agg(F.min("unit").alias("unit"))
    existing = commodity_dim.select("name")
    fresh = names.join(existing, "name", "left_anti")
    max_id = commodity_dim.agg(F.max("product_id")).first()[0]
    fresh = with_dense_ids(fresh, "product_id", max_id or 0)
    old = commodity_dim.select("product_id", "name", "unit", F.lit(False).alias("is_new"))
    return old.unionByName(fresh.select("product_id", "name", "unit", F.lit(True).alias("is_new")))


def build_product_dim(snapshots: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    return extend_product_dim(latest_snapshot(snapshots), commodity_dim)


def _split_names(snapshot: DataFrame) -> DataFrame:
    """(region, name, state) of every region text in ``snapshot``.

    The distinct texts are materialised first, or Spark would leave out that step and split the text of every quote.
    """
    checkpoint_root(snapshot.sparkSession)
    texts = snapshot.select("region").filter(F.col("region") != "").distinct().checkpoint(eager=True)
    return texts.select("region", region_name(F.col("region")).alias("name"), region_state(F.col("region")).alias("state"))


def extend_region_dim(snapshot: DataFrame, region_dim: DataFrame) -> DataFrame:
    """The region dimension plus (town, state) pairs first seen in ``snapshot``."""
    regions = snapshot.select("region").filter(F.col("region").isNotNull() & (F.col("region") != "")).distinct()
    pairs = regions.select(region_name(F.col("region")).alias("name"),
                           region_state(F.col("region")).alias("state")).distinct()
    known = region_dim.select(F.col("name").alias("_n"), F.col("state").alias("_s"))
    cond = pairs["name"].eqNullSafe(known["_n"]) & pairs["state"].eqNullSafe(known["_s"])
    fresh = pairs.join(known, cond, "left_anti")
    max_id = region_dim.agg(F.max("region_id")).first()[0]
    fresh = with_dense_ids(fresh, "region_id", max_id or 0)
    old = region_dim.select("region_id", "name", "state", "macro_region", F.lit(False).alias("is_new"))
    return old.unionByName(fresh.select("region_id", "name", "state",
                                        F.lit(None).cast("string").alias("macro_region"),
                                        F.lit(True).alias("is_new")))


def build_region_dim(snapshots: DataFrame, region_dim: DataFrame) -> DataFrame:
    return extend_region_dim(latest_snapshot(snapshots), region_dim)


def price_fact(snapshot: DataFrame, product_dim: DataFrame, region_dim: DataFrame,
               source: str, loaded_at) -> DataFrame:
    """Fact rows of a snapshot: product and region keys looked up, undated rows left out.

    An unknown product drops the row; an unknown, null or empty region gives a
    null region key; several matching regions take the smallest id. One row
    per distinct (product_id, region_id, ref_date, price).
    """
    dated = snapshot.filter(F.col("ref_date").isNotNull())
    products = bounded_small_side(product_dim.groupBy(F.col("name").alias("product"))
                                  .agg(F.min("product_id").alias("product_id")))
    regions = bounded_small_side(region_dim.groupBy(F.col("name").alias("_n"), F.col("state").alias("_s"))
                                 .agg(F.min("region_id").alias("region_id")))
    names = _split_names(dated)
    same_region = names["name"].eqNullSafe(regions["_n"]) & names["state"].eqNullSafe(regions["_s"])
    region_ids = bounded_small_side(names.join(regions, same_region).select("region", "region_id"))
    looked = dated.join(products, "product").join(region_ids, "region", "left").select("product_id", "region_id", "ref_date", "price")
    return looked.distinct().select(
        "product_id", "region_id", "ref_date", "price", F.lit(None).cast("decimal(14,2)").alias("volume"),
        F.lit(source).alias("source"), F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))


def undated_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows without a reference date: reported, never loaded into the fact."""
    return snapshot.filter(F.col("ref_date").isNull())


def check_constraints(quotes: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Every row breaking a declared rule, as (table_name, rule, row_id)."""
    def rule(df, table, name, cond, id_col):
        return df.filter(cond).select(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                                      F.col(id_col).cast("bigint").alias("row_id"))

    q = quotes
    # Row-level rules in one scan: each quote yields the names of the rules it breaks.
    row_checks = F.array(
        F.when(F.char_length("product") > 100, F.lit("product_length")),
        F.when(F.char_length("region") > 150, F.lit("region_length")),
        F.when(F.char_length("unit") > 30, F.lit("unit_length")),
        F.when(F.col("ref_date").isNull(), F.lit("undated")))
    broken = q.select("quote_id", F.explode(F.filter(row_checks, lambda r: r.isNotNull())).alias("rule"))
    length_rules = [broken.select(F.lit("quotes").alias("table_name"), "rule",
                                  F.col("quote_id").cast("bigint").alias("row_id"))]
    full = q.filter(F.col("product").isNotNull() & F.col("region").isNotNull()
                    & F.col("ref_date").isNotNull() & F.col("price").isNotNull())
    dup_keys = full.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    dup_rows = full.join(bounded_small_side(dup_keys), KEY_COLUMNS, "left_semi")
    names = bounded_small_side(commodity_dim.select(F.col("name").alias("product")).distinct())
    unknown = q.filter(F.col("product").isNotNull()).join(names, "product", "left_anti")
    dup_names = commodity_dim.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    dim_named = region_dim.filter(F.col("state").isNotNull())
    dup_pairs = dim_named.groupBy("name", "state").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    parts = length_rules + [
        rule(dup_rows, "quotes", "duplicate_key", F.lit(True), "quote_id"),
        rule(unknown, "quotes", "unknown_product", F.lit(True), "quote_id"),
        rule(commodity_dim.join(dup_names, "name", "left_semi"), "commodity_dim", "duplicate_name",
             F.lit(True), "product_id"),
        rule(dim_named.join(dup_pairs, ["name", "state"], "left_semi"), "region_dim",
             "duplicate_name_state", F.lit(True), "region_id"),
        rule(region_dim, "region_dim", "state_length",
             F.col("state").isNotNull() & (F.char_length("state") != 2), "region_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Keys added or removed by the latest snapshot against the one before it."""
    # The two greatest stamps: at most two values reach the driver.
    top = [r[0] for r in snapshots.select("snapshot_id").distinct()
           .orderBy(F.desc("snapshot_id")).limit(2).collect()]
    if len(top) < 2:
        return snapshots.sparkSession.createDataFrame(
            [], "change string, product string, region string, ref_date date, price decimal(12,2)")
    latest, previous = top[0], top[1]
    two = snapshots.filter(F.col("snapshot_id").isin(latest, previous)).select(
        *KEY_COLUMNS, (F.col("snapshot_id") == latest).cast("int").alias("_in_latest"),
        (F.col("snapshot_id") == previous).cast("int").alias("_in_prev"))
    keys = two.groupBy(*KEY_COLUMNS).agg(F.max("_in_latest").alias("_l"), F.max("_in_prev").alias("_p"))
    change = F.when((F.col("_l") == 1) & (F.col("_p") == 0), "added") \
        .when((F.col("_l") == 0) & (F.col("_p") == 1), "removed")
    return keys.select(change.alias("change"), *KEY_COLUMNS).filter(F.col("change").isNotNull())


def union_batches(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Bag union of quote-shaped batches by column name, absent columns null."""
    out = quotes.unionByName(snapshots, allowMissingColumns=True)
    return out.select(F.col("quote_id").cast("bigint"), F.col("snapshot_id").cast("string"), "product",
                      "region", "ref_date", "price", "unit", "collected_at")


# Expected results as DuckDB SQL over the same tables, for tests of the operators above
# (queries whose new ids are open are checked on their other columns in the tests instead).
READ_LATEST_SNAPSHOT_SQL = """
SELECT product, region, ref_date, price, unit, collected_at FROM processed_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM processed_snapshots)
"""

SNAPSHOT_DIFF_SQL = """
WITH ids AS (SELECT DISTINCT snapshot_id FROM processed_snapshots ORDER BY snapshot_id DESC LIMIT 2),
latest AS (SELECT max(snapshot_id) AS s FROM ids),
previous AS (SELECT min(snapshot_id) AS s FROM ids HAVING count(*) = 2),
l AS (SELECT DISTINCT product, region, ref_date, price FROM processed_snapshots WHERE snapshot_id = (SELECT s FROM latest)),
p AS (SELECT DISTINCT product, region, ref_date, price FROM processed_snapshots WHERE snapshot_id = (SELECT s FROM previous))
SELECT 'added' AS change, * FROM (SELECT * FROM l EXCEPT SELECT * FROM p) WHERE (SELECT s FROM previous) IS NOT NULL
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM p EXCEPT SELECT * FROM l)
"""

UNION_BATCHES_SQL = """
SELECT quote_id, CAST(NULL AS VARCHAR) AS snapshot_id, product, region, ref_date, price, unit, collected_at FROM quotes
UNION ALL
SELECT CAST(NULL AS BIGINT), snapshot_id, product, region, ref_date, price, unit, collected_at FROM processed_snapshots
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'quotes' AS table_name, 'product_length' AS rule, quote_id AS row_id FROM quotes WHERE length(product) > 100
UNION ALL SELECT 'quotes', 'region_length', quote_id FROM quotes WHERE length(region) > 150
UNION ALL SELECT 'quotes', 'unit_length', quote_id FROM quotes WHERE length(unit) > 30
UNION ALL SELECT 'quotes', 'undated', quote_id FROM quotes WHERE ref_date IS NULL
UNION ALL SELECT 'quotes', 'duplicate_key', quote_id FROM (
  SELECT quote_id, count(*) OVER (PARTITION BY product, region, ref_date, price) AS n FROM quotes
  WHERE product IS NOT NULL AND region IS NOT NULL AND ref_date IS NOT NULL AND price IS NOT NULL) WHERE n > 1
UNION ALL SELECT 'quotes', 'unknown_product', quote_id FROM quotes
  WHERE product IS NOT NULL AND product NOT IN (SELECT name FROM commodity_dim)
UNION ALL SELECT 'commodity_dim', 'duplicate_name', product_id FROM (
  SELECT product_id, count(*) OVER (PARTITION BY name) AS n FROM commodity_dim) WHERE n > 1
UNION ALL SELECT 'region_dim', 'duplicate_name_state', region_id FROM (
  SELECT region_id, count(*) OVER (PARTITION BY name, state) AS n FROM region_dim WHERE state IS NOT NULL) WHERE n > 1
UNION ALL SELECT 'region_dim', 'state_length', region_id FROM region_dim WHERE state IS NOT NULL AND length(state) <> 2
"""
