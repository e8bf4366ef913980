"""Month-on-month price changes kept current over a stream of quotes.

A streaming aggregation keeps the exact (sum, count) of positive prices per
product and month in Spark's checkpointed state store; there is no watermark,
because a late quote for an old month must still update it (the state is
bounded by products x months, not by quotes). Each micro-batch merges the
updated months into a versioned monthly table, recomputes the changes and emits
every row that differs from the version before: also a later month whose previous
observed month is the one a late quote updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.functions.dates import month_start
from safra.functions.decimals import cents, mean_price
from safra.operators.trends import changes_from_monthly
from safra.streaming import versions as v

MONTHLY_SCHEMA = "product string, month date, _sum bigint, n_quotes bigint"
CHANGE_SCHEMA = ("product string, month date, avg_price decimal(12,2), n_quotes bigint, "
                 "prev_avg_price decimal(12,2), change_pct double")


def monthly_sums(quotes: DataFrame) -> DataFrame:
    """(product, month, exact sum, count) of dated positive-price quotes; works on streams too."""
    valid = quotes.filter((F.col("price") > 0) & F.col("ref_date").isNotNull())
    return valid.groupBy("product", month_start(F.col("ref_date")).alias("month")).agg(
        F.sum(cents(F.col("price"))).alias("_sum"), F.count(F.lit(1)).alias("n_quotes"))


def _changes(monthly: DataFrame) -> DataFrame:
    avg = monthly.select("product", "month", mean_price("_sum", "n_quotes").alias("avg_price"), "n_quotes")
    return changes_from_monthly(avg)


def merge_batch(updated: DataFrame, batch_id: int, root: str) -> None:
    """foreachBatch body: fold updated month totals in and publish the changes."""
    spark = updated.sparkSession
    monthly_root, changes_root, emitted_root = f"{root}/monthly", f"{root}/changes", f"{root}/emitted"
    updated = updated.select("product", "month", "_sum", "n_quotes").checkpoint(eager=True)
    prev = v.latest_before(spark, monthly_root, batch_id)
    if prev is None:
        merged = updated
    else:
        old = v.read_version(spark, monthly_root, prev)
        merged = old.join(updated.select("product", "month"), ["product", "month"], "left_anti") \
            .unionByName(updated)
    v.write_version(merged, monthly_root, batch_id)
    merged = v.read_version(spark, monthly_root, batch_id)
    changes = _changes(merged)
    v.write_version(changes, changes_root, batch_id)
    emitted = v.read_version(spark, changes_root, batch_id)
    before = v.latest_before(spark, changes_root, batch_id)
    if before is not None:
        emitted = emitted.exceptAll(v.read_version(spark, changes_root, before))
    v.write_version(emitted, emitted_root, batch_id)


def start(quotes_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the stream; returns the StreamingQuery."""
    writer = monthly_sums(quotes_stream).writeStream.outputMode("update") \
        .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, root)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_changes(spark, root: str) -> DataFrame:
    """The latest published change table (every product and month so far)."""
    last = v.latest_before(spark, f"{root}/changes")
    if last is None:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return v.read_version(spark, f"{root}/changes", last)
