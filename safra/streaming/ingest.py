"""Streaming ingest of landed raw records into the quote table, exactly once.

Landed rows (file_name, file_pos, record) arrive under a fixed schema. Each
micro-batch quarantines records that cannot become quotes, cleans and
deduplicates the rest (first landed occurrence wins), drops keys the quote
table already holds (including rows appended by earlier batches), assigns new
ids above the current maximum and appends. Every write is a per-batch version,
so a batch replayed after a stop rewrites the same rows; lateness never drops
a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.tables import stored
from safra.operators.cleaning import clean_quotes, priced_records, quarantine_raw_records
from safra.operators.ids import with_dense_ids
from safra.operators.warehouse import new_quotes
from safra.schemas import QUOTE_COLUMNS, RAW_QUOTES
from safra.streaming import versions as v

QUOTE_SCHEMA = ("quote_id bigint, product string, region string, ref_date date, price decimal(12,2), "
                "unit string, collected_at timestamp_ntz")
QUARANTINE_SCHEMA = "file_name string, file_pos int, record string, reason string"


def raw_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed raw rows as a stream under the fixed raw schema, oldest files first."""
    return spark.readStream.schema(RAW_QUOTES).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(landing)


def existing_quotes(spark: SparkSession, base_quotes: str, root: str, batch_id: int | None = None) -> DataFrame:
    """The quote table as it stood before ``batch_id``: the base table plus earlier appended batches."""
    base = spark.read.parquet(base_quotes).select(*QUOTE_COLUMNS)
    ids = [i for i in v.versions(spark, f"{root}/appended") if batch_id is None or i < batch_id]
    if not ids:
        return base
    appended = spark.read.schema(QUOTE_SCHEMA).parquet(*[v.version_path(f"{root}/appended", i) for i in ids])
    return base.unionByName(appended)


def _max_id_before(spark: SparkSession, base_quotes: str, root: str, batch_id: int) -> int:
    """Greatest quote id before ``batch_id``, kept as a one-row version per batch (one base scan in all)."""
    prev = v.latest_before(spark, f"{root}/max_id", batch_id)
    if prev is not None:
        return v.read_version(spark, f"{root}/max_id", prev).first()["max_id"]
    return spark.read.parquet(base_quotes).agg(F.max("quote_id")).first()[0] or 0


def ingest_batch(batch: DataFrame, batch_id: int, base_quotes: str, root: str) -> None:
    spark = batch.sparkSession
    raw = stored(priced_records(batch.select("file_name", "file_pos", "record")), "priced_records")
    v.write_version(quarantine_raw_records(raw), f"{root}/quarantine", batch_id)
    clean = clean_quotes(raw).filter(F.col("product").isNotNull()).drop("file_name", "file_pos") \
        .checkpoint(eager=True)
    fresh = new_quotes(clean, existing_quotes(spark, base_quotes, root, batch_id))
    max_id = _max_id_before(spark, base_quotes, root, batch_id)
    rows = with_dense_ids(fresh, "quote_id", max_id).select(*QUOTE_COLUMNS)
    v.write_version(rows, f"{root}/appended", batch_id)
    new_max = v.read_version(spark, f"{root}/appended", batch_id).agg(F.max("quote_id")).first()[0]
    v.write_version(spark.createDataFrame([(max(max_id, new_max or 0),)], "max_id bigint"),
                    f"{root}/max_id", batch_id)


def start(raw: DataFrame, base_quotes: str, root: str, checkpoint: str, available_now: bool = True):
    writer = raw.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, base_quotes, root)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def appended_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every quote the stream has appended so far."""
    return v.read_all_versions(spark, f"{root}/appended", QUOTE_SCHEMA)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return v.read_all_versions(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
