"""Raw-to-curated: landed records are cleaned once, published as a processed
snapshot (Parquet and CSV under the run stamp), summarised from the published
copy into the curated CSV, and audited per landed file.

Layout under the output root::

    <root>/processed/...        snapshots (see safra.sources.snapshots)
    <root>/curated/price_summary   summary CSV with a header
    <root>/audit/<stamp>        cleaning audit table (Parquet)
    <root>/quarantine/<stamp>   records that cannot become quotes, with the reason
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safra.llm.tables import stored
from safra.operators.aggregates import summarise
from safra.operators.cleaning import cleaning_audit, clean_quotes, priced_records, quarantine_raw_records
from safra.schemas import SUMMARY
from safra.session import checkpoint_root
from safra.sources.raw_json import read_landed_json_dir
from safra.sources.snapshots import read_snapshot, write_snapshot
from safra.sources.summary_csv import read_summary_csv, write_summary_csv


def processed_root(root: str) -> str:
    return f"{root.rstrip('/')}/processed"


def summary_path(root: str) -> str:
    return f"{root.rstrip('/')}/curated/price_summary"


def audit_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/audit/{snapshot_id}"


def quarantine_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/quarantine/{snapshot_id}"


def raw_to_curated(raw: DataFrame, root: str, snapshot_id: str) -> DataFrame:
    """Clean ``raw`` into snapshot ``snapshot_id`` and refresh the curated summary.

    Returns the summary as written; when cleaning yields no rows nothing is
    written and no rows are returned.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    raw = stored(priced_records(raw), "priced_records")
    clean = clean_quotes(raw).checkpoint(eager=True)
    if clean.isEmpty():
        return spark.createDataFrame([], SUMMARY)
    write_snapshot(clean, processed_root(root), snapshot_id)
    cleaning_audit(raw, kept=clean).write.mode("errorifexists").parquet(audit_path(root, snapshot_id))
    quarantine_raw_records(raw).write.mode("errorifexists").parquet(quarantine_path(root, snapshot_id))
    published = read_snapshot(spark, processed_root(root), snapshot_id)
    write_summary_csv(summarise(published), summary_path(root))
    return read_summary_csv(spark, summary_path(root))


def curate_landed_files(spark: SparkSession, folder: str, root: str, snapshot_id: str) -> DataFrame:
    """Curate every ``.json`` file in ``folder``, whoever landed it: arrays of records and files with one record a line.

    Writes and returns what :func:`raw_to_curated` does. A folder without such files writes and returns nothing.
    """
    return raw_to_curated(read_landed_json_dir(spark, folder), root, snapshot_id)
