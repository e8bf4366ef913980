"""Scanned quotes matched live to the fetched copies of their bulletin page.

Both arrive as streams. A scan waits for fetches of its URL until the watermark, which follows the slower stream, has passed its time by the allowed gap; then it is reported
without a page and forgotten. Fetches are forgotten in the same way, so the state holds about two gaps' worth of rows. The file sink writes each row once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCANS = "scan_id bigint, url string, scanned_at timestamp_ntz"
PAGES = "page_id bigint, url string, fetched_at timestamp_ntz"
MATCHES = "scan_id bigint, url string, scanned_at timestamp_ntz, page_id bigint, fetched_at timestamp_ntz"


def _instant(time: Column) -> Column:
    """A time without zone as a point in time, the same in every session: watermarks need one."""
    return F.concat(time.cast("string"), F.lit("Z")).cast("timestamp")


def match_scans_to_pages(scans: DataFrame, pages: DataFrame, hours: int = 24, late: str = "1 hour") -> DataFrame:
    """Each scan with every fetch of its URL at most ``hours`` before or after it, or once without a page.

    Each stream may bring rows up to ``late`` behind its newest one; it may run ahead of the other as far as it likes.
    """
    scans = scans.select("scan_id", "url", "scanned_at", _instant(F.col("scanned_at")).alias("scan_time")).withWatermark("scan_time", late)
    pages = pages.select("page_id", F.col("url").alias("page_url"), "fetched_at", _instant(F.col("fetched_at")).alias("fetch_time")).withWatermark("fetch_time", late)
    near = F.expr(f"url = page_url AND fetch_time >= scan_time - INTERVAL {hours} HOURS AND fetch_time <= scan_time + INTERVAL {hours} HOURS")
    return scans.join(pages, near, "left_outer").select("scan_id", "url", "scanned_at", "page_id", "fetched_at")


def start(scans: DataFrame, pages: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Write the matches below ``root`` as they become known."""
    writer = match_scans_to_pages(scans, pages).writeStream.format("parquet").outputMode("append").option("path", f"{root}/matches").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def final_matches(spark: SparkSession, root: str, scans: DataFrame) -> DataFrame:
    """All matches once both streams have ended: those written, and the scans that were still waiting, without a page.

    ``scans`` is the whole table that was streamed.
    """
    written = spark.read.schema(MATCHES).parquet(f"{root}/matches")
    waiting = scans.select("scan_id", "url", "scanned_at").join(written, "scan_id", "left_anti")
    return written.unionByName(waiting, allowMissingColumns=True)
