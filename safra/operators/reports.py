"""Summaries formatted for people: Brazilian money text and dotted thousands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.functions.money import format_brl, format_count


def format_summary(summary: DataFrame) -> DataFrame:
    """Product-region summary with money as 'R$ 1.234,56' (null as '—') and counts as '12.345'."""
    return summary.select(
        "product", "region", format_brl(F.col("avg_price")).alias("avg_price"),
        format_brl(F.col("min_price")).alias("min_price"), format_brl(F.col("max_price")).alias("max_price"),
        format_count(F.col("n_quotes")).alias("n_quotes"))


# Expected result as DuckDB SQL over processed_snapshots, for tests of format_summary.
FORMAT_REPORT_SQL = """
WITH s AS (
  SELECT product, region,
         CAST(sign(sum(price)) * CAST((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(*))
              // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price,
         min(price) AS min_price, max(price) AS max_price, count(*) AS n_quotes
  FROM processed_snapshots
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM processed_snapshots)
    AND product IS NOT NULL AND region IS NOT NULL
  GROUP BY product, region)
SELECT product, region,
       coalesce('R$ ' || translate(printf('%,.2f', avg_price), ',.', '.,'), '—') AS avg_price,
       coalesce('R$ ' || translate(printf('%,.2f', min_price), ',.', '.,'), '—') AS min_price,
       coalesce('R$ ' || translate(printf('%,.2f', max_price), ',.', '.,'), '—') AS max_price,
       replace(printf('%,d', n_quotes), ',', '.') AS n_quotes
FROM s
"""
