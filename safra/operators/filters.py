"""Row filters over the quote table: validity, trailing year and the dashboard filters.

All are plain predicates, so Spark pushes them into the Parquet scan where the
column statistics allow it (prices and dates are min/max-pruned).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra.functions.dates import one_year_before


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def valid_quotes(quotes: DataFrame, require_date: bool = True) -> DataFrame:
    """Quotes usable for price analysis: positive price and, by default, a reference date."""
    cond = F.col("price") > 0
    if require_date:
        cond = cond & F.col("ref_date").isNotNull()
    return quotes.filter(cond)


def positive_prices(quotes: DataFrame) -> DataFrame:
    """Quotes with a positive price, any date."""
    return quotes.filter(F.col("price") > 0)


def trailing_year(quotes: DataFrame, as_of) -> DataFrame:
    """Quotes dated on or after the same day a year before ``as_of`` (no upper bound)."""
    return quotes.filter(F.col("ref_date") >= one_year_before(_date(as_of)))


def _literal_pattern(term: str) -> str:
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in term)


def search_quotes(quotes: DataFrame, term: str | None, literal: bool = False) -> DataFrame:
    """Quotes whose product or region contains a case-insensitive match of ``term``.

    ``term`` is a Java regular expression unless ``literal`` is set; matching
    folds case with Unicode rules but not accents. An empty term keeps all rows.
    """
    if not term:
        return quotes
    pattern = "(?iu)" + (_literal_pattern(term) if literal else term)
    product_hit = F.coalesce(F.col("product").rlike(pattern), F.lit(False))
    region_hit = F.coalesce(F.col("region").rlike(pattern), F.lit(False))
    return quotes.filter(product_hit | region_hit)


def filter_members(quotes: DataFrame, products: Sequence[str] | None = None,
                   regions: Sequence[str] | None = None) -> DataFrame:
    """Quotes whose product and region are in the given lists; an empty list keeps all."""
    out = quotes
    if products:
        out = out.filter(F.col("product").isin(list(products)))
    if regions:
        out = out.filter(F.col("region").isin(list(regions)))
    return out


def filter_period(quotes: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Quotes with ``date_from <= ref_date <= date_to``; applied only when both ends are given."""
    if date_from is None or date_to is None:
        return quotes
    return quotes.filter(F.col("ref_date").between(_date(date_from), _date(date_to)))


def dashboard_filter(quotes: DataFrame, term: str | None = None, literal: bool = False,
                     products: Sequence[str] | None = None, regions: Sequence[str] | None = None,
                     date_from=None, date_to=None) -> DataFrame:
    """The dashboard's combined filter: search, member lists and period, all ANDed."""
    out = search_quotes(quotes, term, literal)
    out = filter_members(out, products, regions)
    return filter_period(out, date_from, date_to)


def filter_domains(quotes: DataFrame) -> DataFrame:
    """Filter choices as (kind, value): distinct products and regions, first and last date."""
    # One scan: the table is reduced to its distinct pairs, with the dates they span, before anything else.
    found = quotes.groupBy("product", "region").agg(F.min("ref_date").alias("lo"), F.max("ref_date").alias("hi"))
    named = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"), F.lit(None).cast("date").alias("day")) for kind in ("product", "region")]
    dated = [F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("value"), F.col(day).alias("day")) for kind, day in (("first_date", "lo"), ("last_date", "hi"))]
    choices = found.select(F.inline(F.array(*named, *dated))).groupBy("kind", "value").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    day = F.date_format(F.when(F.col("kind") == "first_date", F.col("lo")).otherwise(F.col("hi")), "yyyy-MM-dd")
    return choices.select("kind", F.coalesce("value", day).alias("value")).where("value is not null").orderBy("kind", "value")


# Expected results as DuckDB SQL over the quote table, for tests of the filters above
# (with the dashboard's default parameter values).
READ_QUOTES_SQL = "SELECT * FROM quotes"

VALID_QUOTES_SQL = "SELECT * FROM quotes WHERE price > 0 AND ref_date IS NOT NULL"

TRAILING_YEAR_SQL = "SELECT * FROM quotes WHERE ref_date >= DATE '2026-12-31' - INTERVAL 1 YEAR"

SEARCH_QUOTES_SQL = """
SELECT * FROM quotes
WHERE coalesce(regexp_matches(product, '(?i)sul|soja'), false)
   OR coalesce(regexp_matches(region, '(?i)sul|soja'), false)
"""

FILTER_MEMBERS_SQL = """
SELECT * FROM quotes WHERE product IN ('soja', 'milho') AND region IN ('SERRA AZULINA - MT')
"""

FILTER_PERIOD_SQL = "SELECT * FROM quotes WHERE ref_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"

DASHBOARD_FILTER_SQL = """
SELECT * FROM quotes
WHERE (coalesce(regexp_matches(product, '(?i)sul|soja'), false)
       OR coalesce(regexp_matches(region, '(?i)sul|soja'), false))
  AND product IN ('soja', 'milho') AND region IN ('SERRA AZULINA - MT')
  AND ref_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

FILTER_DOMAINS_SQL = """
SELECT DISTINCT 'product' AS kind, product AS value FROM quotes WHERE product IS NOT NULL
UNION ALL
SELECT DISTINCT 'region', region FROM quotes WHERE region IS NOT NULL
UNION ALL
SELECT 'first_date', strftime(min(ref_date), '%Y-%m-%d') FROM quotes HAVING min(ref_date) IS NOT NULL
UNION ALL
SELECT 'last_date', strftime(max(ref_date), '%Y-%m-%d') FROM quotes HAVING max(ref_date) IS NOT NULL
"""
