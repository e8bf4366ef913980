"""Name cleaning expressions for products and regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, no-break spaces, ...
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Mis-decoded accents (UTF-8 bytes read as Latin-1) repaired after upper-casing,
# as (wrong, right) pairs.
REGION_REPAIRS = [("Ã£", "Ã"), ("Ã©", "É"), ("Ã§", "Ç")]


def unicode_trim(c: Column) -> Column:
    """Strip Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_product(c: Column) -> Column:
    """Trimmed lower-case product; null or empty input is null, blank gives ''."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")) \
        .otherwise(F.lower(unicode_trim(c)))


def clean_region(c: Column) -> Column:
    """Trimmed upper-case region with three mis-decoded accents repaired."""
    out = F.upper(unicode_trim(c))
    for wrong, right in REGION_REPAIRS:
        out = F.replace(out, F.lit(wrong), F.lit(right))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(out)


def region_name(region: Column) -> Column:
    """Town part of ``TOWN - UF``: left of the last ' - ', trimmed; else the whole text trimmed."""
    has_sep = region.contains(" - ")
    left = F.regexp_extract(region, r"(?s)^(.*) - (.*)$", 1)
    return F.when(region.isNull(), F.lit(None).cast("string")) \
        .when(has_sep, unicode_trim(left)).otherwise(unicode_trim(region))


def region_state(region: Column) -> Column:
    """State part of ``TOWN - UF``: first two characters right of the last ' - ', trimmed."""
    right = F.regexp_extract(region, r"(?s)^(.*) - (.*)$", 2)
    return F.when(region.contains(" - "), F.substring(unicode_trim(right), 1, 2)) \
        .otherwise(F.lit(None).cast("string"))
