"""Fetched pages: bytes decoded to text by the declared or detected charset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"


def page_encoding(content_type, body):
    """ISO-8859-1 when declared (any case), else UTF-8 if the bytes are valid UTF-8, else ISO-8859-1."""
    declared = F.coalesce(F.lower(content_type).contains("iso-8859-1"), F.lit(False))
    return F.when(declared, F.lit(LATIN1)).when(F.is_valid_utf8(body), F.lit(UTF8)).otherwise(F.lit(LATIN1))


def decode_pages(pages: DataFrame, keep=()) -> DataFrame:
    """(page_id, url, encoding, html) for every fetched page, plus ``keep`` columns; no row fails."""
    enc = page_encoding(F.col("content_type"), F.col("body"))
    text = F.when(enc == UTF8, F.decode(F.col("body"), UTF8)).otherwise(F.decode(F.col("body"), LATIN1))
    return pages.select("page_id", "url", enc.alias("encoding"), text.alias("html"), *keep)
