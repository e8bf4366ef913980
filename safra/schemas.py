"""Explicit schemas of the stored data sets."""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
VOLUME = T.DecimalType(14, 2)

QUOTE_COLUMNS = ["quote_id", "product", "region", "ref_date", "price", "unit", "collected_at"]
SNAPSHOT_COLUMNS = ["product", "region", "ref_date", "price", "unit", "collected_at"]
SUMMARY_COLUMNS = ["product", "region", "avg_price", "min_price", "max_price", "n_quotes"]
KEY_COLUMNS = ["product", "region", "ref_date", "price"]

QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("price", PRICE),
    T.StructField("unit", T.StringType()),
    T.StructField("collected_at", T.TimestampNTZType()),
])

SNAPSHOT = T.StructType([f for f in QUOTES.fields if f.name != "quote_id"])

SUMMARY = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("avg_price", PRICE),
    T.StructField("min_price", PRICE),
    T.StructField("max_price", PRICE),
    T.StructField("n_quotes", T.LongType()),
])

RAW_QUOTES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_pos", T.IntegerType()),
    T.StructField("record", T.StringType()),
])
