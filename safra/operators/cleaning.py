"""Cleaning landed raw records into quotes.

Each step is a projection of built-in expressions over the parsed records, so
cleaning is one narrow stage; only deduplication shuffles, and it combines
map-side (a key repeated in many files collapses before the exchange).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra.functions.dates import clean_date_text, iso_date_text, trimmed_date
from safra.functions.prices import clean_price_text, infer_unit, json_number, json_string
from safra.functions.text import clean_product, clean_region, unicode_trim
from safra.sources.raw_json import evaluated_once, field, parse_records, record_fields, typed_fields

KEY = ["product", "region", "ref_date", "price"]


def priced_records(raw: DataFrame) -> DataFrame:
    """Every landed row with its typed fields and cleaned price, invalid records included (``is_object`` is false).

    Jobs that clean, audit and quarantine the same rows store this first, as taking fields from the records costs most.
    Rows that have these columns already are returned as they are.
    """
    if {"is_object", "price"} <= set(raw.columns):
        return raw
    fields = record_fields(parse_records(raw))
    return evaluated_once(fields, price=_price(fields)).drop("price_number", "price_text")


def _parsed(raw: DataFrame) -> DataFrame:
    return parse_records(raw).filter("is_object")


def _fields(raw: DataFrame) -> DataFrame:
    return typed_fields(parse_records(raw))


def _price(f: DataFrame):
    return F.coalesce(F.col("price_number"), clean_price_text(F.col("price_text")))


def clean_prices(raw: DataFrame) -> DataFrame:
    """Landed prices (numbers or Brazilian text) as ``decimal(12,2)``, one row per valid record."""
    f = _fields(raw)
    return f.select("file_name", "file_pos", _price(f).alias("price"))


def infer_units(raw: DataFrame) -> DataFrame:
    """Unit named by the suffix of text prices, for records whose price is text."""
    f = _fields(raw)
    return f.filter(F.col("price_text").isNotNull()).select(
        "file_name", "file_pos", "price_text", infer_unit(F.col("price_text")).alias("unit"))


def clean_dates(raw: DataFrame) -> DataFrame:
    """Reference-date text parsed from the mixed bulletin formats, one row per valid record."""
    return _fields(raw).select("file_name", "file_pos",
                               clean_date_text(F.col("data_referencia")).alias("ref_date"))


def clean_regions(raw: DataFrame) -> DataFrame:
    """Standardised region names, one row per valid record."""
    return _fields(raw).select("file_name", "file_pos", clean_region(F.col("regiao")).alias("region"))


def clean_products(raw: DataFrame) -> DataFrame:
    """Standardised product names, one row per valid record."""
    return _fields(raw).select("file_name", "file_pos", clean_product(F.col("produto")).alias("product"))


def cleaned_records(raw: DataFrame) -> DataFrame:
    """Every valid record with all cleaned columns (price may still be null)."""
    valid = priced_records(raw).filter("is_object").withColumnRenamed("price", "amount")
    f = evaluated_once(valid, date_text=unicode_trim(F.col("data_referencia")))  # tested for each date format
    return evaluated_once(
        f, product=clean_product(F.col("produto")), region=clean_region(F.col("regiao")), ref_date=trimmed_date(F.col("date_text")),
        price=F.col("amount"), unit=F.col("unidade"), collected_at=iso_date_time(F.col("data_coleta"))) \
        .select("file_name", "file_pos", "product", "region", "ref_date", "price", "unit", "collected_at")


def iso_date_time(text: Column) -> Column:
    """An ISO date-time without a zone; anything else, dates alone included, is null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"), text.try_cast("timestamp_ntz"))


def drop_missing_prices(raw: DataFrame) -> DataFrame:
    """Valid records whose price cleans to a value; null dates, regions and products stay."""
    return cleaned_records(raw).filter(F.col("price").isNotNull()).select("file_name", "file_pos", "price")


def first_per_key(df: DataFrame, key: list[str], order: list[str], rest: list[str]) -> DataFrame:
    """One row per ``key`` (nulls equal): the first by ``order``, carrying ``rest``.

    A ``min`` over a struct led by the order columns is an ordinary aggregate,
    so it is combined map-side before the shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return df.groupBy(*key).agg(first).select(*[F.col(f"_first.{c}") for c in order], *key,
                                              *[F.col(f"_first.{c}") for c in rest])


def dedup_quotes(raw: DataFrame) -> DataFrame:
    """Priced records deduplicated on (product, region, date, price), first landed occurrence kept."""
    priced = cleaned_records(raw).filter(F.col("price").isNotNull())
    return first_per_key(priced, KEY, ["file_name", "file_pos"], [])


def clean_quotes(raw: DataFrame) -> DataFrame:
    """Clean, priced, deduplicated quotes with the file position of the kept record."""
    priced = cleaned_records(raw).filter(F.col("price").isNotNull())
    out = first_per_key(priced, KEY, ["file_name", "file_pos"], ["unit", "collected_at"])
    return out.select("file_name", "file_pos", *KEY, "unit", "collected_at")


def cleaning_audit(raw: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Per landed file: rows read, parsed, priced and kept by cleaning, plus a totals row.

    ``kept`` is the :func:`clean_quotes` output when the caller already has it.
    """
    per_file = priced_records(raw).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if("is_object").alias("rows_parsed"),
        F.count_if(F.col("is_object") & F.col("price").isNotNull()).alias("rows_priced"))
    kept = kept if kept is not None else clean_quotes(raw)
    kept_per_file = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_kept"))
    files = per_file.join(kept_per_file, "file_name", "left") \
        .withColumn("rows_kept", F.coalesce(F.col("rows_kept"), F.lit(0)).cast("bigint"))
    cols = ["rows_in", "rows_parsed", "rows_priced", "rows_kept"]
    totals = files.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]) \
        .select(F.lit(None).cast("string").alias("file_name"), *cols)
    out = files.select("file_name", *cols).unionByName(totals)
    return out.withColumn("rows_removed", F.col("rows_in") - F.col("rows_kept"))


def coerce_types(raw: DataFrame) -> DataFrame:
    """Lenient typing: JSON numbers or plain numeric text as price, strict ISO text as date; failures dropped."""
    text = unicode_trim(json_string(F.col("v"), "$.preco"))
    plain = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))
    price = F.coalesce(json_number(F.col("v"), "$.preco"), plain)
    out = _parsed(raw).select("file_name", "file_pos", price.alias("price"),
                              iso_date_text(field("data_referencia")).alias("ref_date"))
    return out.filter(F.col("price").isNotNull() & F.col("ref_date").isNotNull())


# Reasons a landed record cannot become a quote, in the order they are tested.
INVALID_JSON = "invalid_json"
MISSING_PRICE = "missing_price"
MISSING_PRODUCT = "missing_product"


def quarantine_raw_records(raw: DataFrame) -> DataFrame:
    """Landed rows that cannot become a quote, with the first failing reason; repeats kept."""
    product = F.col("produto")
    reason = (F.when(~F.col("is_object"), F.lit(INVALID_JSON))
              .when(F.col("price").isNull(), F.lit(MISSING_PRICE))
              .when(product.isNull() | (unicode_trim(product) == ""), F.lit(MISSING_PRODUCT)))
    return priced_records(raw).withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("file_name", "file_pos", "record", "reason")


# Expected results as DuckDB SQL over raw_quotes, for tests of the cleaning steps above.
# Leading/trailing Unicode white space, as a regular-expression class.
_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_PARSED_SQL = r"""
WITH objects AS (
  SELECT file_name, file_pos, record FROM raw_quotes
  WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END),
fields AS (
  SELECT file_name, file_pos, record,
         CASE WHEN json_type(record, '$.produto') = 'VARCHAR' THEN json_extract_string(record, '$.produto') END AS produto,
         CASE WHEN json_type(record, '$.regiao') = 'VARCHAR' THEN json_extract_string(record, '$.regiao') END AS regiao,
         CASE WHEN json_type(record, '$.data_referencia') = 'VARCHAR'
              THEN json_extract_string(record, '$.data_referencia') END AS data_referencia,
         CASE WHEN json_type(record, '$.unidade') = 'VARCHAR' THEN json_extract_string(record, '$.unidade') END AS unidade,
         CASE WHEN json_type(record, '$.data_coleta') = 'VARCHAR'
              THEN json_extract_string(record, '$.data_coleta') END AS data_coleta,
         json_type(record, '$.preco') AS preco_type, json_extract_string(record, '$.preco') AS preco_raw
  FROM objects),
prices AS (
  SELECT *, regexp_replace(preco_raw, '[^0-9.,]', '', 'g') AS kept FROM fields),
normalised AS (
  SELECT *, CASE WHEN contains(kept, '.') AND contains(kept, ',') THEN replace(replace(kept, '.', ''), ',', '.')
                 WHEN contains(kept, ',') THEN replace(kept, ',', '.') ELSE kept END AS plain,
            regexp_replace(data_referencia, '^WS+|WS+$', '', 'g') AS dt
  FROM prices),
cleaned AS (
  SELECT file_name, file_pos, record, unidade AS unit,
         CASE WHEN produto IS NULL OR produto = '' THEN NULL
              ELSE lower(regexp_replace(produto, '^WS+|WS+$', '', 'g')) END AS product,
         CASE WHEN regiao IS NULL OR regiao = '' THEN NULL
              ELSE replace(replace(replace(upper(regexp_replace(regiao, '^WS+|WS+$', '', 'g')),
                   'Ã£', 'Ã'), 'Ã©', 'É'), 'Ã§', 'Ç') END AS region,
         CASE WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN TRY_CAST(split_part(dt, '/', 3) || '-' || lpad(split_part(dt, '/', 2), 2, '0') || '-'
                              || lpad(split_part(dt, '/', 1), 2, '0') AS DATE)
              WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(split_part(dt, '-', 1) || '-' || lpad(split_part(dt, '-', 2), 2, '0') || '-'
                              || lpad(split_part(dt, '-', 3), 2, '0') AS DATE)
              WHEN regexp_full_match(dt, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN TRY_CAST(split_part(dt, '-', 3) || '-' || lpad(split_part(dt, '-', 2), 2, '0') || '-'
                              || lpad(split_part(dt, '-', 1), 2, '0') AS DATE)
              WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{4}')
                THEN TRY_CAST(split_part(dt, '/', 2) || '-' || lpad(split_part(dt, '/', 1), 2, '0') || '-01' AS DATE)
         END AS ref_date,
         CASE WHEN preco_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(preco_raw AS DECIMAL(12,2))
              WHEN preco_type = 'VARCHAR' AND regexp_full_match(plain, '[0-9]+\.?[0-9]*|\.[0-9]+')
                THEN TRY_CAST(plain AS DECIMAL(12,2)) END AS price,
         TRY_CAST(data_coleta AS TIMESTAMP) AS collected_at,
         preco_type, preco_raw, produto, data_referencia
  FROM normalised)
""".replace("WS", _WS)

CLEAN_PRICES_SQL = _PARSED_SQL + "SELECT file_name, file_pos, price FROM cleaned"

CLEAN_DATES_SQL = _PARSED_SQL + "SELECT file_name, file_pos, ref_date FROM cleaned"

CLEAN_REGIONS_SQL = _PARSED_SQL + "SELECT file_name, file_pos, region FROM cleaned"

CLEAN_PRODUCTS_SQL = _PARSED_SQL + "SELECT file_name, file_pos, product FROM cleaned"

INFER_UNITS_SQL = _PARSED_SQL + """
SELECT file_name, file_pos, preco_raw AS price_text,
       CASE WHEN contains(lower(preco_raw), '/sc') THEN 'saca' WHEN contains(lower(preco_raw), '/kg') THEN 'kg'
            WHEN contains(lower(preco_raw), '/t') THEN 'tonelada' ELSE 'saca' END AS unit
FROM cleaned WHERE preco_type = 'VARCHAR'
"""

DROP_MISSING_PRICES_SQL = _PARSED_SQL + "SELECT file_name, file_pos, price FROM cleaned WHERE price IS NOT NULL"

CLEAN_QUOTES_SQL = _PARSED_SQL + """
SELECT file_name, file_pos, product, region, ref_date, price, unit, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product, region, ref_date, price ORDER BY file_name, file_pos) AS rn
  FROM cleaned WHERE price IS NOT NULL) WHERE rn = 1
"""

DEDUP_QUOTES_SQL = _PARSED_SQL + """
SELECT file_name, file_pos, product, region, ref_date, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product, region, ref_date, price ORDER BY file_name, file_pos) AS rn
  FROM cleaned WHERE price IS NOT NULL) WHERE rn = 1
"""

READ_RAW_JSON_SQL = _PARSED_SQL + """
SELECT file_name, file_pos, produto, regiao, data_referencia,
       CASE WHEN preco_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(preco_raw AS DOUBLE) END
         AS price_number,
       CASE WHEN preco_type = 'VARCHAR' THEN preco_raw END AS price_text, unidade, data_coleta
FROM fields
"""

COERCE_TYPES_SQL = _PARSED_SQL + r"""
SELECT file_name, file_pos, price, ref_date FROM (
  SELECT file_name, file_pos,
         CASE WHEN preco_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(preco_raw AS DOUBLE)
              WHEN preco_type = 'VARCHAR'
                   AND regexp_full_match(regexp_replace(preco_raw, '^WS+|WS+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(preco_raw, '^WS+|WS+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(regexp_replace(data_referencia, '^WS+|WS+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(regexp_replace(data_referencia, '^WS+|WS+$', '', 'g') AS DATE) END AS ref_date
  FROM cleaned) WHERE price IS NOT NULL AND ref_date IS NOT NULL
""".replace("WS", _WS)

QUARANTINE_RAW_RECORDS_SQL = _PARSED_SQL + r"""
SELECT r.file_name, r.file_pos, r.record,
       CASE WHEN c.file_name IS NULL THEN 'invalid_json'
            WHEN c.price IS NULL THEN 'missing_price'
            ELSE 'missing_product' END AS reason
FROM raw_quotes r
LEFT JOIN (SELECT DISTINCT file_name, file_pos, record, price, produto FROM cleaned) c
  ON c.file_name = r.file_name AND c.file_pos = r.file_pos AND c.record = r.record
WHERE c.file_name IS NULL OR c.price IS NULL
   OR c.produto IS NULL OR regexp_replace(c.produto, '^WS+|WS+$', '', 'g') = ''
""".replace("WS", _WS)

CLEANING_AUDIT_SQL = _PARSED_SQL + """,
kept AS (
  SELECT file_name, count(*) AS rows_kept FROM (
    SELECT *, row_number() OVER (PARTITION BY product, region, ref_date, price ORDER BY file_name, file_pos) AS rn
    FROM cleaned WHERE price IS NOT NULL) WHERE rn = 1 GROUP BY file_name),
parsed AS (
  SELECT file_name, count(*) AS rows_parsed, count(price) AS rows_priced FROM cleaned GROUP BY file_name),
files AS (
  SELECT r.file_name, count(*) AS rows_in FROM raw_quotes r GROUP BY r.file_name),
per_file AS (
  SELECT f.file_name, f.rows_in, coalesce(p.rows_parsed, 0) AS rows_parsed,
         coalesce(p.rows_priced, 0) AS rows_priced, coalesce(k.rows_kept, 0) AS rows_kept
  FROM files f LEFT JOIN parsed p USING (file_name) LEFT JOIN kept k USING (file_name))
SELECT file_name, rows_in, rows_parsed, rows_priced, rows_kept, rows_in - rows_kept AS rows_removed FROM per_file
UNION ALL
SELECT NULL, sum(rows_in), sum(rows_parsed), sum(rows_priced), sum(rows_kept), sum(rows_in) - sum(rows_kept)
FROM per_file
"""
