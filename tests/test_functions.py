"""Value cases of the cleaning, parsing and formatting expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from safra.functions.dates import clean_date_text
from safra.functions.decimals import mean_price, pct_change
from safra.functions.prices import clean_price_text, clean_price_variant, infer_unit
from safra.functions.regions import macro_region
from safra.functions.text import clean_product, clean_region, region_name, region_state


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize("text,expected", [
    ("1.234,56", Decimal("1234.56")), ("R$ 87,50/sc", Decimal("87.50")), ("R$ 123,45/sc", Decimal("123.45")),
    ("87,50", Decimal("87.50")), ("", None), ("n/d", None), ("-5,00", Decimal("5.00")),
    ("1.234", Decimal("1.23")), ("1,234.56", Decimal("1.23")), ("1.2.3", None), ("1.005", Decimal("1.01")),
    ("abc", None), (".", None), ("99999999999,99", None),
])
def test_clean_price_text(spark, text, expected):
    assert one_col(spark, [text], clean_price_text) == [expected]


@pytest.mark.parametrize("record,expected", [
    ('{"preco": 125.456}', Decimal("125.46")), ('{"preco": 100}', Decimal("100.00")),
    ('{"preco": null}', None), ('{"preco": -5}', Decimal("-5.00")), ('{"x": 1}', None),
    ('{"preco": true}', None), ('{"preco": "R$ 1.234,56/sc"}', Decimal("1234.56")),
    ('{"preco": 12345678901234.5}', None), ('{"preco": 0.125}', Decimal("0.13")),
])
def test_clean_price_variant(spark, record, expected):
    assert one_col(spark, [record], lambda c: clean_price_variant(F.try_parse_json(c))) == [expected]


@pytest.mark.parametrize("text,unit", [
    ("R$ 100,00/sc", "saca"), ("50,00/kg", "kg"), ("2.500,00/t", "tonelada"), ("100,00", "saca"),
    ("10/TONELADA", "tonelada"), ("5/KG e /sc", "saca"),
])
def test_infer_unit(spark, text, unit):
    assert one_col(spark, [text], infer_unit) == [unit]


@pytest.mark.parametrize("text,expected", [
    ("15/03/2024", dt.date(2024, 3, 15)), ("2024-03-15", dt.date(2024, 3, 15)),
    ("15-03-2024", dt.date(2024, 3, 15)), ("03/2024", dt.date(2024, 3, 1)), ("5/3/2024", dt.date(2024, 3, 5)),
    (" 15/03/2024\t", dt.date(2024, 3, 15)), ("31/02/2024", None), ("15/03/24", None), ("s/d", None),
    ("", None), (None, None), ("005/03/2024", None), ("13/2024", None),
])
def test_clean_date_text(spark, text, expected):
    assert one_col(spark, [text], clean_date_text) == [expected]


def test_clean_region(spark):
    # made-up place names in the mixed spellings of landed bulletins
    got = one_col(spark, ["mato grosso", " Goias\t", "MaranhÃ£o", "  ", None, "", "Ã©rica ", "São Paulo"],
                  clean_region)
    assert got == ["MATO GROSSO", "GOIAS", "MARANHÃO", "", None, None, "ÉRICA", "SÃO PAULO"]


def test_clean_product(spark):
    got = one_col(spark, ["SOJA", " Milho ", "CAFÉ", None, "", "   ", "boi  gordo"], clean_product)
    assert got == ["soja", "milho", "café", None, None, "", "boi  gordo"]


@pytest.mark.parametrize("region,name,state", [
    ("SORRISO - MT", "SORRISO", "MT"), ("GOIAS", "GOIAS", None), (None, None, None),
    ("A - B - SPX", "A - B", "SP"), ("X - ", "X", ""),
])
def test_split_region(spark, region, name, state):
    df = spark.createDataFrame([(region,)], "r string")
    row = df.select(region_name(F.col("r")), region_state(F.col("r"))).first()
    assert (row[0], row[1]) == (name, state)


def test_macro_region(spark):
    got = one_col(spark, ["MT", " sp ", "XX", None, "RS", "AM"], macro_region)
    assert got == ["Centro-Oeste", "Sudeste", None, None, "Sul", "Norte"]


def test_exact_mean_and_change(spark):
    # 128.175 is an exact tie: half-up gives 128.18; changes use the rounded means
    df = spark.createDataFrame([(13175 + 12460, 2)], "s bigint, n bigint")
    assert df.select(mean_price("s", "n")).first()[0] == Decimal("128.18")
    neg = spark.createDataFrame([(-25635, 2)], "s bigint, n bigint")
    assert neg.select(mean_price("s", "n")).first()[0] == Decimal("-128.18")
    pairs = spark.createDataFrame([(Decimal("117.10"), Decimal("122.90")), (Decimal("128.18"), Decimal("124.10")),
                                   (Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), None)],
                                  "a decimal(12,2), b decimal(12,2)")
    assert [r[0] for r in pairs.select(pct_change("a", "b")).collect()] == [-4.72, 3.29, None, None]
