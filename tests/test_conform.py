"""Quotes matched to dimensions, on rows worked out by hand."""

from __future__ import annotations

from safra.operators.conform import conform_quotes, fold_text


def test_fold_text():
    assert fold_text("  Caf\u00c9\u00a0 \tEM  Gr\u00e3o ") == "cafe em grao"
    assert fold_text("\u2003") == "" and fold_text(None) is None


def test_conform_quotes(spark):
    products = spark.createDataFrame([(3, "caf\u00e9"), (2, "Cafe"), (1, "soja")], "product_id bigint, name string")
    regions = spark.createDataFrame([
        (9, "S\u00e3o Pedro", "SP"), (8, "SAO PEDRO", None), (7, "Bonito", "MS"), (6, "Bonito", "PE"),
        (5, "Serra", None), (4, "serra", None)], "region_id bigint, name string, state string")
    quotes = [
        (1, "CAFE ", "sao  pedro - sp", 2, 9), (2, "caf\u00e9", "S\u00c3O PEDRO", 2, 9), (3, "soja", "Bonito", 1, None),
        (4, "soja", "BONITO - pe", 1, 6), (5, "trigo", "Serra", None, 4), (6, None, None, None, None), (7, "soja", "  ", 1, None),
        (8, "soja", "Bonito - SP", 1, None), (9, "soja", "Nenhures", 1, None)]
    rows = spark.createDataFrame([q[:3] for q in quotes], "quote_id bigint, product string, region string")
    got = {r.quote_id: (r.product_id, r.region_id) for r in conform_quotes(rows, products, regions).collect()}
    assert got == {q[0]: q[3:] for q in quotes}
