"""Damaged records and pages, prices on bin edges, ties, and comparisons over markets and runs. All inputs are made up for these tests."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import QUOTE_DDL, assert_same_rows, quote_rows, write_table
from safra import jobs
from safra.functions.html import PAGE_STRUCTURE, PAGES_AT_ONCE, page_structure, parse_pages
from safra.operators import cleaning, distribution, history, market, pages as page_steps, rankings
from safra.sources import raw_json


def test_only_whole_objects_are_records(spark):
    good = ['{"produto": "soja", "preco": 1}', ' {"preco": 1, "preco": 2} ', '{"a": "}], x"}', "{}"]
    bad = ['{"preco": 1} lixo', '{"preco": 1}}', '{"preco": 1},{"preco": 2}', '{"preco": 1}],[{"preco": 1}', '{"preco": 1', "[1]", "5", "", None]
    rows = spark.createDataFrame([("f", i, r) for i, r in enumerate(good + bad)], "file_name string, file_pos int, record string")
    got = {r.file_pos: r for r in raw_json.read_raw_json(rows).collect()}
    assert sorted(got) == list(range(len(good)))
    assert got[1].price_number == 2


def test_landed_arrays_are_split_and_damage_is_kept(spark, tmp_path):
    record = {"produto": "soja", "preco": 1.5, "observacao": "x, ] \" " * 3}
    (tmp_path / "whole.json").write_text(json.dumps([record] * 25_000, indent=1))
    (tmp_path / "cut.json").write_text(json.dumps([record] * 5)[:-40])
    (tmp_path / "lines.json").write_text("\n".join([json.dumps(record), "", "{broken"]))
    landed = raw_json.read_landed_json_dir(spark, str(tmp_path))
    parsed = raw_json.parse_records(landed).groupBy("file_name").agg({"*": "count", "is_object": "count_if"}).collect()
    assert {r[0]: sorted(r[1:]) for r in parsed} == {"whole.json": [25_000, 25_000], "cut.json": [4, 5], "lines.json": [1, 2]}


def test_collected_at_needs_date_and_time(spark):
    times = ["2024-05-06T07:08:09", "2024-05-06 07:08", "2024", "2024-05-06", "2024-05-06T07:08:09-03:00", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] is not None for r in rows.select(cleaning.iso_date_time(rows.t)).collect()] == [True, True, False, False, False, False]


def test_page_text_depth_and_spans():
    page = page_structure("<table><caption>Preço < 10</caption><tr><th colspan='99999999999'>a<!-- x --> b</th></tr></table>" + "<p>x <a href='u'>l</a>" * 3000)
    assert page["tables"][0]["caption"] == "Preço < 10"
    assert page["tables"][0]["header_cells"] == [{"text": "ab", "span": 1000}]
    assert len(page["anchors"]) == 3000
    assert page_structure("<div>" * 5000 + "<a href='u'>deep</a>")["anchors"] == [{"href": "u", "text": "deep"}]


def test_an_unclosed_link_ends_at_the_next():
    page = page_structure('<a href="/n.html">Noticias <a href="/y.html">soja</a> mais<![if x]><a href="/z.html">milho</a>')
    assert page["anchors"] == [{"href": "/n.html", "text": "Noticias"}, {"href": "/y.html", "text": "soja"}, {"href": "/z.html", "text": "milho"}]


def test_records_keep_unusual_line_breaks(spark, folder):
    texts = [f"SERRA{c}AZULINA - MT" for c in "\x85\u2028\u2029\x0b\x0c\x1c"]  # made up; JSON allows these inside a text or escapes them
    spark.createDataFrame([(t,) for t in texts], "regiao string").coalesce(1).write.json(f"{folder}/product=soja/run_id=1")
    landed = raw_json.read_landed_records(spark, folder).collect()
    assert sorted(r.regiao for r in landed) == sorted(texts)


def test_a_price_on_an_edge_belongs_to_the_upper_bin(spark):
    quotes = spark.createDataFrame(quote_rows([("soja", "A - MT", "2024-01-01", p) for p in ("1.00", "1.10", "1.20", "4.00")]), QUOTE_DDL)
    got = {r["bin"]: r for r in distribution.price_histogram(quotes).collect()}
    assert {b: r["n"] for b, r in got.items() if r["n"]} == {1: 1, 2: 1, 3: 1, 30: 1}
    assert got[3]["lower"] == pytest.approx(1.2)


def test_regions_with_the_same_prices_tie(spark):
    prices = ["0.10", "0.20", "0.30", "123456.78", "0.07"]
    rows = [("soja", "B - MT", "2024-01-01", p) for p in prices] + [("soja", "A - MT", "2024-01-01", p) for p in reversed(prices)]
    got = rankings.top_regions_by_price(spark.createDataFrame(quote_rows(rows), QUOTE_DDL), 1).collect()
    assert [r["region"] for r in got] == ["A - MT"]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", [("snapshot_history", history.SNAPSHOT_HISTORY_SQL), ("state_arbitrage", market.STATE_ARBITRAGE_SQL)])
def test_comparisons_match_reference_sql(spark, request, folder_name, name, sql):
    base = request.getfixturevalue(folder_name)
    assert_same_rows(getattr(jobs, name)(spark, base), sql, base)


def test_matched_index_ignores_regions_that_come_and_go(spark, folder):
    rows = [("soja", "A - MT", "2024-01-01", "100.00"), ("soja", "B - MT", "2024-01-02", "10.00"), ("soja", "A - MT", "2024-03-01", "110.00"),
            ("soja", "C - MT", "2024-03-01", "900.00"), ("soja", "D - MT", "2024-04-01", "1.00"), ("soja", None, "2024-04-01", "5.00")]
    write_table(spark, folder, "quotes", quote_rows(rows), QUOTE_DDL)
    got = sorted(jobs.matched_region_index(spark, folder).collect(), key=lambda r: r["month"])
    assert [r["n_regions"] for r in got] == [0, 1, 0]
    assert [r["price_index"] for r in got] == pytest.approx([100, 110, 110])


def test_volume_weights_and_shares(spark):
    trades = spark.createDataFrame([(1, 1, 1, "2024-01-05", "10", "3"), (2, 1, 1, "2024-01-06", "20", "1"), (3, 1, None, "2024-01-07", "30", "4"), (4, 1, 1, "2024-01-07", "5", "0")],
                                   "trade_id int, product_id int, region_id int, d string, p string, v string") \
        .selectExpr("trade_id", "product_id", "region_id", "date(d) ref_date", "cast(p as decimal(12,2)) price", "cast(v as decimal(14,2)) volume")
    products = spark.createDataFrame([(1, "soja")], "product_id int, name string")
    regions = spark.createDataFrame([(1, "X", "MT")], "region_id int, name string, state string")
    got = {r["macro_region"]: r for r in market.volume_weighted_prices(trades, products, regions).collect()}
    assert (got["Centro-Oeste"]["weighted_price"], got["Centro-Oeste"]["mean_price"], got["Centro-Oeste"]["volume_share"]) == (12.5, 15, 0.5)
    assert got[None]["volume"] == Decimal(4)
    assert market.price_volume_points(trades, products).count() == 4


def test_layers_lose_no_quotes_unseen(spark):
    key = "product string, region string, ref_date string, price int"
    cleaned = spark.createDataFrame([("soja", None, None, 1), ("soja", "A", None, 2), ("soja", "A", None, 2)], key)
    snapshot = spark.createDataFrame([("1", "milho", "A", None, 9), ("2", "soja", None, None, 1), ("2", None, "A", None, 3)], "snapshot_id string, " + key)
    got = {r["product"]: tuple(r)[1:] for r in history.reconcile_layers(cleaned, snapshot, cleaned.limit(0)).collect()}
    assert got == {"soja": (2, 1, 0, 1, 1), None: (0, 1, 0, 0, 1)}


def test_dashboard_table_names_its_source(spark, folder):
    rows = [("soja", "SUL - RS", "2024-02-01", "1234.50"), ("soja", "SUL - RS", "2025-02-01", "7.00"), ("soja", "NORTE - PA", "2024-02-01", "-5.00")]
    write_table(spark, folder, "quotes", quote_rows(rows), QUOTE_DDL)
    snapshot = [("20250101_000000", *r[:2], Decimal("1234.50")) for r in rows[:2]]
    write_table(spark, folder, "processed_snapshots", snapshot, "snapshot_id string, product string, region string, price decimal(12,2)")
    chosen = {"term": None, "products": ["soja"], "regions": ["SUL - RS"]}
    got = jobs.dashboard_table(spark, folder, **chosen).collect()
    assert [(r["source"], r["quote_id"], r["price"], r["n_quotes"]) for r in got] == [("quotes", 1, "R$ 1.234,50", None)]
    assert jobs.dashboard_table(spark, folder, products=["cacau"]).count() == 0
    write_table(spark, folder, "quotes", [], QUOTE_DDL)
    got = jobs.dashboard_table(spark, folder, **chosen).collect()
    assert [(r["source"], r["quote_id"], r["price"], r["n_quotes"]) for r in got] == [("summary", None, "R$ 1.234,50", 2)]


def test_landed_files_are_split_from_pieces(spark, tmp_path):
    # Made-up records, some of them damaged on purpose.
    texts = {
        "array": '[{"a": {"b": "}]"}},\n 12 , "x, y" ]', "cut": '[{"a": 1}, {"a": 2', "open": "[", "lines": '{"a": {"b": 1}}\n\n{"a": 2}\n', "last": '{"a": 1}\n{"a": 2',
        "closed": '{"a": 1}\n{"a": 2}', "damaged": '[{"a": 1}, {"a": tru}, {"a": 3}]', "empty": " "}
    expected = {
        "array": ['{"a": {"b": "}]"}}', "12", '"x, y"'], "cut": ['{"a": 1}', '{"a": 2'], "open": ["["], "lines": ['{"a": {"b": 1}}', '{"a": 2}'], "last": ['{"a": 1}', '{"a": 2'],
        "closed": ['{"a": 1}', '{"a": 2}'], "damaged": ['{"a": 1}', '{"a": tru}, {"a": 3}]'], "empty": []}
    for name, text in texts.items():
        (tmp_path / f"{name} 1.json").write_text(text)
        for size in (1, 3, 100):
            assert list(raw_json.split_records(text[i:i + size] for i in range(0, len(text), size))) == expected[name]
    many = [f'{{"n": {i}, "t": "é{{}}"}}' for i in range(30_000)]
    (tmp_path / "many 1.json").write_text(f"[{', '.join(many)}]", encoding="utf-8")
    got = {}
    for row in raw_json.read_landed_json_dir(spark, str(tmp_path)).orderBy("file_name", "file_pos").collect():
        got.setdefault(row.file_name.removesuffix(" 1.json"), []).append(row.record)
    assert got == {name: records for name, records in (expected | {"many": many}).items() if records}


def test_pages_are_parsed_a_few_at_a_time():
    pages = pd.Series(["<a href='u'>x</a>", None] * 200)
    parts = list(parse_pages.func(iter([pages])))
    assert max(map(len, parts)) <= 100 and [a and a[0]["text"] for part in parts for a in part["anchors"]] == ["x", None] * 200


def test_workers_get_few_pages_at_once(spark, monkeypatch):
    @F.pandas_udf(PAGE_STRUCTURE)
    def batch_sizes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for html in batches:
            yield pd.DataFrame({"anchors": [[{"href": str(len(html)), "text": ""}]] * len(html), "tables": [[]] * len(html)})

    monkeypatch.setattr(page_steps, "parse_pages", batch_sizes)
    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    pages = spark.range(0, 2000, 1, 4).selectExpr("id AS page_id", "'u' AS url", "'text/html' AS content_type", "CAST('x' AS BINARY) AS body",
                                                 "TIMESTAMP_NTZ'2024-03-20 08:00:00' AS fetched_at")
    sizes = [int(row.anchors[0].href) for row in page_steps.page_elements(pages).collect()]
    assert len(sizes) == 2000 and max(sizes) <= PAGES_AT_ONCE
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting


def test_stored_prices_serve_every_cleaning_step(spark):
    from safra.operators import cleaning

    # Made-up records: two equal quotes, a price in text, one without a price, one without a product, text behind an object.
    records = ['{"produto": "soja", "regiao": " a - MT", "data_referencia": " 1/2/2024 ", "preco": 1.5}', '{"produto": "Soja", "regiao": "A - MT", "data_referencia": "01/02/2024", "preco": "R$ 1,50"}',
               '{"produto": "soja", "preco": "1.234,56"}', '{"produto": "soja", "preco": "1.2.3", "x": {}}', '{"preco": 2}', '{"produto": "soja", "preco": 3} }']
    raw = spark.createDataFrame([("f", i, r) for i, r in enumerate(records)], "file_name string, file_pos int, record string")
    priced = cleaning.priced_records(raw)
    assert "v" not in priced.columns and cleaning.priced_records(priced) is priced
    for rows in (raw, priced):
        assert sorted((r.file_pos, str(r.ref_date), str(r.price)) for r in cleaning.clean_quotes(rows).collect()) == [(0, "2024-02-01", "1.50"), (2, "None", "1234.56"), (4, "None", "2.00")]
        assert {r.file_pos: r.reason for r in cleaning.quarantine_raw_records(rows).collect()} == {3: "missing_price", 4: "missing_product", 5: "invalid_json"}
        audit = cleaning.cleaning_audit(rows).filter("file_name = 'f'").first()
        assert (audit.rows_in, audit.rows_parsed, audit.rows_priced, audit.rows_kept) == (6, 5, 4, 3)


def test_region_texts_are_split_once_each(spark):
    from safra.operators.warehouse import price_fact
    quotes = spark.range(50).selectExpr("'soja' AS product", "element_at(array('A - MT', 'B - C - GO', 'D', '', NULL), int(id % 5) + 1) AS region", "date'2024-01-01' AS ref_date",
                                        "CAST(1 AS decimal(12,2)) AS price")
    products = spark.createDataFrame([(1, "soja")], "product_id int, name string")
    regions = spark.createDataFrame([(1, "A", "MT"), (2, "B - C", "GO"), (3, "D", None), (4, "D", None)], "region_id int, name string, state string")
    fact = price_fact(quotes, products, regions, "test", None)
    assert sorted(r.region_id or 0 for r in fact.collect()) == [0, 1, 2, 3]
    assert "regexp" not in fact._jdf.queryExecution().optimizedPlan().toString()
