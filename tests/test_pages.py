"""Bulletin extraction from made-up crawled pages: links, routing, price tables, header expansion, rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from safra import jobs
from safra.functions.html import page_structure
from conftest import write_table

PAGE_DDL = "page_id bigint, url string, content_type string, fetched_at timestamp_ntz, body binary"
HOST = "https://boletins.agro-dados.example"

# Listing and bulletin pages below are made up for the tests (invented host, places and prices).
LISTING = """<html><body>
<a href="/mercado/soja/boletim-1.html">Soja: preços</a>
<a href="/mercado/milho/boletim-2.html"><b>Milho</b> e Soja</a>
<a href="/noticias/abc">Notícias do café</a>
<a href="/mercado/cafe/boletim-3.php">Café &amp; mercado</a>
<a href="https://outro.example/mercado/cafe/x/">cafe externo</a>
<a href="/mercado/soja/b.pdf">soja pdf</a>
<a href="/mercado/soja/nunca.html">Soja nunca buscada</a>
<!-- <a href="/mercado/soja/comentado.html">soja</a> -->
<script>var a = '<a href="/mercado/soja/script.html">soja</a>';</script>
</body></html>"""

BULLETIN = """<html><body>
<table><tr><th>Data</th><th>Evento</th></tr><tr><td>16/08/2024</td><td>Reunião</td></tr></table>
<table><caption>Preços médios - Soja</caption>
<tr><th>Região</th><th>Data</th><th colspan="3">Preço</th></tr>
<tr><td>Sorriso - MT</td><td>15/03/2024</td><td>R$ 125,30/sc</td></tr>
<tr><td><b>Rio Verde</b> - GO</td><td>16/03/2024</td><td>x</td><td> 130,00 </td></tr>
<tr><td></td><td>16/03/2024</td><td>R$ 1,00</td></tr>
<tr><td>Cascavel - PR</td><td>16/03/2024</td><td>n/d</td></tr>
<tr><td>Dois</td><td>R$ 5,00</td></tr>
</table></body></html>"""


@pytest.fixture()
def crawl(spark, folder):
    t = dt.datetime(2024, 3, 20, 8, 0)
    rows = [
        (1, f"{HOST}/index.html", "text/html; charset=utf-8", t, LISTING.encode("utf-8")),
        (2, f"{HOST}/mercado/soja/boletim-1.html", "text/html", t, BULLETIN.encode("utf-8")),
        (3, f"{HOST}/mercado/milho/boletim-2.html", "Text/HTML; Charset=ISO-8859-1", t,
         BULLETIN.replace("Soja", "Milho").encode("latin-1")),
        (4, f"{HOST}/mercado/soja/boletim-1.html", None, t + dt.timedelta(days=1),
         BULLETIN.replace("125,30", "126,30").encode("latin-1")),
    ]
    write_table(spark, folder, "fetched_pages", rows, PAGE_DDL)
    return folder


def test_decode(spark, crawl):
    got = {r["page_id"]: r for r in jobs.decode_pages(spark, crawl).collect()}
    assert got[3]["encoding"] == "ISO-8859-1" and "Preços" in got[3]["html"]
    assert got[4]["encoding"] == "ISO-8859-1" and "Preços" in got[4]["html"]  # invalid UTF-8, undeclared
    assert got[1]["encoding"] == "UTF-8"


def test_discover_and_route(spark, crawl):
    links = jobs.discover_links(spark, crawl).orderBy("link_pos").collect()
    assert [(r["link_pos"], r["url"]) for r in links] == [
        (0, f"{HOST}/mercado/soja/boletim-1.html"), (1, f"{HOST}/mercado/milho/boletim-2.html"),
        (4, "https://outro.example/mercado/cafe/x/"), (6, f"{HOST}/mercado/soja/nunca.html")]
    assert links[1]["anchor_text"] == "milhoe soja"
    routes = sorted((r["link_pos"], r["product"]) for r in jobs.route_links(spark, crawl).collect())
    assert routes == [(0, "soja"), (1, "milho"), (1, "soja"), (4, "cafe"), (6, "soja")]
    frontier = jobs.unfetched_links(spark, crawl).collect()
    assert sorted(r["url"] for r in frontier) == [f"{HOST}/mercado/soja/nunca.html",
                                                 "https://outro.example/mercado/cafe/x/"]
    assert all(r["n_links"] == 1 for r in frontier)


def test_tables_headers_and_rows(spark, crawl):
    tables = {(r["page_id"], r["product"], r["table_pos"]): r["is_price"]
              for r in jobs.select_price_tables(spark, crawl).collect()}
    assert tables[(2, "soja", 0)] is False and tables[(2, "soja", 1)] is True
    assert (3, "milho", 1) in tables and (3, "soja", 1) in tables  # one link naming both products
    assert (2, "milho", 1) not in tables
    headers = {(r["page_id"], r["table_pos"]): r["headers"] for r in jobs.expand_table_headers(spark, crawl).collect()}
    assert headers[(2, 1)] == ["Região", "Data", "Preço", "Preço", "Preço"]
    rows = [r for r in jobs.extract_price_rows(spark, crawl).collect() if r["page_id"] == 2 and r["product"] == "soja"]
    assert sorted((r["row_pos"], r["region"], r["price"], r["unit"]) for r in rows) == [
        (1, "Sorriso - MT", Decimal("125.30"), "saca"), (2, "Rio Verde- GO", Decimal("130.00"), "saca")]


def test_pages_to_raw_uses_latest_fetch(spark, crawl):
    rows = jobs.pages_to_raw(spark, crawl).collect()
    soja = sorted(r["preco"] for r in rows if r["produto"] == "soja")
    milho = sorted(r["preco"] for r in rows if r["produto"] == "milho")
    # boletim-1 is read from its latest fetch (page 4) only; boletim-2 (page 3) serves both products
    assert soja == [125.3, 126.3, 130.0, 130.0] and milho == [125.3, 130.0]
    landed = jobs.write_raw_json(spark, crawl).collect()
    assert sorted(r["preco"] for r in landed) == sorted(r["preco"] for r in rows)
    assert {r["product"] for r in landed} == {"soja", "milho"}


def test_page_structure_helper():
    s = page_structure("<table><tr><td>a<td>b</tr><tr><td>c &amp; d</td></table><a href=''>x</a>")
    assert s["tables"][0]["rows"] == [["a", "b"], ["c & d"]]
    assert s["anchors"] == [{"href": "", "text": "x"}]
    assert page_structure("<table></table>")["tables"][0]["header_cells"] == []
