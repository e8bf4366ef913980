"""Bulletin extraction over crawled pages: links, routing, price tables,
header expansion and price rows, plus crawl bookkeeping (frontier, versions).

Pages are decoded and reduced to their anchors and tables once per page
(:func:`page_elements`); everything after that is built-in Spark expressions
and joins keyed by url or page id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.functions.html import PAGES_AT_ONCE, parse_pages
from safra.functions.prices import clean_price_text, infer_unit
from safra.operators.parallel import spread
from safra.session import checkpoint_root, rows_to_python
from safra.sources.pages import decode_pages

# Products the crawler follows and the bulletin site's host.
PRODUCTS = ["soja", "milho", "cafe"]
HOST = "https://boletins.agro-dados.example"
# Link targets that look like pages.
PAGE_SUFFIXES = [".html", ".php", "/"]
# Words that mark a table as a price table (besides the product name).
PRICE_TERMS = ["preço", "preco", "cotação", "cotacao", "r$"]


def _array(values: Sequence[str]):
    return F.array(*[F.lit(v) for v in values])


def page_elements(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, anchors, tables) for every fetched page.

    Parsing is the expensive step and its result feeds several joins, so the
    structures (text only, far smaller than the page bodies) are materialised
    once in the checkpoint folder. Python workers get only a few pages at a
    time, so their memory doesn't grow with the number of pages.
    """
    decoded = decode_pages(spread(pages.select("page_id", "url", "content_type", "body", "fetched_at")),
                           keep=("fetched_at",))
    parsed = decoded.withColumn("_s", parse_pages(F.col("html")))
    checkpoint_root(pages.sparkSession)
    with rows_to_python(pages.sparkSession, PAGES_AT_ONCE):
        return parsed.select("page_id", "url", "fetched_at", F.col("_s.anchors").alias("anchors"),
                             F.col("_s.tables").alias("tables")).checkpoint(eager=True)


def discover_links(elements: DataFrame, products: Sequence[str] = PRODUCTS, host: str = HOST) -> DataFrame:
    """Anchors naming a product whose href ends like a page, with absolute urls; no dedup."""
    links = elements.select("page_id", "fetched_at", F.posexplode("anchors").alias("link_pos", "a"))
    text = F.lower(F.col("a.text"))
    href = F.col("a.href")
    names_product = F.exists(_array(products), lambda p: F.instr(text, p) > 0)
    page_like = F.exists(_array(PAGE_SUFFIXES), lambda s: F.endswith(href, s))
    url = F.when(F.startswith(href, F.lit("http")), href).otherwise(F.concat(F.lit(host), href))
    return links.filter(names_product & page_like).select(
        "page_id", F.col("link_pos").cast("int"), text.alias("anchor_text"), url.alias("url"), "fetched_at")


def route_links(links: DataFrame, products: Sequence[str] = PRODUCTS) -> DataFrame:
    """One row per discovered link and product named in its anchor text."""
    named = F.filter(_array(products), lambda p: F.instr(F.col("anchor_text"), p) > 0)
    return links.select("page_id", "link_pos", F.explode(named).alias("product"), "url")


def _tables(elements: DataFrame) -> DataFrame:
    return elements.select("page_id", "url", F.posexplode("tables").alias("table_pos", "t"))


def select_price_tables(elements: DataFrame, routes: DataFrame) -> DataFrame:
    """For each routed (page, product) pair, every table and whether it looks like a price table."""
    pairs = elements.select("page_id", "url").join(routes.select("url", "product").distinct(), "url") \
        .select("page_id", "product").distinct()
    tables = _tables(elements).join(pairs, "page_id")
    caption = F.lower(F.coalesce(F.col("t.caption"), F.lit("")))
    header = F.lower(F.array_join(F.col("t.th_texts"), " "))
    terms = F.array_union(_array(PRICE_TERMS), F.array(F.col("product")))
    is_price = F.exists(terms, lambda w: (F.instr(caption, w) > 0) | (F.instr(header, w) > 0))
    return tables.select("page_id", "product", F.col("table_pos").cast("int"), caption.alias("caption"),
                         header.alias("header_text"), is_price.alias("is_price"), "t")


def expand_table_headers(elements: DataFrame) -> DataFrame:
    """Every table's first-row cells, each repeated by its column span."""
    expanded = F.flatten(F.transform(F.col("t.header_cells"), lambda c: F.array_repeat(c["text"], c["span"])))
    return _tables(elements).select("page_id", F.col("table_pos").cast("int"),
                                    F.coalesce(expanded, F.array().cast("array<string>")).alias("headers"))


def extract_price_rows(price_tables: DataFrame) -> DataFrame:
    """Quotes from rows with 3+ data cells of price tables: first cell region, second date, last price."""
    rows = price_tables.filter("is_price").select(
        "page_id", "product", "table_pos", F.posexplode("t.rows").alias("row_pos", "cells"))
    rows = rows.filter(F.size("cells") >= 3)
    region = F.col("cells")[0]
    price_text = F.element_at(F.col("cells"), -1)
    price = clean_price_text(price_text)
    return rows.filter((region != "") & (price_text != "") & price.isNotNull()).select(
        "page_id", "product", "table_pos", F.col("row_pos").cast("int"), region.alias("region"),
        F.col("cells")[1].alias("ref_date_text"), price.alias("price"), infer_unit(price_text).alias("unit"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """(url, page_id) of the latest fetch of every url: greatest fetched_at, then greatest page_id."""
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_l"))
    return latest.select("url", F.col("_l.page_id").alias("page_id"))


def pages_to_raw(pages: DataFrame, run_at, products: Sequence[str] = PRODUCTS, host: str = HOST) -> DataFrame:
    """Raw quote records scraped from the latest fetch of every routed bulletin link (repeats kept)."""
    elements = page_elements(pages)
    routes = route_links(discover_links(elements, products, host), products)
    extracted = extract_price_rows(select_price_tables(elements, routes))
    targets = routes.select("url", "product").join(latest_fetches(pages), "url").select("page_id", "product")
    records = targets.join(extracted, ["page_id", "product"])
    return records.select(
        F.col("product").alias("produto"), F.col("region").alias("regiao"),
        F.col("ref_date_text").alias("data_referencia"), F.col("price").cast("double").alias("preco"),
        F.col("unit").alias("unidade"), F.lit(run_at).cast("timestamp_ntz").alias("data_coleta"))


def unfetched_links(pages: DataFrame, products: Sequence[str] = PRODUCTS, host: str = HOST) -> DataFrame:
    """Discovered bulletin urls never fetched: how many links point there and when first seen."""
    links = discover_links(page_elements(pages), products, host)
    fetched = pages.select("url").distinct()
    return links.join(fetched, "url", "left_anti").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_links"), F.min("fetched_at").alias("first_seen"))


def latest_page_versions(pages: DataFrame) -> DataFrame:
    """Latest fetch of every url, the number of fetches, and whether its body changed since the previous.

    Bodies are compared by length and SHA-256, so only digests cross the shuffle.
    """
    digests = pages.select("url", "page_id", "fetched_at",
                           F.struct(F.length("body"), F.sha2(F.col("body"), 256)).alias("_d"))
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    ordered = digests.withColumn("_prev", F.lag("_d").over(w)) \
        .withColumn("_rn", F.row_number().over(w.orderBy(F.desc("fetched_at"), F.desc("page_id")))) \
        .withColumn("n_fetches", F.count(F.lit(1)).over(Window.partitionBy("url")))
    latest = ordered.filter(F.col("_rn") == 1)
    return latest.select("url", "page_id", "fetched_at", "n_fetches",
                         F.when(F.col("_prev").isNotNull(), F.col("_d") != F.col("_prev")).alias("changed"))
