"""Quotes matched to the product and region dimensions whatever their case, accents and spacing."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from safra.functions.text import region_name, region_state
from safra.operators.joins import join_small

_WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def fold_text(text: str | None) -> str | None:
    """Lower case, without diacritics, trimmed, each run of white space one space."""
    if text is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return _WHITE_SPACE.sub(" ", "".join(letters)).strip(" ")


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def _product_ids(products: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    known = commodity_dim.select(folded("name").alias("_name"), "product_id").groupBy("_name").agg(F.min("product_id").alias("product_id"))
    return products.withColumn("_name", folded("product")).join(known, "_name").select("product", "product_id")


def _region_ids(regions: DataFrame, region_dim: DataFrame) -> DataFrame:
    towns = region_dim.select(folded("name").alias("_name"), folded("state").alias("_state"), "region_id") \
        .groupBy("_name", "_state").agg(F.min("region_id").alias("region_id"))
    # Texts without a state: the town's only state, or its stateless rows when no row has one.
    states = towns.groupBy("_name").agg(
        F.count("_state").alias("_states"), F.min(F.when(F.col("_state").isNotNull(), F.col("region_id"))).alias("_in_state"),
        F.min("region_id").alias("_any"))
    alone = states.select("_name", F.when(F.col("_states") == 1, F.col("_in_state")).when(F.col("_states") == 0, F.col("_any")).alias("region_id"))
    split = regions.withColumn("_text", folded("region")).where("_text != ''") \
        .select("region", region_name(F.col("_text")).alias("_name"), region_state(F.col("_text")).alias("_state"))
    return split.join(towns, ["_name", "_state"]).select("region", "region_id") \
        .unionByName(split.where("_state IS NULL").join(alone, "_name").select("region", "region_id"))


def conform_quotes(quotes: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """One row per quote with the ids of its product and region, null where nothing matches.

    Texts are compared folded (see ``fold_text``); of several matches the smallest id counts. A region without
    a state matches a town only if the dimension knows that town in a single state. Only the distinct
    texts are folded and looked up; the quotes themselves are joined to the result.
    """
    products = _product_ids(quotes.select("product").distinct(), commodity_dim)
    regions = _region_ids(quotes.select("region").distinct(), region_dim)
    matched = join_small(quotes.select("quote_id", "product", "region"), products, "product", "left")
    return join_small(matched, regions, "region", "left").select("quote_id", "product_id", "region_id")
