"""Price parsing: JSON numbers and Brazilian-format price text to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"

# Unit suffixes found in price text, checked in this order; the default is 'saca'.
UNIT_SUFFIXES = [("/sc", "saca"), ("/kg", "kg"), ("/t", "tonelada")]
DEFAULT_UNIT = "saca"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def clean_price_text(text: Column) -> Column:
    """Brazilian price text to ``decimal(12,2)``, half-up; null when unparsable.

    Everything but digits, '.' and ',' is dropped (so a minus sign is lost).
    With both separators the dots group thousands and the comma is decimal; a
    lone comma is decimal; otherwise the text is read as is.
    """
    kept = F.regexp_replace(text, r"[^0-9.,]", "")
    normalised = F.when(text.contains(","), F.translate(kept, ",.", ".")).otherwise(kept)
    return normalised.try_cast(PRICE_TYPE)  # digits and dots that make no number give null


def json_type(variant: Column, path: str) -> Column:
    """Type name of a JSON value inside a variant ('STRING', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def json_string(variant: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(variant, path) == "STRING", F.try_variant_get(variant, path, "string"))


def json_number(variant: Column, path: str, to_type: str = "double") -> Column:
    """The value at ``path`` when it is a JSON number, cast to ``to_type``, else null."""
    return F.when(json_type(variant, path).rlike(_NUMERIC_TYPES),
                  F.try_variant_get(variant, path, to_type))


def clean_price_variant(variant: Column, path: str = "$.preco") -> Column:
    """A landed price, number or text, as ``decimal(12,2)`` half-up.

    Numbers keep their sign; text follows :func:`clean_price_text`. Other JSON
    types, a missing key and values beyond ``decimal(12,2)`` give null.
    """
    return F.coalesce(json_number(variant, path, PRICE_TYPE),
                      clean_price_text(json_string(variant, path)))


def infer_unit(text: Column) -> Column:
    """Unit named by a price text suffix, case-insensitive; 'saca' by default."""
    low = F.lower(text)
    out = F.lit(DEFAULT_UNIT)
    for suffix, unit in reversed(UNIT_SUFFIXES):
        out = F.when(low.contains(suffix), F.lit(unit)).otherwise(out)
    return out
