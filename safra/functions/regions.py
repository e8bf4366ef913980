"""The country's five official macro-regions by state."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Macro-region of each two-letter state (IBGE's five official regions).
MACRO_REGION_STATES = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}

PRODUCING_REGION = "Centro-Oeste"


def macro_region(state: Column) -> Column:
    """Macro-region of a state, compared trimmed and upper-cased; unknown gives null."""
    pairs = [(s, region) for region, states in MACRO_REGION_STATES.items() for s in states]
    lookup = F.create_map(*chain.from_iterable((F.lit(s), F.lit(r)) for s, r in pairs))
    return F.try_element_at(lookup, F.upper(F.trim(state)))
