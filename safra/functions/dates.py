"""Reference-date parsing for the mixed formats bulletins use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safra.functions.text import unicode_trim

# Accepted date shapes in priority order: whole-text pattern, Spark date pattern.
# Day and month take one or two digits, the year exactly four; month/year means day 1.
DATE_FORMATS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{4}$", "M/yyyy"),
]

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def clean_date_text(text: Column) -> Column:
    """Date text to a date: trimmed, first matching shape that names a real day, else null."""
    return trimmed_date(unicode_trim(text))


def trimmed_date(text: Column) -> Column:
    """:func:`clean_date_text` of text that is trimmed already."""
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, fmt)) for shape, fmt in DATE_FORMATS])


def iso_date_text(text: Column) -> Column:
    """Trimmed text that is exactly an ISO ``yyyy-mm-dd`` real day, as a date."""
    t = unicode_trim(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def month_start(d: Column) -> Column:
    """First day of the month of a date (``trunc`` keeps the date type)."""
    return F.trunc(d, "month")


def one_year_before(as_of: Column) -> Column:
    """The same calendar day a year earlier; 29 February maps to 28 February."""
    return F.add_months(as_of, -12)
