"""Exact decimal arithmetic for money figures.

Spark's ``avg`` of a ``decimal(12,2)`` column is rounded to six places before
any later ``round(.., 2)``, so a mean such as 1.0049999 would round twice.
Means and percentages here are built from exact sums and integer division,
then rounded half-up (ties away from zero) once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _name(c: str) -> str:
    return f"`{c}`"


def half_up_div_sql(num: str, den: str) -> str:
    """SQL text for ``num / den`` rounded half-up to an integer, exactly.

    ``num`` and ``den`` are SQL expressions of integral value; a null or zero
    denominator gives null.
    """
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"WHEN (({num}) < 0) <> (({den}) < 0) "
            f"THEN -((2 * abs({num}) + abs({den})) div (2 * abs({den}))) "
            f"ELSE (2 * abs({num}) + abs({den})) div (2 * abs({den})) END")


def cents(price: Column) -> Column:
    """A ``decimal(12,2)`` amount as a whole number of cents (``bigint``, exact).

    Sums of cents stay on Spark's fast ``long`` path; under ANSI mode an
    overflow fails the job instead of wrapping.
    """
    return (price * 100).cast("bigint")


def mean_price(sum_cents_col: str, count_col: str) -> Column:
    """Mean amount from an exact sum of cents and a count, half-up to cents, as ``decimal(12,2)``."""
    q = half_up_div_sql(_name(sum_cents_col), _name(count_col))
    return F.expr(f"cast(cast({q} as decimal(20,0)) * 0.01BD as decimal(12,2))")


def pct_change(new_price: str, old_price: str) -> Column:
    """``(new - old) / old * 100`` half-up to two places, exact, as a double.

    Both arguments name ``decimal(12,2)`` columns; a null or zero base gives null.
    """
    a, b = _name(new_price), _name(old_price)
    basis_points = half_up_div_sql(f"(({a} - {b}) * 1000000)", f"({b} * 100)")
    return F.expr(f"cast({basis_points} as double) / 100.0")
