"""Every job that has reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from safra import jobs
from safra.operators import ( rankings,
                              warehouse)

from conftest import assert_same_rows

ORDERED = {"price_series"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_series_order(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(jobs.price_series(spark, base), rankings.PRICE_SERIES_SQL, base, ordered=True)
