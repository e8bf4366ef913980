"""Bounded samples of labelled rows, and the split into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def sample_by_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all of a smaller one, chosen by a hash of the id.

    Classes are few; only their counts come to the driver. The same ids are chosen on every run.
    """
    shares = {r[0]: min(1.0, per_class / r[1]) for r in rows.groupBy(class_col).count().collect() if r[0] is not None}
    if not shares:
        return rows.where("false")
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(class_col)]
    return rows.where(F.col(class_col).isNotNull() & (F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30)))
