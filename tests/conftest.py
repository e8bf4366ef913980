"""Shared fixtures: one local Spark session, the test-table folders, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

TABLES = ["quotes", "raw_quotes", "fetched_pages", "processed_snapshots", "commodity_dim", "region_dim", "traded_prices", "scanned_quotes"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("safra-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="safra-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows, columns=None):
    out = []
    for r in df_rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        cols = columns or list(d)
        out.append(tuple(_norm(d[c]) for c in cols))
    return out


def duck(sql: str, base_dir: str):
    """Run reference SQL in DuckDB over the tables of ``base_dir`` registered as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [dict(zip(cols, row)) for row in res.fetchall()]


def assert_same_rows(spark_df, sql: str, base_dir: str, ordered: bool = False):
    cols, expected = duck(sql, base_dir)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    g = rows_of(got, spark_df.columns)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows vs {len(e)} expected"
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for a, b in zip(g, e):
        assert _close(a, b), f"row {a} differs from expected {b}"


def _sort_key(row):
    return tuple((0, "") if v is None else (1, float(f"{v:.4g}")) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


QUOTE_DDL = ("quote_id bigint, product string, region string, ref_date date, price decimal(12,2), unit string, "
             "collected_at timestamp_ntz")


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def write_table(spark, base_dir, name, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{base_dir}/{name}.parquet")


def quote_rows(items):
    """(product, region, 'YYYY-MM-DD' or None, 'price') tuples to quote rows with ids in order."""
    out = []
    for i, (product, region, day, price) in enumerate(items, start=1):
        d = dt.date.fromisoformat(day) if day else None
        out.append((i, product, region, d, decimal.Decimal(price), "saca",
                    dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=2) if d else None))
    return out
