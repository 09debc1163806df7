"""Helpers shared by the tests: DuckDB over the same tables, and row comparison."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

from adledger.schemas import TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every input table of ``root`` as a view."""
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, expected_cols, expected_rows, label=""):
    """The Spark result equals the expected rows as a multiset, columns by name."""
    assert list(spark_df.columns) == list(expected_cols), (
        f"{label}: columns {spark_df.columns} != {expected_cols}"
    )
    got = normalise(spark_df.collect())
    want = normalise(expected_rows)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected\n"
            f"expected but missing: {missing}\nunexpected: {extra}"
        )
