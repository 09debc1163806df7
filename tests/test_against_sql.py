"""Every job with check SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duckdb_rows

from adledger import jobs
from adledger.sql_checks import all_expected_sql

CHECKED = sorted(all_expected_sql())


def _compare(spark, root, name):
    cols, rows = duckdb_rows(root, all_expected_sql()[name])
    assert_same_rows(getattr(jobs, name)(spark, root), cols, rows, name)


@pytest.mark.parametrize("name", CHECKED)
def test_small_tables(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", CHECKED)
def test_odd_tables(spark, odd_dir, name):
    """Nulls in keys, repeated rows and repeated keys."""
    _compare(spark, odd_dir, name)
