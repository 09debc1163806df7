"""Versions of the ledger: which one is current, and what a new one changes.

Each run's ledger is a folder of its own, stored by key for the next run. It
becomes current by one marker file, written after all its data, so readers see
either the old ledger or the whole new one. Older versions are never touched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.schemas import KEY, LEDGER_COLUMNS
from adledger.sources.files import hadoop_path
from adledger.sources.keyed import read_keyed, write_keyed

_MARKER = "_CURRENT"


def put_in_use(spark: SparkSession, version: str, write: Callable[[], None]) -> None:
    """Have ``write`` fill the folder ``version``, then mark it as current; a finished one is only marked again."""
    marker, files = hadoop_path(spark, f"{version}/{_MARKER}")
    if not files.exists(marker):
        write()
    files.create(marker, True).close()


def promote(new_ledger: Callable[[], DataFrame], folder: str, as_of: _dt.date, name: str, spark: SparkSession) -> DataFrame:
    """Write the ledger of ``as_of`` under ``folder``, make it current and return it as written.

    ``name`` stands for what the ledger was made from. A rerun after a stop
    writes an unfinished version again. One that was finished stays as it is,
    and ``new_ledger`` isn't called.
    """
    version = f"{folder.rstrip('/')}/as_of={as_of.isoformat()}/run={name}"
    put_in_use(spark, version, lambda: write_keyed(new_ledger().select(*LEDGER_COLUMNS), version, KEY))
    return read_keyed(spark, version, KEY)


def current_ledger(spark: SparkSession, folder: str, before: _dt.date | None = None) -> DataFrame | None:
    """The promoted ledger with the latest run date, among those ``before`` a date if given.

    Of several for one run date the one promoted last counts. None if there is none.
    """
    pattern, files = hadoop_path(spark, f"{folder.rstrip('/')}/as_of=*/run=*/{_MARKER}")
    versions = []
    for found in files.globStatus(pattern) or []:
        version = found.getPath().getParent()
        as_of = version.getParent().getName().removeprefix("as_of=")
        if before is None or as_of < before.isoformat():
            versions.append((as_of, found.getModificationTime(), version.toString()))
    return read_keyed(spark, max(versions)[2], KEY) if versions else None


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per date on which the ledgers differ: rows removed and added, and totals before and after.

    Rows are equal if all columns are, nulls included, and repeats count.
    """
    sides = before.select(*LEDGER_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).union(
        after.select(*LEDGER_COLUMNS, F.lit(0), F.lit(1)))
    rows = sides.groupBy(*LEDGER_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def total(column: str, side: str, dtype: str):
        copies = F.col(side).cast("decimal(10,0)") if dtype.startswith("decimal") else F.col(side)
        return F.sum(F.when(F.col(side) > 0, F.col(column) * copies)).cast(dtype)

    totals = [
        total(column, side, dtype).alias(f"{column}_{when}")
        for column, dtype in [("impressions", "long"), ("planned_cost", "decimal(28,2)"), ("actual_cost", "decimal(28,2)")]
        for side, when in [("old", "before"), ("new", "after")]
    ]
    return rows.groupBy("dt").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
        *totals,
    ).where("removed + added > 0")
