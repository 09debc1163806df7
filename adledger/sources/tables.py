"""Readers for the input tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adledger.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Where input table ``name`` lives under ``root``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema.

    Parquet keeps filters and column selections at the scan, so a job that
    needs two columns of the ledger reads two columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Inputs:
    """The input tables of one folder, read lazily on first use.

    Jobs accept an ``Inputs`` so that a caller can swap any table, for
    example a ledger written by the previous run, without touching files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise ValueError(f"no frame given for table {name!r} and no folder to read it from")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> Inputs:
        merged = dict(self._frames)
        merged.update(frames)
        return Inputs(self.spark, self.root, **merged)

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger")

    @property
    def delivery_feed(self) -> DataFrame:
        return self.table("delivery_feed")

    @property
    def schedule_history(self) -> DataFrame:
        return self.table("schedule_history")

    @property
    def schedule_current(self) -> DataFrame:
        return self.table("schedule_current")

    @property
    def cost_adjustments(self) -> DataFrame:
        return self.table("cost_adjustments")

    @property
    def third_party_counts(self) -> DataFrame:
        return self.table("third_party_counts")

    @property
    def project_register(self) -> DataFrame:
        return self.table("project_register")

    @property
    def export_layout(self) -> DataFrame:
        return self.table("export_layout")
