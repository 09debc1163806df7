"""Tables stored by key, so that a join on the key needn't move their rows.

Files are dealt to buckets by the key's columns and sorted within. Where and in
how many buckets a table lies is told by its folder's name, and the session's
catalog is given that when the table is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adledger.sources.files import hadoop_path, snapshot_complete


def _table_name(path: str) -> str:
    return f"keyed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def write_keyed(df: DataFrame, folder: str, keys: Sequence[str], buckets: int | None = None) -> None:
    """Store ``df`` under ``folder`` by ``keys``; by default in as many buckets as the session shuffles to.

    Choose so many that a bucket fits a task's memory. A write that was stopped is replaced.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = f"{folder.rstrip('/')}/buckets-{buckets}"
    writer = df.repartition(buckets, *keys).write.mode("overwrite").format("parquet").option("path", path)
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(_table_name(path))


def read_keyed(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """A table that :func:`write_keyed` stored, also in another session."""
    pattern, files = hadoop_path(spark, f"{folder.rstrip('/')}/buckets-*")
    found = [status.getPath().toString() for status in files.globStatus(pattern) or []]
    path = next((path for path in found if snapshot_complete(spark, path)), None)
    if path is None:
        raise FileNotFoundError(f"no table is stored by key under {folder}")
    name, columns = _table_name(path), ", ".join(f"`{key}`" for key in keys)
    if not spark.catalog.tableExists(name):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({columns}) SORTED BY ({columns}) "
                  f"INTO {path.rsplit('-', 1)[1]} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def buckets_of(stored: DataFrame) -> int:
    """How many buckets a table from :func:`read_keyed` lies in; 1 if it is empty."""
    return next((int(part.removeprefix("buckets-")) for file in stored.inputFiles()[:1]
                 for part in file.split("/") if part.startswith("buckets-")), 1)
