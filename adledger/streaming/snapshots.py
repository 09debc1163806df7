"""The result of a streaming aggregation as a plain Parquet table.

Spark's state holds one row for each key. Every micro-batch writes the whole
result to a folder of its own, and readers take the latest that is complete.
A batch that runs again after a failure replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adledger.sources.files import hadoop_path, snapshot_complete

# Results of this many batches stay, so that a reader can finish with the one it began.
KEPT = 3


def snapshot_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete output; it removes its own older results."""
    written: list[str] = []

    def write(result: DataFrame, batch_id: int) -> None:
        path = f"{table}/batch={batch_id}"
        result.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        while len(written) > KEPT:
            target, files = hadoop_path(result.sparkSession, written.pop(0))
            files.delete(target, True)

    return write


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The latest complete result; no rows before the first batch."""
    pattern, files = hadoop_path(spark, f"{table}/batch=*")
    found = {int(status.getPath().getName().split("=")[1]): status.getPath().toString() for status in files.globStatus(pattern) or []}
    for batch_id in sorted(found, reverse=True):
        if snapshot_complete(spark, found[batch_id]):
            return spark.read.schema(schema).parquet(found[batch_id])
    return spark.createDataFrame([], schema)
