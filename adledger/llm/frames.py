"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.sources.files import fresh_folder

# Ids a broadcast join may hold: 8 MB of them.
MOST_BROADCAST_IDS = 1_000_000
# Rows that a task hands to Python at once.
BATCH_ROWS = 1_000


@contextlib.contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Let tasks take few texts at a time, as some are very long, and leave the session as it was."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def settled(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    The rows are computed a single time however often they are used, and a
    lost executor costs a read, not a recomputation of everything before.
    """
    path = fresh_folder(df.sparkSession, step)
    with _small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for a broadcast join, but only if it has at most ``most_rows`` rows.

    A longer one is returned as it is, for a join that shuffles. Give it a
    settled frame: its rows are counted here.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def text_of(column: str) -> Column:
    """A text column with nulls read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def held_out(id_column: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model may learn from."""
    return F.crc32(F.col(id_column).cast("string")) % folds == 0
