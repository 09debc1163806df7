"""Alarms for booked slots whose delivery fails to arrive in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adledger.schemas import DELIVERY_FEED, KEY, PAIR
from adledger.sources.files import hadoop_path
from adledger.streaming.feed_stream import StreamPaths
from adledger.streaming.snapshots import read_snapshot, snapshot_writer

ALARMS = T.StructType([
    *[DELIVERY_FEED[c] for c in KEY], T.StructField("due_at", T.TimestampNTZType()), T.StructField("last_dt", T.DateType())])
_PUSHES = T.StructType([
    *[DELIVERY_FEED[c] for c in KEY], T.StructField("first_push", T.TimestampNTZType()), T.StructField("last_push", T.TimestampNTZType())])


def overdue(booked: DataFrame, pushes: DataFrame) -> DataFrame:
    """Bookings that came due while ``pushes`` arrived and had no line by then.

    ``booked`` has one row per slot-day, ``pushes`` its first and last push. A booking is due at
    noon of the next day. ``last_dt`` is the latest earlier day of the slot that had been delivered by then.
    """
    seen = pushes.agg(F.min("first_push").alias("since"), F.max("last_push").alias("until"))
    due_at = (F.date_add("dt", 1).cast("timestamp_ntz") + F.expr("interval 12 hours")).alias("due_at")
    due = booked.dropna(subset=KEY).select(*KEY, due_at).where(F.col("due_at").between(seen.select("since").scalar(), seen.select("until").scalar()))
    in_time = pushes.select(*KEY, "first_push")
    missed = due.join(in_time, KEY, "left").where(F.col("first_push").isNull() | (F.col("first_push") > F.col("due_at"))).drop("first_push")
    earlier = in_time.select(F.col("dt").alias("earlier"), *PAIR, "first_push")
    before = (F.col("earlier") < F.col("dt")) & (F.col("first_push") <= F.col("due_at"))
    return missed.join(earlier, PAIR, "left").groupBy(*KEY, "due_at").agg(F.max(F.when(before, F.col("earlier"))).alias("last_dt"))


def start_delivery_alarms(feed: DataFrame, booked: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Append an alarm for each booking in ``booked`` once it is overdue in the stream ``feed``.

    Feed lines must arrive in the order of ``pushed_at``, those of one instant together.
    Spark's state holds the first and last push of each slot-day. A batch that runs again after a stop
    replaces the alarms it wrote, and none raises an alarm that an earlier one has raised.
    """
    keep_pushes = snapshot_writer(paths.table)

    def raise_alarms(pushes: DataFrame, batch_id: int) -> None:
        spark = booked.sparkSession
        keep_pushes(pushes, batch_id)
        raised = _raised(spark, paths).where(F.col("batch") < batch_id)
        new = overdue(booked, read_snapshot(spark, paths.table, _PUSHES)).join(raised, KEY, "left_anti")
        new.write.mode("overwrite").parquet(f"{paths.root.rstrip('/')}/alarms/batch={batch_id}")

    pushes = feed.groupBy(*KEY).agg(F.min("pushed_at").alias("first_push"), F.max("pushed_at").alias("last_push"))
    writer = pushes.writeStream.outputMode("complete").foreachBatch(raise_alarms).option("checkpointLocation", paths.checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def _raised(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    folder = f"{paths.root.rstrip('/')}/alarms"
    schema = T.StructType([*ALARMS, T.StructField("batch", T.LongType())])
    target, files = hadoop_path(spark, folder)
    return spark.read.schema(schema).parquet(folder) if files.exists(target) else spark.createDataFrame([], schema)


def read_delivery_alarms(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alarms raised so far."""
    return _raised(spark, paths).select(*ALARMS.names)
