"""Joins to the latest earlier row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_earlier(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event_time: str) -> DataFrame:
    """``rows`` with the columns of the latest of ``events`` with equal ``keys`` at or before their ``time``.

    Rows without such an event keep nulls there; those with a null key or time
    have none. Events are expected to have one row for each key and time. Both
    sides go through one sort by key and time, so no pair of rows is compared.
    """
    own = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")
    event = F.struct(*[F.col(c) for c in events.columns if c not in keys]).alias("_event")
    asked = rows.select(*keys, F.col(time).alias("_at"), F.lit(1).alias("_side"), own)
    told = events.select(*keys, F.col(event_time).alias("_at"), F.lit(0).alias("_side"), event)
    order = Window.partitionBy(*keys).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("_at").isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    latest = F.when(known, F.last("_event", ignorenulls=True).over(order))
    both = asked.unionByName(told.where(known), allowMissingColumns=True)
    names = [c for c in events.columns if c not in keys]
    return both.withColumn("_event", latest).where("_side = 1").select("_row.*", *[F.col("_event")[c].alias(c) for c in names])
