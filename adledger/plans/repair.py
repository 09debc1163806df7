"""The ledger's past put right: one row per slot-day, with the numbers sent last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.schemas import KEY, LEDGER_COLUMNS


def _whole_key():
    return F.col("dt").isNotNull() & F.col("project_id").isNotNull() & F.col("slot_id").isNotNull()


def last_sent(feed: DataFrame) -> DataFrame:
    """Per slot-day the counts of the feed line pushed last, among lines that have both."""
    lines = feed.where(_whole_key() & F.col("impressions").isNotNull() & F.col("clicks").isNotNull())
    latest = lines.groupBy(*KEY).agg(F.max(F.struct("pushed_at", "line_no", "impressions", "clicks")).alias("last"))
    return latest.select(*KEY, F.col("last.impressions").alias("sent_impressions"), F.col("last.clicks").alias("sent_clicks"))


def repair_ledger(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """All ledger rows with ``kept``: whether the row stays, as the one of its slot-day with the greatest impressions.

    Rows that stay have the counts sent last for their slot-day, if any were;
    the others are as they were. Rows with a null id all stay. Doing this again changes nothing.
    """
    rest = [F.asc_nulls_last(c) for c in LEDGER_COLUMNS if c not in KEY]
    order = Window.partitionBy(*KEY).orderBy(F.desc_nulls_last("impressions"), *rest)
    ranked = ledger.where(_whole_key()).withColumn("kept", F.row_number().over(order) == 1)
    sent = ranked.join(last_sent(feed), KEY, "left")
    counts = {c: F.when(F.col("kept"), F.coalesce(f"sent_{c}", c)).otherwise(F.col(c)) for c in ("impressions", "clicks")}
    repaired = sent.withColumns(counts).select(*LEDGER_COLUMNS, "kept")
    return repaired.union(ledger.where(~_whole_key()).select(*LEDGER_COLUMNS, F.lit(True)))
