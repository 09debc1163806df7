"""Backfill: zero rows for booked slot-days the ledger has never seen.

A booked slot that delivered nothing sends no feed line, and the day after a
booking often carries residual traffic. Both must exist in the ledger, so
the day's feed is padded with zero rows for every such key the ledger lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.expressions import as_date, parse_booking_date
from adledger.operators.frames import first_per_key
from adledger.schemas import KEY

DEFAULT_SINCE = "2018-01-01"

PADDED_COLUMNS = ["dt", "project_id", "slot_id", "impressions", "clicks", "from_feed", "line_no"]


def expected_keys(current: DataFrame, as_of, since=DEFAULT_SINCE) -> DataFrame:
    """Each current booking's day and the day after, within [since, as_of)."""
    as_of, since = as_date(as_of), as_date(since)
    booked = current.select(parse_booking_date("dt_text").alias("d"), "project_id", "slot_id")
    both_days = booked.select(
        F.explode(F.array(F.col("d"), F.date_add(F.col("d"), 1))).alias("dt"),
        "project_id",
        "slot_id",
    )
    return both_days.where((F.col("dt") >= F.lit(since)) & (F.col("dt") < F.lit(as_of)))


def missing_slot_days(current: DataFrame, ledger: DataFrame, as_of, since=DEFAULT_SINCE) -> DataFrame:
    """Distinct expected keys with no ledger row since ``since``; null ids match null ids.

    EXCEPT DISTINCT compares null-safely and is planned as an anti-join. The
    ledger's keys are made distinct first, which Spark combines map-side: a
    key repeated across a third of the ledger reaches the join as one row
    per task instead of sitting whole on one side of one task.
    """
    since = as_date(since)
    expected = expected_keys(current, as_of, since).select(*KEY)
    # At most one row per calendar day, so days without bookings go before the shuffle.
    days = F.broadcast(expected.select("dt").distinct())
    have = ledger.where(F.col("dt") >= F.lit(since)).select(*KEY).join(days, "dt", "left_semi").distinct()
    return expected.subtract(have)


def pad_feed(chosen_rows: DataFrame, current: DataFrame, ledger: DataFrame, as_of,
             since=DEFAULT_SINCE) -> DataFrame:
    """The day's feed plus zero rows for the missing keys; feed lines win per key.

    Feed lines come first (by line_no), added keys after; the first row per
    key survives with null keys equal. Null ids and counts then become 0,
    while null dates stay null.
    """
    feed_rows = chosen_rows.select(
        *KEY, "impressions", "clicks", "line_no", F.lit(0).alias("_rank")
    )
    added = missing_slot_days(current, ledger, as_of, since).select(
        *KEY,
        F.lit(None).cast("bigint").alias("impressions"),
        F.lit(None).cast("bigint").alias("clicks"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(1).alias("_rank"),
    )
    first = first_per_key(
        feed_rows.unionByName(added), KEY, ["_rank", "line_no"],
        keep=["_rank", "line_no", "impressions", "clicks"],
    )
    return first.select(
        "dt",
        F.coalesce("project_id", F.lit(0).cast("bigint")).alias("project_id"),
        F.coalesce("slot_id", F.lit(0).cast("bigint")).alias("slot_id"),
        F.coalesce("impressions", F.lit(0).cast("bigint")).alias("impressions"),
        F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
        (F.col("_rank") == 0).alias("from_feed"),
        "line_no",
    )
