"""Enrichment: booking attributes and costs for every padded feed row.

A row whose slot-day was booked takes that booking ('exact'). Traffic on an
unbooked day of a booked slot is free residual delivery: it takes the slot's
first booking for its attributes, with zero cost ('fallback'). Traffic on a
slot its project never booked matches nothing ('none') and is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.frames import first_per_key, join_null_safe
from adledger.plans.backfill import PADDED_COLUMNS
from adledger.plans.schedule import SCHEDULE_ORDER, schedule_by_key
from adledger.schemas import KEY, PAIR, RESIDUAL

ATTRIBUTES = [
    "slot_name", "media_type", "device_type", "resource_class",
    "planned_cost", "actual_cost", "est_impressions", "est_clicks",
]



def enrich_feed(padded: DataFrame, landed_schedule: DataFrame) -> DataFrame:
    """Attach each padded row's booking, telling exact, fallback and unmatched rows apart.

    Each attribute takes the exact booking's value, else the fallback's, where
    the fallback carries zero costs and the residual class. Residual rows
    then have zero estimates. Both lookups are one row per key, so the result
    has exactly one row per padded row.
    """
    # Only slots that appear in the day's rows matter; cut the schedule to
    # them before the two first-row aggregations.
    pairs = padded.select(*PAIR).distinct()
    relevant = join_null_safe(landed_schedule, pairs, PAIR, "left_semi")

    # An exact booking is on one of the rows' dates, of which there is at most one per calendar day.
    dates = F.broadcast(padded.select("dt").distinct())
    on_dates = join_null_safe(relevant, dates, ["dt"], "left_semi")
    # Most bookings on these dates are of other slots' days: they go before the rest is sorted and joined.
    by_key = schedule_by_key(join_null_safe(on_dates, padded.select(*KEY), KEY, "left_semi"))
    exact = by_key.select(
        *KEY, F.lit(True).alias("_exact"), *[F.col(a).alias("e_" + a) for a in ATTRIBUTES]
    )
    # Each task keeps one row per pair before the shuffle.
    fallback = first_per_key(
        relevant, PAIR, SCHEDULE_ORDER,
        keep=SCHEDULE_ORDER + [a for a in ATTRIBUTES if a not in ("planned_cost", "actual_cost")],
    ).select(
        *PAIR,
        F.lit(True).alias("_fallback"),
        *[F.col(a).alias("f_" + a) for a in ATTRIBUTES if a not in ("planned_cost", "actual_cost")],
    )
    joined = join_null_safe(join_null_safe(padded, exact, KEY), fallback, PAIR)

    has_fallback = F.col("_fallback").isNotNull()
    zero = F.lit(0).cast("decimal(18,2)")
    values = {
        "slot_name": F.coalesce("e_slot_name", "f_slot_name"),
        "media_type": F.coalesce("e_media_type", "f_media_type"),
        "device_type": F.coalesce("e_device_type", "f_device_type"),
        "resource_class": F.coalesce("e_resource_class", F.when(has_fallback, F.lit(RESIDUAL))),
        "planned_cost": F.coalesce("e_planned_cost", F.when(has_fallback, zero)),
        "actual_cost": F.coalesce("e_actual_cost", F.when(has_fallback, zero)),
    }
    residual = values["resource_class"] == RESIDUAL
    for est in ("est_impressions", "est_clicks"):
        values[est] = F.when(residual, F.lit(0.0)).otherwise(F.coalesce("e_" + est, "f_" + est))
    matched = (
        F.when(F.col("_exact").isNotNull(), F.lit("exact"))
        .when(has_fallback, F.lit("fallback"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        *PADDED_COLUMNS,
        *[values[a].alias(a) for a in ATTRIBUTES],
        matched.alias("matched"),
    )


def unbooked_feed_rows(padded: DataFrame, landed_schedule: DataFrame) -> DataFrame:
    """Padded rows on slots their project never booked (no schedule row for the pair)."""
    booked_pairs = landed_schedule.select(*PAIR).distinct()
    return join_null_safe(padded, booked_pairs, PAIR, "left_anti").select(*PADDED_COLUMNS)


def booked_residual_summary(enriched: DataFrame) -> DataFrame:
    """Per day and project of the day's rows: booked versus residual delivery and cost."""
    rows = enriched.where(F.col("matched") != "none")
    residual = F.col("resource_class") == RESIDUAL
    booked = ~residual

    def part_sum(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    return rows.groupBy("dt", "project_id").agg(
        F.count(F.when(booked, 1)).alias("booked_rows"),
        F.count(F.when(residual, 1)).alias("residual_rows"),
        part_sum(booked, "impressions").alias("booked_impressions"),
        part_sum(residual, "impressions").alias("residual_impressions"),
        part_sum(booked, "clicks").alias("booked_clicks"),
        part_sum(residual, "clicks").alias("residual_clicks"),
        F.sum("planned_cost").alias("planned_cost"),
        F.sum("actual_cost").alias("actual_cost"),
    )
