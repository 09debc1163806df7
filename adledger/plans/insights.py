"""Questions asked of the ledger, the bookings and the readings.

Each function is one declarative plan: filters and projections reach the
Parquet scans, aggregations combine map-side before their shuffle, and no
window is partitioned more coarsely than a project-slot pair's calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.expressions import (
    as_date,
    device_type,
    estimate_number,
    legacy_estimate_number,
    month_start,
    parse_booking_date,
    report_label,
)
from adledger.operators.frames import first_per_key, join_null_safe
from adledger.schemas import ESTIMATES, KEY, PAIR, RESIDUAL

EARLIEST = "2018-01-01"


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("dt").isNotNull() & F.col("project_id").isNotNull()
                    & F.col("slot_id").isNotNull())


def project_daily_delivery(ledger: DataFrame) -> DataFrame:
    """Daily delivery and cost per project from the ledger as stored."""
    return ledger.where(F.col("project_id").isNotNull()).groupBy("project_id", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(c) for c in ["impressions", "clicks", "planned_cost", "actual_cost"]],
    )


def project_monthly_spend(ledger: DataFrame) -> DataFrame:
    """Monthly spend per project; slot_days counts distinct (day, slot) pairs."""
    rows = ledger.where(F.col("project_id").isNotNull()).withColumn("month", month_start("dt"))
    return rows.groupBy("project_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("slot_id").isNotNull(), F.struct("dt", "slot_id"))).alias("slot_days"),
        F.sum("planned_cost").alias("planned_cost"),
        F.sum("actual_cost").alias("actual_cost"),
    )


def ledger_impressions_by_key(ledger: DataFrame) -> DataFrame:
    """The largest delivered impressions per slot-day, so repeated rows do not inflate it."""
    return _keyed(ledger).groupBy(*KEY).agg(F.max("impressions").alias("ledger_impressions"))


def third_party_discrepancy(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Per slot-day: delivered impressions against the agency's summed count."""
    joined = ledger_impressions_by_key(ledger).join(
        totals.select(*KEY, "agency_impressions"), KEY, "inner"
    ).where(F.col("ledger_impressions").isNotNull() & F.col("agency_impressions").isNotNull())
    return joined.select(
        *KEY,
        "ledger_impressions",
        "agency_impressions",
        (F.col("agency_impressions") - F.col("ledger_impressions")).alias("gap"),
        F.when(F.col("ledger_impressions") != 0,
               F.col("agency_impressions") / F.col("ledger_impressions")).alias("ratio"),
    )


def _top(df: DataFrame, value: str, n: int) -> DataFrame:
    """The n rows with the largest ``value``, ties to the smaller slot_id, ranked 1..n.

    ``limit`` after ``orderBy`` plans as a distributed top-k; the numbering
    window then sees at most n rows.
    """
    top = df.orderBy(F.col(value).desc(), F.col("slot_id").asc()).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col("slot_id").asc()))
    )


def top_discrepant_slots(discrepancy: DataFrame, n: int = 100) -> DataFrame:
    """The ad slots whose agency counts stray furthest from delivered impressions."""
    per_slot = discrepancy.groupBy("slot_id").agg(
        F.sum(F.abs("gap")).alias("abs_gap"), F.count(F.lit(1)).alias("keys")
    )
    return _top(per_slot, "abs_gap", n).select("slot_id", "abs_gap", "keys", "rank")


def top_residual_slots(ledger: DataFrame, n: int = 20) -> DataFrame:
    """The ad slots with the most residual (free) impressions."""
    rows = ledger.where(F.col("slot_id").isNotNull() & F.col("impressions").isNotNull()
                        & (F.col("resource_class") == RESIDUAL))
    per_slot = rows.groupBy("slot_id").agg(
        F.sum("impressions").alias("residual_impressions"), F.count(F.lit(1)).alias("rows")
    )
    return _top(per_slot, "residual_impressions", n).select(
        "slot_id", "residual_impressions", "rows", "rank"
    )


def current_bookings(current: DataFrame, as_of, since=EARLIEST) -> DataFrame:
    """Current bookings in [since, as_of) with full keys, one (the first line) per slot-day."""
    booked = current.select(
        parse_booking_date("dt_text").alias("dt"), "project_id", "slot_id", "line_no",
        "est_impressions",
    )
    booked = _keyed(booked).where(
        (F.col("dt") >= F.lit(as_date(since))) & (F.col("dt") < F.lit(as_date(as_of)))
    )
    return first_per_key(booked, KEY, ["line_no"], keep=["line_no", "est_impressions"])


def delivery_pacing(current: DataFrame, ledger: DataFrame, as_of, since=EARLIEST) -> DataFrame:
    """Per project: delivered impressions against booked estimates on booked past days."""
    bookings = current_bookings(current, as_of, since).withColumn(
        "est", estimate_number("est_impressions")
    )
    delivered = ledger_impressions_by_key(ledger)
    joined = bookings.join(delivered, KEY, "left")
    per_project = joined.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("booked_keys"),
        F.coalesce(F.sum("est"), F.lit(0.0)).alias("est_impressions"),
        F.coalesce(F.sum("ledger_impressions"), F.lit(0)).cast("bigint").alias("delivered_impressions"),
    )
    return per_project.withColumn(
        "pacing",
        F.when(F.col("est_impressions") != 0,
               F.col("delivered_impressions") / F.col("est_impressions")),
    )


def ledger_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Slot-days held more than once, with their number of distinct versions.

    Repeated keys are found from the three key columns alone; only the rows
    of those keys are then grouped whole (nulls equal) to count versions, so
    the wide shuffle carries the repeated rows, not the ledger. When the
    repeated keys are few, adaptive execution broadcasts them after measuring
    and the ledger is only scanned. Every aggregation combines map-side.
    """
    repeated = (
        ledger.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )
    rows = join_null_safe(ledger, repeated.select(*KEY), KEY, "left_semi")
    versions = rows.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*KEY).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.select(*KEY, "rows", "versions")


def ledger_date_holes(ledger: DataFrame, since=EARLIEST) -> DataFrame:
    """Days missing inside each project-slot pair's run of ledger dates.

    Distinct (pair, day) first, then each day's successor by a window per
    pair: its size is bounded by the calendar. Holes are expanded from the
    gaps between consecutive days.
    """
    days = (
        ledger.where(F.col("project_id").isNotNull() & F.col("slot_id").isNotNull()
                     & (F.col("dt") >= F.lit(as_date(since))))
        .select(*PAIR, "dt")
        .distinct()
    )
    nxt = F.lead("dt").over(Window.partitionBy(*PAIR).orderBy("dt"))
    gaps = days.withColumn("_next", nxt).where(F.datediff("_next", "dt") > 1)
    return gaps.select(
        F.explode(F.sequence(F.date_add("dt", 1), F.date_sub("_next", 1))).alias("dt"), *PAIR
    )


def slot_fill_rate(current: DataFrame, ledger: DataFrame, as_of, since=EARLIEST) -> DataFrame:
    """Per slot: the share of its booked past days with delivery in the ledger."""
    booked = (
        current.select("slot_id", parse_booking_date("dt_text").alias("dt"))
        .where(F.col("slot_id").isNotNull()
               & (F.col("dt") >= F.lit(as_date(since))) & (F.col("dt") < F.lit(as_date(as_of))))
        .distinct()
    )
    delivered = ledger.where(F.col("impressions") > 0).select("slot_id", "dt")
    flagged = booked.join(
        delivered.distinct().withColumn("_delivered", F.lit(1)), ["slot_id", "dt"], "left"
    )
    return flagged.groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("booked_days"),
        F.count("_delivered").alias("delivered_days"),
    ).withColumn("fill_rate", F.col("delivered_days") / F.col("booked_days"))


def ctr_by_media_month(ledger: DataFrame) -> DataFrame:
    """Click-through rate per report media label and month."""
    rows = ledger.where(F.col("impressions").isNotNull() & F.col("clicks").isNotNull())
    out = rows.groupBy(report_label("media_type").alias("report_label"),
                       month_start("dt").alias("month")).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    return out.withColumn(
        "ctr", F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions"))
    )


def residual_share_by_project(ledger: DataFrame) -> DataFrame:
    """Per project: the share of impressions that came as free residual delivery."""
    rows = ledger.where(F.col("project_id").isNotNull() & F.col("impressions").isNotNull())
    out = rows.groupBy("project_id").agg(
        F.sum("impressions").alias("total_impressions"),
        F.coalesce(F.sum(F.when(F.col("resource_class") == RESIDUAL, F.col("impressions"))),
                   F.lit(0)).cast("bigint").alias("residual_impressions"),
    )
    return out.withColumn(
        "share",
        F.when(F.col("total_impressions") != 0,
               F.col("residual_impressions") / F.col("total_impressions")),
    )


def late_third_party(readings: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How late readings arrive, per source and month of the measured day."""
    rows = readings.where(F.col("dt").isNotNull()).withColumn(
        "_delay", F.datediff(F.to_date("received_at"), F.col("dt"))
    )
    return rows.groupBy("source", month_start("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_delay") > late_after_days, 1)).alias("late_readings"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def impression_anomalies(ledger: DataFrame, min_rows: int = 7, sigmas: float = 3.0,
                         since=EARLIEST) -> DataFrame:
    """Ledger days whose delivery spikes above the pair's mean plus ``sigmas`` deviations.

    The statistics are an aggregate per pair joined back, not a window: a hot
    pair is then split across tasks by adaptive skew handling instead of
    sitting whole in one.
    """
    rows = ledger.where(F.col("project_id").isNotNull() & F.col("slot_id").isNotNull()
                        & F.col("impressions").isNotNull() & (F.col("dt") >= F.lit(as_date(since))))
    stats = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("impressions").alias("mean"),
        F.stddev_pop("impressions").alias("stddev"),
    ).where(F.col("_n") >= min_rows)
    return (
        rows.select(*KEY, "impressions")
        .join(stats, PAIR, "inner")
        .where(F.col("impressions") > F.col("mean") + sigmas * F.col("stddev"))
        .select(*KEY, "impressions", "mean", "stddev")
    )


def orphan_third_party(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Reading totals for slot-days the ledger does not hold; the overlay ignores them.

    The ledger's keys are made distinct (combined map-side) before the
    anti-join, so repeated ledger keys never pile up in one task.
    """
    return totals.join(_keyed(ledger).select(*KEY).distinct(), KEY, "left_anti")


def unused_corrections(adjustments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manual adjustments that restatement never applies, with the reason."""
    firsts = adjustments.groupBy(*KEY).agg(F.min("line_no").alias("_first"))
    ranked = join_null_safe(adjustments, firsts, KEY)
    in_ledger = join_null_safe(
        ranked, ledger.select(*KEY).distinct().withColumn("_in_ledger", F.lit(True)), KEY
    )
    reason = (
        F.when(F.col("line_no") > F.col("_first"), F.lit("shadowed"))
        .when(F.col("planned_cost").isNull(), F.lit("no_cost"))
        .when(F.col("_in_ledger").isNull(), F.lit("no_ledger_row"))
    )
    return in_ledger.select("line_no", *KEY, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def media_labels(*frames: DataFrame) -> DataFrame:
    """Device type and report label of every media type spelling, with its row count."""
    media = None
    for f in frames:
        part = f.select("media_type")
        media = part if media is None else media.unionByName(part)
    counts = media.where(F.col("media_type").isNotNull()).groupBy("media_type").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "media_type",
        device_type("media_type").alias("device_type"),
        report_label("media_type").alias("report_label"),
        "rows",
    )


def estimate_values(*frames: DataFrame) -> DataFrame:
    """Every distinct estimate text with its reading under both rules, and its count."""
    texts = None
    for f in frames:
        for c in ESTIMATES:
            part = f.select(F.col(c).alias("text"))
            texts = part if texts is None else texts.unionByName(part)
    counts = texts.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "text",
        estimate_number("text", strict=False).alias("value"),
        legacy_estimate_number("text").alias("legacy_value"),
        "rows",
    )


def approx_distinct_slots(ledger: DataFrame, size_log2: int = 14) -> DataFrame:
    """Approximate distinct slots per project and month.

    The sketch counts small groups exactly and stays within about two percent
    on large ones; sketches are merged map-side.
    """
    rows = ledger.where(F.col("project_id").isNotNull() & F.col("slot_id").isNotNull())
    return rows.groupBy("project_id", month_start("dt").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("slot_id", F.lit(size_log2))).cast("double").alias("approx_slots")
    )


def approx_impression_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of daily slot impressions per report media label.

    percentile_approx keeps a bounded sketch per group and merges sketches
    across tasks, so a hot label costs no more memory than a cold one.
    """
    rows = ledger.where(F.col("impressions").isNotNull() & F.col("media_type").isNotNull())
    out = rows.groupBy(report_label("media_type").alias("report_label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("impressions", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "report_label", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def slot_delivery_streaks(ledger: DataFrame, since=EARLIEST) -> DataFrame:
    """Runs of consecutive days on which a project-slot pair delivered impressions.

    A run ends the day before a day without delivery; comparing runs with
    booking flights shows slots that stopped delivering while booked. Each
    day counts its largest impressions, so repeated ledger rows do not
    inflate a run. Days are distinct per pair before the window, so a window
    partition holds at most one row per calendar day.
    """
    days = (
        ledger.where(F.col("project_id").isNotNull() & F.col("slot_id").isNotNull()
                     & (F.col("dt") >= F.lit(as_date(since))) & (F.col("impressions") > 0))
        .groupBy(*PAIR, "dt")
        .agg(F.max("impressions").alias("_day"))
    )
    numbered = days.withColumn(
        "_island",
        F.date_sub(F.col("dt"), F.row_number().over(Window.partitionBy(*PAIR).orderBy("dt"))),
    )
    return numbered.groupBy(*PAIR, "_island").agg(
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("_day").alias("impressions"),
    ).drop("_island")


def project_cost_drift(booked: DataFrame, restated: DataFrame) -> DataFrame:
    """Per project and month: booked cost against the restated ledger's cost.

    ``booked`` is one booking per slot-day (the first across both sheets);
    ``restated`` is the ledger after restatement. Months on either side only
    appear with the other side's sums null; drift is ledger minus booked
    planned cost, null when either is missing.
    """
    plan_side = (
        booked.where(F.col("dt").isNotNull() & F.col("project_id").isNotNull())
        .groupBy("project_id", month_start("dt").alias("month"))
        .agg(F.count(F.lit(1)).alias("booked_keys"),
             F.sum("planned_cost").alias("booked_planned_cost"),
             F.sum("actual_cost").alias("booked_actual_cost"))
    )
    ledger_side = (
        restated.where(F.col("project_id").isNotNull())
        .groupBy("project_id", month_start("dt").alias("month"))
        .agg(F.count(F.lit(1)).alias("ledger_rows"),
             F.sum("planned_cost").alias("ledger_planned_cost"),
             F.sum("actual_cost").alias("ledger_actual_cost"))
    )
    both = plan_side.join(ledger_side, ["project_id", "month"], "full")
    return both.select(
        "project_id", "month",
        F.coalesce("booked_keys", F.lit(0)).alias("booked_keys"),
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        "booked_planned_cost", "booked_actual_cost", "ledger_planned_cost", "ledger_actual_cost",
        (F.col("ledger_planned_cost") - F.col("booked_planned_cost")).alias("planned_drift"),
    )
