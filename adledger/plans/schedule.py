"""Booking schedules: landing both sheets and the per-key and per-slot picks.

Bookings come from two sheet exports: history (src 0) and current (src 1).
"First" always means the lowest src, then the lowest line_no, so history wins
over current and file order decides within a sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.expressions import device_type, estimate_number, parse_booking_date
from adledger.operators.frames import first_per_key, union_ranked
from adledger.schemas import KEY, PAIR

SCHEDULE_ORDER = ["src", "line_no"]

LANDED_COLUMNS = [
    "src", "line_no", "dt", "dt_text", "project_id", "slot_id", "slot_name", "media_type",
    "device_type", "resource_class", "planned_cost", "actual_cost", "est_impressions",
    "est_clicks", "note",
]


def type_schedule(sheet: DataFrame, strict: bool = True) -> DataFrame:
    """Typed booking rows of one sheet: parsed date, device type, numeric estimates."""
    return sheet.withColumns(
        {
            "dt": parse_booking_date("dt_text"),
            "device_type": device_type("media_type"),
            "est_impressions": estimate_number("est_impressions", strict),
            "est_clicks": estimate_number("est_clicks", strict),
        }
    )


def land_schedules(history: DataFrame, current: DataFrame, strict: bool = True) -> DataFrame:
    """Both sheets as one typed schedule; estimate text that is no number fails the load."""
    both = union_ranked([history, current], "src")
    return type_schedule(both, strict).select(
        *[F.col(c).cast("int").alias(c) if c == "src" else F.col(c) for c in LANDED_COLUMNS]
    )


def schedule_date_rejects(history: DataFrame, current: DataFrame) -> DataFrame:
    """Rows whose date text is present but unreadable, for correction at the source."""
    both = union_ranked([history.select("line_no", "dt_text"), current.select("line_no", "dt_text")])
    return both.where(
        F.col("dt_text").isNotNull() & parse_booking_date("dt_text").isNull()
    ).select(F.col("src").cast("int").alias("src"), "line_no", "dt_text")


def schedule_by_key(landed: DataFrame) -> DataFrame:
    """The first booking row of each slot-day (null dates are a key value too)."""
    keep = ["src", "line_no", "slot_name", "media_type", "device_type", "resource_class",
            "planned_cost", "actual_cost", "est_impressions", "est_clicks"]
    first = first_per_key(landed, KEY, SCHEDULE_ORDER, count_as="listed", keep=keep)
    return first.select(
        "src", "line_no", *KEY, *keep[2:], "listed"
    )


def first_booking_per_slot(landed: DataFrame) -> DataFrame:
    """The first booking of each project-slot pair, whatever its date."""
    keep = ["src", "line_no", "dt", "slot_name", "media_type", "device_type", "resource_class",
            "est_impressions", "est_clicks"]
    return first_per_key(landed, PAIR, SCHEDULE_ORDER, count_as="bookings", keep=keep)


def schedule_sheet_conflicts(landed: DataFrame) -> DataFrame:
    """Slot-days booked in both sheets whose first rows disagree on costs or estimates."""
    keyed = landed.where(F.col("dt").isNotNull() & F.col("project_id").isNotNull()
                         & F.col("slot_id").isNotNull())
    values = ["planned_cost", "actual_cost", "est_impressions", "est_clicks"]
    firsts = first_per_key(keyed, KEY + ["src"], ["line_no"], keep=["line_no"] + values)
    hist = firsts.where(F.col("src") == 0).select(*KEY, *[F.col(v).alias("h_" + v) for v in values])
    curr = firsts.where(F.col("src") == 1).select(*KEY, *[F.col(v).alias("c_" + v) for v in values])
    both = hist.join(curr, KEY, "inner")
    differs = None
    for v in values:
        term = ~F.col("h_" + v).eqNullSafe(F.col("c_" + v))
        differs = term if differs is None else differs | term
    return both.where(differs).select(
        *KEY,
        F.col("h_planned_cost").alias("history_planned_cost"),
        F.col("c_planned_cost").alias("current_planned_cost"),
        F.col("h_actual_cost").alias("history_actual_cost"),
        F.col("c_actual_cost").alias("current_actual_cost"),
    )


def booking_flights(landed: DataFrame) -> DataFrame:
    """Maximal runs of consecutive booked dates (flights) per project-slot pair.

    Dates are first reduced to distinct (pair, date), so the window that
    numbers them holds at most one row per calendar day of a pair: its size is
    bounded by the calendar, not by how many rows a hot pair has.
    """
    days = (
        landed.where(F.col("dt").isNotNull() & F.col("project_id").isNotNull()
                     & F.col("slot_id").isNotNull())
        .select(*PAIR, "dt")
        .distinct()
    )
    numbered = days.withColumn(
        "_island",
        F.date_sub(F.col("dt"), F.row_number().over(Window.partitionBy(*PAIR).orderBy("dt"))),
    )
    return numbered.groupBy(*PAIR, "_island").agg(
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_island")
