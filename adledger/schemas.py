"""Table layouts and column groups of the delivery ledger.

Every input is read with a declared schema, so a file that drifts from its
layout fails at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The grain of every fact table: one delivery day of one project on one ad slot.
KEY = ["dt", "project_id", "slot_id"]
PAIR = ["project_id", "slot_id"]

COSTS = ["planned_cost", "actual_cost"]
ESTIMATES = ["est_impressions", "est_clicks"]
MEASURES = ["agency_impressions", "agency_clicks", "media_impressions", "media_clicks"]
RESTATED = COSTS + ESTIMATES

# Resource classes of a booking: bought, bonus and residual (free) delivery.
BOUGHT = "购买"
BONUS = "配送"
RESIDUAL = "余量"

# Media types starting with this label are mobile; any label containing the
# label followed by a hyphen is a mobile subtype that the report collapses.
MOBILE = "无线端"
MOBILE_SUBTYPE = "无线端-"

# Status codes of the project register that mark a project as running.
ACTIVE_STATUSES = [1.0, 1.4, 1.5, 1.9, 2.0]

MONEY = T.DecimalType(18, 2)

_CELL = T.StructType(
    [
        T.StructField("num", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("flag", T.BooleanType()),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEDGER_RAW = _struct(
    ("dt", T.DateType()),
    ("stat_dt", T.DateType()),
    ("project_id", T.LongType()),
    ("slot_id", T.LongType()),
    ("media_type", T.StringType()),
    ("resource_class", T.StringType()),
    ("planned_cost", MONEY),
    ("actual_cost", MONEY),
    ("est_impressions", T.StringType()),
    ("est_clicks", T.StringType()),
    ("impressions", T.LongType()),
    ("clicks", T.LongType()),
    ("agency_impressions", T.LongType()),
    ("agency_clicks", T.LongType()),
    ("media_impressions", T.LongType()),
    ("media_clicks", T.LongType()),
)

# The ledger once its estimates are numbers; every ledger the jobs write has it.
LEDGER = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in ESTIMATES else f.dataType, True)
        for f in LEDGER_RAW.fields
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

DELIVERY_FEED = _struct(
    ("line_no", T.LongType()),
    ("file_name", T.StringType()),
    ("pushed_at", T.TimestampNTZType()),
    ("dt", T.DateType()),
    ("project_id", T.LongType()),
    ("slot_id", T.LongType()),
    ("creative", T.StringType()),
    ("impressions", T.LongType()),
    ("clicks", T.LongType()),
)
FEED_COLUMNS = [f.name for f in DELIVERY_FEED.fields]

SCHEDULE = _struct(
    ("line_no", T.LongType()),
    ("dt_text", T.StringType()),
    ("project_id", T.LongType()),
    ("slot_id", T.LongType()),
    ("slot_name", T.StringType()),
    ("media_type", T.StringType()),
    ("resource_class", T.StringType()),
    ("planned_cost", MONEY),
    ("actual_cost", MONEY),
    ("est_impressions", T.StringType()),
    ("est_clicks", T.StringType()),
    ("note", T.StringType()),
)

COST_ADJUSTMENTS = _struct(
    ("line_no", T.LongType()),
    ("dt", T.DateType()),
    ("project_id", T.LongType()),
    ("slot_id", T.LongType()),
    ("planned_cost", MONEY),
    ("actual_cost", MONEY),
    ("est_impressions", T.StringType()),
    ("est_clicks", T.StringType()),
    ("reason", T.StringType()),
)

THIRD_PARTY_COUNTS = _struct(
    ("reading_id", T.LongType()),
    ("dt", T.DateType()),
    ("project_id", T.LongType()),
    ("slot_id", T.LongType()),
    ("source", T.StringType()),
    ("agency_impressions", T.LongType()),
    ("agency_clicks", T.LongType()),
    ("media_impressions", T.LongType()),
    ("media_clicks", T.LongType()),
    ("received_at", T.TimestampNTZType()),
)

PROJECT_REGISTER = _struct(
    ("row_no", T.LongType()),
    ("project_id", T.LongType()),
    ("project_name", T.StringType()),
    ("team", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("status", _CELL),
    ("hold", _CELL),
)

EXPORT_LAYOUT = _struct(
    ("entry_no", T.LongType()),
    ("sheet", T.StringType()),
    ("position", T.IntegerType()),
    ("name", T.StringType()),
    ("new_name", T.StringType()),
)

TABLES = {
    "ledger": LEDGER_RAW,
    "delivery_feed": DELIVERY_FEED,
    "schedule_history": SCHEDULE,
    "schedule_current": SCHEDULE,
    "cost_adjustments": COST_ADJUSTMENTS,
    "third_party_counts": THIRD_PARTY_COUNTS,
    "project_register": PROJECT_REGISTER,
    "export_layout": EXPORT_LAYOUT,
}
