"""A whole daily run over small hand-made tables, checked row by row.

Run date 2024-01-05. The ledger ends 2024-01-02 and the feed starts
2024-01-03, so the dates are contiguous. The feed repeats one slot-day
(the second line must lose), carries an unbooked project (777) and a null
count; one manual correction has no planned cost and so hides the booking.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from adledger.plans.run import DailyPlan, RunPaths, read_ledger_snapshot, run_daily
from adledger.schemas import (
    COST_ADJUSTMENTS,
    DELIVERY_FEED,
    EXPORT_LAYOUT,
    LEDGER_RAW,
    PROJECT_REGISTER,
    SCHEDULE,
    THIRD_PARTY_COUNTS,
)
from adledger.sources.files import read_csv
from adledger.sources.tables import Inputs

D = dt.date
M = Decimal
FEED_FILE = "promo_delivery_push_2d_20240105.csv"
PUSHED = dt.datetime(2024, 1, 5, 6, 0)


def cell(num=None, text=None, flag=None):
    """A typed sheet cell: at most one field is set, by the cell's type."""
    return (num, text, flag)


def _inputs(spark) -> Inputs:
    history = [(1, "2023-12-20", 900, 2, "s-900-2", "门户", "购买", M("30"), M("30"), "300", "3", None)]
    current = [
        (1, "2024-01-02", 1001, 1, "s-1001-1", "无线端-APP", "购买", M("100"), M("90"), "1000", "10", None),
        (2, "2024-01-03", 1001, 1, "s-1001-1", "无线端-APP", "购买", M("100"), M("90"), "-", "10", None),
        (3, "2024-01-05", 1001, 1, "s-1001-1", "无线端-APP", "购买", M("100"), M("90"), "1000", "10", None),
    ]
    ledger = [
        (D(2024, 1, 1), D(2024, 1, 1), 1001, 1, "无线端-APP", "购买", M("50"), M("45"), "500", "5",
         400, 4, 7, 1, 0, 0),
        (D(2024, 1, 2), D(2024, 1, 2), 1001, 1, "无线端-APP", "购买", M("50"), M("45"), "500", "5",
         410, 4, 8, 1, 0, 0),
        (D(2024, 1, 2), D(2024, 1, 2), 900, 2, "门户", "购买", M("30"), M("30"), "-", "3",
         200, 2, 0, 0, 0, 0),
    ]
    feed = [
        (1, FEED_FILE, PUSHED, D(2024, 1, 3), 900, 2, "cr-1", 20, 1),
        (2, FEED_FILE, PUSHED, D(2024, 1, 3), 1001, 1, "cr-2", 800, 8),
        (3, FEED_FILE, PUSHED, D(2024, 1, 3), 1001, 1, "cr-3", 999, 9),
        (4, FEED_FILE, PUSHED, D(2024, 1, 4), 777, 9, "cr-4", 5, 1),
        (5, FEED_FILE, PUSHED, D(2024, 1, 4), 900, 2, "cr-5", None, None),
    ]
    adjustments = [
        (1, D(2024, 1, 2), 1001, 1, M("70"), None, "600", "6", "make-good"),
        (2, D(2024, 1, 3), 1001, 1, None, M("1"), "1", "1", "cancelled"),
    ]
    readings = [
        (1, D(2024, 1, 1), 1001, 1, "panel", 10, 1, None, None, dt.datetime(2024, 1, 3)),
        (2, D(2024, 1, 1), 1001, 1, "meter", 5, 0, None, None, dt.datetime(2024, 1, 4)),
        (3, D(2024, 1, 2), 1001, 1, "panel", 0, 0, None, None, dt.datetime(2024, 1, 4)),
    ]
    register = [
        (1, None, "project", None, None, None, cell(text="status"), cell(text="hold")),
        (2, 1001, "P1001", "team", None, None, cell(num=1.5), cell(flag=False)),
        (3, 900, "P900", "team", None, None, cell(num=2.0), cell(flag=True)),
        (4, 777, "P777", "team", None, None, cell(num=3.0), cell()),
    ]
    header = ["dt", "project_id", "slot_id", "device_type", "resource_class", "planned_cost",
              "actual_cost", "est_impressions", "delivered_impressions"]
    layout = [(i + 1, "header", i + 1, name, None) for i, name in enumerate(header)]
    layout.append((len(layout) + 1, "rename", 1, "impressions", "delivered_impressions"))
    layout.append((len(layout) + 1, "rename", 2, "campaign", "campaign_name"))

    def df(rows, schema: T.StructType):
        return spark.createDataFrame(rows, schema)

    return Inputs(
        spark,
        None,
        ledger=df(ledger, LEDGER_RAW),
        delivery_feed=df(feed, DELIVERY_FEED),
        schedule_history=df(history, SCHEDULE),
        schedule_current=df(current, SCHEDULE),
        cost_adjustments=df(adjustments, COST_ADJUSTMENTS),
        third_party_counts=df(readings, THIRD_PARTY_COUNTS),
        project_register=df(register, PROJECT_REGISTER),
        export_layout=df(layout, EXPORT_LAYOUT),
    )


def test_missing_keys_and_padding(spark):
    plan = DailyPlan(_inputs(spark), "2024-01-05")
    padded = sorted(
        (r.dt, r.project_id, r.slot_id, r.impressions, r.from_feed) for r in plan.padded.collect()
    )
    assert padded == [
        (D(2024, 1, 3), 900, 2, 20, True),
        (D(2024, 1, 3), 1001, 1, 800, True),
        (D(2024, 1, 4), 777, 9, 5, True),
        (D(2024, 1, 4), 900, 2, 0, True),
        (D(2024, 1, 4), 1001, 1, 0, False),
    ]


def test_golden_run(spark, scratch):
    inputs = _inputs(spark)
    summary = run_daily(inputs, scratch, "2024-01-05", encoding="UTF-8").first()
    assert summary.feed_file == FEED_FILE
    assert summary.continuity == "contiguous"
    assert (summary.export_rows, summary.report_rows, summary.ledger_rows) == (3, 4, 7)

    paths = RunPaths(scratch, D(2024, 1, 5))
    export_schema = T.StructType([
        T.StructField("dt", T.DateType()), T.StructField("project_id", T.LongType()),
        T.StructField("slot_id", T.LongType()), T.StructField("device_type", T.StringType()),
        T.StructField("resource_class", T.StringType()),
        T.StructField("planned_cost", T.DecimalType(18, 2)),
        T.StructField("actual_cost", T.DecimalType(18, 2)),
        T.StructField("est_impressions", T.DoubleType()),
        T.StructField("delivered_impressions", T.LongType()),
    ])
    export = sorted(tuple(r) for r in read_csv(spark, paths.export, export_schema, "UTF-8").collect())
    assert export == [
        (D(2024, 1, 3), 1001, 1, "M", "购买", M("100.00"), M("90.00"), 0.0, 800),
        (D(2024, 1, 4), 900, 2, "PC", "余量", M("0.00"), M("0.00"), 0.0, 0),
        (D(2024, 1, 4), 1001, 1, "M", "余量", M("0.00"), M("0.00"), 0.0, 0),
    ]

    ledger = sorted(
        (r.dt, r.project_id, r.slot_id, r.media_type, r.planned_cost, r.actual_cost,
         r.est_impressions, r.impressions, r.agency_impressions)
        for r in read_ledger_snapshot(spark, paths.ledger).collect()
    )
    assert ledger == [
        (D(2024, 1, 1), 1001, 1, "无线端-APP", M("0.00"), M("0.00"), 0.0, 400, 15),
        (D(2024, 1, 2), 900, 2, "门户", M("30.00"), M("30.00"), 0.0, 200, 0),
        (D(2024, 1, 2), 1001, 1, "无线端-APP", M("70.00"), None, 600.0, 410, 8),
        (D(2024, 1, 3), 900, 2, "门户", M("0.00"), M("0.00"), 0.0, 20, 0),
        (D(2024, 1, 3), 1001, 1, "无线端-APP", M("0.00"), M("0.00"), 0.0, 800, 0),
        (D(2024, 1, 4), 900, 2, "门户", M("0.00"), M("0.00"), 0.0, 0, 0),
        (D(2024, 1, 4), 1001, 1, "无线端-APP", M("0.00"), M("0.00"), 0.0, 0, 0),
    ]

    report_schema = T.StructType([T.StructField("project_id", T.LongType()),
                                  T.StructField("media_type", T.StringType())])
    report = read_csv(spark, paths.report, report_schema, "UTF-8").collect()
    assert sorted(tuple(r) for r in report) == [(1001, "无线端")] * 4


def test_rerun_replaces_outputs(spark, scratch):
    inputs = _inputs(spark)
    first = run_daily(inputs, scratch, "2024-01-05", encoding="UTF-8").first()
    second = run_daily(inputs, scratch, "2024-01-05", encoding="UTF-8").first()
    assert first == second
    paths = RunPaths(scratch, D(2024, 1, 5))
    assert read_ledger_snapshot(spark, paths.ledger).count() == 7


def test_restatement_is_idempotent(spark):
    plan = DailyPlan(_inputs(spark), "2024-01-05")
    from adledger.plans.ledger import restate_ledger

    once = plan.new_ledger("replace")
    twice = restate_ledger(once, plan.corrections, plan.totals)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
