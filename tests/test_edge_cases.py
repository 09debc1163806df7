"""Small hand-made cases for the rules that decide rows: priorities, nulls, zeros, windows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adledger.plans.backfill import missing_slot_days, pad_feed
from adledger.plans.enrich import enrich_feed
from adledger.plans.export import skip_first
from adledger.plans.feed import late_feed_lines
from adledger.plans.ledger import (
    apply_corrections,
    correction_rows,
    land_ledger,
    overlay_third_party,
    third_party_totals,
    zero_high_projects,
)
from adledger.plans.report import active_projects
from adledger.plans.schedule import land_schedules, schedule_by_key
from adledger.schemas import (
    COST_ADJUSTMENTS,
    DELIVERY_FEED,
    LEDGER_RAW,
    PROJECT_REGISTER,
    SCHEDULE,
    THIRD_PARTY_COUNTS,
)

D = dt.date
M = Decimal
PUSHED = dt.datetime(2024, 1, 5, 6)


def booking(line, day, pid, sid, media="门户", cls="购买", cost="10", est="100"):
    return (line, day, pid, sid, f"s{sid}", media, cls, M(cost), M(cost), est, "1", None)


def ledger_row(day, pid, sid, cost="5", est="50", imp=10, agency=7):
    return (day, day, pid, sid, "门户", "购买", M(cost), M(cost), est, "1", imp, 1, agency, 1, 0, 0)


def feed_row(line, day, pid, sid, imp=1, creative="cr"):
    return (line, "promo_delivery_push_1d_20240105.csv", PUSHED, day, pid, sid, creative, imp, 1)


def test_history_wins_over_current_for_the_same_key(spark):
    history = spark.createDataFrame([booking(1, "2024-01-02", 5, 1, cost="30")], SCHEDULE)
    current = spark.createDataFrame([booking(1, "2024-01-02", 5, 1, cost="99")], SCHEDULE)
    rows = schedule_by_key(land_schedules(history, current)).collect()
    assert [(r.src, r.planned_cost, r.listed) for r in rows] == [(0, M("30.00"), 2)]


def test_unbooked_day_takes_the_first_booking_of_the_slot(spark):
    history = spark.createDataFrame([], SCHEDULE)
    current = spark.createDataFrame([
        booking(2, "2024-01-01", 5, 1, media="门户"),
        booking(1, "2024-01-02", 5, 1, media="无线端-APP"),
    ], SCHEDULE)
    padded = spark.createDataFrame(
        [(D(2024, 1, 3), 5, 1, 8, 1, True, 1)],
        "dt date, project_id bigint, slot_id bigint, impressions bigint, clicks bigint, "
        "from_feed boolean, line_no bigint",
    )
    row = enrich_feed(padded, land_schedules(history, current)).first()
    assert (row.matched, row.media_type, row.device_type, row.resource_class, row.planned_cost,
            row.est_impressions) == ("fallback", "无线端-APP", "M", "余量", M("0.00"), 0.0)


def test_null_slot_matches_in_corrections_but_readings_drop_it(spark):
    ledger = land_ledger(spark.createDataFrame([ledger_row(D(2024, 1, 2), 5, None)], LEDGER_RAW))
    adjustments = spark.createDataFrame(
        [(1, D(2024, 1, 2), 5, None, M("70"), M("60"), "7", "1", None)], COST_ADJUSTMENTS)
    current = spark.createDataFrame([], SCHEDULE)
    corrected = apply_corrections(ledger, correction_rows(adjustments, current)).first()
    assert (corrected.planned_cost, corrected.actual_cost, corrected.est_impressions) == (
        M("70.00"), M("60.00"), 7.0)
    readings = spark.createDataFrame(
        [(1, D(2024, 1, 2), 5, None, "x", 100, 1, 1, 1, PUSHED)], THIRD_PARTY_COUNTS)
    assert third_party_totals(readings).count() == 0
    assert overlay_third_party(ledger, third_party_totals(readings)).first().agency_impressions == 7


def test_cancelling_readings_keep_the_stored_value_and_slot_zero_matches(spark):
    ledger = land_ledger(spark.createDataFrame(
        [ledger_row(D(2024, 1, 2), 5, 1, agency=7), ledger_row(D(2024, 1, 2), 5, 0, agency=7)],
        LEDGER_RAW))
    readings = spark.createDataFrame([
        (1, D(2024, 1, 2), 5, 1, "x", 5, None, None, None, PUSHED),
        (2, D(2024, 1, 2), 5, 1, "y", -5, None, None, None, PUSHED),
        (3, D(2024, 1, 2), 5, 0, "x", 3, None, None, None, PUSHED),
    ], THIRD_PARTY_COUNTS)
    got = sorted((r.slot_id, r.agency_impressions)
                 for r in overlay_third_party(ledger, third_party_totals(readings)).collect())
    assert got == [(0, 3), (1, 7)]


def test_threshold_is_inclusive(spark):
    ledger = land_ledger(spark.createDataFrame(
        [ledger_row(D(2024, 1, 2), 999, 1), ledger_row(D(2024, 1, 2), 1000, 1),
         ledger_row(D(2024, 1, 2), None, 1)], LEDGER_RAW))
    got = sorted(((r.project_id or -1), r.planned_cost, r.est_impressions)
                 for r in zero_high_projects(ledger).collect())
    assert got == [(-1, M("5.00"), 50.0), (999, M("5.00"), 50.0), (1000, M("0.00"), 0.0)]


def test_null_counts_become_zero_and_null_dates_stay(spark):
    feed = spark.createDataFrame([
        feed_row(1, None, 5, 1, imp=None, creative=None),
        feed_row(2, D(2024, 1, 3), None, 1),
    ], DELIVERY_FEED)
    current = spark.createDataFrame([], SCHEDULE)
    ledger = spark.createDataFrame([], LEDGER_RAW)
    got = sorted((r.line_no, r.dt, r.project_id, r.impressions)
                 for r in pad_feed(feed, current, ledger, "2024-01-05").collect())
    assert got == [(1, None, 5, 0), (2, D(2024, 1, 3), 0, 1)]


def test_skipping_the_first_row_never_loses_a_booked_row_behind_it(spark):
    enriched = spark.createDataFrame(
        [(D(2024, 1, 3), 777, 9, True, 1, "none"), (D(2024, 1, 3), 5, 1, True, 2, "exact"),
         (D(2024, 1, 4), 5, 1, False, None, "fallback")],
        "dt date, project_id bigint, slot_id bigint, from_feed boolean, line_no bigint, matched string",
    )
    kept = sorted((r.project_id, r.matched) for r in skip_first(enriched).collect())
    assert kept == [(5, "exact"), (5, "fallback")]


def test_register_cells(spark):
    def cell(num=None, text=None, flag=None):
        return (num, text, flag)

    register = spark.createDataFrame([
        (1, 11, "text status", None, None, None, cell(text="1"), cell()),
        (2, 12, "cached formula", None, None, None, cell(num=1.4), cell()),
        (3, 13, "hold zero", None, None, None, cell(num=1.0), cell(num=0.0)),
        (4, 14, "hold text zero", None, None, None, cell(num=1.0), cell(text="0")),
        (5, 15, "hold empty text", None, None, None, cell(num=2.0), cell(text="")),
        (6, 16, "hold false", None, None, None, cell(num=1.9), cell(flag=False)),
        (7, 17, "hold true", None, None, None, cell(num=1.9), cell(flag=True)),
        (8, 18, "not running", None, None, None, cell(num=3.0), cell()),
        (9, None, "no id", None, None, None, cell(num=1.0), cell()),
    ], PROJECT_REGISTER)
    assert sorted(r.project_id for r in active_projects(register).collect()) == [12, 13, 15, 16]


def test_backfill_window(spark):
    current = spark.createDataFrame([
        booking(1, "2017-12-01", 5, 1),
        booking(2, "2024-01-04", 5, 2),
        booking(3, "2024-01-05", 5, 3),
    ], SCHEDULE)
    ledger = spark.createDataFrame([], LEDGER_RAW)
    got = sorted(tuple(r) for r in missing_slot_days(current, ledger, "2024-01-05").collect())
    assert got == [(D(2024, 1, 4), 5, 2)]


def test_late_feed_lines_report_only_early_lines_that_disagree(spark):
    # A 3-day file run on 2024-01-10 covers 2024-01-07 .. 2024-01-09.
    name = "promo_delivery_push_3d_20240110.csv"

    def line(no, day, pid, sid, imp):
        return (no, name, PUSHED, day, pid, sid, "cr", imp, 1)

    feed = spark.createDataFrame([
        line(1, D(2024, 1, 3), 1, 10, 5),        # early, ledger says 10
        line(2, D(2024, 1, 3), 1, 11, 10),       # early, ledger agrees
        line(3, D(2024, 1, 8), 1, 12, 99),       # in the window
        line(4, D(2024, 1, 4), 1, 13, 7),        # early, ledger lacks the key
        line(5, D(2024, 1, 4), 2, 20, 10),       # early, ledger holds the key twice
        line(6, None, 2, 20, 10),                # no date
        line(7, D(2024, 1, 5), 2, 21, None),     # null on both sides agrees
        line(8, D(2024, 1, 5), 2, 22, None),     # null against a number
    ], DELIVERY_FEED)
    ledger = spark.createDataFrame([
        ledger_row(D(2024, 1, 3), 1, 10, imp=10),
        ledger_row(D(2024, 1, 3), 1, 11, imp=10),
        ledger_row(D(2024, 1, 8), 1, 12, imp=1),
        ledger_row(D(2024, 1, 4), 2, 20, imp=10),
        ledger_row(D(2024, 1, 4), 2, 20, imp=12),
        ledger_row(D(2024, 1, 5), 2, 21, imp=None),
        ledger_row(D(2024, 1, 5), 2, 22, imp=3),
    ], LEDGER_RAW)
    got = {
        r["line_no"]: (r["ledger_rows"], r["ledger_min_impressions"], r["ledger_max_impressions"])
        for r in late_feed_lines(feed, ledger).collect()
    }
    assert got == {1: (1, 10, 10), 5: (2, 10, 12), 8: (1, 3, 3)}
