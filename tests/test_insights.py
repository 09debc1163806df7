"""Questions asked of ledger, bookings, readings and feed files, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.plans import feed, insights
from adledger.plans.ledger import restatement_changes
from adledger.plans.report import register_anomalies
from adledger.plans.schedule import schedule_sheet_conflicts
from adledger.schemas import BOUGHT, COST_ADJUSTMENTS, DELIVERY_FEED, KEY, LEDGER, PROJECT_REGISTER, RESIDUAL, SCHEDULE, THIRD_PARTY_COUNTS

EARLY, LATE = "push_2d_20240105.csv", "push_3d_20240106.csv"


def day(number: int, month: int = 1) -> dt.date:
    return dt.date(2024, month, number)


def rows_of(spark, schema, *rows):
    """Rows given as dictionaries; missing columns are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def as_set(df) -> set[tuple]:
    rows = [tuple(row) for row in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.fixture(scope="module")
def ledger(spark):
    """A row stored twice, residual delivery, and rows without a project or a count."""
    bought = {"dt": day(1), "project_id": 1, "slot_id": 1, "impressions": 100, "clicks": 5, "media_type": "无线端-安卓",
              "resource_class": BOUGHT, "planned_cost": Decimal(2), "actual_cost": Decimal(1)}
    return rows_of(
        spark, LEDGER, bought, bought,
        {"dt": day(2), "project_id": 1, "slot_id": 1, "impressions": 0, "clicks": 0, "media_type": "PC", "resource_class": RESIDUAL},
        {"dt": day(2), "project_id": 1, "slot_id": 2, "impressions": 50, "media_type": "PC", "resource_class": RESIDUAL},
        {"dt": day(1, 2), "project_id": 2, "slot_id": 1, "clicks": 1, "media_type": "PC"},
        {"dt": day(1), "slot_id": 1, "impressions": 9, "clicks": 3, "media_type": "无线端", "resource_class": RESIDUAL})


@pytest.fixture(scope="module")
def totals(spark):
    """Summed readings: three of slot-days in the ledger, one of another day."""
    return spark.createDataFrame(
        [(day(1), 1, 1, 130), (day(2), 1, 1, 5), (day(2), 1, 2, 10), (day(3), 1, 1, 1)],
        "dt date, project_id long, slot_id long, agency_impressions long")


@pytest.fixture(scope="module")
def bookings(spark):
    """One slot-day booked twice, one without an estimate, and one still to come."""
    booked = [("2024-01-01", 1, 1, "400"), ("2024-01-01", 1, 1, "999"), ("2024-01-02", 1, 2, "-"), ("2024-03-01", 1, 1, "7"), ("2024-02-02", 2, 1, None)]
    return rows_of(spark, SCHEDULE, *[
        {"line_no": i, "dt_text": text, "project_id": project, "slot_id": slot, "est_impressions": estimate}
        for i, (text, project, slot, estimate) in enumerate(booked)])


@pytest.fixture(scope="module")
def lines(spark):
    """Two feed files; the later one sends some days again."""
    sent = [
        (EARLY, day(3), 1, 1, 10), (EARLY, day(3), 1, 1, 10), (EARLY, day(4), 1, 1, None), (EARLY, day(1), 1, 2, 7), (EARLY, None, 1, 1, 3),
        (LATE, day(3), 1, 1, 12), (LATE, day(4), None, 1, 4), (LATE, day(1), 1, 2, 7)]
    return rows_of(spark, DELIVERY_FEED, *[
        {"line_no": i, "file_name": name, "pushed_at": dt.datetime(2024, 1, 5 + (name == LATE), 6), "dt": date,
         "project_id": project, "slot_id": slot, "impressions": count}
        for i, (name, date, project, slot, count) in enumerate(sent, 1)])


def test_monthly_spend_counts_slot_days_once(ledger):
    assert as_set(insights.project_monthly_spend(ledger)) == {(1, day(1), 4, 3, Decimal(4), Decimal(2)), (2, day(1, 2), 1, 1, None, None)}


def test_click_rates_need_both_counts(ledger):
    assert as_set(insights.ctr_by_media_month(ledger)) == {("无线端", day(1), 209, 13, 13 / 209), ("PC", day(1), 0, 0, None)}


def test_residual_delivery_by_project_and_slot(ledger):
    assert as_set(insights.residual_share_by_project(ledger)) == {(1, 250, 50, 0.2)}
    assert as_set(insights.top_residual_slots(ledger)) == {(2, 50, 1, 1), (1, 9, 2, 2)}
    assert as_set(insights.top_residual_slots(ledger, n=1)) == {(2, 50, 1, 1)}


def test_repeated_keys_tell_copies_from_versions(ledger):
    more = ledger.union(ledger.filter("dt = '2024-01-01'").distinct().withColumn("impressions", F.lit(1).cast("long")))
    assert as_set(insights.ledger_duplicate_keys(more)) == {(day(1), 1, 1, 3, 2), (day(1), None, 1, 2, 2)}


def test_streaks_end_with_a_day_without_delivery(spark):
    delivered = [(1, 10), (2, 20), (2, 30), (3, 0), (4, 5)]
    rows = rows_of(spark, LEDGER, *[{"dt": day(d), "project_id": 1, "slot_id": 1, "impressions": n} for d, n in delivered])
    assert as_set(insights.slot_delivery_streaks(rows)) == {(1, 1, day(1), day(2), 2, 40), (1, 1, day(4), day(4), 1, 5)}


def test_readings_against_the_ledger(ledger, totals):
    gaps = insights.third_party_discrepancy(ledger, totals)
    assert as_set(insights.top_discrepant_slots(gaps)) == {(2, 40, 1, 1), (1, 35, 2, 2)}
    assert as_set(insights.orphan_third_party(ledger, totals)) == {(day(3), 1, 1, 1)}


def test_a_reading_is_late_after_seven_days(spark):
    arrived = [(day(1), dt.datetime(2024, 1, 8, 23)), (day(1), dt.datetime(2024, 1, 9)), (day(31), dt.datetime(2024, 2, 1)), (None, dt.datetime(2024, 2, 1))]
    readings = rows_of(spark, THIRD_PARTY_COUNTS, *[{"dt": measured, "received_at": at, "source": "a"} for measured, at in arrived])
    assert as_set(insights.late_third_party(readings)) == {("a", day(1), 3, 1, 8)}


def test_bookings_before_the_run_date_against_delivery(ledger, bookings):
    assert as_set(insights.delivery_pacing(bookings, ledger, "2024-02-15")) == {(1, 2, 400.0, 150, 0.375), (2, 1, 0.0, 0, None)}
    assert as_set(insights.slot_fill_rate(bookings, ledger, "2024-02-15")) == {(1, 2, 1, 0.5), (2, 1, 1, 1.0)}


def test_why_corrections_are_not_used(spark, ledger):
    given = [(day(1), 1, 5), (day(1), 1, 6), (day(1), None, None), (day(9), 1, 1), (day(1), None, 3)]
    corrections = rows_of(spark, COST_ADJUSTMENTS, *[
        {"line_no": i, "dt": date, "project_id": project, "slot_id": 1, "planned_cost": cost if cost is None else Decimal(cost)}
        for i, (date, project, cost) in enumerate(given, 1)])
    unused = insights.unused_corrections(corrections, ledger).select("line_no", "reason")
    assert as_set(unused) == {(2, "shadowed"), (3, "no_cost"), (4, "no_ledger_row"), (5, "shadowed")}


def test_what_restatement_changes(spark):
    costs = {"actual_cost": Decimal(1), "est_impressions": 1.0, "est_clicks": 1.0}
    stored = [{"dt": day(d), "project_id": project, "slot_id": 1, "planned_cost": Decimal(2), **costs} for d, project in [(1, 1), (2, 1), (3, 1), (1, 900)]]
    corrected = [{**stored[0], "planned_cost": Decimal(5)}, stored[1], {**stored[2], "planned_cost": None, "actual_cost": Decimal(8)}]
    changes = restatement_changes(rows_of(spark, LEDGER, *stored), rows_of(spark, LEDGER, *corrected), threshold=900)
    assert as_set(changes.select(*KEY, "old_planned_cost", "new_planned_cost", "cause")) == {
        (day(1), 1, 1, Decimal(2), Decimal(5), "correction"), (day(1), 900, 1, Decimal(2), Decimal(0), "threshold")}


def test_health_of_feed_files(lines):
    assert as_set(feed.feed_file_summary(lines)) == {(EARLY, day(5), 2, 5, 1, 1, 1, 3, 30), (LATE, day(6), 3, 3, 1, 1, 0, 2, 23)}


def test_days_sent_again(lines):
    assert as_set(feed.feed_resends(lines)) == {(day(3), 1, 1, 2, 10, 12, 12, True), (day(1), 1, 2, 2, 7, 7, 7, False)}


def test_the_last_file_with_a_day_replaces_it_whole(lines):
    rebuilt = feed.rebuild_from_feeds(lines)
    assert as_set(rebuilt.select("dt", "project_id", "line_no")) == {(day(3), 1, 6), (day(4), None, 7), (day(1), 1, 8)}
    first_only = feed.rebuild_from_feeds(lines.filter(F.col("file_name") == EARLY))
    assert as_set(first_only.select("dt", "line_no")) == {(day(3), 1), (day(4), 3), (day(1), 4)}


def test_sheets_are_compared_by_their_first_rows(spark):
    booked = [(1, 0, 2, 1), (1, 0, 1, 2), (1, 1, 1, 2), (2, 0, 1, None), (2, 1, 1, 0), (3, 0, 1, 4)]
    landed = spark.createDataFrame(
        [(day(d), 1, 1, sheet, line, cost if cost is None else Decimal(cost), Decimal(3), 1.0, None) for d, sheet, line, cost in booked],
        "dt date, project_id long, slot_id long, src int, line_no long, planned_cost decimal(18,2), actual_cost decimal(18,2), est_impressions double, est_clicks double")
    assert as_set(schedule_sheet_conflicts(landed)) == {(day(2), 1, 1, None, Decimal(0), Decimal(3), Decimal(3))}


def test_register_cells_that_read_wrong(spark):
    register = rows_of(
        spark, PROJECT_REGISTER, {"row_no": 1, "project_id": 1, "status": (1.0, None, None)},
        {"row_no": 2, "project_id": 1, "status": (None, "1", None), "hold": (None, "", None)},
        {"row_no": 3, "status": (None, None, None)}, {"row_no": 4, "project_id": 4, "status": (None, None, True)})
    assert as_set(register_anomalies(register).select("row_no", "issue")) == {
        (1, "repeated_project"), (2, "text_status"), (2, "text_hold"), (2, "repeated_project"), (3, "empty_status"), (3, "no_project")}
