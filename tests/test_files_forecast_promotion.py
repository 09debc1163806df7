"""CSV inputs, the delivery forecast and ledger versions, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from support import assert_same_rows

from adledger import jobs
from adledger.plans.forecast import booked_delivery_forecast, expected_readings
from adledger.plans.ledger import restate_keyed_ledger, restate_ledger
from adledger.plans.promotion import current_ledger, ledger_changes, promote
from adledger.plans.run import DailyPlan
from adledger.schemas import KEY, LEDGER
from adledger.sources.keyed import buckets_of, read_keyed, write_keyed
from adledger.sources.tables import Inputs

D = dt.date


def _write(path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode("gb18030"))
    return str(path)


def test_forecast_uses_booked_days_then_all_days_then_the_estimate(spark):
    booked = spark.createDataFrame(
        [(D(2024, 1, 1), 1, 1, 5.0), (D(2024, 1, 9), 1, 1, 5.0), (D(2024, 1, 9), 2, 1, 5.0), (D(2024, 1, 9), 3, 1, 7.0),
         (D(2024, 1, 9), 4, 1, None), (D(2024, 1, 9), 5, 1, float("nan")), (D(2024, 1, 9), 6, 1, -3.0),
         (D(2024, 1, 9), None, 1, 5.0), (None, 1, 1, 5.0)],
        "dt date, project_id long, slot_id long, est_impressions double")
    ledger = spark.createDataFrame(
        [(D(2024, 1, 1), 1, 1, 100), (D(2024, 1, 2), 1, 1, 900), (D(2024, 1, 2), 2, 1, 40), (D(2024, 1, 3), 2, 1, 60),
         (D(2024, 1, 3), 2, 1, None), (D(2024, 1, 8), 3, 1, 999), (D(2024, 1, 9), 1, 1, 999)],
        "dt date, project_id long, slot_id long, impressions long")
    rows = booked_delivery_forecast(booked, ledger, "2024-01-05").collect()
    assert {r.project_id: r.expected_impressions for r in rows} == {1: 100.0, 2: 50.0, 3: 7.0, 4: 0.0, 5: 0.0, 6: 0.0}
    assert len(rows) == 6


def _ledger(spark, *rows):
    """Ledger rows of (day, impressions, planned cost); the other columns are null."""
    values = {"dt": 0, "impressions": 1, "planned_cost": 2}
    return spark.createDataFrame(
        [tuple(row[values[name]] if name in values else None for name in LEDGER.names) for row in rows], LEDGER)


def test_changes_count_repeated_rows_and_skip_equal_dates(spark):
    same, repeated, changed = (D(2024, 1, 1), 5, None), (D(2024, 1, 2), 3, Decimal("1.50")), D(2024, 1, 3)
    before = _ledger(spark, same, repeated, repeated, repeated, (changed, 1, None))
    after = _ledger(spark, same, repeated, repeated, (changed, 2, None), (D(2024, 1, 4), None, None))
    rows = {r.dt.day: r for r in ledger_changes(before, after).collect()}
    assert {day: (r.rows_before, r.rows_after, r.removed, r.added) for day, r in rows.items()} == {
        2: (3, 2, 1, 0), 3: (1, 1, 1, 1), 4: (0, 1, 0, 1)}
    assert (rows[2].impressions_before, rows[2].impressions_after) == (9, 6)
    assert (rows[2].planned_cost_before, rows[2].planned_cost_after) == (Decimal("4.50"), Decimal("3.00"))
    assert rows[3].planned_cost_after is None and rows[4].impressions_before is None


def test_a_version_is_current_only_once_it_is_whole(spark, scratch):
    first, second = _ledger(spark, (D(2024, 1, 1), 1, None)), _ledger(spark, (D(2024, 1, 1), 2, None))
    promote(lambda: first, scratch, D(2024, 1, 1), "a", spark)

    def fails():
        raise RuntimeError("made up: the run stops")

    with pytest.raises(RuntimeError):
        promote(fails, scratch, D(2024, 1, 2), "a", spark)
    assert current_ledger(spark, scratch).first().impressions == 1
    promote(lambda: second, scratch, D(2024, 1, 2), "a", spark)
    assert current_ledger(spark, scratch).first().impressions == 2
    assert promote(fails, scratch, D(2024, 1, 2), "a", spark).count() == 1
    # Other inputs make another version of the same date; the earlier date keeps its own.
    promote(lambda: first, scratch, D(2024, 1, 2), "b", spark)
    assert current_ledger(spark, scratch).first().impressions == 1
    assert current_ledger(spark, scratch, before=D(2024, 1, 1)) is None
    assert current_ledger(spark, f"{scratch}/none") is None


def test_the_next_run_continues_the_promoted_ledger(spark, small_dir, scratch):
    jobs.ledger_promotion(spark, small_dir, as_of="2024-06-27", out=scratch)
    first = current_ledger(spark, scratch)
    jobs.ledger_promotion(spark, small_dir, as_of="2024-06-28", out=scratch)
    inputs = Inputs(spark, small_dir).replace(ledger=first)
    want = DailyPlan(inputs, "2024-06-28").new_ledger("replace")
    assert_same_rows(current_ledger(spark, scratch), want.columns, want.collect(), "second run")


def test_a_ledger_stored_by_key_is_restated_where_it_lies(spark, odd_dir, scratch):
    plan = DailyPlan(Inputs(spark, odd_dir), "2024-06-28")
    write_keyed(plan.ledger, scratch, KEY, buckets=5)
    stored = read_keyed(spark, scratch, KEY)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        restated = restate_keyed_ledger(stored, buckets_of(stored), plan.corrections, plan.totals)
        whole = restated._jdf.queryExecution().executedPlan().toString().split("Union", 1)[1]
        # From the join down to the first scan, the stored ledger, nothing is shuffled.
        before_scan = whole[whole.index("SortMergeJoin") : whole.index("FileScan")]
        assert "Bucketed: true" in whole and "Exchange" not in before_scan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    want = restate_ledger(plan.ledger, plan.corrections, plan.totals)
    assert_same_rows(restated, want.columns, want.collect(), "restated by key")


def test_reruns_without_a_folder_find_the_one_they_began(spark, small_dir, scratch, monkeypatch):
    # A shared folder of its own, as other tests leave runs in the session's.
    monkeypatch.setattr("adledger.sources.files.shared_root", lambda spark: scratch)
    shared = f"{scratch}/adledger"
    first = jobs.daily_run(spark, small_dir).collect()
    folders = set(os.listdir(f"{shared}/daily_run"))
    (folder,) = [f"{shared}/daily_run/{name}" for name in folders]
    written = sorted(os.listdir(f"{folder}/export"))
    assert jobs.daily_run(spark, small_dir).collect() == first
    assert set(os.listdir(f"{shared}/daily_run")) == folders and sorted(os.listdir(f"{folder}/export")) == written
    totals = jobs.feed_stream_file_totals(spark, small_dir).collect()
    assert jobs.feed_stream_file_totals(spark, small_dir).collect() == totals
    assert len(os.listdir(f"{shared}/feed_stream_file_totals")) == 1


def test_expected_readings_add_what_usually_comes_later(spark):
    cutoff = D(2024, 3, 31)

    def day(age):
        return cutoff - dt.timedelta(days=age)

    # Half of each old day's counts came after a day, half after three; the agency counts a tenth of delivery.
    old = [(day(age), 1, 50, dt.datetime.combine(day(age - delay), dt.time(9))) for age in (30, 40) for delay in (1, 3)]
    new = [(day(2), 1, 70, dt.datetime.combine(day(1), dt.time(9))), (day(2), 1, 999, dt.datetime.combine(day(-1), dt.time(0))),
           (day(5), 2, None, dt.datetime.combine(day(4), dt.time(9))), (day(2), None, 9, dt.datetime.combine(day(1), dt.time(9)))]
    readings = spark.createDataFrame(old + new, "dt date, project_id long, agency_impressions long, received_at timestamp_ntz")
    ledger = spark.createDataFrame(
        [(day(30), 1, 1000), (day(40), 1, 1000), (day(0), 1, 500), (day(2), 1, 2000), (day(-1), 1, 9999), (day(14), 1, 5), (day(1), 3, None)],
        "dt date, project_id long, impressions long")
    rows = {(r.dt, r.project_id): (r.received_impressions, r.expected_impressions) for r in expected_readings(readings, ledger, "2024-03-31").collect()}
    assert rows == {(day(0), 1): (0, 50.0), (day(2), 1): (70, 170.0), (day(5), 2): (0, 0.0), (day(1), 3): (0, 0.0)}
    without_history = expected_readings(readings.where("dt > '2024-03-20'"), ledger.where("dt > '2024-03-20'"), "2024-03-31")
    assert without_history.where("expected_impressions <> received_impressions or expected_impressions is null").count() == 0
    assert expected_readings(readings.limit(0), ledger.limit(0), "2024-03-31").count() == 0
