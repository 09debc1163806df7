"""Overlap and gap policies, and the edge cases of the continuity check."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_golden_run import _inputs

from adledger.plans.feed import NoFeedFile
from adledger.plans.run import DailyPlan, RunRefused, run_daily

D = dt.date


def _shift_ledger(inputs, days):
    return inputs.replace(ledger=inputs.ledger.withColumn("dt", F.date_sub("dt", days)))


def test_gap_refused_before_any_write(spark, scratch):
    inputs = _shift_ledger(_inputs(spark), 2)
    with pytest.raises(RunRefused):
        run_daily(inputs, scratch, "2024-01-05", on_gap="fail", encoding="UTF-8")
    import os

    assert os.listdir(scratch) == []


def test_gap_continue_runs(spark, scratch):
    inputs = _shift_ledger(_inputs(spark), 2)
    row = run_daily(inputs, scratch, "2024-01-05", on_gap="continue", encoding="UTF-8").first()
    assert row.continuity == "gap"


def test_overlap_refused_or_resolved(spark, scratch):
    # The ledger is moved one day later, so it shares 2024-01-03 with the feed.
    inputs = _shift_ledger(_inputs(spark), -1)
    with pytest.raises(RunRefused):
        run_daily(inputs, scratch, "2024-01-05", on_overlap="fail", encoding="UTF-8")
    plan = DailyPlan(inputs, "2024-01-05")
    row = plan.continuity.first()
    assert (row.status, row.shared_dates) == ("overlap", 1)
    replaced = plan.appended("replace").where(F.col("dt") == D(2024, 1, 3)).count()
    kept = plan.appended("keep").where(F.col("dt") == D(2024, 1, 3)).count()
    # replace: the ledger's two rows on the 3rd give way to the feed's two booked rows;
    # keep: the ledger's two rows stay and the feed's rows on the 3rd are left out.
    assert (replaced, kept) == (2, 2)
    assert plan.appended("keep").where(F.col("dt") == D(2024, 1, 4)).count() == 2


def test_feed_filling_an_old_hole_is_overlap_without_shared_dates(spark):
    inputs = _inputs(spark)
    later = inputs.ledger.limit(1).withColumn("dt", F.lit(D(2024, 1, 20)))
    inputs = inputs.replace(ledger=inputs.ledger.unionByName(later))
    plan = DailyPlan(inputs, "2024-01-05")
    row = plan.continuity.first()
    assert (row.status, row.shared_dates) == ("overlap", 0)
    assert plan.appended("keep").count() == plan.appended("replace").count() == 4 + 4


def test_empty_ledger_is_contiguous(spark):
    inputs = _inputs(spark)
    inputs = inputs.replace(ledger=inputs.ledger.limit(0))
    row = DailyPlan(inputs, "2024-01-05").continuity.first()
    assert (row.status, row.ledger_max, row.days) == ("contiguous", None, None)


def test_no_feed_file_for_the_date_is_an_error(spark, scratch):
    with pytest.raises(NoFeedFile):
        run_daily(_inputs(spark), scratch, "2024-01-09", encoding="UTF-8")


def test_first_of_two_files_by_name(spark):
    inputs = _inputs(spark)
    other = inputs.delivery_feed.withColumn(
        "file_name", F.lit("promo_delivery_push_2d_20240105 (1).csv")
    ).withColumn("line_no", F.col("line_no") + 100)
    inputs = inputs.replace(delivery_feed=inputs.delivery_feed.unionByName(other))
    assert DailyPlan(inputs, "2024-01-05").feed.file_name == "promo_delivery_push_2d_20240105 (1).csv"
