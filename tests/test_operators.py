"""First row per key, null-safe joins, and the shape of the plans Spark builds."""

from __future__ import annotations

from adledger import jobs
from adledger.operators.frames import first_per_key, join_null_safe


def test_first_per_key_keeps_whole_first_row_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [(None, 1, 3, "c"), (None, 1, 1, "a"), (2, None, 5, "e"), (2, None, 4, "d"), (1, 1, 9, "z")],
        "k1 int, k2 int, seq int, v string",
    )
    got = sorted(
        (tuple(r) for r in first_per_key(df, ["k1", "k2"], ["seq"], count_as="n").collect()),
        key=repr,
    )
    assert got == sorted([(None, 1, 1, "a", 2), (2, None, 4, "d", 2), (1, 1, 9, "z", 1)], key=repr)


def test_null_safe_join_matches_nulls(spark):
    left = spark.createDataFrame([(None, 1), (1, 2)], "k int, a int")
    right = spark.createDataFrame([(None, "x"), (3, "y")], "k int, b string")
    got = sorted((tuple(r) for r in join_null_safe(left, right, ["k"]).collect()), key=repr)
    assert got == sorted([(None, 1, "x"), (1, 2, None)], key=repr)


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_ledger_plans(spark, small_dir):
    for name in ["restate_ledger", "enrich_feed", "append_increment", "third_party_discrepancy",
                 "impression_anomalies", "ledger_date_holes", "booking_flights"]:
        text = _plan_text(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_ledger_scans_read_only_needed_columns(spark, small_dir):
    df = jobs.project_daily_delivery(spark, small_dir)
    text = _plan_text(df)
    assert "ReadSchema: struct<dt:date,project_id:bigint,planned_cost:decimal(18,2),actual_cost" in text
    assert "media_type" not in text
    assert "IsNotNull(project_id)" in text


def test_restatement_joins_the_ledger_once(spark, small_dir):
    text = _plan_text(jobs.restate_ledger(spark, small_dir))
    assert text.count("FileScan parquet") >= 1
    scans_of_ledger = [line for line in text.splitlines() if "FileScan parquet" in line and "ledger.parquet" in line]
    assert len(scans_of_ledger) == 1


def test_ledger_date_lookups_reach_the_scan(spark, small_dir):
    """Comparing the day's feed with the ledger reads only ledger row groups near the feed's dates."""
    text = _plan_text(jobs.overlap_dates(spark, small_dir))
    ledger_scans = [line for line in text.splitlines() if "FileScan" in line and "ledger.parquet" in line]
    assert ledger_scans and all("GreaterThanOrEqual(dt," in s and "LessThanOrEqual(dt," in s
                                for s in ledger_scans)
