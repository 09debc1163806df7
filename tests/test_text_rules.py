"""What counts as a date, a number and a character when text comes in or goes out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adledger.functions.expressions import estimate_number, parse_booking_date, refuse_unreadable_estimates
from adledger.plans.export import skip_first
from adledger.sources.files import read_csv, write_csv


def test_dates_may_have_any_white_space_around_them(spark):
    texts = ["\t2024-05-03", "2024/5/3\n", "\u30002024-05-03\u3000", "2024-05 -03", "2024/2/30"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_booking_date("t")).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 5, 3)] * 3 + [None, None]


def test_only_plain_numbers_are_estimates(spark):
    texts = ["12", " 1.5 ", "1e3", "-", "12d", "0x1p3", "NaN", "Infinity", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(estimate_number("t", strict=False)).collect()
    assert [r[0] for r in rows] == [12.0, 1.5, 1000.0, 0.0, None, None, None, None, None]


def test_a_load_stops_at_an_unreadable_estimate_before_it_returns(spark):
    good = spark.createDataFrame([("-", None), ("5", "7")], "est_impressions string, est_clicks string")
    refuse_unreadable_estimates(good)
    with pytest.raises(ValueError, match="abc"):
        refuse_unreadable_estimates(good.union(spark.createDataFrame([("1", "abc")], good.schema)))


def test_exactly_one_row_is_skipped_where_a_null_id_became_zero(spark):
    day = dt.date(2024, 6, 1)
    rows = spark.createDataFrame(
        [(day, 5, 0, True, 1), (day, 5, 0, True, 2), (day, 6, 1, False, None)],
        "dt date, project_id long, slot_id long, from_feed boolean, line_no long")
    assert sorted(r.line_no or 99 for r in skip_first(rows).collect()) == [2, 99]
    added = rows.where("not from_feed")
    assert skip_first(added.union(added)).count() == 1
    assert skip_first(rows, 2).select("project_id").first()[0] == 6


def test_csv_keeps_every_character_and_reads_as_gbk_where_it_can(spark, scratch):
    df = spark.createDataFrame([("\u65e0\u7ebf\u7aef",), ("\U0001f600 \ud55c",)], "t string")
    write_csv(df, scratch + "/all.csv")
    assert {r.t for r in read_csv(spark, scratch + "/all.csv", df.schema).collect()} == {"\u65e0\u7ebf\u7aef", "\U0001f600 \ud55c"}
    write_csv(df.where(F.length("t") == 3).limit(1), scratch + "/plain.csv")
    plain = read_csv(spark, scratch + "/plain.csv", df.schema, encoding="GBK")
    assert plain.first().t == "\u65e0\u7ebf\u7aef"
