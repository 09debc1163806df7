"""Column expressions on hand-made cells, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adledger.functions.expressions import (
    device_type,
    estimate_number,
    feed_days,
    feed_run_date,
    legacy_estimate_number,
    parse_booking_date,
    report_label,
    zero_to_null,
)


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_device_type_is_a_plain_prefix_test(spark):
    df = _one_col(spark, ["无线端", "无线端-APP", "视频-无线端-贴片", " 无线端-APP", "无线端－APP", "门户", None])
    got = [r[0] for r in df.select(device_type("v")).collect()]
    assert got == ["M", "M", "PC", "PC", "M", "PC", None]


def test_report_label_collapses_mobile_subtypes_anywhere(spark):
    df = _one_col(spark, ["无线端", "无线端-APP", "视频-无线端-贴片", " 无线端-APP", "无线端－APP", "无线端 -APP", None])
    got = [r[0] for r in df.select(report_label("v")).collect()]
    assert got == ["无线端", "无线端", "无线端", "无线端", "无线端－APP", "无线端 -APP", None]


def test_booking_dates(spark):
    texts = ["2018-01-05", "2018/1/5", "2018/2/30", " 2024-07-15 ", "2024.5.8", "2024-5-3x",
             "24-5-3", "2024-13-01", "", None]
    got = [r[0] for r in _one_col(spark, texts).select(parse_booking_date("v")).collect()]
    assert got == [dt.date(2018, 1, 5), dt.date(2018, 1, 5), None, dt.date(2024, 7, 15),
                   None, None, None, None, None, None]


def test_estimates_whole_cell_rule(spark):
    got = [r[0] for r in _one_col(spark, ["-", "-5", " 12 ", "0", None]).select(
        estimate_number("v")).collect()]
    assert got == [0.0, -5.0, 12.0, 0.0, None]


def test_estimate_that_is_no_number_fails_the_load(spark):
    with pytest.raises(PySparkException):
        _one_col(spark, ["12", "1-2"]).select(estimate_number("v")).collect()


def test_estimate_lenient_and_legacy_rules(spark):
    df = _one_col(spark, ["-", "-5", "1-2", "abc", None])
    got = [tuple(r) for r in df.select(estimate_number("v", strict=False),
                                       legacy_estimate_number("v")).collect()]
    assert got == [(0.0, 0.0), (-5.0, 5.0), (None, 102.0), (None, None), (None, None)]


def test_zero_reading_is_no_reading(spark):
    got = [r[0] for r in _one_col(spark, [0, 5, -5, None], "bigint").select(zero_to_null("v")).collect()]
    assert got == [None, 5, -5, None]


def test_feed_file_names(spark):
    df = _one_col(spark, ["promo_delivery_push_3d_20240628 (1).csv", "promo_delivery_push_12d_20240701.csv"])
    got = [tuple(r) for r in df.select(feed_days("v"), feed_run_date("v")).collect()]
    assert got == [(3, dt.date(2024, 6, 28)), (12, dt.date(2024, 7, 1))]


def test_feed_file_name_without_run_date_fails(spark):
    with pytest.raises(PySparkException):
        _one_col(spark, ["promo_delivery_push_3d.csv"]).select(feed_run_date("v")).collect()


def test_nulls_never_raise(spark):
    df = _one_col(spark, [None])
    row = df.select(device_type("v"), report_label("v"), parse_booking_date("v"),
                    estimate_number("v"), F.lit(1)).first()
    assert tuple(row)[:4] == (None, None, None, None)
