"""CSV round trips and layout handling."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from adledger.operators.frames import apply_layout
from adledger.sources.files import read_csv, write_csv


def test_gbk_round_trip_with_chinese_headers_quotes_and_spaces(spark, scratch):
    schema = T.StructType([
        T.StructField("项目ID", T.LongType()),
        T.StructField("媒体类型", T.StringType()),
        T.StructField("备注", T.StringType()),
    ])
    rows = [
        (1001, "无线端-APP", 'said "hi", then left'),
        (900, " 门户 ", "a,b;c"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, scratch + "/out.csv", encoding="GBK")
    # Read back with the columns in another order: binding is by header name.
    flipped = T.StructType([schema["备注"], schema["项目ID"], schema["媒体类型"]])
    back = read_csv(spark, scratch + "/out.csv", flipped, encoding="GBK").collect()
    assert sorted((r["项目ID"] or 0, r["媒体类型"], r["备注"] or "") for r in back) == sorted(
        (a or 0, b, c or "") for a, b, c in rows
    )


def test_empty_text_reads_back_as_null(spark, scratch):
    """CSV has one empty cell for both; like the spreadsheet tools, a reader sees null."""
    df = spark.createDataFrame([("",)], "t string")
    write_csv(df, scratch + "/e.csv", encoding="UTF-8")
    back = read_csv(spark, scratch + "/e.csv", T.StructType([T.StructField("t", T.StringType())]), "UTF-8")
    assert back.first()["t"] is None


def test_layout_renames_do_not_chain(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = apply_layout(df, [("a", "b"), ("b", "c"), ("zz", "yy")], ["b", "c"])
    assert out.columns == ["b", "c"]
    assert tuple(out.first()) == (1, 2)


def test_layout_header_without_source_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        apply_layout(df, [], ["a", "missing"])


def test_ids_with_zero_fraction_read_as_whole_numbers(spark, scratch):
    path = scratch + "/ids.csv"
    with open(path + ".txt", "w", encoding="utf-8") as f:
        f.write("project_id,planned_cost\n1001.0,12.50\n42,\n")
    schema = T.StructType([T.StructField("project_id", T.LongType()),
                           T.StructField("planned_cost", T.DecimalType(18, 2))])
    rows = read_csv(spark, path + ".txt", schema, encoding="UTF-8").collect()
    assert sorted(tuple(r) for r in rows) == sorted([(1001, __import__("decimal").Decimal("12.50")),
                                                     (42, None)])


def test_text_in_a_numeric_column_fails_the_read(spark, scratch):
    from pyspark.errors import PySparkException

    path = scratch + "/bad.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("project_id,planned_cost\n1001,abc\n1001.5,1\n")
    schema = T.StructType([T.StructField("project_id", T.LongType()),
                           T.StructField("planned_cost", T.DecimalType(18, 2))])
    with pytest.raises(PySparkException):
        read_csv(spark, path, schema, encoding="UTF-8").select("planned_cost").collect()
    with pytest.raises(PySparkException):
        read_csv(spark, path, schema, encoding="UTF-8").select("project_id").collect()
