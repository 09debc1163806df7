"""Spreadsheet workbooks (.xlsx, .xlsm) as a table of typed cells.

The project register and the export layout are kept as workbooks. A folder
of them is read with Spark's ``binaryFile`` source; each workbook is decoded
on an executor (``mapInPandas``), one task per file, into one row per
non-empty cell. Cells keep their type: a number, a text or a boolean. A
formula cell yields its cached value, never its formula text.

Only what cell values need is decoded: sheet names, shared and inline
strings, and cell types. Styles, number formats and macros are ignored.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.expressions import parse_booking_date

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")

CELLS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("col", T.StringType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("flag", T.BooleanType()),
    ]
)


def column_letters(index: int) -> str:
    """1 -> 'A', 27 -> 'AA'."""
    out = ""
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """Concatenated text runs of a shared or inline string, without its reading aids."""
    runs = node.findall(f"{_MAIN}t") + node.findall(f"{_MAIN}r/{_MAIN}t")
    return "".join(t.text or "" for t in runs)


def _sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    paths = {}
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_DOC_REL}id")]
        paths[sheet.get("name")] = (
            target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        )
    return paths


def decode_cells(content: bytes, sheet_name: str) -> Iterator[tuple]:
    """(row_no, col, num, text, flag) for every non-empty cell of one sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        paths = _sheet_paths(book)
        if sheet_name not in paths:
            raise ValueError(f"workbook has no sheet {sheet_name!r}; it has {sorted(paths)}")
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text_of(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml"))
                      .iter(f"{_MAIN}si")]
        sheet = ET.fromstring(book.read(paths[sheet_name]))
    row_no = 0
    for row in sheet.iter(f"{_MAIN}row"):
        row_no = int(row.get("r") or row_no + 1)
        col_no = 0
        for cell in row.iter(f"{_MAIN}c"):
            ref = _REF.match(cell.get("r") or "")
            col_no = _column_index(ref.group(1)) if ref else col_no + 1
            kind = cell.get("t", "n")
            value = cell.find(f"{_MAIN}v")
            raw = value.text if value is not None else None
            num = text = flag = None
            if kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                if node is None:
                    continue
                text = _text_of(node)
            elif kind == "str" and value is not None:
                text = raw or ""  # a formula may have stored an empty text
            elif raw is None:
                continue
            elif kind == "s":
                text = shared[int(raw)]
            elif kind == "b":
                flag = raw.strip() in ("1", "true")
            elif kind in ("e", "d"):
                text = raw
            else:
                num = float(raw)
            yield row_no, column_letters(col_no), num, text, flag


def read_workbook_cells(spark: SparkSession, path: str, sheet: str,
                        pattern: str = "*.xls[xm]") -> DataFrame:
    """Every non-empty cell of ``sheet`` in the workbooks under ``path``.

    Files are listed and read by Spark; each is decoded inside its own task,
    so the driver never holds a workbook.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
        .select(F.col("path").alias("file_name"), "content")
    )
    return workbook_cells(files, sheet)


def workbook_cells(workbooks: DataFrame, sheet: str) -> DataFrame:
    """Every non-empty cell of ``sheet`` in a table of workbooks (``file_name``, ``content``).

    Fails if a workbook lacks the sheet.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                rows = [(name, sheet, *cell) for cell in decode_cells(bytes(content), sheet)]
                yield pd.DataFrame(rows, columns=CELLS.names).astype({"num": "float64", "text": object, "flag": object})

    return workbooks.select("file_name", "content").mapInPandas(decode, CELLS)


REGISTER_SHEET = "项目进度"
REGISTER_COLUMNS = {
    "project_id": "A", "project_name": "B", "team": "C", "start_date": "D", "end_date": "E", "hold": "G", "status": "H",
}


def land_register(cells: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """The project register from its sheet cells: one row per sheet row.

    Rows count if any cell from column A to H is filled. ``columns`` names
    the letter of each field. The id is a whole number and names are text;
    cells of another type give null. Dates are day numbers, a time of day
    being dropped, or text as bookings have it. Status and hold keep their
    typed cell, an empty cell having no field set.
    """
    columns = dict(REGISTER_COLUMNS, **(columns or {}))
    cell = F.struct("num", "text", "flag")
    empty = F.struct(F.lit(None).cast("double").alias("num"), F.lit(None).cast("string").alias("text"),
                     F.lit(None).cast("boolean").alias("flag"))
    rows = cells.where(F.col("col").isin(list("ABCDEFGH"))).groupBy("file_name", "row_no").agg(
        *[F.max(F.when(F.col("col") == letter, cell)).alias(f"_{name}") for name, letter in columns.items()])

    def day(name):
        counted = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(f"{name}.num").cast("int"))
        return F.coalesce(counted, parse_booking_date(f"{name}.text"))

    number = F.col("_project_id.num")
    return rows.select(
        "file_name",
        "row_no",
        F.when(number == F.floor(number), number.cast("bigint")).alias("project_id"),
        F.col("_project_name.text").alias("project_name"),
        F.col("_team.text").alias("team"),
        day("_start_date").alias("start_date"),
        day("_end_date").alias("end_date"),
        F.coalesce("_status", empty).alias("status"),
        F.coalesce("_hold", empty).alias("hold"),
    )


def land_layout(header_cells: DataFrame, rename_cells: DataFrame, new_name_header: str = "导出"
                ) -> DataFrame:
    """The export layout from its two sheets: the header row and the rename table.

    The header sheet's first row lists the export columns left to right. The
    rename sheet maps the name in its first column to the name in the column
    headed ``new_name_header``, one row per entry below its header row.
    """
    def cell_text():
        return F.coalesce(F.col("text"), F.col("num").cast("string"))

    def col_no(letters):
        chars = [F.ascii(F.substring(letters, i, 1)) - 64 for i in range(1, 4)]
        length = F.length(letters)
        return (F.when(length == 1, chars[0])
                .when(length == 2, chars[0] * 26 + chars[1])
                .otherwise(chars[0] * 676 + chars[1] * 26 + chars[2]))

    header = header_cells.where(F.col("row_no") == 1).select(
        F.lit("header").alias("sheet"),
        col_no(F.col("col")).cast("int").alias("position"),
        cell_text().alias("name"),
        F.lit(None).cast("string").alias("new_name"),
    )
    target = rename_cells.where((F.col("row_no") == 1) & (cell_text() == new_name_header)).select(
        F.col("col").alias("_target"))
    body = rename_cells.where(F.col("row_no") > 1)
    renames = (
        body.join(F.broadcast(target), how="left")
        .groupBy("row_no")
        .agg(F.max(F.when(F.col("col") == "A", cell_text())).alias("name"),
             F.max(F.when(F.col("col") == F.col("_target"), cell_text())).alias("new_name"))
        .where(F.col("name").isNotNull())
        .select(F.lit("rename").alias("sheet"), (F.col("row_no") - 1).cast("int").alias("position"),
                "name", "new_name")
    )
    rows = header.unionByName(renames)
    # entry_no numbers the few dozen rows of a layout sheet in sheet order.
    order = Window.orderBy(F.col("sheet") == "rename", "position")
    return rows.select(F.row_number().over(order).cast("bigint").alias("entry_no"),
                       "sheet", "position", "name", "new_name")
