"""Workbook cells: shared, inline and formula strings, numbers, booleans, empty cells."""

from __future__ import annotations

import os
import zipfile
from datetime import date

from adledger.jobs import project_register_landing
from adledger.plans.report import active_projects
from adledger.sources.workbooks import column_letters, land_register, read_workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _write_book(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    """A minimal workbook: the parts a cell reader needs, nothing else."""
    names = list(sheets)
    workbook = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        + "</sheets></workbook>"
    )
    rels = (
        f'<Relationships xmlns="{PKG}">'
        + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="x"/>'
                  for i in range(len(names)))
        + "</Relationships>"
    )
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", workbook)
        book.writestr("xl/_rels/workbook.xml.rels", rels)
        book.writestr("xl/sharedStrings.xml", sst)
        for i, n in enumerate(names):
            book.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                          f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[n]}</sheetData></worksheet>')


def test_column_letters():
    assert [column_letters(i) for i in (1, 7, 8, 26, 27, 52, 703)] == ["A", "G", "H", "Z", "AA", "AZ", "AAA"]


def test_register_from_a_workbook(spark, scratch):
    # Made up for the test: a register sheet with a header row and typed cells.
    shared = ["project", "hold", "status", "P1001", "paused", "1", "P1002"]
    rows = "".join([
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="G1" t="s"><v>1</v></c><c r="H1" t="s"><v>2</v></c></row>',
        # Active: numeric status 1.5, hold empty.
        '<row r="2"><c r="A2"><v>1001</v></c><c r="B2" t="s"><v>3</v></c><c r="H2"><v>1.5</v></c></row>',
        # Held by text.
        '<row r="3"><c r="A3"><v>1002</v></c><c r="B3" t="s"><v>6</v></c><c r="G3" t="s"><v>4</v></c>'
        '<c r="H3"><v>2</v></c></row>',
        # Status typed as text '1': not a status.
        '<row r="4"><c r="A4"><v>1003</v></c><c r="H4" t="s"><v>5</v></c></row>',
        # Status from a formula: the cached value counts; hold FALSE.
        '<row r="5"><c r="A5"><v>1004</v></c><c r="G5" t="b"><v>0</v></c>'
        '<c r="H5"><f>1+0.4</f><v>1.4</v></c></row>',
        # Hold as inline text '' (empty): falsy.
        '<row r="6"><c r="A6"><v>1005</v></c><c r="G6" t="inlineStr"><is><t></t></is></c>'
        '<c r="H6"><v>1.9</v></c></row>',
        # Hold TRUE.
        '<row r="7"><c r="A7"><v>1006</v></c><c r="G7" t="b"><v>1</v></c><c r="H7"><v>1</v></c></row>',
    ])
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    _write_book(os.path.join(folder, "projects.xlsm"),
                {"其他": '<row r="1"><c r="A1"><v>9</v></c></row>', "项目进度": rows}, shared)
    cells = read_workbook_cells(spark, folder, "项目进度")
    register = land_register(cells)
    got = {r.row_no: (r.project_id, r.project_name, tuple(r.status), tuple(r.hold))
           for r in register.collect()}
    assert got[1] == (None, None, (None, "status", None), (None, "hold", None))
    assert got[3] == (1002, "P1002", (2.0, None, None), (None, "paused", None))
    assert got[4][2] == (None, "1", None)
    assert got[5][2:] == ((1.4, None, None), (None, None, False))
    assert got[6][3] == (None, "", None)
    assert sorted(r.project_id for r in active_projects(register).collect()) == [1001, 1004, 1005]


def test_register_cells_of_every_type(spark, scratch):
    # Made up for the test: reading aids, empty results, errors, dates as numbers and text.
    rows = "".join([
        '<row r="3"><c r="A3" t="inlineStr"><is><t>1001</t></is></c><c r="B3" t="s"><v>0</v></c><c r="C3"><v>7</v></c>'
        '<c r="D3"><v>45285.75</v></c><c r="E3" t="inlineStr"><is><t> 2024/3/5 </t></is></c>'
        '<c r="G3" t="str"><f>""</f><v></v></c><c r="H3"><f>TODAY()</f></c></row>',
        '<row><c r="A4"><v>10.5</v></c><c r="H4" t="e"><v>#N/A</v></c></row>',
        '<row r="6"><c r="A6" s="1"/></row>',
        '<row r="7"><c r="I7"><v>1</v></c></row>',
    ])
    path = os.path.join(scratch, "typed.xlsx")
    _write_book(path, {"项目进度": rows}, [])
    with zipfile.ZipFile(path) as book:
        parts = {name: book.read(name) for name in book.namelist()}
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{MAIN}"><si><r><t xml:space="preserve"> a\n</t></r><r><t>b</t></r>'
        '<rPh sb="0" eb="1"><t>aid</t></rPh></si></sst>').encode()
    with zipfile.ZipFile(path, "w") as book:
        for name, content in parts.items():
            book.writestr(name, content)
    books = os.path.join(scratch, "register_workbooks.parquet")
    with open(path, "rb") as file:
        content = bytearray(file.read())
    spark.createDataFrame([(5, "same.xlsx", content), (6, "same.xlsx", content)],
                          "workbook_no long, file_name string, content binary").write.parquet(books)
    got = sorted(project_register_landing(spark, scratch).collect())
    none = (None, None, None)
    first = ("same.xlsx", 3, None, " a\nb", None, date(2023, 12, 25), date(2024, 3, 5), none, (None, "", None))
    second = ("same.xlsx", 4, None, None, None, None, None, (None, "#N/A", None), none)
    assert [tuple(r) for r in got] == [(5, *first), (5, *second), (6, *first), (6, *second)]


def test_layout_from_a_workbook(spark, scratch):
    # Made up for the test: a header sheet and a rename sheet with a crossed pair.
    shared = ["dt", "slot_label", "delivered_impressions", "原名", "导出", "slot_name", "impressions",
              "a", "b", "c"]
    header = '<row r="1">' + "".join(
        f'<c r="{col}1" t="s"><v>{i}</v></c>' for col, i in (("A", 0), ("B", 1), ("C", 2))) + "</row>"
    renames = (
        '<row r="1"><c r="A1" t="s"><v>3</v></c><c r="B1" t="s"><v>4</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>6</v></c><c r="B3" t="s"><v>2</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>7</v></c><c r="B4" t="s"><v>8</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>8</v></c><c r="B5" t="s"><v>9</v></c></row>'
    )
    folder = os.path.join(scratch, "layout")
    os.makedirs(folder)
    _write_book(os.path.join(folder, "header.xlsx"), {"导出表头": header, "对照": renames}, shared)
    from adledger.plans.export import export_columns
    from adledger.sources.workbooks import land_layout

    layout = land_layout(read_workbook_cells(spark, folder, "导出表头"),
                         read_workbook_cells(spark, folder, "对照"))
    got = sorted(tuple(r) for r in layout.collect())
    assert got == [
        (1, "header", 1, "dt", None), (2, "header", 2, "slot_label", None),
        (3, "header", 3, "delivered_impressions", None),
        (4, "rename", 1, "slot_name", "slot_label"), (5, "rename", 2, "impressions", "delivered_impressions"),
        (6, "rename", 3, "a", "b"), (7, "rename", 4, "b", "c"),
    ]
    cols = sorted(tuple(r) for r in export_columns(layout).collect())
    assert cols == [(1, "dt", "dt"), (2, "slot_label", "slot_name"), (3, "delivered_impressions", "impressions")]
