"""The daily export: enriched booked rows in the layout sheet's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.frames import apply_layout
from adledger.schemas import KEY, MEASURES


def export_columns(layout: DataFrame) -> DataFrame:
    """The export's ordered columns with the source column each one comes from.

    A header name takes the name of the first rename row (lowest position)
    whose new name equals it; otherwise it is its own source.
    """
    header = layout.where(F.col("sheet") == "header").select(
        "position", F.col("name").alias("export_name")
    )
    renames = (
        layout.where(F.col("sheet") == "rename")
        .groupBy(F.col("new_name").alias("export_name"))
        .agg(F.min(F.struct("position", "name"))["name"].alias("renamed_from"))
    )
    return header.join(renames, "export_name", "left").select(
        "position", "export_name", F.coalesce("renamed_from", "export_name").alias("source_name")
    )


def read_layout(layout: DataFrame) -> tuple[list[tuple[str, str]], list[str]]:
    """The layout sheet as (renames, header) lists.

    The layout is a fixed, hand-kept sheet of a few dozen rows, so it is the
    one input brought to the driver: it decides column names, not data.
    """
    rows = layout.select("sheet", "position", "entry_no", "name", "new_name").collect()
    renames = [
        (r["name"], r["new_name"])
        for r in sorted((r for r in rows if r["sheet"] == "rename"),
                        key=lambda r: (r["position"], r["entry_no"]))
    ]
    header = [
        r["name"]
        for r in sorted((r for r in rows if r["sheet"] == "header"),
                        key=lambda r: (r["position"], r["entry_no"]))
    ]
    return renames, header


def skip_first(enriched: DataFrame, skip: int = 1) -> DataFrame:
    """Drop exactly the first ``skip`` rows in export order, whatever they hold.

    Feed lines come first by line_no, then added rows by key. Added rows can
    tie where a null id became 0, so the last place in order may hold more rows than are to
    go; only rows at the dropped places are counted off.
    """
    if skip <= 0:
        return enriched
    place = F.struct((~F.col("from_feed")).alias("added"), "line_no", *KEY)
    first = enriched.select(place.alias("_place")).orderBy("_place").limit(skip)
    gone = F.broadcast(first.groupBy("_place").agg(F.count(F.lit(1)).alias("_gone")))
    marked = enriched.withColumn("_at", place).join(gone, F.col("_at").eqNullSafe(F.col("_place")), "left")
    same = Window.partitionBy("_at").orderBy(F.lit(0))
    tied = marked.where(F.col("_gone").isNotNull()).withColumn("_n", F.row_number().over(same))
    rest = tied.where(F.col("_n") > F.col("_gone"))
    return marked.where(F.col("_gone").isNull()).select(*enriched.columns).union(rest.select(*enriched.columns))


def daily_export(enriched: DataFrame, layout: DataFrame, skip: int = 1) -> DataFrame:
    """Booked rows of the day without the first row, with zero measures, in layout columns."""
    renames, header = read_layout(layout)
    rows = skip_first(enriched, skip).where(F.col("matched") != "none")
    rows = rows.withColumns({m: F.lit(0).cast("bigint") for m in MEASURES})
    return apply_layout(rows, renames, header)
