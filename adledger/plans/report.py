"""The project register and the daily report built from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.expressions import month_start, report_label
from adledger.schemas import ACTIVE_STATUSES, LEDGER_COLUMNS


def hold_is_falsy(hold: str = "hold"):
    """An empty cell, 0, empty text or FALSE; text such as '0', TRUE or 1 holds the project."""
    h = F.col(hold)
    empty = h.isNull() | (h["num"].isNull() & h["text"].isNull() & h["flag"].isNull())
    return empty | (h["num"] == 0) | (h["text"] == "") | (h["flag"] == F.lit(False))


def active_projects(register: DataFrame) -> DataFrame:
    """Projects the report covers: a running status code and no hold.

    Only numeric status cells count; the text '1' is not a status. Every
    sheet row is tested alike, the header row included.
    """
    status = F.col("status")["num"]
    active = status.isin(ACTIVE_STATUSES) & F.coalesce(hold_is_falsy(), F.lit(False))
    return register.where(active & F.col("project_id").isNotNull()).select("project_id").distinct()


def register_anomalies(register: DataFrame) -> DataFrame:
    """Register rows a status reader would misread, or that repeat a project."""
    s, h = F.col("status"), F.col("hold")
    with_counts = register.join(
        register.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("_listed")),
        "project_id",
        "left",
    )
    issues = F.array(
        F.when(s["text"].isNotNull(), F.lit("text_status")),
        F.when(s.isNull() | (s["num"].isNull() & s["text"].isNull() & s["flag"].isNull()),
               F.lit("empty_status")),
        F.when(h["text"].isNotNull(), F.lit("text_hold")),
        F.when(F.col("_listed") > 1, F.lit("repeated_project")),
        F.when(F.col("project_id").isNull(), F.lit("no_project")),
    )
    return (
        with_counts.select("row_no", "project_id", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def project_report(ledger: DataFrame, active: DataFrame) -> DataFrame:
    """Ledger rows of active projects with mobile subtypes collapsed to one label.

    A semi-join: a project listed twice does not double rows, and a null id
    never qualifies.
    """
    rows = ledger.join(active.select("project_id"), "project_id", "left_semi")
    return rows.select(
        *[report_label("media_type").alias(c) if c == "media_type" else F.col(c) for c in LEDGER_COLUMNS]
    )


def project_report_totals(report: DataFrame) -> DataFrame:
    """Daily totals per active project, the figures the daily report shows."""
    return report.groupBy("project_id", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(c) for c in ["impressions", "clicks", "agency_impressions",
                                       "media_impressions", "planned_cost", "actual_cost"]],
    )


def report_rollup(report: DataFrame) -> DataFrame:
    """The report's figures for every combination of project, media label and month, and all subtotals.

    ``level`` names the columns a row is grouped by, which tells a subtotal
    from a group whose value is null. A slot counts once in each group. An empty report gives no rows.
    """
    levels = ["project_id", "media_type", "month"]
    # One row for each slot first: what is then copied to eight levels no longer grows with the days.
    by_slot = report.withColumn("month", month_start("dt")).groupBy(*levels, "slot_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in ("impressions", "clicks", "planned_cost", "actual_cost")])
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    return by_slot.cube(*levels).agg(
        named.alias("level"), F.sum("rows").alias("rows"), F.count_distinct("slot_id").alias("slots"),
        *[F.sum(c).alias(c) for c in ("impressions", "clicks")],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("planned_cost", "actual_cost")],
    ).select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *levels, "rows", "slots",
             "impressions", "clicks", "planned_cost", "actual_cost")
