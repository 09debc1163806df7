"""The next edition of the project register, and what it changes in the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.plans.report import active_projects
from adledger.schemas import PROJECT_REGISTER


def next_register(landed: DataFrame) -> DataFrame:
    """Landed sheet rows of all workbooks as one register, numbered by workbook and row.

    People keep these sheets by hand, so all rows fit the one task that numbers them.
    """
    order = Window.orderBy("workbook_no", "row_no")
    return landed.withColumn("row_no", F.row_number().over(order).cast("bigint")).select(*PROJECT_REGISTER.names)


def register_changes(before: DataFrame, after: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per project of either edition: whether it was and is listed and active, and how many ledger rows it has."""
    def told(register: DataFrame, column: str) -> DataFrame:
        return register.where(F.col("project_id").isNotNull()).select("project_id", F.lit(column).alias("told"))

    facts = ["listed_before", "listed_after", "active_before", "active_after"]
    sides = [before, after, active_projects(before), active_projects(after)]
    both = told(sides[0], facts[0])
    for side, fact in zip(sides[1:], facts[1:], strict=True):
        both = both.unionByName(told(side, fact))
    projects = both.groupBy("project_id").agg(*[F.bool_or(F.col("told") == fact).alias(fact) for fact in facts])
    counts = ledger.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    change = F.when(F.col("active_after") & ~F.col("active_before"), "enters").when(
        F.col("active_before") & ~F.col("active_after"), "leaves").otherwise("same")
    return projects.join(counts, "project_id", "left").select(
        "project_id", *facts, change.alias("change"), F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"))
