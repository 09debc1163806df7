"""Which bookings to give up when budgets shrink."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.expressions import as_date
from adledger.schemas import KEY

# Bookings whose impressions per cost differ by less than about 9 % share a level.
LEVELS_PER_DOUBLING = 8


def budget_cut_plan(booked: DataFrame, as_of, cut: Decimal) -> DataFrame:
    """Bookings after ``as_of``, with ``kept`` true for those that stay when each project loses the part ``cut`` of its budget.

    ``booked`` has one row per slot-day. A project keeps the bookings that promise most impressions for
    their cost, until the next one would pass its budget. No plan, even one with parts of bookings, promises more
    by as much as a single booking does. Equal ones stay in the order of their keys. Bookings without a
    positive cost or a known estimate aren't part of the plan.
    """
    value = F.col("est_impressions") / F.col("planned_cost").cast("double")
    level = F.when(value > 0, F.floor(F.log2(value) * LEVELS_PER_DOUBLING))
    future = booked.dropna(subset=KEY).where(
        (F.col("dt") > F.lit(as_date(as_of))) & (F.col("planned_cost") > 0) & (F.col("est_impressions") >= 0) & ~F.isnan("est_impressions")
    ).select(*KEY, "planned_cost", "est_impressions", value.alias("value"), F.coalesce(level, F.lit(-(2**31))).alias("level"))

    # Costs are added up by level first, so that no task has to sort all bookings of a large project.
    project = Window.partitionBy("project_id")
    cost = F.sum("planned_cost").cast("decimal(30,2)")
    levels = future.groupBy("project_id", "level").agg(cost.alias("cost")).select(
        "project_id", "level",
        (F.sum("cost").over(project.orderBy(F.desc("level"))) - F.col("cost")).alias("better"),
        (F.sum("cost").over(project) * F.lit(1 - cut)).alias("budget"),
    )
    best_first = Window.partitionBy("project_id", "level").orderBy(F.desc("value"), "dt", "slot_id").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.col("better") + F.sum("planned_cost").over(best_first) <= F.col("budget")
    return future.join(levels, ["project_id", "level"]).select(*KEY, "planned_cost", "est_impressions", kept.alias("kept"))
