"""What booking flights bring in, during their days and after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.asof import join_latest_earlier
from adledger.schemas import KEY, PAIR


def flight_returns(ledger: DataFrame, flights: DataFrame, booked: DataFrame) -> DataFrame:
    """Per flight: delivery on its booked days, the free delivery after them, and its cost.

    Every delivered slot-day counts once, with its largest impressions, for the
    pair's latest flight that began by then. Delivery before any flight gets a
    row of its own per pair, without dates and cost. ``booked`` has the cost of
    each booked slot-day.
    """
    whole = F.col("dt").isNotNull() & F.col("project_id").isNotNull() & F.col("slot_id").isNotNull()
    delivered = ledger.where(whole & F.col("impressions").isNotNull()).groupBy(*KEY).agg(F.max("impressions").alias("impressions"))
    dates = flights.select(*PAIR, "start_dt", "end_dt")
    within = F.coalesce(F.col("dt") <= F.col("end_dt"), F.lit(False))
    parts = join_latest_earlier(delivered, dates, PAIR, "dt", "start_dt").select(
        *PAIR, "start_dt", "end_dt",
        F.when(within, F.col("impressions")).alias("booked"), F.when(~within, F.col("impressions")).alias("residual"),
        F.when(~within & (F.col("impressions") > 0), 1).alias("day"))
    costs = join_latest_earlier(booked.where(whole).select(*KEY, "actual_cost"), dates, PAIR, "dt", "start_dt").select(
        *PAIR, "start_dt", "end_dt", "actual_cost")
    # Flights without delivery take part too.
    rows = parts.unionByName(costs, allowMissingColumns=True).unionByName(dates, allowMissingColumns=True)

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    cost = F.coalesce(F.sum("actual_cost"), F.lit(0)).cast("decimal(28,2)")
    return rows.groupBy(*PAIR, "start_dt", "end_dt").agg(
        total("booked").alias("booked_impressions"), total("residual").alias("residual_impressions"),
        total("day").alias("residual_days"), cost.alias("cost"),
    ).withColumn("actual_cost", F.when(F.col("start_dt").isNotNull(), F.col("cost"))).drop("cost")
