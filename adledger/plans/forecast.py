"""Expected delivery of booked slot-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.expressions import as_date
from adledger.schemas import KEY, PAIR


def booked_delivery_forecast(booked: DataFrame, ledger: DataFrame, cutoff) -> DataFrame:
    """Expected impressions of each slot-day in ``booked`` (one row per key) after ``cutoff``.

    A project-slot pair is expected to deliver what it did on average on its
    booked days up to the cut-off, or on all its days if none was booked. A
    pair without history gets the booking's own estimate, or 0 if it has none.
    """
    last = F.lit(as_date(cutoff))
    known = booked.where(F.col("project_id").isNotNull() & F.col("slot_id").isNotNull())
    past = ledger.where((F.col("dt") <= last) & F.col("impressions").isNotNull()).select(*KEY, "impressions")
    booked_days = known.where(F.col("dt") <= last).select(*KEY, F.lit(True).alias("was_booked"))
    usual = past.join(booked_days, KEY, "left").groupBy(*PAIR).agg(
        F.avg(F.when(F.col("was_booked"), F.col("impressions"))).alias("on_booked_days"),
        F.avg("impressions").alias("on_all_days"),
    )
    estimate = F.when(~F.isnan("est_impressions"), F.col("est_impressions"))
    expected = F.coalesce("on_booked_days", "on_all_days", estimate, F.lit(0.0))
    return known.where(F.col("dt") > last).join(usual, PAIR, "left").select(
        *KEY, F.greatest(expected, F.lit(0.0)).alias("expected_impressions"))


def expected_readings(readings: DataFrame, ledger: DataFrame, cutoff, days: int = 14, settled_after: int = 28, history: int = 180) -> DataFrame:
    """Agency impressions received for the last ``days`` days up to ``cutoff``, and what they will come to.

    One row per day and project that readings or the ledger have. What is still to come is
    the project's delivery on that day, times the usual part of delivery that the agency
    counts, times the usual part of counts that is later than the day's age. Both
    are taken from ``history`` days that ended ``settled_after`` days ago, when their counts
    were in. Without such days, only what was received is expected. Readings received and ledger rows
    dated after the cut-off have no influence.
    """
    last = F.lit(as_date(cutoff))
    known = readings.where(F.to_date("received_at") <= last).select(
        "dt", "project_id", F.datediff(F.to_date("received_at"), "dt").alias("delay"), "agency_impressions", F.lit(None).cast("long").alias("delivered"))
    rows = known.unionByName(ledger.where(F.col("dt") <= last).select("dt", "project_id", F.col("impressions").alias("delivered")), allowMissingColumns=True)
    rows = rows.where(F.col("project_id").isNotNull()).withColumn("age", F.datediff(last, "dt"))

    counted = F.sum("agency_impressions")
    in_time = [F.sum(F.when(F.col("delay") <= age, F.col("agency_impressions")).otherwise(0)) for age in range(days)]
    still_out = F.array(*[1 - F.coalesce(F.try_divide(part, counted), F.lit(1.0)) for part in in_time])
    usual = rows.where(F.col("age").between(settled_after, settled_after + history - 1)).agg(
        F.transform(still_out, lambda part: part * F.coalesce(F.try_divide(counted, F.sum("delivered")), F.lit(0.0))).alias("to_come"))

    recent = rows.where(F.col("age").between(0, days - 1)).groupBy("dt", "project_id", "age").agg(
        F.coalesce(counted, F.lit(0)).alias("received_impressions"), F.greatest(F.coalesce(F.sum("delivered"), F.lit(0)), F.lit(0)).alias("delivered"))
    to_come = F.get(usual.scalar(), F.col("age")) * F.col("delivered")
    return recent.select("dt", "project_id", "received_impressions", (F.col("received_impressions") + to_come).alias("expected_impressions"))
