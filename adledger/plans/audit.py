"""Audit samples in which a row's chance grows with the money spent on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The order of rows is drawn as a hash; its leading bits part them into so many slices.
_SLICE_BITS = 12
# The first point is one of so many.
_STARTS = 1_000_000


def certain_rows(largest: list[int], total: int, size: int) -> tuple[int, int]:
    """How many of the ``largest`` costs are drawn for certain in a sample of ``size``, and what the rest sums to."""
    count = 0
    while count < min(size, len(largest)) and largest[count] * (size - count) >= total:
        total -= largest[count]
        count += 1
    return count, total


def audit_sample(ledger: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """``size`` rows with an actual cost, drawn without replacement, with the ``probability`` each had.

    Probabilities are in proportion to cost, but at most 1. Costs are laid end to
    end in an order drawn from ``seed``, and points at equal distances pick the
    rows they fall on. So the sample's costs, each over its probability, add up to
    the total. Repeated rows are members of their own. All rows come back if there
    are no more than ``size``.

    Only the slices of the order that a point falls into are sorted.
    """
    columns = ledger.columns
    cents = (F.col("actual_cost") * 100).cast("decimal(20,0)")
    order = F.xxhash64(F.lit(seed), *columns)
    rows = ledger.where("actual_cost > 0").withColumns({"_cents": cents, "_order": order, "_slice": F.shiftright(order, 64 - _SLICE_BITS)})
    total = int(rows.agg(F.sum("_cents")).first()[0] or 0)
    largest = [int(row[0]) for row in rows.select("_cents").orderBy(F.desc("_cents")).limit(size).collect()]
    certain, rest = certain_rows(largest, total, size)
    drawn = size - certain
    if len(largest) < size or not drawn or not rest:
        least = largest[certain - 1] if certain and len(largest) >= size else 0
        return rows.where(F.col("_cents") >= least).select(*columns, F.lit(1.0).alias("probability"))
    sure = F.col("_cents") >= largest[certain - 1] if certain else F.lit(False)

    # Points lie at (start + i) * rest / drawn. How many lie below a sum of costs follows in whole numbers.
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start")), F.lit(_STARTS)).cast("decimal(7,0)")
    step = F.lit(str(rest * _STARTS)).cast("decimal(38,0)")

    def points(below):
        scaled = below.cast("decimal(20,0)") * F.lit(drawn * _STARTS).cast("decimal(17,0)") - start * F.lit(str(rest)).cast("decimal(20,0)")
        return F.greatest(scaled.cast("decimal(38,0)") + step - 1, F.lit(0)) - F.pmod(F.greatest(scaled.cast("decimal(38,0)") + step - 1, F.lit(0)), step)

    others = rows.where(~sure)
    up_to = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = others.groupBy("_slice").agg(F.sum("_cents").alias("_sum")).withColumn("_end", F.sum("_sum").over(up_to))
    hit = slices.withColumn("_begin", F.col("_end") - F.col("_sum")).where(points(F.col("_end")) > points(F.col("_begin")))
    within = Window.partitionBy("_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = others.join(F.broadcast(hit.select("_slice", "_begin")), "_slice").withColumn("_end", F.col("_begin") + F.sum("_cents").over(within))
    chosen = placed.where(points(F.col("_end")) > points(F.col("_end") - F.col("_cents")))
    chance = F.col("_cents").cast("double") * drawn / float(rest)
    return chosen.select(*columns, chance.alias("probability")).union(rows.where(sure).select(*columns, F.lit(1.0)))
