"""Days on which a slot's delivery settles on a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.expressions import as_date


def best_cuts(x: np.ndarray, shortest: int = 7, penalty: float = 3.0) -> list[int]:
    """Where to cut ``x`` into runs of at least ``shortest`` values for the least cost.

    The cost is the squared deviation of all values from their run's mean, plus
    ``penalty`` for each cut. Of equal costs the fewest cuts win, then the earliest.
    """
    count = len(x)
    centred = x - x.mean() if count else x
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    # For each end: cost, number of cuts and the cuts themselves of the best way to get there.
    costs, cuts, places = np.full(count + 1, np.inf), np.zeros(count + 1, int), [()] * (count + 1)
    costs[0] = -penalty
    for end in range(shortest, count + 1):
        starts = np.arange(end - shortest + 1)
        own = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = costs[starts] + penalty + np.maximum(0, own)
        ties = np.flatnonzero(total <= total.min() + 1e-9)
        start = min(ties, key=lambda i: (cuts[i] + (i > 0), (*places[i], i) if i else ()))
        costs[end], cuts[end], places[end] = total[start], cuts[start] + (start > 0), (*places[start], int(start)) if start else ()
    return list(places[count])


def slot_level_shifts(ledger: DataFrame, since="2018-01-01", shortest: int = 7, penalty: float = 3.0) -> DataFrame:
    """Per slot the first day of each new level, with the typical impressions a day before and after.

    Levels are told apart on a logarithmic scale, over the days that have rows.
    Repeated rows of a project count once a day, with the largest impressions. One
    slot's series has at most a row for each calendar day.
    """
    rows = ledger.where(
        (F.col("dt") >= F.lit(as_date(since))) & F.col("project_id").isNotNull() & F.col("slot_id").isNotNull() & (F.col("impressions") >= 0))
    days = rows.groupBy("slot_id", "dt", "project_id").agg(F.max("impressions").alias("n")).groupBy("slot_id", "dt").agg(F.sum("n").alias("n"))
    series = days.groupBy("slot_id").agg(F.sort_array(F.collect_list(F.struct("dt", F.log1p("n").alias("x")))).alias("days"))
    series = series.where(F.size("days") >= 2 * shortest).select("slot_id", F.col("days.dt").alias("dt"), F.col("days.x").alias("x"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for slot, dates, values in zip(batch["slot_id"], batch["dt"], batch["x"], strict=True):
                x = np.asarray(values, float)
                ends = [0, *best_cuts(x, shortest, penalty), len(x)]
                levels = [float(np.expm1(x[a:b].mean())) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                found += [(slot, dates[at], levels[i], levels[i + 1]) for i, at in enumerate(ends[1:-1])]
            yield pd.DataFrame(found, columns=["slot_id", "dt", "level_before", "level_after"])

    return series.mapInPandas(cut, "slot_id long, dt date, level_before double, level_after double")
