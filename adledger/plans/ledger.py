"""The ledger: landing, appending the day's rows, and restating costs and readings.

The ledger holds every delivered slot-day so far. Each run appends the
enriched feed under an overlap policy, then restates the whole ledger:
projects at or above a threshold cost nothing, manual corrections and the
current schedule override costs, and summed third-party readings fill the
measure columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.expressions import estimate_number, parse_booking_date, zero_to_null
from adledger.operators.frames import conform, first_per_key, join_null_safe, zero_where
from adledger.schemas import ESTIMATES, KEY, LEDGER, LEDGER_COLUMNS, MEASURES, RESTATED

DEFAULT_THRESHOLD = 1000

OVERLAP_POLICIES = ("replace", "keep", "fail")
GAP_POLICIES = ("continue", "fail")

# How far before the feed's first date the ledger's last date is looked for
# before falling back to the whole date column.
RECENT_DAYS = 31


def land_ledger(ledger: DataFrame, strict: bool = True) -> DataFrame:
    """The ledger with numeric estimates; no row is dropped, merged or cleaned otherwise.

    A ledger that already holds numeric estimates (one this library wrote)
    passes through unchanged.
    """
    cols = []
    for c in LEDGER_COLUMNS:
        if c in ESTIMATES and isinstance(ledger.schema[c].dataType, T.StringType):
            cols.append(estimate_number(c, strict).alias(c))
        elif c in ESTIMATES:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return ledger.select(*cols)


def _dates_by_side(ledger: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Per non-null date: how many ledger rows and feed rows carry it.

    One aggregation over the union of both date columns; the result has at
    most one row per calendar day.
    """
    sides = ledger.select("dt", F.lit(1).alias("l"), F.lit(0).alias("f")).unionByName(
        feed_rows.select("dt", F.lit(0).alias("l"), F.lit(1).alias("f"))
    )
    return (
        sides.where(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(F.sum("l").cast("bigint").alias("ledger_rows"), F.sum("f").cast("bigint").alias("feed_rows"))
    )


def feed_date_range(feed_rows: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """First and last non-null date of the day's feed (one small aggregate)."""
    row = feed_rows.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    return row["lo"], row["hi"]


def ledger_between(ledger: DataFrame, lo, hi) -> DataFrame:
    """Ledger rows dated within [lo, hi].

    The bounds are literals, so the filter reaches the Parquet scan and row
    groups whose date statistics lie outside are never read: comparing a few
    days of feed with the ledger touches a few days of ledger.
    """
    if lo is None or hi is None:
        return ledger.where(F.lit(False))
    return ledger.where(F.col("dt").between(F.lit(lo), F.lit(hi)))


def overlap_dates(ledger: DataFrame, feed_rows: DataFrame, date_range=None) -> DataFrame:
    """Dates held by both the ledger and the day's raw feed, with row counts per side."""
    lo, hi = date_range if date_range is not None else feed_date_range(feed_rows)
    return _dates_by_side(ledger_between(ledger, lo, hi), feed_rows).where(
        (F.col("ledger_rows") > 0) & (F.col("feed_rows") > 0)
    )


def last_ledger_date(ledger: DataFrame, near: _dt.date | None, recent_days: int = RECENT_DAYS):
    """The ledger's last date, looking first at the ``recent_days`` before ``near``.

    If any ledger row lies on or after that point, the maximum over those rows
    is the maximum over all, and only recent row groups are read. Only a ledger
    that ends long before the feed needs a pass over the whole date column.
    """
    if near is not None:
        since = near - _dt.timedelta(days=recent_days)
        recent = ledger.where(F.col("dt") >= F.lit(since)).agg(F.max("dt")).first()[0]
        if recent is not None:
            return recent
    return ledger.agg(F.max("dt")).first()[0]


CONTINUITY = T.StructType(
    [
        T.StructField("ledger_max", T.DateType()),
        T.StructField("feed_min", T.DateType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("shared_dates", T.LongType()),
    ]
)


def continuity_status(ledger_max, feed_min) -> tuple[int | None, str | None]:
    """Days from the ledger's last date to the feed's first, and what that means."""
    if ledger_max is None:
        return None, "contiguous"
    if feed_min is None:
        return None, None
    days = (feed_min - ledger_max).days
    return days, "overlap" if days < 1 else "contiguous" if days == 1 else "gap"


def continuity_check(ledger: DataFrame, feed_rows: DataFrame, date_range=None) -> DataFrame:
    """Ledger's last date against the feed's first: 'overlap', 'contiguous' or 'gap'.

    An empty ledger counts as contiguous. Holes inside either input are not
    looked at; shared_dates counts the dates both hold. Three small
    aggregates, each reading only the ledger dates it needs.
    """
    lo, hi = date_range if date_range is not None else feed_date_range(feed_rows)
    ledger_max = last_ledger_date(ledger, lo)
    shared = overlap_dates(ledger, feed_rows, (lo, hi)).count()
    days, status = continuity_status(ledger_max, lo)
    return ledger.sparkSession.createDataFrame([(ledger_max, lo, days, status, shared)], CONTINUITY)


def increment_rows(enriched: DataFrame) -> DataFrame:
    """The day's booked rows in ledger layout: no statistics date, zero readings."""
    rows = enriched.where(F.col("matched") != "none")
    return conform(
        rows,
        LEDGER_COLUMNS,
        defaults={m: 0 for m in MEASURES},
        types={f.name: f.dataType for f in LEDGER.fields if f.name not in rows.columns},
    )


def parts_after_append(ledger: DataFrame, increment: DataFrame, shared_dates: DataFrame,
                       policy: str = "replace") -> tuple[DataFrame, DataFrame]:
    """What stays of the ledger and of the increment; on shared dates either side gives way, by policy.

    'replace' drops the ledger's rows on shared dates, 'keep' drops the
    increment's. The shared date set has one row per calendar day at most,
    so it is broadcast: neither side is shuffled for the anti-join.
    """
    dates = F.broadcast(shared_dates.select("dt"))
    if policy == "replace":
        return ledger.join(dates, "dt", "left_anti").select(*ledger.columns), increment
    if policy == "keep":
        return ledger, increment.join(dates, "dt", "left_anti")
    raise ValueError(f"unknown overlap policy {policy!r}; use 'replace' or 'keep'")


def append_to_ledger(ledger: DataFrame, increment: DataFrame, shared_dates: DataFrame,
                     policy: str = "replace") -> DataFrame:
    """Append the increment to the ledger; see :func:`parts_after_append`."""
    kept, added = parts_after_append(ledger, increment, shared_dates, policy)
    return kept.unionByName(added)


def correction_rows(adjustments: DataFrame, current: DataFrame) -> DataFrame:
    """One correction per slot-day: manual adjustments first, then current bookings.

    A first candidate with a null planned cost is kept: it hides the later
    candidates and changes nothing when applied.
    """
    values = ["planned_cost", "actual_cost", "est_impressions", "est_clicks"]
    manual = adjustments.select(
        *KEY, F.lit(0).alias("src"), "line_no", "planned_cost", "actual_cost",
        estimate_number("est_impressions").alias("est_impressions"),
        estimate_number("est_clicks").alias("est_clicks"),
    )
    booked = current.select(
        parse_booking_date("dt_text").alias("dt"), "project_id", "slot_id",
        F.lit(1).alias("src"), "line_no", "planned_cost", "actual_cost",
        estimate_number("est_impressions").alias("est_impressions"),
        estimate_number("est_clicks").alias("est_clicks"),
    )
    first = first_per_key(manual.unionByName(booked), KEY, ["src", "line_no"],
                          keep=["src", "line_no"] + values)
    return first.select(*KEY, F.col("src").cast("int").alias("src"), "line_no", *values)


def third_party_totals(readings: DataFrame) -> DataFrame:
    """Readings summed per slot-day; a zero total means no reading and becomes null."""
    keyed = readings.where(
        F.col("dt").isNotNull() & F.col("project_id").isNotNull() & F.col("slot_id").isNotNull()
    )
    sums = keyed.groupBy(*KEY).agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("readings")
    )
    return sums.select(*KEY, *[zero_to_null(m).cast("bigint").alias(m) for m in MEASURES], "readings")


def zero_high_projects(ledger: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Zero costs and estimates of projects at or above the threshold; null ids untouched."""
    return zero_where(ledger, F.col("project_id") >= threshold, RESTATED)


def _corrected(ledger_cols: dict, applies) -> dict:
    return {c: F.when(applies, F.col("c_" + c)).otherwise(ledger_cols[c]) for c in RESTATED}


def apply_corrections(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Where a slot-day's correction has a planned cost, all four values become its values."""
    corr = corrections.select(*KEY, *[F.col(c).alias("c_" + c) for c in RESTATED],
                              F.lit(True).alias("_has_corr"))
    joined = join_null_safe(ledger, corr, KEY)
    applies = F.col("_has_corr").isNotNull() & F.col("c_planned_cost").isNotNull()
    new = _corrected({c: F.col(c) for c in RESTATED}, applies)
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in LEDGER_COLUMNS])


def overlay_third_party(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Each measure takes the slot-day's summed reading where one exists, one column at a time."""
    t = totals.select(*KEY, *[F.col(m).alias("t_" + m) for m in MEASURES])
    joined = ledger.join(t, KEY, "left")
    return joined.select(
        *[F.coalesce("t_" + c, c).alias(c) if c in MEASURES else F.col(c) for c in LEDGER_COLUMNS]
    )


def restatement_table(corrections: DataFrame, totals: DataFrame) -> DataFrame:
    """Corrections and reading totals side by side, one row per slot-day.

    Both inputs are unique per key, so a union and one grouping (nulls equal)
    lines them up; the ledger is then joined once instead of twice.
    """
    corr = corrections.select(
        *KEY,
        *[F.col(c).alias("c_" + c) for c in RESTATED],
        F.col("planned_cost").isNotNull().alias("_applies"),
        *[F.lit(None).cast("bigint").alias("t_" + m) for m in MEASURES],
    )
    tot = totals.select(
        *KEY,
        *[F.lit(None).cast(corrections.schema[c].dataType).alias("c_" + c) for c in RESTATED],
        F.lit(None).cast("boolean").alias("_applies"),
        *[F.col(m).alias("t_" + m) for m in MEASURES],
    )
    cols = [c for c in corr.columns if c not in KEY]
    return corr.unionByName(tot).groupBy(*KEY).agg(*[F.max(c).alias(c) for c in cols])


def _restated(joined: DataFrame, types: T.StructType, threshold: int) -> DataFrame:
    """Ledger rows joined with their restatement, in the ledger's columns."""
    high = F.col("project_id") >= threshold
    zeroed = {c: F.when(high, F.lit(0).cast(types[c].dataType)).otherwise(F.col(c)) for c in RESTATED}
    new = _corrected(zeroed, F.coalesce(F.col("_applies"), F.lit(False)))
    for m in MEASURES:
        new[m] = F.coalesce("t_" + m, m)
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in LEDGER_COLUMNS])


def restate_ledger(ledger: DataFrame, corrections: DataFrame, totals: DataFrame,
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Threshold zeroing, then corrections, then reading overlay, over every row.

    Rows are never added, removed or merged. The ledger is the one large
    input; it is joined once, against the per-key restatement table.
    """
    return restate_by_table(ledger, restatement_table(corrections, totals), threshold)


def restate_by_table(ledger: DataFrame, table: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The same as :func:`restate_ledger` with a :func:`restatement_table` at hand.

    A row's restatement depends on its key alone, so rows that have been
    through it once stay as they are.
    """
    return _restated(join_null_safe(ledger, table, KEY), ledger.schema, threshold)


def restate_keyed_ledger(ledger: DataFrame, buckets: int, corrections: DataFrame, totals: DataFrame,
                         threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The same as :func:`restate_ledger` for a ledger stored by key in ``buckets``, whose rows stay where they are.

    The restatement table, the smaller side, is dealt to the same buckets; left
    to itself, Spark moves the side with fewer parts. Only rows with a null in
    their key, which match each other there, are moved and joined apart.
    """
    table = restatement_table(corrections, totals)
    whole = F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull() & F.col(KEY[2]).isNotNull()
    joined = ledger.where(whole).join(table.where(whole).repartition(buckets, *KEY), KEY, "left")
    apart = join_null_safe(ledger.where(~whole), table.where(~whole), KEY)
    return _restated(joined, ledger.schema, threshold).union(_restated(apart, ledger.schema, threshold))


def restatement_changes(ledger: DataFrame, corrections: DataFrame,
                        threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Ledger rows whose costs or estimates change under zeroing and corrections."""
    corr = corrections.select(*KEY, *[F.col(c).alias("c_" + c) for c in RESTATED],
                              F.col("planned_cost").isNotNull().alias("_applies"))
    joined = join_null_safe(ledger, corr, KEY)
    high = F.col("project_id") >= threshold
    zeroed = {
        c: F.when(high, F.lit(0).cast(ledger.schema[c].dataType)).otherwise(F.col(c)) for c in RESTATED
    }
    applies = F.coalesce(F.col("_applies"), F.lit(False))
    new = _corrected(zeroed, applies)
    changed = None
    for c in RESTATED:
        term = ~F.col(c).eqNullSafe(new[c])
        changed = term if changed is None else changed | term
    out = joined.select(
        *KEY,
        *[x for c in RESTATED for x in (F.col(c).alias("old_" + c), new[c].alias("new_" + c))],
        F.when(applies, F.lit("correction")).otherwise(F.lit("threshold")).alias("cause"),
        changed.alias("_changed"),
    )
    return out.where("_changed").drop("_changed")
