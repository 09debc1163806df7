"""Delivery feed files: choosing the day's file, landing, validating, re-sends.

The feed arrives as files named ``promo_delivery_push_<k>d_<yyyyMMdd>[ (n)].csv``;
each covers the k days before its run date. The table keeps every line of
every file with its ``file_name`` and ``line_no`` (file order).
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.expressions import (
    FEED_DAYS_PATTERN,
    as_date,
    feed_days,
    feed_run_date,
    in_window,
    yyyymmdd,
)
from adledger.operators.frames import first_per_key
from adledger.schemas import FEED_COLUMNS, KEY

# Columns that make two feed lines "the same line sent twice".
LINE_CONTENT = ["dt", "project_id", "slot_id", "creative", "impressions", "clicks"]


class NoFeedFile(LookupError):
    """No feed file carries the run date."""


@dataclass(frozen=True)
class ChosenFeed:
    """The day's feed: its file name, day count, the window the name declares,
    and the first and last dates its lines carry."""

    file_name: str
    k: int
    as_of: _dt.date
    rows: DataFrame
    first_dt: _dt.date | None = None
    last_dt: _dt.date | None = None

    @property
    def window_start(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=self.k)

    @property
    def window_end(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=1)


def _candidates(feed: DataFrame, as_of) -> tuple[str, list]:
    """Every file carrying the run date, with the dates its lines span.

    One aggregate over the feed's file names and dates; a day has one or a
    few pushes, so only a few rows reach the driver.
    """
    tag = "_" + yyyymmdd(as_of)
    rows = (
        feed.select("file_name", "dt")
        .where(F.col("file_name").contains(tag))
        .groupBy("file_name")
        .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
        .collect()
    )
    return tag, rows


def chosen_feed_name(feed: DataFrame, as_of) -> str:
    """Name of the file carrying the run date: the first in code-point order.

    Two pushes on one day are normal ('… (1).csv'); ordering by name makes the
    pick repeatable.
    """
    return choose_feed(feed, as_of).file_name


def days_in_name(file_name: str) -> int:
    """The day count k a feed file name declares."""
    found = re.search(FEED_DAYS_PATTERN, file_name)
    if not found:
        raise ValueError(f"feed file name has no day count: {file_name!r}")
    return int(found.group(1))


def choose_feed(feed: DataFrame, as_of) -> ChosenFeed:
    """The day's feed file (first by name among those carrying the run date); an error if none."""
    as_of = as_date(as_of)
    tag, candidates = _candidates(feed, as_of)
    if not candidates:
        raise NoFeedFile(f"no delivery feed file carries the run date {as_of} (looked for '{tag}')")
    # Python orders strings by code point, as the file names must be ordered.
    first = min(candidates, key=lambda r: r["file_name"])
    name = first["file_name"]
    rows = feed.where(F.col("file_name") == name)
    return ChosenFeed(name, days_in_name(name), as_of, rows, first["first_dt"], first["last_dt"])


def select_feed_file(feed: DataFrame, as_of) -> DataFrame:
    """Rows of the day's file with k and the declared window; the window removes nothing."""
    chosen = choose_feed(feed, as_of)
    start, end = F.lit(chosen.window_start), F.lit(chosen.window_end)
    return chosen.rows.select(
        *FEED_COLUMNS,
        F.lit(chosen.k).cast("int").alias("k"),
        start.alias("window_start"),
        end.alias("window_end"),
        in_window("dt", start, end).alias("in_window"),
    )


def land_feed_files(feed: DataFrame) -> DataFrame:
    """Every line of every file, typed, with run date, k and window flag from its name."""
    run_date = feed_run_date("file_name")
    k = feed_days("file_name")
    return feed.select(
        *FEED_COLUMNS,
        run_date.alias("run_date"),
        k.alias("k"),
        in_window("dt", F.date_sub(run_date, k), F.date_sub(run_date, 1)).alias("in_window"),
    )


def _first_line_of_content(rows: DataFrame) -> DataFrame:
    """Lowest line_no of each distinct line content within a file (nulls equal)."""
    return rows.groupBy("file_name", *LINE_CONTENT).agg(F.min("line_no").alias("first_line"))


def feed_validation(feed: DataFrame, as_of) -> DataFrame:
    """One row per (line_no, reason) for each quarantine rule a line of the day's file breaks."""
    chosen = choose_feed(feed, as_of)
    start, end = F.lit(chosen.window_start), F.lit(chosen.window_end)
    rows = chosen.rows
    firsts = _first_line_of_content(rows)
    repeats = (
        rows.alias("r")
        .join(
            firsts.alias("f"),
            [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ["file_name"] + LINE_CONTENT],
            "inner",
        )
        .where(F.col("r.line_no") > F.col("f.first_line"))
        .select(F.col("r.line_no").alias("line_no"), F.lit("repeat_line").alias("reason"))
    )
    rules = F.array(
        F.when(F.col("dt").isNull(), F.lit("null_dt")),
        F.when(F.col("project_id").isNull(), F.lit("null_project")),
        F.when(F.col("slot_id").isNull(), F.lit("null_slot")),
        F.when(F.col("dt").isNotNull() & ~F.col("dt").between(start, end), F.lit("outside_window")),
        F.when((F.col("impressions") < 0) | (F.col("clicks") < 0), F.lit("negative_count")),
    )
    per_row = (
        rows.select("line_no", F.explode(rules).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return per_row.unionByName(repeats)


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """One health line per feed file: window, size, stray, keyless and repeated lines."""
    landed = land_feed_files(feed)
    per_file = landed.groupBy("file_name").agg(
        F.first("run_date").alias("run_date"),
        F.first("k").alias("k"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("in_window") == F.lit(False), 1)).alias("outside_window"),
        F.count(
            F.when(F.col("dt").isNull() | F.col("project_id").isNull() | F.col("slot_id").isNull(), 1)
        ).alias("null_key_rows"),
        F.count_distinct(F.when(F.col("dt").isNotNull() & F.col("project_id").isNotNull()
                                & F.col("slot_id").isNotNull(),
                                F.struct(*KEY))).alias("distinct_keys"),
        F.sum("impressions").alias("impressions"),
    )
    repeats = (
        feed.groupBy("file_name", *LINE_CONTENT)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("n") - 1).alias("repeat_lines"))
    )
    return per_file.join(repeats, "file_name", "left").select(
        "file_name", "run_date", "k", "rows", "outside_window", "null_key_rows",
        F.coalesce("repeat_lines", F.lit(0)).cast("bigint").alias("repeat_lines"),
        "distinct_keys", "impressions",
    )


def feed_resends(feed: DataFrame) -> DataFrame:
    """Slot-days sent in two or more files, with the spread of the re-sent numbers."""
    keyed = feed.where(F.col("dt").isNotNull() & F.col("project_id").isNotNull()
                       & F.col("slot_id").isNotNull())
    out = keyed.groupBy(*KEY).agg(
        F.count_distinct("file_name").alias("files"),
        F.min("impressions").alias("min_impressions"),
        F.max("impressions").alias("max_impressions"),
        F.max(F.struct("pushed_at", "line_no", "impressions")).alias("_latest"),
    )
    return out.where(F.col("files") >= 2).select(
        *KEY,
        "files",
        "min_impressions",
        "max_impressions",
        F.col("_latest.impressions").alias("latest_impressions"),
        F.coalesce(F.col("min_impressions") != F.col("max_impressions"), F.lit(False)).alias("changed"),
    )


def rebuild_from_feeds(feed: DataFrame) -> DataFrame:
    """The delivery history that applying every file in turn would leave.

    Files apply in run-date then name order and each replaces the dates it
    holds, so every date ends up with the rows of the last file holding it.
    That is computed directly, without a loop over files: pick the last file
    per date, then the lowest line per key within it.
    """
    dated = feed.where(F.col("dt").isNotNull()).withColumn("run_date", feed_run_date("file_name"))
    last_file = dated.groupBy("dt").agg(
        F.max(F.struct("run_date", "file_name"))["file_name"].alias("file_name")
    )
    rows = dated.join(last_file, ["dt", "file_name"], "left_semi")
    kept = first_per_key(rows, KEY, ["line_no"], keep=["line_no", "impressions", "clicks", "file_name"])
    return kept.select("dt", "project_id", "slot_id", "impressions", "clicks", "file_name", "line_no")


def _all_equal(value: str, rows: str, prefix: str) -> Column:
    """True when every ledger row of a key holds the line's value (nulls equal)."""
    v = F.col(value)
    n, mn, mx = F.col(prefix + "_count"), F.col(prefix + "_min"), F.col(prefix + "_max")
    return F.when(v.isNull(), n == 0).otherwise((n == F.col(rows)) & (mn == v) & (mx == v))


def late_feed_lines(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed lines dated before their file's window that disagree with the ledger.

    A file named for run date R with k days covers R-k .. R-1; a line dated
    earlier is a late re-send. It matters when the ledger already holds its
    slot-day with other impressions or clicks. The ledger is first cut to the
    late lines' keys, then reduced to one summary row per key (row count,
    non-null counts, min and max), so a key held many times is compared once
    and no line is paired with every ledger row of its key.
    """
    landed = land_feed_files(feed)
    late = landed.where(
        F.col("dt").isNotNull() & F.col("project_id").isNotNull() & F.col("slot_id").isNotNull()
        & (F.col("dt") < F.date_sub("run_date", F.col("k")))
    )
    held = ledger.select(*KEY, "impressions", "clicks").join(
        late.select(*KEY).distinct(), KEY, "left_semi"
    )
    per_key = held.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count("impressions").alias("imp_count"),
        F.min("impressions").alias("imp_min"),
        F.max("impressions").alias("imp_max"),
        F.count("clicks").alias("clk_count"),
        F.min("clicks").alias("clk_min"),
        F.max("clicks").alias("clk_max"),
    )
    joined = late.join(per_key, KEY, "inner")
    agrees = _all_equal("impressions", "ledger_rows", "imp") & _all_equal("clicks", "ledger_rows", "clk")
    return joined.where(~agrees).select(
        "file_name", "line_no", "run_date", "k", *KEY, "impressions", "clicks", "ledger_rows",
        F.col("imp_min").alias("ledger_min_impressions"),
        F.col("imp_max").alias("ledger_max_impressions"),
        F.col("clk_min").alias("ledger_min_clicks"),
        F.col("clk_max").alias("ledger_max_clicks"),
    )
