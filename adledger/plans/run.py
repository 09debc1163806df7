"""The daily batch: export, ledger append and restatement, project report.

``DailyPlan`` assembles the lazy plans of one run date; ``run_daily`` checks
continuity by policy, then writes the export, the new ledger snapshot and
the report. ``replay_daily_runs`` catches up several run dates, each reading
the snapshot the previous one wrote.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.expressions import as_date, month_start, yyyymmdd
from adledger.operators.frames import join_null_safe
from adledger.plans.backfill import DEFAULT_SINCE, pad_feed
from adledger.plans.enrich import enrich_feed
from adledger.plans.export import daily_export
from adledger.plans.feed import ChosenFeed, choose_feed
from adledger.plans.ledger import (
    DEFAULT_THRESHOLD,
    GAP_POLICIES,
    OVERLAP_POLICIES,
    append_to_ledger,
    continuity_check,
    correction_rows,
    increment_rows,
    land_ledger,
    overlap_dates,
    parts_after_append,
    restate_by_table,
    restate_keyed_ledger,
    restate_ledger,
    restatement_table,
    third_party_totals,
)
from adledger.plans.report import active_projects, project_report
from adledger.plans.schedule import land_schedules
from adledger.schemas import LEDGER_COLUMNS, TABLES
from adledger.sources.files import DEFAULT_ENCODING, files_under, fresh_folder, hadoop_path, input_state, snapshot_complete, write_csv, write_snapshot
from adledger.sources.tables import Inputs


def _materialise(df: DataFrame, name: str, made: list[str]) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    This cuts the lineage: later branches read the written table, and losing
    an executor afterwards does not force a recomputation from the inputs.
    (An eager ``checkpoint()`` would compute the plan twice: once to count,
    once more to write its files.) The new folder is recorded in ``made``.
    """
    path = fresh_folder(df.sparkSession, f"run_parts/{name}")
    made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _remove(spark, path: str) -> None:
    target, files = hadoop_path(spark, path)
    files.delete(target, True)


class RunRefused(RuntimeError):
    """The overlap or gap policy stops the run before anything is written."""


@dataclass
class DailyPlan:
    """Lazy plans of one run date over a set of inputs."""

    inputs: Inputs
    as_of: _dt.date
    since: _dt.date = field(default_factory=lambda: as_date(DEFAULT_SINCE))
    threshold: int = DEFAULT_THRESHOLD
    # In how many buckets the ledger is stored by key, which spares moving it for its restatement; 0 if it isn't.
    buckets: int = 0
    # The restatement table that the ledger's rows have all been through, if there is one; only new rows need it then.
    restated_by: DataFrame | None = None

    def __post_init__(self):
        self.as_of = as_date(self.as_of)
        self.since = as_date(self.since)
        self._made: list[str] = []

    def release(self) -> None:
        """Remove the intermediate tables this plan wrote; its frames then stop working.

        Only folders this plan created are removed, never an input or output.
        """
        while self._made:
            _remove(self.inputs.spark, self._made.pop())
        self.__dict__.pop("padded", None)
        self.__dict__.pop("enriched", None)

    @cached_property
    def feed(self) -> ChosenFeed:
        return choose_feed(self.inputs.delivery_feed, self.as_of)

    @cached_property
    def schedule(self) -> DataFrame:
        return land_schedules(self.inputs.schedule_history, self.inputs.schedule_current)

    @cached_property
    def ledger(self) -> DataFrame:
        return land_ledger(self.inputs.ledger)

    @cached_property
    def padded(self) -> DataFrame:
        """The day's padded feed, computed once.

        Finding the missing keys reads the key columns of the whole ledger;
        the padded rows are then used by several branches (slot filter,
        exact and fallback lookups), so they are written once to the shared
        folder instead of being re-derived from the ledger in each branch.
        """
        padded = pad_feed(self.feed.rows, self.inputs.schedule_current, self.inputs.ledger,
                          self.as_of, self.since)
        return _materialise(padded, "padded", self._made)

    @cached_property
    def enriched(self) -> DataFrame:
        """Enriched rows, computed once: the export, the increment and reports share them."""
        return _materialise(enrich_feed(self.padded, self.schedule), "enriched", self._made)

    def export(self, skip: int = 1) -> DataFrame:
        return daily_export(self.enriched, self.inputs.export_layout, skip)

    @property
    def feed_dates(self):
        """First and last date of the day's feed, which bound every ledger date lookup."""
        return self.feed.first_dt, self.feed.last_dt

    @cached_property
    def continuity(self) -> DataFrame:
        return continuity_check(self.inputs.ledger, self.feed.rows, self.feed_dates)

    @cached_property
    def shared_dates(self) -> DataFrame:
        return overlap_dates(self.inputs.ledger, self.feed.rows, self.feed_dates).select("dt")

    def appended(self, policy: str = "replace") -> DataFrame:
        return append_to_ledger(self.ledger, increment_rows(self.enriched), self.shared_dates, policy)

    @cached_property
    def corrections(self) -> DataFrame:
        return correction_rows(self.inputs.cost_adjustments, self.inputs.schedule_current)

    @cached_property
    def totals(self) -> DataFrame:
        return third_party_totals(self.inputs.third_party_counts)

    def kept_and_restated(self, policy: str = "replace") -> tuple[DataFrame, DataFrame]:
        """The new ledger in two parts: rows of a restated ledger that stay as they are, and the day's rows."""
        kept, added = parts_after_append(self.ledger, increment_rows(self.enriched), self.shared_dates, policy)
        dates = F.broadcast(added.select("dt").distinct())
        table = join_null_safe(self.restated_by, dates, ["dt"], "left_semi")
        return kept.select(*LEDGER_COLUMNS), restate_by_table(added, table, self.threshold)

    def new_ledger(self, policy: str = "replace") -> DataFrame:
        if self.restated_by is not None:
            kept, added = self.kept_and_restated(policy)
            return kept.unionByName(added)
        if self.buckets:
            kept, added = parts_after_append(self.ledger, increment_rows(self.enriched), self.shared_dates, policy)
            return restate_keyed_ledger(kept, self.buckets, self.corrections, self.totals, self.threshold).unionByName(
                restate_ledger(added, self.corrections, self.totals, self.threshold))
        return restate_ledger(self.appended(policy), self.corrections, self.totals, self.threshold)

    def active_ledger(self, policy: str = "replace") -> DataFrame:
        """The new ledger's rows of active projects; all other rows go before anything is grouped or joined."""
        def of_active(rows: DataFrame) -> DataFrame:
            return rows.join(self.active, "project_id", "left_semi")

        i = self.inputs
        corrections = correction_rows(of_active(i.cost_adjustments), of_active(i.schedule_current))
        rows = of_active(self.appended(policy)).select(*LEDGER_COLUMNS)
        return restate_ledger(rows, corrections, third_party_totals(of_active(i.third_party_counts)), self.threshold)

    @cached_property
    def active(self) -> DataFrame:
        return active_projects(self.inputs.project_register)


def check_policies(plan: DailyPlan, on_overlap: str, on_gap: str) -> tuple[str, str]:
    """Look at continuity once and refuse the run when a policy says so.

    Returns (status, effective overlap policy). The check is a one-row
    aggregate; it runs before any output is written.
    """
    if on_overlap not in OVERLAP_POLICIES:
        raise ValueError(f"on_overlap must be one of {OVERLAP_POLICIES}")
    if on_gap not in GAP_POLICIES:
        raise ValueError(f"on_gap must be one of {GAP_POLICIES}")
    row = plan.continuity.first()
    status = row["status"]
    if status == "overlap" and on_overlap == "fail":
        raise RunRefused(
            f"feed dates overlap the ledger (ledger ends {row['ledger_max']}, feed starts "
            f"{row['feed_min']}, {row['shared_dates']} shared dates) and on_overlap is 'fail'"
        )
    if status == "gap" and on_gap == "fail":
        raise RunRefused(
            f"{row['days'] - 1} day(s) missing between the ledger ({row['ledger_max']}) and the "
            f"feed ({row['feed_min']}) and on_gap is 'fail'"
        )
    return status, ("replace" if on_overlap == "fail" else on_overlap)


@dataclass(frozen=True)
class RunPaths:
    """Where one run date's outputs go under an output root."""

    root: str
    as_of: _dt.date

    @property
    def export(self) -> str:
        return f"{self.root}/export/merge_{yyyymmdd(self.as_of)}.csv"

    @property
    def report(self) -> str:
        return f"{self.root}/report/daily_report_{yyyymmdd(self.as_of)}.csv"

    @property
    def report_rows(self) -> str:
        return f"{self.root}/report_rows/as_of={self.as_of.isoformat()}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger/as_of={self.as_of.isoformat()}"

    @property
    def ledger_csv(self) -> str:
        return f"{self.root}/ledger_csv/ledger_{yyyymmdd(self.as_of)}.csv"


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("continuity", T.StringType()),
        T.StructField("export_rows", T.LongType()),
        T.StructField("report_rows", T.LongType()),
        T.StructField("ledger_rows", T.LongType()),
    ]
)


def write_ledger_snapshot(ledger: DataFrame, path: str) -> None:
    """A full new snapshot, partitioned by month, replacing a partial one at ``path``.

    Backfill can add rows to any old date and restatement touches every
    date, so the whole ledger is written, never just the increment.
    """
    write_snapshot(ledger.withColumn("month", month_start("dt")), path, ["month"])


def write_continued_snapshot(kept: DataFrame, added: DataFrame, path: str) -> None:
    """A full new snapshot from the ``kept`` rows of an earlier one and ``added`` rows.

    The kept rows lie by month already, so that only the added ones are moved.
    """
    month = month_start("dt")
    rows = kept.withColumn("month", month).unionByName(added.withColumn("month", month).hint("rebalance", "month"))
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy("month").parquet(path)


def read_ledger_snapshot(spark, path: str) -> DataFrame:
    """A written ledger snapshot in ledger column order (the month folder column dropped)."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def run_daily(inputs: Inputs, out_root: str, as_of, since=DEFAULT_SINCE, on_overlap: str = "fail",
              on_gap: str = "fail", threshold: int = DEFAULT_THRESHOLD, skip: int = 1,
              encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Run the daily batch for one date and return its one-row summary.

    Order: continuity by policy; export CSV; new ledger snapshot (then a CSV
    copy of it); project report CSV read from that snapshot. Every output
    path depends only on ``out_root`` and the date, and is overwritten whole,
    so a rerun after a stop replaces partial files and never doubles rows.
    """
    plan = DailyPlan(inputs, as_of, since, threshold)
    paths = RunPaths(out_root.rstrip("/"), plan.as_of)
    if files_under(inputs.ledger, paths.ledger):
        raise ValueError("the new ledger must not be written over the input ledger")
    status, policy = check_policies(plan, on_overlap, on_gap)
    try:
        return _write_outputs(plan, paths, status, policy, skip, encoding)
    finally:
        plan.release()


def _write_outputs(plan: DailyPlan, paths: RunPaths, status: str, policy: str, skip: int,
                   encoding: str) -> DataFrame:
    spark = plan.inputs.spark
    export_obs = Observation("export")
    write_csv(plan.export(skip).observe(export_obs, F.count(F.lit(1)).alias("rows")), paths.export,
              encoding)

    write_ledger_snapshot(plan.new_ledger(policy), paths.ledger)
    ledger = read_ledger_snapshot(spark, paths.ledger)
    write_csv(ledger, paths.ledger_csv, encoding)

    report_obs = Observation("report")
    report = project_report(ledger, plan.active)
    write_csv(report.observe(report_obs, F.count(F.lit(1)).alias("rows")), paths.report, encoding)

    summary = (
        plan.as_of,
        plan.feed.file_name,
        plan.feed.k,
        status,
        int(export_obs.get["rows"]),
        int(report_obs.get["rows"]),
        ledger.count(),
    )
    return spark.createDataFrame([summary], SUMMARY_SCHEMA)


def run_name(inputs: Inputs, *parameters) -> str:
    """A name that changes with any input file, its size or time, and any parameter."""
    state = [input_state(inputs.table(name)) for name in sorted(TABLES)]
    return hashlib.sha256(repr((state, parameters)).encode()).hexdigest()[:16]


def replay_daily_runs(inputs: Inputs, work_root: str, first, last, since=DEFAULT_SINCE,
                      threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Catch up run dates ``first``..``last``, each step on the previous step's ledger.

    Each step's ledger is written as its own snapshot; that write is also
    the lineage cut, so step n's plan reads files instead of re-deriving
    steps 1..n-1. A restart skips steps whose snapshot is complete and
    resumes from the last one. Snapshots lie in a folder named after the
    input files and all parameters that shape them, so that other inputs or
    another threshold never pick them up.

    Corrections and readings are the same for all steps. The first step
    restates the whole ledger, the later ones only the rows they add.
    """
    spark = inputs.spark
    day, last = as_date(first), as_date(last)
    work_root = f"{work_root.rstrip('/')}/{run_name(inputs, day, as_date(since), threshold)}"
    current, table = inputs, None
    path = None
    made: list[str] = []
    try:
        while day <= last:
            first_step = path is None
            path = f"{work_root}/step={day.isoformat()}"
            if not snapshot_complete(spark, path):
                plan = DailyPlan(current, day, since, threshold)
                if table is None:
                    table = _materialise(restatement_table(plan.corrections, plan.totals), "restatement", made)
                try:
                    if first_step:
                        write_ledger_snapshot(restate_by_table(plan.appended("replace"), table, threshold), path)
                    else:
                        plan.restated_by = table
                        write_continued_snapshot(*plan.kept_and_restated("replace"), path)
                finally:
                    plan.release()
            current = inputs.replace(ledger=read_ledger_snapshot(spark, path))
            day += _dt.timedelta(days=1)
    finally:
        for folder in made:
            _remove(spark, folder)
    if path is None:
        return land_ledger(inputs.ledger)
    return read_ledger_snapshot(spark, path)
