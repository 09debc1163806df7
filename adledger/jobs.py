"""Jobs: each takes a Spark session and the folder holding the input tables.

Every job reads the tables it needs with their declared schemas and returns
a DataFrame; jobs that must leave files behind (exports, snapshots,
quarantine tables, streams) write them first, under ``out`` or a fresh
folder in the session's shared checkpoint location, and return what they
wrote. Run dates and thresholds are arguments; nothing reads the clock.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.expressions import as_date, refuse_unreadable_estimates
from adledger.plans import (
    audit,
    backfill,
    budget,
    enrich,
    export,
    feed,
    flights,
    forecast,
    insights,
    ledger,
    promotion,
    register_refresh as refresh,
    repair,
    report,
    run,
    schedule,
    shifts,
    spellings,
)
from adledger.schemas import TABLES
from adledger.sources import workbooks
from adledger.sources.csv_tables import read_csv_table
from adledger.sources.files import DEFAULT_ENCODING, files_under, fresh_folder, input_state, lasting_folder, shared_root, write_csv, write_snapshot
from adledger.sources.keyed import buckets_of
from adledger.sources.tables import Inputs, table_path
from adledger.streaming import delivery_alarms, feed_stream, reading_match
from adledger.streaming.feed_stream import StreamPaths

AS_OF = "2024-06-28"
SINCE = backfill.DEFAULT_SINCE
THRESHOLD = ledger.DEFAULT_THRESHOLD


def _plan(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE, threshold=THRESHOLD) -> run.DailyPlan:
    return run.DailyPlan(Inputs(spark, root), as_of, since, threshold)


def _run_folder(inputs: Inputs, job: str, *parameters) -> str:
    return lasting_folder(inputs.spark, job, run.run_name(inputs, *map(str, parameters)))


def _landed_schedule(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return schedule.land_schedules(i.schedule_history, i.schedule_current)


# --- Feed files -------------------------------------------------------------

def select_feed_file(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Rows of the feed file carrying the run date, with the window its name declares."""
    return feed.select_feed_file(Inputs(spark, root).delivery_feed, as_of)


def feed_validation(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Quarantine table of the day's feed lines that break a load rule, with the rule."""
    flagged = feed.feed_validation(Inputs(spark, root).delivery_feed, as_of)
    path = out or fresh_folder(spark, "feed_quarantine")
    write_snapshot(flagged, path)
    return spark.read.parquet(path)


def land_feed_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every feed file landed as one typed table, partitioned by run date."""
    landed = feed.land_feed_files(Inputs(spark, root).delivery_feed)
    path = out or fresh_folder(spark, "landed_feed")
    write_snapshot(landed, path, ["run_date"])
    return spark.read.parquet(path).select(*feed_stream.LANDED_COLUMNS)


def feed_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """One health line per feed file."""
    return feed.feed_file_summary(Inputs(spark, root).delivery_feed)


def feed_resends(spark: SparkSession, root: str) -> DataFrame:
    """Slot-days re-sent across feed files, and whether their numbers changed."""
    return feed.feed_resends(Inputs(spark, root).delivery_feed)


def rebuild_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The delivery history left by applying every feed file in turn."""
    return feed.rebuild_from_feeds(Inputs(spark, root).delivery_feed)


def late_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines dated before their file's window whose numbers differ from the ledger's."""
    i = Inputs(spark, root)
    return feed.late_feed_lines(i.delivery_feed, i.ledger)


# --- Bookings ---------------------------------------------------------------

def land_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Both booking sheets as one typed schedule; an unreadable estimate stops the load at once."""
    i = Inputs(spark, root)
    for sheet in (i.schedule_history, i.schedule_current):
        refuse_unreadable_estimates(sheet)
    return _landed_schedule(spark, root)


def schedule_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Booking rows whose date text cannot be read."""
    i = Inputs(spark, root)
    return schedule.schedule_date_rejects(i.schedule_history, i.schedule_current)


def schedule_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The first booking of each slot-day across both sheets."""
    return schedule.schedule_by_key(_landed_schedule(spark, root))


def first_booking_per_slot(spark: SparkSession, root: str) -> DataFrame:
    """The first booking of each project-slot pair."""
    return schedule.first_booking_per_slot(_landed_schedule(spark, root))


def schedule_sheet_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Slot-days both sheets book with different costs or estimates."""
    return schedule.schedule_sheet_conflicts(_landed_schedule(spark, root))


def booking_flights(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous booked date runs per project-slot pair."""
    return schedule.booking_flights(_landed_schedule(spark, root))


# --- Backfill, enrichment and export ---------------------------------------

def missing_slot_days(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """Booked slot-days, and the days after, that the ledger lacks."""
    i = Inputs(spark, root)
    return backfill.missing_slot_days(i.schedule_current, i.ledger, as_of, since)


def pad_feed(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """The day's feed plus zero rows for missing booked slot-days."""
    return _plan(spark, root, as_of, since).padded


def enrich_feed(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """Padded feed rows with booking attributes and costs; exact, fallback or none."""
    return _plan(spark, root, as_of, since).enriched


def unbooked_feed_rows(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE,
                       out: str | None = None) -> DataFrame:
    """Padded rows on never-booked slots, kept in a side table for review."""
    plan = _plan(spark, root, as_of, since)
    rows = enrich.unbooked_feed_rows(plan.padded, plan.schedule)
    path = out or fresh_folder(spark, "unbooked_feed_rows")
    write_snapshot(rows, path)
    return spark.read.parquet(path)


def booked_residual_summary(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """Booked versus residual delivery and cost per day and project of the day's rows."""
    return enrich.booked_residual_summary(_plan(spark, root, as_of, since).enriched)


def export_columns(spark: SparkSession, root: str) -> DataFrame:
    """The export's ordered columns and their source names."""
    return export.export_columns(Inputs(spark, root).export_layout)


def daily_export(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE, skip: int = 1,
                 out: str | None = None, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """The daily export, written as a CSV named with the run date."""
    plan = _plan(spark, root, as_of, since)
    rows = plan.export(skip)
    folder = out or fresh_folder(spark, "export")
    paths = run.RunPaths(folder, plan.as_of)
    write_csv(rows, paths.export, encoding)
    return rows


# --- Ledger -----------------------------------------------------------------

def land_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with numeric estimates, nothing dropped or merged; an unreadable one stops the load at once."""
    rows = Inputs(spark, root).ledger
    refuse_unreadable_estimates(rows)
    return ledger.land_ledger(rows)


def continuity_check(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Ledger's last date against the day's first feed date."""
    return _plan(spark, root, as_of).continuity


def overlap_dates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Dates both the ledger and the day's feed hold."""
    plan = _plan(spark, root, as_of)
    return ledger.overlap_dates(plan.inputs.ledger, plan.feed.rows, plan.feed_dates)


def append_increment(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """The ledger with the day's rows appended, replacing shared dates."""
    return _plan(spark, root, as_of, since).appended("replace")


def append_keep(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """The ledger with the day's rows appended, keeping the ledger on shared dates."""
    return _plan(spark, root, as_of, since).appended("keep")


def correction_rows(spark: SparkSession, root: str) -> DataFrame:
    """The one correction per slot-day that restatement applies."""
    i = Inputs(spark, root)
    return ledger.correction_rows(i.cost_adjustments, i.schedule_current)


def third_party_totals(spark: SparkSession, root: str) -> DataFrame:
    """Third-party readings summed per slot-day, zero totals as no reading."""
    return ledger.third_party_totals(Inputs(spark, root).third_party_counts)


def zero_high_projects(spark: SparkSession, root: str, threshold=THRESHOLD) -> DataFrame:
    """Ledger rows with costs and estimates zeroed for projects at or above the threshold."""
    return ledger.zero_high_projects(ledger.land_ledger(Inputs(spark, root).ledger), threshold)


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with their slot-day's correction applied."""
    plan = _plan(spark, root)
    return ledger.apply_corrections(plan.ledger, plan.corrections)


def overlay_third_party(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with summed third-party readings overlaid, column by column."""
    plan = _plan(spark, root)
    return ledger.overlay_third_party(plan.ledger, plan.totals)


def restate_ledger(spark: SparkSession, root: str, threshold=THRESHOLD) -> DataFrame:
    """The whole ledger restated: threshold, corrections, third-party overlay."""
    plan = _plan(spark, root, threshold=threshold)
    return ledger.restate_ledger(plan.ledger, plan.corrections, plan.totals, threshold)


def restatement_changes(spark: SparkSession, root: str, threshold=THRESHOLD) -> DataFrame:
    """Ledger rows whose costs or estimates restatement changes, before and after."""
    plan = _plan(spark, root, threshold=threshold)
    return ledger.restatement_changes(plan.ledger, plan.corrections, threshold)


def new_ledger(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE, threshold=THRESHOLD,
               out: str | None = None, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """The ledger a daily run writes: a new Parquet snapshot by month, plus a CSV copy."""
    plan = _plan(spark, root, as_of, since, threshold)
    paths = run.RunPaths(out or fresh_folder(spark, "new_ledger"), plan.as_of)
    run.write_ledger_snapshot(plan.new_ledger("replace"), paths.ledger)
    written = run.read_ledger_snapshot(spark, paths.ledger)
    write_csv(written, paths.ledger_csv, encoding)
    return written


# --- Register and report ----------------------------------------------------

def active_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects the daily report covers."""
    return report.active_projects(Inputs(spark, root).project_register)


def register_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Register rows a status reader would misread, or that repeat a project."""
    return report.register_anomalies(Inputs(spark, root).project_register)


def project_register_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The project status sheets of all workbooks as one typed table, which is written and read back."""
    books = spark.read.parquet(table_path(root, "register_workbooks")).select(
        "workbook_no", F.col("file_name").alias("book"), F.col("workbook_no").cast("string").alias("file_name"), "content")
    landed = workbooks.land_register(workbooks.workbook_cells(books, workbooks.REGISTER_SHEET))
    named = landed.join(books.drop("content"), "file_name").select(
        "workbook_no", F.col("book").alias("file_name"), *landed.columns[1:])
    path = out or fresh_folder(spark, "project_register")
    write_snapshot(named, path)
    return spark.read.schema(named.schema).parquet(path)


def register_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Put the workbooks' edition of the project register into use; returns what it changes, per project.

    The new register is a version of its own under ``out``, current once it is whole. The old one stays as it is.
    """
    inputs = Inputs(spark, root)
    books = input_state(spark.read.parquet(table_path(root, "register_workbooks")))
    version = f"{out or lasting_folder(spark, 'register_refresh', root)}/run={hashlib.sha256(repr(books).encode()).hexdigest()[:16]}"
    promotion.put_in_use(spark, version, lambda: write_snapshot(
        refresh.next_register(project_register_landing(spark, root)), f"{version}/table"))
    register = spark.read.schema(TABLES["project_register"]).parquet(f"{version}/table")
    return refresh.register_changes(inputs.project_register, register, inputs.ledger)


def _report_rows(spark: SparkSession, root: str, as_of, since, threshold) -> DataFrame:
    plan = _plan(spark, root, as_of, since, threshold)
    return report.project_report(plan.active_ledger("replace"), plan.active)


def project_report(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE, threshold=THRESHOLD,
                   out: str | None = None, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Active projects' rows of the new ledger, written as the daily report CSV.

    The rows are computed once: the CSV and what is returned come from the same written table.
    """
    paths = run.RunPaths(out or fresh_folder(spark, "report"), as_date(as_of))
    write_snapshot(_report_rows(spark, root, as_of, since, threshold), paths.report_rows)
    rows = spark.read.parquet(paths.report_rows)
    write_csv(rows, paths.report, encoding)
    return rows


def project_report_totals(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE,
                          threshold=THRESHOLD) -> DataFrame:
    """Daily totals per active project from the report rows."""
    return report.project_report_totals(_report_rows(spark, root, as_of, since, threshold))


def report_rollup(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE, threshold=THRESHOLD) -> DataFrame:
    """The daily report's figures by project, media label and month, with all subtotals."""
    return report.report_rollup(_report_rows(spark, root, as_of, since, threshold))


def project_monthly_spend(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE,
                          threshold=THRESHOLD) -> DataFrame:
    """Monthly spend per project after the day's append and restatement."""
    return insights.project_monthly_spend(_plan(spark, root, as_of, since, threshold).new_ledger("replace"))


# --- The daily batch --------------------------------------------------------

def daily_run(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE, on_overlap: str = "replace",
              on_gap: str = "fail", threshold=THRESHOLD, out: str | None = None,
              encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Run the daily batch for one date; returns the run summary row.

    Without ``out`` the folder is named after the inputs and parameters, so that a rerun replaces what a stopped run left.
    """
    inputs = Inputs(spark, root)
    out = out or _run_folder(inputs, "daily_run", as_of, since, on_overlap, on_gap, threshold, encoding)
    return run.run_daily(inputs, out, as_of, since, on_overlap, on_gap, threshold, encoding=encoding)


def daily_run_from_files(tables: Inputs, csv_paths: dict[str, str], as_of=AS_OF, since=SINCE,
                         on_overlap: str = "replace", on_gap: str = "fail", threshold=THRESHOLD,
                         out: str | None = None, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Run the daily batch with some inputs read from CSV files; returns the ledger it wrote.

    ``csv_paths`` names the file or folder of each such table; ``tables`` holds the others.
    """
    spark = tables.spark
    inputs = tables.replace(**{name: read_csv_table(spark, path, name, encoding) for name, path in csv_paths.items()})
    out = out or _run_folder(inputs, "daily_run_from_files", as_of, since, on_overlap, on_gap, threshold, encoding)
    paths = run.RunPaths(out.rstrip("/"), as_date(as_of))
    if "ledger" in csv_paths and files_under(spark.read.text(csv_paths["ledger"]), paths.ledger_csv):
        raise ValueError("the new ledger must not be written over the input ledger")
    run.run_daily(inputs, out, as_of, since, on_overlap, on_gap, threshold, encoding=encoding)
    return run.read_ledger_snapshot(spark, paths.ledger)


def ledger_promotion(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE, threshold=THRESHOLD,
                     out: str | None = None) -> DataFrame:
    """Make the day's new ledger the current one; returns what changes, per date.

    If ``out`` holds the promoted ledger of an earlier run date, the new one
    continues it instead of the input table's.
    """
    inputs = Inputs(spark, root)
    earlier = promotion.current_ledger(spark, out, before=as_date(as_of)) if out else None
    if earlier is not None:
        inputs = inputs.replace(ledger=earlier)
    plan = run.DailyPlan(inputs, as_of, since, threshold, buckets=0 if earlier is None else buckets_of(earlier))
    name = run.run_name(inputs, str(plan.since), threshold)
    folder = out or lasting_folder(spark, "ledger_versions", name, str(plan.as_of))
    promoted = promotion.promote(lambda: plan.new_ledger("replace"), folder, plan.as_of, name, spark)
    return promotion.ledger_changes(plan.ledger, promoted)


def booked_delivery_forecast(spark: SparkSession, root: str, cutoff="2024-06-19") -> DataFrame:
    """Impressions to expect on every slot-day booked after ``cutoff``."""
    booked = schedule.schedule_by_key(_landed_schedule(spark, root))
    return forecast.booked_delivery_forecast(booked, Inputs(spark, root).ledger, cutoff)


def budget_cut_plan(spark: SparkSession, root: str, as_of=AS_OF, cut="0.2") -> DataFrame:
    """Which bookings after ``as_of`` stay when every project loses the part ``cut`` of its remaining budget."""
    return budget.budget_cut_plan(schedule.schedule_by_key(_landed_schedule(spark, root)), as_of, Decimal(cut))


def expected_readings(spark: SparkSession, root: str, cutoff="2024-06-14") -> DataFrame:
    """Agency impressions received for the two weeks up to ``cutoff``, and what they will come to."""
    i = Inputs(spark, root)
    return forecast.expected_readings(i.third_party_counts, i.ledger, cutoff)


def replay_daily_runs(spark: SparkSession, root: str, first="2024-06-25", last="2024-06-30",
                      since=SINCE, threshold=THRESHOLD, out: str | None = None) -> DataFrame:
    """Catch up several run dates in turn, each on the previous step's snapshot."""
    return run.replay_daily_runs(Inputs(spark, root), out or f"{shared_root(spark)}/adledger/replay",
                                 first, last, since, threshold)


# --- Ledger insights --------------------------------------------------------

def project_daily_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery and cost per project from the ledger as stored."""
    return insights.project_daily_delivery(Inputs(spark, root).ledger)


def third_party_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    """Per slot-day: ledger impressions against the agency's summed count."""
    i = Inputs(spark, root)
    return insights.third_party_discrepancy(i.ledger, ledger.third_party_totals(i.third_party_counts))


def top_discrepant_slots(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ad slots whose agency counts stray furthest from delivery."""
    return insights.top_discrepant_slots(third_party_discrepancy(spark, root), n)


def delivery_pacing(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """Per project: delivered impressions against booked estimates."""
    i = Inputs(spark, root)
    return insights.delivery_pacing(i.schedule_current, i.ledger, as_of, since)


def ledger_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Slot-days the ledger holds more than once."""
    return insights.ledger_duplicate_keys(Inputs(spark, root).ledger)


def ledger_date_holes(spark: SparkSession, root: str, since=SINCE) -> DataFrame:
    """Days missing inside each project-slot pair's run of ledger dates."""
    return insights.ledger_date_holes(Inputs(spark, root).ledger, since)


def slot_fill_rate(spark: SparkSession, root: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    """Per slot: the share of booked past days with delivery."""
    i = Inputs(spark, root)
    return insights.slot_fill_rate(i.schedule_current, i.ledger, as_of, since)


def ctr_by_media_month(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per report media label and month."""
    return insights.ctr_by_media_month(Inputs(spark, root).ledger)


def residual_share_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Per project: the share of impressions that were free residual delivery."""
    return insights.residual_share_by_project(Inputs(spark, root).ledger)


def top_residual_slots(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ad slots with the most residual impressions."""
    return insights.top_residual_slots(Inputs(spark, root).ledger, n)


def late_third_party(spark: SparkSession, root: str) -> DataFrame:
    """How late third-party readings arrive, per source and month."""
    return insights.late_third_party(Inputs(spark, root).third_party_counts)


def impression_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Ledger days whose delivery spikes above the pair's usual level."""
    return insights.impression_anomalies(Inputs(spark, root).ledger)


def orphan_third_party(spark: SparkSession, root: str) -> DataFrame:
    """Reading totals for slot-days the ledger does not hold."""
    i = Inputs(spark, root)
    return insights.orphan_third_party(i.ledger, ledger.third_party_totals(i.third_party_counts))


def unused_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Manual adjustments restatement never applies, and why."""
    i = Inputs(spark, root)
    return insights.unused_corrections(i.cost_adjustments, i.ledger)


def media_labels(spark: SparkSession, root: str) -> DataFrame:
    """Device type and report label of every media type spelling."""
    i = Inputs(spark, root)
    return insights.media_labels(i.ledger, i.schedule_history, i.schedule_current)


def estimate_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct estimate text read under the whole-cell and every-hyphen rules."""
    i = Inputs(spark, root)
    return insights.estimate_values(i.ledger, i.schedule_history, i.schedule_current,
                                    i.cost_adjustments)


def approx_distinct_slots(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct slots per project and month."""
    return insights.approx_distinct_slots(Inputs(spark, root).ledger)


def approx_impression_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate impression quantiles per report media label."""
    return insights.approx_impression_quantiles(Inputs(spark, root).ledger)


def slot_delivery_streaks(spark: SparkSession, root: str, since=SINCE) -> DataFrame:
    """Runs of consecutive delivery days per project-slot pair."""
    return insights.slot_delivery_streaks(Inputs(spark, root).ledger, since)


def project_cost_drift(spark: SparkSession, root: str, threshold=THRESHOLD) -> DataFrame:
    """Per project and month: booked cost against the restated ledger's cost."""
    plan = _plan(spark, root, threshold=threshold)
    restated = ledger.apply_corrections(ledger.zero_high_projects(plan.ledger, threshold), plan.corrections)
    return insights.project_cost_drift(schedule.schedule_by_key(plan.schedule), restated)


def flight_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per booking flight: delivery on its days, the free delivery after them, and its cost."""
    landed = _landed_schedule(spark, root)
    return flights.flight_returns(Inputs(spark, root).ledger, schedule.booking_flights(landed), schedule.schedule_by_key(landed))


def slot_level_shifts(spark: SparkSession, root: str, since=SINCE) -> DataFrame:
    """The days on which a slot's delivery settles on a new level."""
    return shifts.slot_level_shifts(Inputs(spark, root).ledger, since)


def audit_sample(spark: SparkSession, root: str, size: int = 200, seed: int = 0) -> DataFrame:
    """Ledger rows drawn for an audit, each with a chance in proportion to its cost."""
    rows = audit.audit_sample(Inputs(spark, root).ledger, size, seed)
    names = ("dt", "stat_dt", "project_id", "slot_id", "media_type", "resource_class", "planned_cost", "actual_cost", "impressions", "clicks")
    return rows.select(*names, "probability")


def media_spelling_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Rare spellings of media types with the frequent one that was probably meant."""
    return spellings.media_spelling_fixes(media_labels(spark, root))


def ledger_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ledger with one row per slot-day and the numbers sent last.

    All rows are written at once under ``out``: those that stay, which are
    returned, and in ``kept=false`` those dropped, for review.
    """
    inputs = Inputs(spark, root)
    rows = repair.repair_ledger(land_ledger(spark, root), inputs.delivery_feed)
    path = out or lasting_folder(spark, "ledger_repair", input_state(inputs.ledger), input_state(inputs.delivery_feed))
    if files_under(inputs.ledger, path):
        raise ValueError("the repaired ledger must not be written over the input ledger")
    write_snapshot(rows, path, ["kept"])
    return spark.read.schema(rows.schema).parquet(path).where("kept").drop("kept")


# --- Streams ----------------------------------------------------------------

def _stream_source(spark: SparkSession, root: str, table: str, job: str, out: str | None) -> tuple[DataFrame, StreamPaths]:
    """Rows of ``table`` as they arrive, and where ``job`` keeps its results and progress.

    Without ``out`` that folder is named after the input, so that a restart resumes.
    """
    path = table_path(root, table)
    source = feed_stream.file_stream(spark, path, TABLES[table])
    return source, StreamPaths(out or lasting_folder(spark, job, input_state(spark.read.schema(TABLES[table]).parquet(path))))


def feed_stream_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land feed rows from the stream of pushed files, each row exactly once."""
    source, paths = _stream_source(spark, root, "delivery_feed", "feed_stream_landing", out)
    feed_stream.start_feed_landing(source, paths)
    return feed_stream.read_feed_landing(spark, paths)


def feed_stream_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per slot-day, the most recently pushed numbers, kept current from the stream."""
    source, paths = _stream_source(spark, root, "delivery_feed", "feed_stream_latest", out)
    feed_stream.start_feed_latest(source, paths)
    return feed_stream.read_feed_latest(spark, paths)


def feed_stream_file_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running delivery totals per feed file and day, kept current from the stream."""
    source, paths = _stream_source(spark, root, "delivery_feed", "feed_stream_file_totals", out)
    feed_stream.start_feed_file_totals(source, paths)
    return feed_stream.read_feed_file_totals(spark, paths)


def third_party_arrivals_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily arrivals of third-party readings per source, kept current from the stream."""
    source, paths = _stream_source(spark, root, "third_party_counts", "third_party_arrivals", out)
    feed_stream.start_third_party_arrivals(source, paths)
    return feed_stream.read_third_party_arrivals(spark, paths)


def live_reading_match(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feed lines matched to third-party readings as both arrive, and lines that nobody measured in time."""
    feed, paths = _stream_source(spark, root, "delivery_feed", "live_reading_match", out)
    readings, _ = _stream_source(spark, root, "third_party_counts", "live_reading_match", out)
    reading_match.start_reading_match(feed, readings, paths)
    return reading_match.read_reading_match(spark, paths)


def missed_delivery_alarms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Booked slots whose day hadn't been delivered by noon of the next day, raised as the feed streams in."""
    i = Inputs(spark, root)
    tables = (i.delivery_feed, i.schedule_history, i.schedule_current)
    source, paths = _stream_source(
        spark, root, "delivery_feed", "missed_delivery_alarms",
        out or lasting_folder(spark, "missed_delivery_alarms", *map(input_state, tables)))
    delivery_alarms.start_delivery_alarms(source, schedule.schedule_by_key(_landed_schedule(spark, root)), paths)
    return delivery_alarms.read_delivery_alarms(spark, paths)
