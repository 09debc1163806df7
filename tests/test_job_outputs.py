"""Jobs that must leave files behind write them where they say, and reruns replace them."""

from __future__ import annotations

import glob
import os

from adledger import jobs
from adledger.plans.run import RunPaths, read_ledger_snapshot
from adledger.sources.files import snapshot_complete


def test_quarantine_and_side_tables(spark, small_dir, scratch):
    flagged = jobs.feed_validation(spark, small_dir, out=os.path.join(scratch, "quarantine"))
    assert snapshot_complete(spark, os.path.join(scratch, "quarantine"))
    assert flagged.columns == ["line_no", "reason"]
    unbooked = jobs.unbooked_feed_rows(spark, small_dir, out=os.path.join(scratch, "unbooked"))
    assert snapshot_complete(spark, os.path.join(scratch, "unbooked"))
    assert unbooked.count() == jobs.enrich_feed(spark, small_dir).where("matched = 'none'").count()


def test_landed_feed_is_partitioned_by_run_date(spark, small_dir, scratch):
    out = os.path.join(scratch, "landed")
    landed = jobs.land_feed_files(spark, small_dir, out=out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "run_date=*")))
    assert folders and all(f.startswith("run_date=2024-06-") for f in folders)
    assert landed.count() == spark.read.parquet(os.path.join(small_dir, "delivery_feed.parquet")).count()


def test_export_and_ledger_files_named_with_the_run_date(spark, small_dir, scratch):
    jobs.daily_export(spark, small_dir, out=scratch)
    export_parts = glob.glob(os.path.join(scratch, "export", "merge_20240628.csv", "part-*.csv"))
    assert len(export_parts) == 1
    with open(export_parts[0], encoding="gbk") as f:
        assert f.readline().strip().split(",")[:4] == ["dt", "project_id", "slot_id", "slot_label"]

    first = jobs.new_ledger(spark, small_dir, out=scratch).count()
    again = jobs.new_ledger(spark, small_dir, out=scratch).count()
    paths = RunPaths(scratch, __import__("datetime").date(2024, 6, 28))
    assert first == again == read_ledger_snapshot(spark, paths.ledger).count()
    months = glob.glob(os.path.join(paths.ledger, "month=*"))
    assert months
    assert glob.glob(os.path.join(paths.ledger_csv, "part-*.csv"))


def test_daily_run_never_writes_over_its_input_ledger(spark, small_dir, scratch):
    import pytest

    from adledger.plans.run import run_daily
    from adledger.sources.tables import Inputs, read_table

    path = f"{scratch}/ledger/as_of=2024-06-28"
    read_table(spark, small_dir, "ledger").write.parquet(path)
    inputs = Inputs(spark, small_dir).replace(ledger=spark.read.parquet(path))
    before = inputs.ledger.count()
    with pytest.raises(ValueError):
        run_daily(inputs, scratch, "2024-06-28", on_overlap="replace")
    assert inputs.ledger.count() == before


def test_daily_run_removes_only_its_own_intermediate_tables(spark, small_dir, scratch):
    from adledger.plans.run import DailyPlan
    from adledger.sources.tables import Inputs

    plan = DailyPlan(Inputs(spark, small_dir), "2024-06-28")
    plan.enriched
    made = list(plan._made)
    assert len(made) == 2 and all(os.path.isdir(p.replace("file:", "")) for p in made)
    plan.release()
    assert not any(os.path.exists(p.replace("file:", "")) for p in made)
    assert os.path.exists(os.path.join(small_dir, "ledger.parquet"))


def test_csv_is_written_in_parallel_parts_with_headers(spark, scratch):
    from adledger.sources.files import write_csv

    write_csv(spark.range(30).repartition(3), os.path.join(scratch, "parts.csv"))
    parts = glob.glob(os.path.join(scratch, "parts.csv", "part-*.csv"))
    assert len(parts) == 3
    assert all(open(p).readline() == "id\n" for p in parts)
