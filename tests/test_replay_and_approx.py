"""Replaying missed run dates with restarts; approximate answers against exact ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from support import normalise

from adledger import jobs
from adledger.functions.expressions import report_label
from adledger.sources.files import snapshot_complete
from adledger.sources.tables import read_table


def test_replay_restarts_from_the_last_snapshot(spark, scratch, small_dir):
    fresh = jobs.replay_daily_runs(spark, small_dir, out=os.path.join(scratch, "fresh"))
    work = os.path.join(scratch, "resumed")
    # A first attempt stops after three run dates ...
    jobs.replay_daily_runs(spark, small_dir, last="2024-06-27", out=work)
    (run,) = os.listdir(work)
    assert snapshot_complete(spark, f"{work}/{run}/step=2024-06-27")
    assert not os.path.exists(f"{work}/{run}/step=2024-06-28")
    # ... and the restart carries on from its snapshot.
    resumed = jobs.replay_daily_runs(spark, small_dir, out=work)
    assert os.listdir(work) == [run]
    assert normalise(resumed.collect()) == normalise(fresh.collect())
    # Another threshold never picks up these snapshots.
    other = jobs.replay_daily_runs(spark, small_dir, last="2024-06-25", threshold=1500, out=work)
    assert len(os.listdir(work)) == 2
    assert other.where("project_id >= 1500").agg(F.sum("planned_cost")).first()[0] != fresh.where(
        "project_id >= 1500").agg(F.sum("planned_cost")).first()[0]


def test_replay_equals_daily_runs_in_turn(spark, scratch, small_dir):
    """Two steps by hand: each new ledger fed to the next run as its ledger."""
    from adledger.plans.run import DailyPlan
    from adledger.sources.tables import Inputs

    inputs = Inputs(spark, small_dir)
    step1 = DailyPlan(inputs, "2024-06-25").new_ledger("replace")
    step2 = DailyPlan(inputs.replace(ledger=step1), "2024-06-26").new_ledger("replace")
    replay = jobs.replay_daily_runs(spark, small_dir, last="2024-06-26", out=scratch)
    assert normalise(replay.collect()) == normalise(step2.collect())


def test_later_steps_only_restate_the_rows_they_add(spark, small_dir):
    from adledger.plans.ledger import restatement_table
    from adledger.plans.run import DailyPlan
    from adledger.sources.tables import Inputs

    plan = DailyPlan(Inputs(spark, small_dir), "2024-06-25")
    plan.restated_by = restatement_table(plan.corrections, plan.totals)
    kept, added = plan.kept_and_restated()
    assert normalise(kept.collect()) == normalise(plan.ledger.join(plan.shared_dates, "dt", "left_anti").select(*kept.columns).collect())
    dates = [row["dt"] for row in added.select("dt").distinct().collect()]
    whole = DailyPlan(Inputs(spark, small_dir), "2024-06-25").new_ledger()
    assert added.count() + kept.count() == whole.count() and dates
    plan.release()


def test_approx_distinct_slots_within_five_percent(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        approx = jobs.approx_distinct_slots(spark, root)
        ledger = read_table(spark, root, "ledger").where(
            F.col("project_id").isNotNull() & F.col("slot_id").isNotNull())
        exact = ledger.groupBy("project_id", F.trunc("dt", "month").alias("month")).agg(
            F.count_distinct("slot_id").alias("exact"))
        joined = exact.join(approx, ["project_id", "month"], "full").collect()
        assert len(joined) == exact.count()
        for r in joined:
            assert r.approx_slots is not None and abs(r.approx_slots - r.exact) <= 0.05 * r.exact


def test_approx_distinct_slots_on_many_small_and_one_large_group(spark):
    """Thousands of groups of 10 to 20 slots, and one of 100,000."""
    from adledger.plans.insights import approx_distinct_slots

    day = F.lit("2024-05-01").cast("date").alias("dt")
    small = spark.range(45_000).select(day, (F.col("id") % 3000).alias("project_id"), (F.col("id") * 7919).alias("slot_id"))
    large = spark.range(100_000).select(day, F.lit(-1).alias("project_id"), F.col("id").alias("slot_id"))
    got = {r.project_id: r.approx_slots for r in approx_distinct_slots(small.union(large)).collect()}
    assert abs(got.pop(-1) - 100_000) <= 5_000
    assert len(got) == 3000 and all(abs(n - 15) <= 0.75 for n in got.values())


def test_approx_quantiles_within_one_percent_of_rank(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        approx = {r.report_label: r for r in jobs.approx_impression_quantiles(spark, root).collect()}
        ledger = read_table(spark, root, "ledger").where(
            F.col("impressions").isNotNull() & F.col("media_type").isNotNull())
        groups = ledger.groupBy(report_label("media_type").alias("label")).agg(
            F.sort_array(F.collect_list("impressions")).alias("values")).collect()
        assert set(approx) == {g.label for g in groups}
        for g in groups:
            values, n = g.values, len(g.values)
            got = approx[g.label]
            assert got.rows == n
            for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks, (g.label, q, value)
                assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (g.label, q)
