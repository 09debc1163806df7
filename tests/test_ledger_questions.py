"""As-of joins, level shifts, audit samples, spellings and repairs against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from adledger.operators.asof import join_latest_earlier
from adledger.plans.audit import audit_sample
from adledger.plans.enrich import enrich_feed
from adledger.plans.flights import flight_returns
from adledger.plans.repair import repair_ledger
from adledger.plans.report import report_rollup
from adledger.plans.schedule import land_schedules
from adledger.plans.shifts import best_cuts, slot_level_shifts
from adledger.plans.spellings import media_spelling_fixes, plain_form
from adledger.schemas import DELIVERY_FEED, LEDGER, TABLES

D = dt.date


def _rows(spark, schema, *rows):
    """Rows given as dictionaries; missing columns are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_latest_earlier_equals_a_nested_loop(spark):
    draw = random.Random(1)
    rows = [(draw.choice([1, 2, None]), draw.choice([*range(12), None]), i) for i in range(80)]
    events = [(k, at, f"{k}-{at}") for k in (1, 3) for at in (2, 5, 9)] + [(None, 1, "x"), (2, None, "y")]
    got = join_latest_earlier(spark.createDataFrame(rows, "k int, t int, i int"), spark.createDataFrame(events, "k int, s int, name string"), ["k"], "t", "s")
    want = []
    for k, t, i in rows:
        before = [e for e in events if None not in (k, t, e[1]) and e[0] == k and e[1] <= t]
        want.append((k, t, i, *(max(before, key=lambda e: e[1])[1:] if before else (None, None))))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_free_delivery_counts_for_the_flight_before_it(spark):
    ledger = _rows(spark, LEDGER, *[
        {"dt": D(2024, 1, day), "project_id": 1, "slot_id": 1, "impressions": n}
        for day, n in [(1, 7), (2, 10), (2, 30), (3, 5), (4, 0), (5, 2), (8, 1), (9, None)]])
    booked = spark.createDataFrame(
        [(D(2024, 1, 2), 1, 1, Decimal("1.50")), (D(2024, 1, 3), 1, 1, None), (D(2024, 1, 8), 1, 1, None), (D(2024, 1, 8), 2, 1, Decimal(4))],
        "dt date, project_id long, slot_id long, actual_cost decimal(18,2)")
    flights = spark.createDataFrame(
        [(1, 1, D(2024, 1, 2), D(2024, 1, 3)), (1, 1, D(2024, 1, 8), D(2024, 1, 8)), (2, 1, D(2024, 1, 8), D(2024, 1, 8))],
        "project_id long, slot_id long, start_dt date, end_dt date")
    rows = {(r.project_id, r.start_dt and r.start_dt.day): tuple(r)[4:] for r in flight_returns(ledger, flights, booked).collect()}
    assert rows == {
        (1, None): (0, 7, 1, None), (1, 2): (35, 2, 1, Decimal("1.50")), (1, 8): (1, 0, 0, Decimal(0)), (2, 8): (0, 0, 0, Decimal(4))}


def test_cuts_have_the_least_cost_of_all(spark):
    draw = np.random.default_rng(2)
    for levels in ([0, 0, 0], [0, 4, 0], [1, 3, 3], [2, 2, 9]):
        x = np.concatenate([draw.normal(level, 0.4, 4) for level in levels])

        def cost(cuts, x=x):
            ends = [0, *cuts, len(x)]
            return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(ends)) + 3 * len(cuts)

        ways = [c for n in range(4) for c in itertools.combinations(range(1, len(x)), n) if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, len(x)]))]
        assert tuple(best_cuts(x, 3, 3.0)) == min(ways, key=lambda c: (round(cost(c), 9), len(c), c))
    days = [{"dt": D(2024, 1, 1) + dt.timedelta(i), "project_id": p, "slot_id": s, "impressions": n}
            for i in range(20) for p, s, n in [(1, 1, 100 if i < 12 else 5000), (1, 2, 50), (2, 2, 70), (None, 1, 9)]]
    (row,) = slot_level_shifts(_rows(spark, LEDGER, *days, *days)).collect()
    assert (row.slot_id, row.dt, round(row.level_before), round(row.level_after)) == (1, D(2024, 1, 13), 100, 5000)


def test_audit_samples_have_their_size_and_weights(spark):
    costs = [100, 100, *range(1, 40), 7, 7]
    ledger = _rows(spark, LEDGER, *[{"dt": D(2024, 1, 1), "slot_id": i // 2, "actual_cost": Decimal(c)} for i, c in enumerate(costs)],
                   {"dt": D(2024, 1, 1), "actual_cost": Decimal(0)}, {"dt": D(2024, 1, 1)}).cache()
    drawn, seeds = Counter(), 40
    for seed in range(seeds):
        rows = audit_sample(ledger, 12, seed).collect()
        assert len(rows) == 12
        assert abs(sum(float(r.actual_cost) / r.probability for r in rows) - sum(costs)) < 1e-6
        assert sum(r.probability == 1 for r in rows) == 2 == sum(r.actual_cost == 100 for r in rows)
        drawn.update(r.actual_cost > 20 for r in rows if r.probability < 1)
    assert sorted(map(repr, audit_sample(ledger.repartition(5), 12, seeds - 1).collect())) == sorted(map(repr, rows))
    large = sum(c for c in costs if 20 < c < 100) / sum(c for c in costs if c < 100)
    assert abs(drawn[True] / (10 * seeds) - large) < 0.08
    assert audit_sample(ledger, 500).agg(F.count("*"), F.min("probability")).first() == (len(costs), 1.0)
    assert audit_sample(ledger.limit(0)).count() == 0


def test_spelling_fixes_match_a_comparison_of_all_pairs(spark):
    labels = {"无线端-横幅": 400, "无线端－横幅": 3, "无线端-横 幅": 2, "无线横幅": 5, "PC端-横幅": 90, "pc端-横": 4, "横": 1, "": 2, "ab": 20, "ax": 400}

    def edits(a: str, b: str) -> int:
        if not a or not b:
            return len(a) + len(b)
        return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))

    want = {}
    for text, n in labels.items():
        near = [(-m, other) for other, m in labels.items() if other != text and m >= 20 * n and edits(plain_form(text), plain_form(other)) <= 1]
        if near:
            want[text] = min(near)[1]
    got = media_spelling_fixes(spark.createDataFrame(list(labels.items()), "media_type string, rows long")).collect()
    assert {r.media_type: r.suggestion for r in got} == want and len(want) >= 4
    assert {r.media_type: r.label_changes for r in got}["无线端－横幅"]


def test_repair_keeps_one_row_with_the_numbers_sent_last(spark):
    key = {"dt": D(2024, 1, 1), "project_id": 1, "slot_id": 1}
    ledger = _rows(spark, LEDGER, {**key, "impressions": 5, "media_type": "a"}, {**key, "impressions": 9, "clicks": 1, "media_type": "b"}, key,
                   {**key, "slot_id": None, "impressions": 5}, {**key, "slot_id": None, "impressions": 5}, {**key, "slot_id": 2, "impressions": 4})
    at = dt.datetime(2024, 1, 2)
    line = {**key, "file_name": "f", "pushed_at": at, "line_no": 1, "impressions": 7, "clicks": 2}
    feed = _rows(spark, DELIVERY_FEED, line, {**line, "line_no": 2, "impressions": 3}, {**line, "line_no": 3, "clicks": None},
                 {**line, "line_no": 4, "pushed_at": at - dt.timedelta(1)}, {**line, "line_no": 5, "slot_id": 3})
    rows = repair_ledger(ledger, feed).collect()
    assert sorted((r.slot_id or 0, r.impressions, r.clicks, r.media_type) for r in rows if r.kept) == [
        (0, 5, None, None), (0, 5, None, None), (1, 3, 2, "b"), (2, 4, None, None)]
    assert sorted(str(r.impressions) for r in rows if not r.kept) == ["5", "None"]
    again = repair_ledger(repair_ledger(ledger, feed).where("kept").drop("kept"), feed).collect()
    assert sorted(map(repr, again)) == sorted(repr(r) for r in rows if r.kept)


def test_subtotals_differ_from_groups_of_nulls(spark):
    rows = [{"dt": D(2024, 1, 5), "project_id": 1, "slot_id": 1, "media_type": None, "impressions": 2},
            {"dt": D(2024, 1, 6), "project_id": 1, "slot_id": 1, "media_type": "a", "impressions": None},
            {"dt": D(2024, 2, 6), "project_id": 2, "slot_id": 1, "media_type": "a", "impressions": 3},
            {"dt": D(2024, 2, 6), "project_id": 2, "slot_id": None, "media_type": "a", "impressions": 3}]
    got = report_rollup(_rows(spark, LEDGER, *rows)).collect()
    levels = Counter(r.level for r in got)
    assert levels == {"all": 1, "project_id": 2, "media_type": 2, "month": 2, "project_id+media_type": 3, "project_id+month": 2,
                      "media_type+month": 3, "project_id+media_type+month": 3}
    assert all(sum(r.rows for r in got if r.level == level) == 4 for level in levels)
    by_media = {r.media_type: (r.rows, r.slots, r.impressions) for r in got if r.level == "media_type"}
    assert by_media == {None: (1, 1, 2), "a": (3, 1, 6)}
    assert [(r.rows, r.slots, r.impressions) for r in got if r.level == "all"] == [(4, 1, 8)]
    assert report_rollup(_rows(spark, LEDGER)).count() == 0


def test_only_bookings_of_the_rows_own_slot_days_are_sorted_for_exact_matches(spark):
    booked = [(1, "2024-06-01", 7, 1), (2, "2024-06-02", 7, 2), (3, "2024-06-02", None, 3), (4, "2024-06-01", None, 4)]
    history = _rows(spark, TABLES["schedule_history"], *[
        {"line_no": n, "dt_text": day, "project_id": 5, "slot_id": slot, "planned_cost": Decimal(cost)} for n, day, slot, cost in booked])
    padded = spark.createDataFrame(
        [(D(2024, 6, 1), 5, 7, 10, 1, True, 1), (D(2024, 6, 2), 5, None, 20, 2, True, 2), (D(2024, 6, 3), 5, 7, 30, 3, True, 3)],
        "dt date, project_id long, slot_id long, impressions long, clicks long, from_feed boolean, line_no long")
    enriched = enrich_feed(padded, land_schedules(history, history.limit(0)))
    assert {(r.line_no, r.matched, r.planned_cost) for r in enriched.collect()} == {(1, "exact", 1), (2, "exact", 3), (3, "fallback", 0)}
    plan = enriched._jdf.queryExecution().optimizedPlan().toString()
    assert any("LeftSemi" in line and "dt" in line and "slot_id" in line for line in plan.splitlines())
