"""Budget cuts against the best plan that could keep parts of bookings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from adledger import jobs
from adledger.plans.budget import budget_cut_plan

BOOKED = "dt date, project_id long, slot_id long, planned_cost decimal(18,2), est_impressions double"


def best_with_parts(bookings, budget):
    best = Fraction(0)
    for cost, impressions in sorted(bookings, key=lambda b: b[1] / b[0], reverse=True):
        part = min(Fraction(1), budget / cost)
        best, budget = best + part * impressions, budget - part * cost
    return best


def check(rows, cut):
    projects = defaultdict(list)
    for row in rows:
        projects[row.project_id].append((Fraction(row.planned_cost), Fraction(row.est_impressions), row.kept))
    for bookings in projects.values():
        budget = (1 - Fraction(cut)) * sum(cost for cost, _, _ in bookings)
        assert sum(cost for cost, _, kept in bookings if kept) <= budget
        lost = best_with_parts([b[:2] for b in bookings], budget) - sum(impressions for _, impressions, kept in bookings if kept)
        assert lost <= max(impressions for _, impressions, _ in bookings)


def test_little_delivery_is_lost_and_no_budget_is_passed(spark):
    chance = random.Random(5)
    rows = [(dt.date(2024, 2, 1 + i % 28), i % 4, i, Decimal(chance.randint(1, 9_999)) / 100, float(chance.choice([0, 10, chance.randint(0, 9_999)])))
            for i in range(600)]
    rows += [(dt.date(2024, 2, 1), 9, 1, Decimal("5.00"), 7.0)]  # a single booking never fits
    rows += [(dt.date(2024, 2, day), 10, 1, Decimal("0.10"), 3.0) for day in range(1, 11)]  # exactly eight of ten equal ones fit
    plan = budget_cut_plan(spark.createDataFrame(rows, BOOKED), "2024-01-31", Decimal("0.2")).collect()
    assert len(plan) == len(rows)
    check(plan, Decimal("0.2"))
    assert [r.kept for r in plan if r.project_id == 9] == [False]
    assert {r.dt.day for r in plan if r.project_id == 10 and r.kept} == set(range(1, 9))
    again = budget_cut_plan(spark.createDataFrame(rows[::-1], BOOKED).repartition(5), "2024-01-31", Decimal("0.2")).collect()
    assert set(again) == set(plan)


def test_bookings_outside_the_plan(spark):
    day = dt.date(2024, 2, 1)
    rows = [(dt.date(2024, 1, 31), 1, 1, Decimal(1), 1.0), (day, 1, None, Decimal(1), 1.0), (None, 1, 1, Decimal(1), 1.0), (day, 1, 1, None, 1.0),
            (day, 1, 2, Decimal(0), 1.0), (day, 1, 3, Decimal(1), None), (day, 1, 4, Decimal(1), -1.0), (day, 1, 5, Decimal(1), float("nan"))]
    assert budget_cut_plan(spark.createDataFrame(rows, BOOKED), "2024-01-31", Decimal("0.2")).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_the_plan_for_the_given_bookings(spark, request, tables):
    plan = jobs.budget_cut_plan(spark, request.getfixturevalue(tables)).collect()
    assert plan
    assert len({(r.dt, r.project_id, r.slot_id) for r in plan}) == len(plan)
    check(plan, Decimal("0.2"))
