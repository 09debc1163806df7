"""Properties that hold for any input: partitioning, row counts, disjointness, first rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from support import normalise

from adledger.operators.frames import first_per_key, join_null_safe
from adledger.plans.backfill import missing_slot_days
from adledger.plans.ledger import apply_corrections, overlay_third_party
from adledger.plans.run import DailyPlan
from adledger.schemas import KEY
from adledger.sources.tables import Inputs


def _plan(spark, root, partitions=None):
    inputs = Inputs(spark, root)
    if partitions:
        inputs = inputs.replace(**{
            name: inputs.table(name).repartition(partitions)
            for name in ("ledger", "delivery_feed", "schedule_history", "schedule_current",
                         "cost_adjustments", "third_party_counts")
        })
    return DailyPlan(inputs, "2024-06-28")


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    one = _plan(spark, odd_dir)
    many = _plan(spark, odd_dir, partitions=7)
    assert normalise(one.enriched.collect()) == normalise(many.enriched.collect())
    assert normalise(one.new_ledger().collect()) == normalise(many.new_ledger().collect())


def test_lookups_keep_the_left_row_count(spark, odd_dir):
    plan = _plan(spark, odd_dir)
    assert plan.enriched.count() == plan.padded.count()
    ledger_rows = plan.ledger.count()
    assert apply_corrections(plan.ledger, plan.corrections).count() == ledger_rows
    assert overlay_third_party(plan.ledger, plan.totals).count() == ledger_rows
    assert plan.new_ledger().count() == plan.appended().count()


def test_missing_slot_days_are_disjoint_from_the_ledger(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    missing = missing_slot_days(inputs.schedule_current, inputs.ledger, "2024-06-28")
    overlap = join_null_safe(missing, inputs.ledger.select(*KEY).distinct(), KEY, "left_semi")
    assert missing.count() > 0 and overlap.count() == 0


ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 2)),
        st.one_of(st.none(), st.integers(0, 2)),
        st.integers(0, 5),
        st.one_of(st.none(), st.text(alphabet="ab", max_size=2)),
    ),
    min_size=0,
    max_size=25,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_first_per_key_matches_a_plain_reading(spark, rows):
    # Sequence numbers are unique, as line numbers are.
    rows = [(k1, k2, i * 10 + s, v) for i, (k1, k2, s, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k1 int, k2 int, seq int, v string")
    got = first_per_key(df, ["k1", "k2"], ["seq"], count_as="n")
    expected = {}
    for k1, k2, seq, v in rows:
        key = (k1, k2)
        best = expected.get(key)
        if best is None or seq < best[0]:
            expected[key] = (seq, v, (best[2] if best else 0) + 1)
        else:
            expected[key] = (best[0], best[1], best[2] + 1)
    want = [(k1, k2, seq, v, n) for (k1, k2), (seq, v, n) in expected.items()]
    assert normalise(got.collect()) == normalise(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_null_safe_join_matches_a_plain_reading(spark, rows):
    left = spark.createDataFrame([(k1, i) for i, (k1, _, _, _) in enumerate(rows)], "k int, a int")
    right_rows = {k2 for _, k2, _, _ in rows}
    right = spark.createDataFrame([(k, f"r{k}") for k in right_rows], "k int, b string")
    got = join_null_safe(left, right, ["k"]).select("k", "a", "b")
    want = [(k1, i, f"r{k1}" if k1 in right_rows else None) for i, (k1, _, _, _) in enumerate(rows)]
    assert normalise(got.collect()) == normalise(want)
    assert join_null_safe(left, right, ["k"], "left_anti").count() == sum(
        1 for k1, _, _, _ in rows if k1 not in right_rows)
