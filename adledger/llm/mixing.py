"""Mixing sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by weight. A node that cannot use its
share leaves the rest to its siblings, and only what no sibling can use goes
back to the level above. Each leaf then fills its budget from seeded epochs:
whole passes over its documents, then a prefix of one more shuffled pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.llm.frames import settled, small_side, text_of

NONE = "(none)"
OTHERS = "(others)"


def word_count(text: Column) -> Column:
    """Blanks and line breaks in ``text`` plus one: its words, where single blanks part them."""
    blanks = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    return (F.length(text) - F.length(blanks) + 1).cast("long")


def share_budget(nodes: DataFrame, parents: Sequence[str], budget: Column) -> DataFrame:
    """Split each parent's ``budget`` over its nodes by ``weight``, none above its ``capacity``.

    The split raises a common level per unit of weight until the budget is
    spent or all are full. Sorted by capacity per weight, the nodes that fill
    up come first, so that running sums find the level without iterating.
    """
    by_fill = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "node")
    so_far = by_fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*parents)
    left_weight = F.sum("weight").over(whole) - F.col("_weights") + F.col("weight")
    return (
        nodes.withColumn("_budget", budget.cast("double"))
        .withColumn("_used", F.sum("capacity").over(so_far))
        .withColumn("_weights", F.sum("weight").over(so_far))
        .withColumn("_full", F.col("_used") - F.col("capacity")
                    + F.col("capacity") / F.col("weight") * left_weight <= F.col("_budget"))
        .withColumn("_rest", F.col("_budget") - F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(0.0)).over(whole))
        .withColumn("_open", F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(whole))
        .withColumn("budget", F.when(F.col("_full"), F.col("capacity"))
                    .otherwise(F.col("_rest") * F.col("weight") / F.col("_open")))
        .drop("_budget", "_used", "_weights", "_full", "_rest", "_open")
    )


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total: Column, max_epochs: float) -> DataFrame:
    """The token budget of every leaf of the tree; ``supply`` has the levels and ``tokens``."""
    def weight(level: str) -> Column:
        own = weights.get(level, {})
        if not own:
            return F.lit(1.0)
        known = F.create_map(*[F.lit(x) for pair in own.items() for x in pair])
        return F.coalesce(F.try_element_at(known, F.col(level)), F.lit(float(own.get(OTHERS, 1.0)))).cast("double")

    # What lies below a node of weight 0 can't be used, so it is no capacity of the nodes above either.
    for level in levels:
        supply = supply.filter(weight(level) > 0)
    budgets = None
    for depth, level in enumerate(levels):
        path = list(levels[: depth + 1])
        nodes = supply.groupBy(*path).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
        nodes = nodes.withColumn("weight", weight(level)).withColumn("node", F.col(level)).filter("capacity > 0")
        if budgets is None:
            shared = share_budget(nodes.withColumn("_root", F.lit(0)), ["_root"], total)
        else:
            above = budgets.select(*path[:-1], F.col("budget").alias("_above"))
            shared = share_budget(nodes.join(above, path[:-1]), path[:-1], F.col("_above"))
        budgets = shared.select(*path, "budget")
    return budgets


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        total_tokens: int | None = None, max_epochs: float = 4.0, seed: int = 0,
        tokens: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
        slices: int = 12, most_leaves: int = 100_000) -> DataFrame:
    """The documents of a mix, each as often as its leaf's budget asks for, with its ``epoch``.

    ``levels`` names the tree's levels from the top and says how a document's
    node is found; ``weights`` has the weight of nodes by level and name, and 0
    to leave a node out. Nodes without a weight get that of ``OTHERS`` in their level, or 1;
    null values go by the name ``NONE``. ``total_tokens`` is what all
    documents hold unless given. A leaf is used at most ``max_epochs`` times.
    ``tokens`` counts a document's tokens, by default its words.

    The last pass of a leaf takes documents in an order drawn from ``seed``
    until the next would exceed the budget, so a leaf misses its budget by
    less than one document. Null level values form a node of their own; null
    texts count as empty; repeated ids are chosen together. Columns of
    ``docs`` come back as they were, with ``epoch`` added (replacing a column
    of that name). An empty table gives an empty result.
    """
    names = list(levels)
    count = tokens if tokens is not None else word_count(text_of(text_column))
    nodes = {f"_mix_{name}": F.coalesce(column.cast("string"), F.lit(NONE)) for name, column in levels.items()}
    paths = list(nodes)
    marked = docs.drop("epoch").withColumns(nodes)
    counted = settled(marked.select(F.col(id_column).alias("_id"), *paths, count.cast("long").alias("tokens")), "mix_counts")
    supply = settled(counted.groupBy(*paths).agg(F.sum("tokens").alias("tokens")), "mix_supply")

    total = F.lit(total_tokens) if total_tokens is not None else F.col("_all")
    everything = supply.agg(F.sum("tokens").alias("_all")).first()["_all"] or 0
    total = F.lit(float(total_tokens if total_tokens is not None else everything))
    by_level = {f"_mix_{name}": weights.get(name, {}) for name in names}
    budgets = leaf_budgets(supply, paths, by_level, total, max_epochs)
    # The small slack keeps rounding from taking the last document of a full pass.
    passes = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = settled(budgets.join(supply, paths).select(
        *paths, passes.cast("int").alias("_passes"),
        F.greatest(F.lit(0.0), F.col("budget") - passes * F.col("tokens")).alias("_last"),
    ), "mix_leaves")
    leaves = small_side(leaves, most_leaves)

    # The last pass is a prefix by hash. Sums over slices of the hash range find the
    # slice where the budget ends; only documents of that slice are put in order.
    order = F.xxhash64(F.lit(seed), F.col("_passes"), F.col("_id"))
    placed = counted.join(leaves, paths).withColumn("_order", order).withColumn("_slice", F.shiftright("_order", 64 - slices))
    sums = placed.groupBy(*paths, "_slice").agg(F.sum("tokens").alias("_sum"), F.first("_last").alias("_last"))
    before = Window.partitionBy(*paths).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        sums.withColumn("_through", F.sum("_sum").over(before))
        .filter(F.col("_through") > F.col("_last"))
        .groupBy(*paths)
        .agg(F.min(F.struct("_slice", (F.col("_through") - F.col("_sum")).alias("_before"))).alias("_end"))
        .select(*paths, F.col("_end._slice").alias("_slice"), F.col("_end._before").alias("_before"))
    )
    running = Window.partitionBy(*paths).orderBy("_order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        placed.join(small_side(settled(ends, "mix_ends"), most_leaves), [*paths, "_slice"])
        .withColumn("_through", F.col("_before") + F.sum("tokens").over(running))
        .filter(F.col("_through") > F.col("_last"))
        .groupBy(*paths)
        .agg(F.min("_order").alias("_cut"))
    )
    plan = settled(leaves.join(cuts, paths, "left"), "mix_plan")
    chosen = marked.join(small_side(plan, most_leaves), paths)
    draw = F.xxhash64(F.lit(seed), F.col("_passes"), F.col(id_column))
    times = F.col("_passes") + F.when((F.col("_last") > 0) & (F.col("_cut").isNull() | (draw < F.col("_cut"))), 1).otherwise(0)
    return (
        chosen.withColumn("_times", times)
        .filter("_times > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .drop(*paths, "_passes", "_last", "_cut", "_times")
    )
