"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.frames import settled


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The smallest id that each id in ``links`` (``a``, ``b``) is connected to, as ``id`` and ``label``.

    ``known`` holds the labels from earlier links. Their components count as
    single ids then, so that only the new links are followed.

    Each pass gives an id the smallest label among its neighbours and then
    the label of that label, so that long chains shorten quickly. Labels stay
    in tables of the shared folder. No links give an empty result.
    """
    if known is not None:
        of_a = known.select(F.col("id").alias("a"), F.col("label").alias("label_a"))
        of_b = known.select(F.col("id").alias("b"), F.col("label").alias("label_b"))
        between = links.join(of_a, "a", "left").join(of_b, "b", "left").select(
            F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b"))
        tops = connected_components(between).select(F.col("id").alias("label"), F.col("label").alias("top"))
        fresh = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(known, "id", "left_anti")
        own = known.union(fresh.select("id", F.col("id").alias("label")))
        return settled(own.join(tops, "label", "left").select("id", F.coalesce("top", "label").alias("label")), "components")

    both = settled(
        links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "components_links")
    labels = settled(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("label")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        least = labels.join(near, "id").select("id", F.least("label", "near").alias("least"), "label")
        above = labels.select(F.col("id").alias("least"), F.col("label").alias("above"))
        moved = settled(
            least.join(above, "least").select("id", F.least("least", "above").alias("label"), F.col("label").alias("old")),
            "components")
        labels = moved.select("id", "label")
        if moved.filter("label <> old").isEmpty():
            return labels
