"""Exact duplicates by full content, safe for groups that hold much of the table.

Texts are equal when they are identical after deleting white space. Rows are
combined three times: within each task, within a salt, and over the salts.
Each time the digest only brings rows together; the content itself decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.frames import MOST_BROADCAST_IDS, settled, small_side, text_of

# The white space that never tells two texts apart: [\x20\x09-\x0D].
_IGNORED = " \t\n\x0b\f\r"


def without_spaces(text: Column) -> Column:
    """``text`` with every ignored white-space character deleted."""
    for character in _IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     salts: int = 16, digest=sha256) -> DataFrame:
    """One row per document with the document that stays for its text.

    Of equal texts, the one with the most code points in its original text
    stays, then the smallest id. Returns the id column, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space). A null text counts as empty, and all empty texts are equal. Other
    columns of ``docs`` are ignored, whatever their names; an empty table
    gives an empty result. Rows that repeat an id are counted one by one and
    share the same outcome.

    ``digest`` maps content to a key; any function will do, as texts with
    the same key are still told apart.
    """
    content = without_spaces(text_of(text_column))
    rows = docs.select(
        F.col(id_column).cast("long").alias("_id"),
        F.length(text_of(text_column)).alias("_points"),
        content.alias("_content"),
    ).withColumn("_key", digest(F.col("_content")))

    # Longest text first, then smallest id, as one number: an aggregate of plain
    # numbers is combined in a hash table, one of structs would sort the texts.
    above_ids = F.lit("10000000000000000000").cast("decimal(20,0)")
    span = F.lit("100000000000000000000").cast("decimal(21,0)")
    rank = F.col("_points").cast("decimal(10,0)") * span + (above_ids - F.col("_id").cast("decimal(20,0)"))
    best = F.max("_rank").alias("_rank")
    in_salts = (
        rows.withColumn("_rank", rank.cast("decimal(38,0)"))
        .withColumn("_salt", F.spark_partition_id() % salts)
        .groupBy("_key", "_salt", "_content")
        .agg(best, F.count(F.lit(1)).alias("_n"))
    )
    winners = in_salts.groupBy("_key", "_content").agg(best, F.sum("_n").alias("group_size"))
    keep_id = (above_ids - F.col("_rank") % span).cast("long")
    groups = settled(
        winners.select("_key", keep_id.alias("keep_id"), "group_size"),
        "exact_dedup_groups",
    )

    shared = groups.groupBy("_key").count().filter("count > 1").select("_key")
    sha = F.col("_key") if digest is sha256 else F.sha2("_content", 256)
    members = rows.select("_id", "_key", "_content", sha.alias("_sha"))
    if shared.isEmpty():
        found = members.drop("_content").join(groups, "_key")
    else:  # different texts with one key: match on the texts themselves
        full = winners.select("_key", "_content", keep_id.alias("keep_id"), "group_size")
        found = members.join(full, ["_key", "_content"])
    return found.select(
        F.col("_id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("_id") == F.col("keep_id")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document for each distinct text, all columns kept."""
    dropped = exact_duplicates(docs, id_column, text_column).filter(~F.col("kept")).select(id_column)
    dropped = settled(dropped.distinct(), "exact_dedup_dropped")
    return docs.join(small_side(dropped, MOST_BROADCAST_IDS), id_column, "left_anti")
