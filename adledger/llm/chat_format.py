"""Conversations as single training texts, with a mask of what to learn from.

A conversation is a row of blocks, one for each run of turns by the same role:

    <|turn|>user<|text|>first text<|next|>second text<|end|>

Control strings inside texts are broken up by a backslash, which reading the
output back removes, so that no text can pose as a marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.frames import text_of

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

# The places where a control string starts: this template's markers and those
# of other common templates.
_CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with backslashes doubled and one put inside each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` looks at it."""
    return F.transform(F.array(value), use)[0]


def in_parts(items: Column) -> Column:
    """An array cut into consecutive parts, about as many as each has items; none if it is empty."""
    def cut(whole: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(whole))).cast("int")
        return F.when(F.size(whole) > 0, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.greatest(size, F.lit(1))),
            lambda start: F.slice(whole, start, size))).otherwise(F.slice(F.array(whole), 1, 0))

    return _named(items, cut)


def places(lengths: Column) -> Column:
    """Where each of several consecutive pieces begins, from their lengths.

    Adding to an array copies it, so only short ones grow: one for each part.
    """
    def after(state: Column, length: Column) -> Column:
        return F.struct((state["at"] + length).alias("at"), F.concat(state["begins"], F.array(state["at"])).alias("begins"))

    def after_part(state: Column, part: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast("array<int>").alias("begins"))
        return _named(F.aggregate(part, start, after), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["begins"], F.array(done["begins"])).alias("begins")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("begins"))
    return F.aggregate(in_parts(lengths), start, after_part, lambda state: F.flatten(state["begins"]))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` text and its ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are sorted by number, nulls first, then role and text,
    so that repeated turn numbers have one order and repeated rows all stay.
    Null roles and texts count as empty. ``loss_spans`` holds the start and
    length, in code points of ``formatted``, of each text by ``learn_from``.
    An empty table gives an empty result.
    """
    turn = F.struct(F.col("turn"), text_of("role").alias("role"), text_of("text").alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def by_speaker(all_turns: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(all_turns) - 1), lambda i: ~F.get(all_turns, i)["role"].eqNullSafe(
            F.get(all_turns, i - 1)["role"]))
        return _named(starts, lambda firsts: F.transform(firsts, lambda first, k: F.struct(
            F.get(all_turns, first)["role"].alias("role"),
            F.transform(
                F.slice(all_turns, first + 1, F.coalesce(F.get(firsts, k + 1), F.size(all_turns)) - first),
                lambda item: escaped(item["text"])).alias("texts"),
        )))

    blocks = collected.select("conv_id", _named(F.col("turns"), by_speaker).alias("blocks"))

    # Pieces in output order; only texts to learn from are marked.
    def pieces(block: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(block["role"]), F.lit(TEXT))
        last = F.size(block["texts"]) - 1
        return F.transform(block["texts"], lambda text, i: F.struct(
            F.when(i == 0, head).otherwise(F.lit(NEXT)).alias("before"),
            text.alias("text"),
            F.when(i == last, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (block["role"] == learn_from).alias("learn"),
        ))

    parts = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("parts"))
    lengths = F.transform("parts", lambda p: F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"]))
    spans = F.zip_with("parts", places(lengths), lambda part, begins: F.struct(
        part["learn"].alias("learn"), (begins + F.length(part["before"])).alias("start"), F.length(part["text"]).alias("length")))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        sides = F.split(F.replace(block, F.lit(TURN), F.lit("")), r"<\|text\|>")
        return F.transform(F.split(sides[1], r"<\|next\|>"), lambda text: F.struct(
            unescaped(sides[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its spans.

    Finding a place counts characters from the start of a text, so each part of the
    spans takes its own stretch of the text first and looks only there.
    """
    def within(whole: Column, part: Column) -> Column:
        first, last = part[0]["start"], F.element_at(part, -1)
        stretch = F.substring(whole, first + 1, last["start"] + last["length"] - first)
        return _named(stretch, lambda near: F.array_join(F.transform(part, lambda span: unescaped(
            F.substring(near, span["start"] - first + 1, span["length"]))), ""))

    return _named(formatted, lambda whole: F.array_join(F.transform(in_parts(spans), lambda part: within(whole, part)), ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from them."""
    turns = read_turns(F.col("formatted"))
    listing = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = masked_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(listing, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
