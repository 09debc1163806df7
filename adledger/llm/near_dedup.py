"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch takes the few smallest hashes among a text's runs of five words, a
repeated run counting as new each time, and keeps them in text order. Equal
sketches are likely only between texts that an edit or two sets apart. Every
candidate pair is then aligned: its similarity is the number of runs that
both texts have in the same order, out of all runs in either.

Sketches find most groups at little cost. What they leave apart is settled
exactly: similar texts always share one of their rarest runs, so all pairs
from different groups that share one are looked at.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.components import connected_components
from adledger.llm.frames import MOST_BROADCAST_IDS, settled, small_side, text_of
from adledger.llm.hashing import Substrings, batches_of, mixed
from adledger.llm.word_windows import packs, unpacked

RUN = 5
SIMILARITY = 0.8
SKETCHES = 16
PER_SKETCH = 3

# Texts with a similarity of 0.8 agree on half of their sketches. Pairs below this are left to the exact search.
LEAST_AGREEING = 3
SKETCH_TURNS = 1

# Numbers of 64 bits that hold a text's bitmap.
BITMAP = 16
# The runs of all texts are counted by hash in so many counters, which are added up in parts.
COUNTERS = 2**22
COUNTER_PARTS = 64
# About so many rare runs are compared at once to find those that several texts have.
RUNS_PER_ROUTE = 500_000

_WORDS = re.compile(r"\w+").findall
_LARGEST = np.uint64(2**64 - 1)


def words_of(text: str) -> list[str]:
    """The lower-case words of ``text``, without punctuation."""
    return _WORDS(text.lower())


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of texts given as words parted by single blanks, as hashes in text order, and the text each is from."""
    content = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends = np.flatnonzero(content == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = Substrings(content)(starts, ends)
    lengths = np.array([text.count(b" ") + 1 for text in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    if len(words) < RUN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words) - RUN + 1
    runs = np.zeros(last, np.uint64)
    for i in range(RUN):
        runs = mixed(runs + words[i : i + last])
    inside = owner[:last] == owner[RUN - 1 :]
    return runs[inside], owner[:last][inside]


def run_items(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Runs told apart by occurrence: a run's second one in a text is another item than its first."""
    own = runs ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    fresh = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    place = np.arange(len(own))
    times = np.empty(len(own), np.uint64)
    times[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mixed(runs + times * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(items: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The sketches of each text that has runs, one row a text."""
    begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    sizes = np.diff(np.append(begins, len(owner)))
    sketches = np.zeros((len(begins), SKETCHES), np.uint64)
    factors = np.random.default_rng(11).integers(0, 2**62, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for j, factor in enumerate(factors):
        drawn = items * factor
        chosen = []
        for _ in range(PER_SKETCH):
            least = np.minimum.reduceat(drawn, begins)
            at = np.flatnonzero(drawn == np.repeat(least, sizes))
            at = at[np.searchsorted(at, begins)]  # one for each text, also where a short one has run out
            drawn[at] = _LARGEST
            chosen.append(at)
        sketch = np.full(len(begins), j, np.uint64)
        for at in np.sort(np.array(chosen), axis=0):
            sketch = mixed(sketch * np.uint64(3) + items[at])
        sketches[:, j] = sketch
    return sketches.view(np.int64)


def rarest_runs(items: np.ndarray, owner: np.ndarray, often: np.ndarray) -> list[np.ndarray]:
    """So many of each text's rarest runs that every text with a similarity of 0.8 shares one of them.

    A text may lack a fifth of another's runs, so one more than a fifth can't all be
    lacking. This holds for any order that is the same for all texts; rare runs
    first keeps texts apart that only share what many have. ``often`` tells how
    frequent each item's run is.
    """
    ordered = items[np.lexsort((items, often, owner))].view(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    sizes = np.diff(np.append(begins, len(owner)))
    wanted = sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(int) + 1
    return [ordered[start : start + n] for start, n in zip(begins, wanted, strict=True)]


def bitmaps(items: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A bitmap of each text that has runs, in which each run turns one bit over.

    Two bitmaps differ in at most as many bits as there are runs in only one of the texts.
    """
    width = 64 * BITMAP
    text = np.cumsum(np.concatenate([[0], owner[1:] != owner[:-1]]))
    at, times = np.unique(text * width + (items % np.uint64(width)).astype(np.int64), return_counts=True)
    at = at[times % 2 == 1]
    out = np.zeros((text[-1] + 1) * BITMAP, np.uint64)
    np.bitwise_or.at(out, at // 64, np.uint64(1) << (at % 64).astype(np.uint64))
    return out.view(np.int64).reshape(-1, BITMAP)


def runs_in_common(a: list, b: list, band: int) -> int:
    """The longest common subsequence of ``a`` and ``b`` with places at most ``band`` apart.

    Each row of the alignment is one whole number: a bit for each place of
    ``a``, cleared where the subsequence grows.
    """
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, window = full, (1 << (2 * band + 1)) - 1
    for j, item in enumerate(b):
        if item in places:
            reach = window << (j - band) if j >= band else window >> (band - j)
            match = row & places[item] & reach
            row = ((row + match) | (row - match)) & full
    return head + tail + len(a) - row.bit_count()


def similarity(a: str, b: str) -> float:
    """Runs of five words in common and in the same order, out of all runs of both; 0 if below 0.8."""
    left, right = words_of(a), words_of(b)
    if min(len(left), len(right)) < RUN:
        return float(left == right)
    x = list(zip(*[left[i:] for i in range(RUN)], strict=False))
    y = list(zip(*[right[i:] for i in range(RUN)], strict=False))
    both = len(x) + len(y)
    needed = SIMILARITY / (1 + SIMILARITY) * both
    known = set(x)
    if min(len(x), len(y)) < needed - 1e-9 or sum(map(known.__contains__, y)) < needed - 1e-9:
        return 0.0
    # Texts this similar lack so few runs that their places can't drift further apart.
    common = runs_in_common(x, y, band=int(both - 2 * needed) + 1)
    return common / (both - common) if common >= needed - 1e-9 else 0.0


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its ``group_id``, the smallest id among its near-duplicates.

    Documents belong together if a chain of pairs with a similarity of at
    least 0.8 joins them; ``kept`` marks the one whose id is ``group_id``. Texts with
    the same words are one text from the start, so copies cost nothing
    more. Texts without a word belong together only if identical, nulls
    counting as empty. Other columns are ignored; an empty table gives an
    empty result.

    Texts with an equal sketch share a bucket, and all of them are compared to
    two of it, not to each other. One of the two has the most in common with
    other texts, as the original has among its edited copies, so that a large
    family is one group from then on. Then all pairs that are still in different groups and
    can be similar by their rarest runs, lengths and bitmaps are aligned, so
    that no pair is missed.
    """
    counters = _run_counters(docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = [text.encode() for text in batch["text"]]
            for start, end in batches_of(contents):
                plain = [" ".join(words_of(text)).encode() for text in batch["text"].iloc[start:end]]
                keys = [hashlib.blake2b(p or b"\0" + t, digest_size=16).digest() for p, t in zip(plain, contents[start:end], strict=True)]
                runs, owner = word_runs(plain)
                items = run_items(runs, owner) if len(runs) else runs
                found: dict[str, list] = {name: [None] * len(plain) for name in ("sketches", "rarest", "bitmap")}
                made = (order_sketches(items, owner), rarest_runs(items, owner, counters.value[runs % COUNTERS]), bitmaps(items, owner)) if len(items) else ([],) * 3
                for i, *values in zip(np.unique(owner), *made, strict=True):
                    for name, value in zip(found, values, strict=True):
                        found[name][i] = value
                sizes = [text.count(b" ") + 2 - RUN for text in plain]
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].to_numpy(), "key": keys, "runs": sizes, **found})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    sketched = settled(texts.mapInPandas(sketch, "id long, key binary, runs long, sketches array<long>, rarest array<long>, bitmap array<long>"), "near_dedup_sketches")
    first = sketched.groupBy("key").agg(F.min("id").alias("first"))
    members = settled(sketched.join(first, "key").select(
        "id", "first", "runs", F.when(F.col("id") == F.col("first"), F.col("sketches")).alias("sketches")), "near_dedup_members")
    sketches = members.filter("sketches is not null").dropDuplicates(["id"]).select("id", F.posexplode("sketches").alias("place", "sketch"))
    shared = sketches.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    with_partner = sketches.join(shared, "sketch").groupBy("id").agg(
        F.collect_list(F.struct("place", "sketch")).alias("shared"), F.sum("n").alias("company"))
    marks = F.transform("sketches", lambda s: s.bitwiseAND(0x7FFF).cast("short")).alias("marks")
    # Texts that agree with no other on enough sketches wait for the exact search.
    compared = settled(
        with_partner.filter(F.size("shared") >= LEAST_AGREEING)
        .join(members.filter("sketches is not null").dropDuplicates(["id"]).select("id", "runs", marks), "id"), "near_dedup_compared")
    wanted = small_side(compared.select("id"), MOST_BROADCAST_IDS)
    compared_texts = settled(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]), "near_dedup_texts")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [similarity(a, b) >= SIMILARITY for a, b in zip(batch["text_a"], batch["text_b"], strict=True)]
            yield batch.loc[:, ["a", "b"]].assign(alike=np.array(alike, bool))

    tried, labels = None, None
    for turn in range(SKETCH_TURNS):
        pairs = _candidates(compared, labels, turn)
        if tried is not None:
            pairs = pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        # A head has many pairs, a member few: the join by member comes last and spreads the work.
        with_texts = (
            pairs.join(compared_texts.select(F.col("id").alias("head"), F.col("text").alias("text_a")), "head")
            .join(compared_texts.select(F.col("id").alias("member"), F.col("text").alias("text_b")), "member")
        )
        checked = settled(with_texts.mapInPandas(align, "a long, b long, alike boolean"), "near_dedup_pairs")
        tried = checked if tried is None else tried.union(checked)
        new = checked.filter("alike")
        if not new.isEmpty():
            labels = connected_components(new, labels)

    heads = first.select(F.col("first").alias("id"), "key", F.col("first").alias("label"))
    if labels is not None:
        heads = heads.drop("label").join(labels, "id", "left").select("id", "key", F.coalesce("label", "id").alias("label"))
    left = settled(_pairs_left(sketched.filter("rarest is not null"), heads), "near_dedup_left")
    if tried is not None:
        left = left.join(tried.select("a", "b"), ["a", "b"], "left_anti")
    ids = settled(left.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near_dedup_left_ids")
    left_texts = settled(texts.join(small_side(ids, MOST_BROADCAST_IDS), "id", "left_semi").dropDuplicates(["id"]), "near_dedup_left_texts")
    with_texts = (
        left.join(left_texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(left_texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    )
    new = settled(with_texts.mapInPandas(align, "a long, b long, alike boolean").filter("alike"), "near_dedup_pairs")
    if not new.isEmpty():
        labels = connected_components(new, labels)

    if labels is None:
        grouped = members.withColumn("group_id", F.col("first"))
    else:
        grouped = members.join(labels.select(F.col("id").alias("first"), "label"), "first", "left").withColumn(
            "group_id", F.coalesce("label", "first"))
    return grouped.select(F.col("id").alias(id_column), "group_id", (F.col("id") == F.col("group_id")).alias("kept"))


def _run_counters(texts: DataFrame) -> Broadcast:
    """How frequent runs are in all ``texts``, as a level for each remainder of their hashes.

    Eight levels double the count. Runs with the same remainder share a
    counter, so its size is fixed while every run of every text counts.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            plain = [" ".join(words_of(text)).encode() for text in batch["text"]]
            for start, end in batches_of(plain):
                np.add.at(counters, (word_runs(plain[start:end])[0] % COUNTERS).astype(np.int64), np.uint32(1))
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counters, COUNTER_PARTS)]
        yield pd.DataFrame({"part": np.arange(COUNTER_PARTS), "counters": parts})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNTERS // COUNTER_PARTS, np.int64)
        for part in group["counters"]:
            total += np.frombuffer(zlib.decompress(part), np.uint32)
        return pd.DataFrame({"part": group["part"].iloc[:1], "levels": [np.rint(8 * np.log2(1 + total)).astype(np.uint16).tobytes()]})

    counted = texts.select("text").mapInPandas(count, "part long, counters binary").groupBy("part").applyInPandas(add, "part long, levels binary")
    levels = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.uint16)
    for row in settled(counted, "near_dedup_counters").collect():
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint16)
    return texts.sparkSession.sparkContext.broadcast(levels.ravel())


def _pairs_left(texts: DataFrame, heads: DataFrame | None) -> DataFrame:
    """All pairs from different groups that may have a similarity of 0.8, as ``a`` < ``b``.

    ``heads`` names the texts to look at by ``id`` and ``key``, and the group of each as
    ``label``. Without it all are looked at, each as a group of its own.
    """
    texts = texts.withColumn("group", F.col("id")) if heads is None else texts.join(heads.withColumnRenamed("label", "group"), ["id", "key"])
    bits = [F.col("bitmap")[i].alias(f"bits{i}") for i in range(BITMAP)]
    # The run before is the last one that other groups have too.
    before = F.lag("item").over(Window.partitionBy("id").orderBy("place")).alias("before")
    shared = settled(_shared_runs(texts).select("*", before).join(texts.select("id", "runs", *bits), "id"), "near_dedup_shared")
    x, y = shared.alias("x"), shared.alias("y")
    both = F.col("x.runs") + F.col("y.runs")
    needed = SIMILARITY / (1 + SIMILARITY) * both - 1e-6
    # Before the first run that both share, none is in common.
    most = F.least(F.col("x.runs") - F.col("x.place"), F.col("y.runs") - F.col("y.place"))
    apart = sum((F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}"))) for i in range(BITMAP)), F.lit(0))
    # A pair that shares the run before as well has been found by that one.
    fresh = F.coalesce(F.col("x.before") != F.col("y.before"), F.lit(True))
    near = (F.col("x.item") == F.col("y.item")) & (F.col("x.group") < F.col("y.group")) & fresh & (most >= needed) & (both - apart >= 2 * needed)
    return x.join(y, near).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _shared_runs(texts: DataFrame) -> DataFrame:
    """Those of the ``rarest`` runs that texts of different groups have, as ``item``, with the ``id`` and ``group`` of each text and the ``place`` there.

    Most runs are in one text only. They are sent packed, and once, to be told apart from the others.
    """
    total = texts.agg(F.sum(F.col("runs") * (1 - SIMILARITY) + 1)).first()[0] or 0
    routes = np.uint64(1 + int(total) // RUNS_PER_ROUTE)

    def columns(batch: pd.DataFrame) -> tuple[str, list[np.ndarray], np.ndarray]:
        sizes = batch["rarest"].map(len).to_numpy()
        items = np.concatenate(batch["rarest"].to_list()).view(np.uint64)
        ids, groups = (np.repeat(batch[name].to_numpy(np.int64), sizes) for name in ("id", "group"))
        places = np.arange(len(items)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Most texts are their own group, and zeros take no room.
        return "", [ids.view(np.uint64), places.view(np.uint64), (ids - groups).view(np.uint64), items], (mixed(items) % routes).astype(np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, made in packs(columns(batch) for batch in batches if len(batch)):
            yield made

    def between_groups(group: pd.DataFrame) -> pd.DataFrame:
        ids, places, apart, items = (column.view(np.int64) for column in unpacked(group["packed"], 4)[0])
        groups = ids - apart
        order = np.lexsort((groups, items))
        at = np.flatnonzero(np.concatenate([[True], items[order][1:] != items[order][:-1]]))
        last = np.append(at[1:], len(order)) - 1
        differ = groups[order[at]] != groups[order[last]]
        kept = order[np.repeat(differ, last - at + 1)]
        return pd.DataFrame({"id": ids[kept], "group": groups[kept], "place": places[kept], "item": items[kept]})

    dealt = texts.select("id", "group", "rarest").mapInPandas(deal, "route long, packed binary")
    return dealt.groupBy("route").applyInPandas(between_groups, "id long, group long, place long, item long")


def _candidates(compared: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Pairs of each bucket's members with two of them from other groups: one drawn anew each turn, one with the most company.

    A bucket of turn 0 has one equal sketch, one of turn ``t`` two, in places
    that are ``2 * t - 1`` or ``2 * t`` apart, counted around the end.
    """
    rows = compared.withColumn("group", F.col("id"))
    if labels is not None:
        rows = compared.join(labels, "id", "left").select(*compared.columns, F.coalesce("label", "id").alias("group"))

    def with_others(x):
        others = F.filter("shared", lambda y: F.pmod(y["place"] - x["place"], F.lit(SKETCHES)).between(2 * turn - 1, 2 * turn))
        return F.transform(others, lambda y: F.xxhash64(x["sketch"], y["sketch"]))

    rows = rows.select("id", "group", "runs", "marks", "company", F.explode(F.flatten(F.transform("shared", with_others))).alias("bucket"))
    drawn, central = (F.struct(by.alias("by"), "id", "group", "runs", "marks") for by in (F.xxhash64(F.lit(turn), F.col("id")), F.col("company")))
    heads = rows.groupBy("bucket").agg(F.min(drawn).alias("low"), F.max(central).alias("high"), F.min("group").alias("g"), F.max("group").alias("h"))
    heads = heads.filter("g <> h").select("bucket", F.explode(F.array("low", "high")).alias("head"))
    agreeing = F.aggregate(F.zip_with("marks", "head.marks", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same)
    pairs = rows.join(heads, "bucket").filter(
        (F.col("group") != F.col("head.group"))
        & (F.least("runs", "head.runs") >= F.greatest("runs", "head.runs") * (SIMILARITY - 1e-9))
        & (agreeing >= LEAST_AGREEING))
    return (
        pairs.groupBy(F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b"))
        .agg(F.max("head.id").alias("head"))
        .withColumn("member", F.when(F.col("head") == F.col("a"), F.col("b")).otherwise(F.col("a")))
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    dropped = settled(near_duplicates(docs, id_column, text_column).filter("not kept").select(id_column).distinct(), "near_dedup_dropped")
    return docs.join(small_side(dropped, MOST_BROADCAST_IDS), id_column, "left_anti")
