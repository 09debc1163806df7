"""Long strings that occur more than once in a corpus, removed by suffix ranks.

The question is which suffixes, cut to ``LENGTH`` bytes, are equal to another.
Sorting all suffixes of a corpus is out of reach, so they are sorted into
buckets, and long ties are settled by ranks computed beforehand for a sparse
sample of positions, the cover: two equal strings always hold a sampled
position at the same place. Here the text itself picks the sample (the
smallest hash of ``CORE`` bytes in each window), which keeps it an order of
magnitude sparser than one that is fixed by position.

1. Sampled positions are ranked by their core. A window whose core occurs once
   in the corpus can't repeat, and is not looked at again.
2. All windows of a sampled position are judged at once where the whole stretch
   they cover has an equal.
3. The others go to buckets by the rank of the ``LENGTH - STEP + 1`` bytes that
   windows with nearby starts share. Inside a bucket only the few bytes before
   and after that core remain to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.frames import MOST_BROADCAST_IDS, settled, small_side, text_of
from adledger.llm.hashing import Substrings, batches_of, mixed

LENGTH = 400
CORE = 200
STEP = 25

_PLACE = np.uint64(2**31 - 1)
_FACTORS = np.random.default_rng(13).integers(0, 2**63, 2 * (STEP - 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, and where each starts, with the end of the last."""
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def cover_sample(texts: list[bytes], length: int = LENGTH, core: int = CORE) -> pd.DataFrame:
    """The sampled positions of ``texts``, each with the window starts that chose it.

    Returns the text's number, the position ``at``, the first and last start
    ``low`` and ``high``, the rank ``core`` of the bytes at the position and
    the rank ``whole`` of all bytes that its windows cover.
    """
    content, bounds = _joined(texts)
    names = ["text", "at", "low", "high", "core", "whole"]
    if len(content) < length:
        return pd.DataFrame({n: [] for n in names}, dtype="int64")
    rank = Substrings(content)
    cores = rank.all(core)
    # The smallest hash in each window: from running minima within blocks of the
    # window's width. The place in the low bits makes the leftmost win ties.
    keys = (cores & ~_PLACE) | np.arange(len(cores), dtype=np.uint64)
    width, starts = length - core + 1, len(content) - length + 1
    blocks = np.concatenate([keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & _PLACE).astype(np.int64)
    start = np.arange(starts)
    text = np.searchsorted(bounds, start, side="right") - 1
    inside = start + length <= bounds[text + 1]
    start, text, chosen = start[inside], text[inside], chosen[inside]
    if not len(start):
        return pd.DataFrame({n: [] for n in names}, dtype="int64")
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], len(start)) - 1
    low, high, at, text = start[first], start[last], chosen[first], text[first]
    base = bounds[text]
    return pd.DataFrame({
        "text": text, "at": at - base, "low": low - base, "high": high - base,
        "core": cores[at].view(np.int64), "whole": rank(low, high + length).view(np.int64),
    })


def bucket_rows(texts: list[bytes], windows: pd.DataFrame, length: int = LENGTH, step: int = STEP) -> pd.DataFrame:
    """The windows of sampled positions as rows for buckets.

    A row stands for up to ``step`` windows. ``bucket`` is the rank of the
    bytes they share, ``around`` the bytes before and after those, ``origin``
    the latest start and ``near`` and ``far`` how far before it starts lie.
    """
    content, bounds = _joined(texts)
    base = bounds[windows["text"].to_numpy()]
    at = windows["at"].to_numpy()
    first, last = (at - windows["high"].to_numpy()) // step, (at - windows["low"].to_numpy()) // step
    row = np.repeat(np.arange(len(windows)), last - first + 1)
    cell = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[row]
    origin = at[row] - cell * step
    near = np.maximum(0, origin - windows["high"].to_numpy()[row])
    far = np.minimum(step - 1, origin - windows["low"].to_numpy()[row])
    start = base[row] + origin
    end = start + length - step + 1
    bucket = Substrings(content)(start, end)
    offsets = np.arange(1, step)
    padded = np.concatenate([np.zeros(step, np.uint8), content, np.zeros(step, np.uint8)])
    around = np.concatenate([
        padded[step + start[:, None] - offsets],  # nearest byte first
        padded[step + end[:, None] + offsets - 1],
    ], axis=1)
    return pd.DataFrame({
        "text": windows["text"].to_numpy()[row], "origin": origin, "near": near, "far": far,
        "bucket": bucket.view(np.int64), "around": [bytes(x) for x in around],
        "open": windows["open"].to_numpy()[row],
    })


def equal_windows(rows: pd.DataFrame, step: int = STEP) -> np.ndarray:
    """For each of ``rows`` and each distance before its origin, whether that window has an equal in its bucket."""
    side = step - 1
    around = np.frombuffer(b"".join(rows["around"]), np.uint8).reshape(len(rows), 2 * side)
    bucket = mixed(rows["bucket"].to_numpy().view(np.uint64))
    near, far = rows["near"].to_numpy(), rows["far"].to_numpy()
    found = np.zeros((len(rows), step), bool)
    # Sums of bytes times random factors: going a byte further back adds one byte before the core and takes one after it.
    sums = np.zeros(len(rows), np.uint64)
    for i in range(side):
        sums += _FACTORS[side + i] * (around[:, side + i] + np.uint64(1))
    for back in range(step):
        if back:
            sums += _FACTORS[back - 1] * (around[:, back - 1] + np.uint64(1))
            sums -= _FACTORS[2 * side - back] * (around[:, 2 * side - back] + np.uint64(1))
        part = np.flatnonzero((near <= back) & (back <= far))
        keys = mixed(bucket[part] + sums[part])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found[part[order], back] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return found


def whole_buckets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by bucket, regrouped so that no bucket is parted."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        if len(buckets) and held and buckets[0] != held[-1]["bucket"].iloc[-1]:
            yield pd.concat(held)
            held = []
        if len(buckets) and buckets[0] != buckets[-1]:
            cut = int(np.flatnonzero(buckets != buckets[-1])[-1]) + 1
            yield pd.concat([*held, batch.iloc[:cut]])
            held, batch = [], batch.iloc[cut:]
        if len(batch):
            held.append(batch)
    if held:
        yield pd.concat(held)


def _spans(found: np.ndarray, rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated starts, as first and last start."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    origin = rows["origin"].to_numpy()[row]
    return pd.DataFrame({"id": rows["id"].to_numpy()[row], "low": origin - end + 1, "high": origin - begin})


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that also start elsewhere in ``texts`` (``id``, ``text``).

    Returns ``id`` and runs of starts, ``low`` to ``high``, which may overlap.
    """
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = [text.encode("utf-8") for text in batch["text"]]
            for start, end in batches_of(content):
                found = cover_sample(content[start:end])
                yield found.assign(id=batch["id"].to_numpy()[start:end][found["text"]]).drop(columns="text")

    kinds = "at int, low int, high int, core long, whole long, id long"
    cover = settled(texts.mapInPandas(sample, kinds), "repeated_text_cover")
    cores = settled(cover.groupBy("core").count().filter("count > 1").select("core"), "repeated_text_cores")
    ties = settled(cover.join(small_side(cores, MOST_BROADCAST_IDS), "core"), "repeated_text_ties")

    # One row for each different stretch; a stretch with an equal is settled.
    place = F.min(F.struct("id", "at", "low", "high")).alias("place")
    stretches = settled(ties.groupBy("core", "whole").agg(place, F.count(F.lit(1)).alias("n")), "repeated_text_stretches")
    equal = settled(stretches.filter("n > 1").select("core", "whole"), "repeated_text_equal")
    whole = ties.join(small_side(equal, MOST_BROADCAST_IDS), ["core", "whole"], "left_semi").select("id", "low", "high")
    several = stretches.groupBy("core").count().filter("count > 1").select("core")
    rest = stretches.join(several, "core").select("place.*", (F.col("n") == 1).alias("open"))
    by_text = rest.groupBy("id").agg(F.collect_list(F.struct("at", "low", "high", "open")).alias("windows"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = [text.encode("utf-8") for text in batch["text"]]
            for start, end in batches_of(content):
                lists = batch["windows"].iloc[start:end]
                windows = pd.DataFrame([tuple(w.values()) if isinstance(w, dict) else tuple(w) for each in lists for w in each],
                                       columns=["at", "low", "high", "open"])
                windows["text"] = np.repeat(np.arange(end - start), [len(each) for each in lists])
                rows = bucket_rows(content[start:end], windows)
                yield rows.assign(id=batch["id"].to_numpy()[start:end][rows["text"]]).drop(columns="text")

    kinds = "origin int, near int, far int, bucket long, around binary, open boolean, id long"
    buckets = texts.join(by_text, "id").mapInPandas(spread, kinds).repartition("bucket").sortWithinPartitions("bucket")

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_buckets(batches):
            found = equal_windows(rows) & rows["open"].to_numpy(bool)[:, None]
            yield _spans(found, rows)

    return whole.union(buckets.mapInPandas(settle, "id long, low int, high int"))


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` of bytes, from and to, as the fewest that cover the same bytes."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes of strings that start anywhere else too.

    A byte goes if any string of ``LENGTH`` UTF-8 bytes that covers it also
    starts at another place, in this document or another; overlapping places
    count, and all strings are judged on the texts as given. Returns the id
    column, ``n_bytes``, the removed ``spans`` (first byte and the one after
    the last) and the ``kept`` bytes. Null and empty texts keep nothing and lose
    nothing; other columns are ignored. Rows that repeat an id are told apart
    by their text, and rows that repeat both are copies like any others.
    """
    text = text_of(text_column)
    rows = docs.select(F.xxhash64(id_column, text).alias("id"), text.alias("text"), F.col(id_column).cast("long").alias("own_id"))
    starts = settled(repeated_starts(rows.drop("own_id")), "repeated_text_starts")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [merged_spans([(s["low"], s["high"] + LENGTH) for s in each]) for each in batch["starts"]]
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    lists = starts.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("starts"))
    spans = settled(lists.mapInPandas(merge, "id long, spans array<struct<start:int,end:int>>"), "repeated_text_spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, sizes = [], []
            for text, removed in zip(batch["text"], batch["spans"], strict=True):
                content, at, parts = text.encode("utf-8"), 0, []
                for span in removed if removed is not None else ():
                    parts.append(content[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, content[at:]]))
                sizes.append(len(content))
            yield pd.DataFrame({id_column: batch["own_id"], "n_bytes": sizes, "spans": batch["spans"], "kept": kept})

    found = rows.join(small_side(spans, MOST_BROADCAST_IDS // 4), "id", "left")
    return found.mapInPandas(cut, f"`{id_column}` long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
