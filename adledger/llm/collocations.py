"""Phrases whose words occur together more often than by chance, for each language.

Every word of a corpus begins a window of up to five words. A multikey
three-way quicksort splits windows by their first word into smaller, equal and
greater ones, then the equal ones by their second word, and so on. The equal
parts are the phrases, and their sizes the counts. A part too small to hold a
frequent phrase is left unsorted.

Windows are dealt to tasks by their leading words, so that a phrase lies in one
task. Where very many windows share two leading words, a third decides, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.llm.frames import settled, text_of
from adledger.llm.hashing import batches_of
from adledger.llm.word_windows import BLOCK_BYTES, NOTHING, Ranks, Words, byte_table, combined, counted, packs, prefix_hashes, unpacked

LONGEST = 5
UNKNOWN = "und"
_TABLE = byte_table(blanks=b"\t", breaks=b".,;:!?\n\v\f\r")

# Leading words are split further if they begin this share of the windows of a block.
HOT_SHARE = 1 / 2_000
WINDOWS_PER_ROUTE = 1_000_000
# The most frequent words, known to every task (24 bytes each). If that is all that can be in a phrase,
# windows end before any other word; else rare words are told apart after the shuffle only.
MOST_KNOWN_WORDS = 1_000_000


def windows_of(own: np.ndarray, piece: np.ndarray) -> list[np.ndarray]:
    """The window that starts at each of ``own`` words: up to the end of its ``piece`` or to ``NOTHING``."""
    columns, still = [own], own != NOTHING
    for ahead in range(1, LONGEST):
        column = np.zeros_like(own)
        if len(own) > ahead:
            still[: len(own) - ahead] &= (piece[ahead:] == piece[:-ahead]) & (own[ahead:] != NOTHING)
            still[len(own) - ahead :] = False
            column[: len(own) - ahead] = np.where(still[: len(own) - ahead], own[ahead:], NOTHING)
        columns.append(column)
    return columns


def hot_prefixes(columns: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of leading words, two or more, that begin at least ``least`` windows, and how many."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for length in range(2, LONGEST):
        rows = columns[length - 1] != NOTHING
        columns = [c[rows] for c in columns]
        keys = prefix_hashes(columns, length)
        bins = (keys >> np.uint64(48)).astype(np.int64)
        likely = (np.bincount(bins, minlength=1 << 16) >= least)[bins]
        hashes, _, times = counted(keys[likely])
        hot = hashes[times >= least]
        found.append((hot, times[times >= least]))
        columns = [c[np.isin(keys, hot)] for c in columns]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def frequent_phrases(columns: list[np.ndarray], times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of two words or more that begin at least ``least`` windows: a row that starts so, the length and the count."""
    found: list[tuple[int, int, int]] = []
    parts = [(np.arange(len(times)), 0)]
    while parts:
        rows, depth = parts.pop()
        keys = columns[depth][rows]
        pivot = keys[len(keys) // 2]
        for part in (rows[keys < pivot], rows[keys > pivot]):
            if times[part].sum() >= least:
                parts.append((part, depth))
        if pivot == NOTHING:
            continue
        same = rows[keys == pivot]
        count = int(times[same].sum())
        if count >= least:
            if depth:
                found.append((int(same[0]), depth + 1, count))
            if depth + 1 < LONGEST:
                parts.append((same, depth + 1))
    out = np.array(found, np.int64).reshape(-1, 3)
    return out[:, 0], out[:, 1], out[:, 2]


def _phrase_rows(lang: str, columns: list[np.ndarray], rows: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    words = np.stack([c[rows] for c in columns], axis=1).view(np.int64)
    lists = pd.Series([line[:n] for line, n in zip(words, lengths, strict=True)], dtype=object)
    return pd.DataFrame({"lang": lang, "words": lists, "a": counts})


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of ``texts`` (``lang``, ``text``) that occur at least ``least`` times.

    The first table has every different word with its hash (``lang``, ``word``,
    ``text``, ``n``), the second phrases of two to five words as lists of hashes
    (``lang``, ``words``, ``a``).
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
        for batch in batches:
            for lang, part in batch.groupby("lang", sort=False):
                content = [text.encode("utf-8") for text in part["text"]]
                for start, end in batches_of(content, BLOCK_BYTES):
                    words = Words(content[start:end], _TABLE)
                    if len(words.hashes):
                        yield str(lang), words

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in blocks(batches):
            hashes, at, n = counted(words.hashes)
            yield pd.DataFrame({"lang": lang, "word": hashes.view(np.int64), "text": [words.text(i) for i in at], "n": n})
            hot, n = hot_prefixes(windows_of(words.hashes, words.piece), max(50, int(len(words.hashes) * HOT_SHARE)))
            yield pd.DataFrame({"lang": lang, "word": hot.view(np.int64), "text": None, "n": n})

    counts = settled(
        texts.mapInPandas(count, "lang string, word long, text string, n long")
        .groupBy("lang", "word", "text").agg(F.sum("n").alias("n")), "collocation_words")
    vocabulary = counts.filter("text is not null")
    sizes = {row["lang"]: row["n"] for row in vocabulary.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    routes = {lang: -(-n // WINDOWS_PER_ROUTE) for lang, n in sizes.items()}
    # A block can only name so many, and only those with a fair share of all text are split.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(n * HOT_SHARE / 4))]) if sizes else F.lit(None)
    hot_rows = counts.filter("text is null").filter(F.col("n") >= share[F.col("lang")]).toPandas() if sizes else pd.DataFrame({"lang": [], "word": []})
    hot = {lang: np.sort(part["word"].to_numpy(np.int64).view(np.uint64)) for lang, part in hot_rows.groupby("lang")}
    frequent = vocabulary.filter(F.col("n") >= least).orderBy(F.desc("n"), "word", "lang").limit(MOST_KNOWN_WORDS + 1).select("lang", "word").toPandas()
    complete = len(frequent) <= MOST_KNOWN_WORDS
    ranks = {lang: Ranks(part["word"].to_numpy(np.int64).view(np.uint64)) for lang, part in frequent.groupby("lang")}
    shared = texts.sparkSession.sparkContext.broadcast((hot, ranks))
    none = np.zeros(0, np.uint64)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[np.ndarray], np.ndarray]]:
        hot, ranks = shared.value
        for lang, words in blocks(batches):
            if lang not in ranks:
                continue
            own = np.where(ranks[lang].known(words.hashes), words.hashes, NOTHING) if complete else words.hashes
            columns, short = windows_of(own, words.piece), windows_of(ranks[lang].shorten(own), words.piece)
            phrases = columns[1] != NOTHING
            columns, short = [c[phrases] for c in columns], [c[phrases] for c in short]
            split = hot.get(lang, none)
            route = prefix_hashes(columns, 2)
            still = np.isin(route, split)
            for length in range(2, LONGEST):
                # Hot leading words are counted by themselves, as their windows go different ways.
                own = [c[still] if i < length else np.zeros(int(still.sum()), np.uint64) for i, c in enumerate(short)]
                yield lang, own, -1 - (route[still] % np.uint64(routes[lang])).astype(np.int64)
                longer = prefix_hashes(columns, length + 1)
                route = np.where(still, longer, route)
                still &= (columns[length] != NOTHING) & np.isin(longer, split)
            yield lang, short, (route % np.uint64(routes[lang])).astype(np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, made in packs(parts(batches)):
            yield made.assign(lang=lang)

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        lang = group["lang"].iloc[0]
        split, ranks = shared.value[0].get(lang, none), shared.value[1][lang]
        columns, times = unpacked(group["packed"], LONGEST)
        if group["route"].iloc[0] < 0:
            columns, counts, _ = combined(columns, times)
            rows, lengths = np.arange(len(counts)), sum((c != NOTHING).astype(int) for c in columns)
            whole, columns = counts >= least, [ranks.restore(c) for c in columns]
        else:
            rows, lengths, counts = frequent_phrases(columns, times, least)
            columns, rows = [ranks.restore(c[rows]) for c in columns], np.arange(len(rows))
            whole = np.ones(len(rows), bool)
            for length in range(2, LONGEST):
                whole &= (lengths != length) | ~np.isin(prefix_hashes(columns, length), split)
        return _phrase_rows(lang, columns, rows[whole], lengths[whole], counts[whole])

    dealt = texts.mapInPandas(deal, "route long, packed binary, lang string")
    phrases = dealt.groupBy("lang", "route").applyInPandas(sort, "lang string, words array<long>, a long")
    return vocabulary, settled(phrases, "collocation_phrases")


def find_collocations(docs: DataFrame, least: int = 100, most: int = 2_000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to five words in each language.

    A phrase occurring ``a`` times counts from ``least`` times on. Cut in two
    parts that occur ``l`` and ``r`` times among ``n`` words, it scores
    ``floor(1000 * a * n / (l * r))`` at the cut where that is lowest, ties to the
    first. A phrase within a longer one that is as frequent is left out. Ranks go by
    score, count and the phrase's bytes.

    A to Z count as small letters; phrases don't cross ``.,;:!?`` or line ends.
    Null languages go by ``und`` and null texts are empty. Repeated rows count each
    time; other columns are ignored; an empty table gives an empty result.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN))
    vocabulary, phrases = phrase_counts(docs.select(lang.alias("lang"), text_of(text_column).alias("text")), least)
    parts = phrases.filter(F.size("words") < LONGEST).union(
        vocabulary.filter(F.col("n") >= least).select("lang", F.array("word"), "n"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))

    # Each word more can only lower a count, so that one word more tells whether any longer phrase is as frequent.
    longer = phrases.filter(F.size("words") > 2)
    within = longer.select("lang", F.slice("words", 1, F.size("words") - 1).alias("words"), "a").union(
        longer.select("lang", F.slice("words", 2, F.size("words") - 1).alias("words"), "a"))
    maximal = phrases.join(within, ["lang", "words", "a"], "left_anti")

    cuts = maximal.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "words", "a", "k", F.slice("words", 1, F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    scored = (
        cuts.join(parts.select("lang", F.col("words").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("words").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
        .groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = settled(scored.withColumn("_rank", F.rank().over(best)).filter(F.col("_rank") <= most).drop("_rank"), "collocation_best")
    spelled = (
        leading.select("lang", "words", F.posexplode("words").alias("place", "word"))
        .join(vocabulary.select("lang", "word", "text"), ["lang", "word"])
        .groupBy("lang", "words").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        leading.join(spelled, ["lang", "words"])
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
