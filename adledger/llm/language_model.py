"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Runs of three words are dealt to tasks by their middle word ``v``, which brings
together all that a probability needs: the runs ``u v w``, their contexts
``u v``, and how many different words precede each pair ``v w``. A very
frequent middle word is dealt by ``u`` as well, and its pairs are added up
afterwards. Each task stores its counts as arrays sorted by hash, in files of
the shared folder. These are then joined into a fixed number of large files. To
score texts, tasks map them into memory one after the other and look up all
their words of that file at once, so that no task ever holds the model and a
text costs the same however much the model has learned from.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.frames import settled, text_of
from adledger.llm.hashing import batches_of, mixed
from adledger.llm.word_windows import BLOCK_BYTES, WORD, Ranks, Words, byte_table, combined, counted, packed, packs, unpacked
from adledger.sources.files import fresh_folder

START, END = WORD | np.uint64(2), WORD | np.uint64(3)
_TABLE = byte_table(blanks=b"\t\n\v\f\r")
# A stored file has the keys that occur once, the others, and what is known of contexts or words.
ARRAYS = 3
COPIED_BYTES = 8_000_000

WINDOWS_PER_FILE = 1_000_000
# Each kind of counts ends up in at most so many files, all of which are opened for each block of text.
JOINED_FILES = 32
# Runs of three words are stored from two occurrences on; those that occur once leave their share to shorter runs.
LEAST_RUN = 2
# A middle word is dealt by the word before it too if it has half of a file's windows and this share of all.
HOT_SHARE = 1e-5


def token_windows(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Every token of ``texts``, the last of each being its end, behind the two tokens before it; and the text each is of."""
    words = Words(texts, _TABLE)
    sizes = np.bincount(words.of, minlength=len(texts)) + 1
    ends = np.cumsum(sizes) - 1
    tokens = np.full(int(sizes.sum()), END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[ends] = False
    tokens[inside] = words.hashes
    firsts = ends - sizes + 1
    before = np.concatenate([[START], tokens[:-1]])
    before[firsts] = START
    second = np.concatenate([[START], before[:-1]])
    second[firsts] = START
    return [second, before, tokens], np.repeat(np.arange(len(texts)), sizes)


def key_of(*words: np.ndarray) -> np.ndarray:
    """One hash for runs of words; runs of different lengths don't share any."""
    out = np.full(len(words[0]), len(words), np.uint64)
    for word in words:
        out = mixed(out * np.uint64(5) + word)
    return out


def _group_sums(fresh: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group its total, and how many of its counts are 1, 2 and more."""
    at = np.flatnonzero(fresh)
    return np.stack([np.add.reduceat(x.astype(np.int64), at) for x in (counts, counts == 1, counts == 2, counts > 2)], axis=1)


def _starts(*columns: np.ndarray) -> np.ndarray:
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return fresh


def count_classes(counts: np.ndarray) -> np.ndarray:
    """How many of ``counts`` are 1, 2, 3 and 4, from which discounts follow; and their number and sum."""
    return np.array([*((counts == n).sum() for n in (1, 2, 3, 4)), len(counts), counts.sum()], np.int64)


def discounts(classes: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from their :func:`count_classes`.

    Where a class is empty, as in tiny corpora, half of each count's last step is taken.
    """
    ones, twos, threes, fours = (float(n) for n in classes[:4])
    if not min(ones, twos, threes, fours):
        return np.array([0.0, 0.5, 0.75, 1.0])
    share = ones / (ones + 2 * twos)
    found = [1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.array([0.0, *np.clip(found, 0.05, [1.0, 2.0, 3.0])])


def hash_array(keys: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Values by key, sorted by hash, as :class:`JoinedArrays` reads them.

    Keys with the same leading bits follow each other, and the first part after
    the head says where; of each key only the next 32 bits are stored. Buckets
    hold two to four keys, so a key that isn't there is taken for another once in
    a billion times.
    """
    order = np.argsort(keys)
    keys, bits = keys[order], max(1, len(keys).bit_length() - 2)
    ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
    rest = (keys >> np.uint64(32 - bits)).astype(np.uint32)
    return [np.array([len(keys), bits, values.shape[1]], np.int64), ends.astype(np.uint32), rest, values[order].astype(np.float32)]


class JoinedArrays:
    """The arrays of many files joined in one, searched all at once.

    ``places`` has a row for each file and array: where its buckets, keys and
    values begin, counted in steps of four bytes, and its number of leading bits.
    """

    def __init__(self, content: np.ndarray):
        files, arrays = (int(x) for x in content[:16].view(np.int64))
        self.places = content[16 : 16 + 32 * files * arrays].view(np.int64).reshape(files, arrays, 4)
        self.content = content.view(np.uint32)

    def find(self, file: np.ndarray, array: int, keys: np.ndarray, columns: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are in the ``array`` of their ``file``, and their values."""
        buckets, rests, values, bits = self.places[file, array].T
        filled = np.flatnonzero(bits)
        buckets, rests, values, keys = buckets[filled], rests[filled], values[filled], keys[filled]
        bits = bits[filled].astype(np.uint64)
        bucket = buckets + (keys >> (np.uint64(64) - bits)).astype(np.int64)
        # Neighbours in the file are looked up one after the other.
        order = np.argsort(bucket)
        filled, rests, values, keys, bits, bucket = (x[order] for x in (filled, rests, values, keys, bits, bucket))
        rest = (keys >> (np.uint64(32) - bits)).astype(np.uint32)
        at, end = (rests + self.content[bucket + i] for i in (0, 1))
        # Buckets are short and sorted: go on to the next key while it is smaller.
        open_ = np.flatnonzero(at < end)
        while len(open_ := open_[self.content[at[open_]] < rest[open_]]):
            at[open_] += 1
            open_ = open_[at[open_] < end[open_]]
        rows = np.flatnonzero(at < end)
        rows = rows[self.content[at[rows]] == rest[rows]]
        at = values[rows] + (at[rows] - rests[rows]) * columns
        return filled[rows], self.content[at[:, None] + np.arange(columns)].view(np.float32)


def save_arrays(folder: str, name: str, *arrays: tuple[np.ndarray, np.ndarray]) -> None:
    """Store arrays of keys and values as one file; a repeated task replaces it by the same."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    own = f"{path}/_{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        for keys, values in arrays:
            for part in hash_array(keys, values):
                out.write(np.ascontiguousarray(part).tobytes())
            out.write(bytes(-out.tell() % 8))
    files.move(own, f"{path}/{name}")


def _places(source, size: int, start: int) -> list[list[int]]:
    """The rows of :class:`JoinedArrays` for a file of ``size`` bytes that is put at ``start``."""
    rows, at = [], 0
    while at < size:
        source.seek(at)
        keys, bits, columns = (int(x) for x in np.frombuffer(source.read(24), np.int64))
        buckets = at + 24
        rests = buckets + 4 * (2**bits + 1)
        values = rests + 4 * keys
        rows.append([(start + buckets) // 4, (start + rests) // 4, (start + values) // 4, bits])
        end = values + 4 * keys * columns
        at = end + -end % 8
    return rows


def join_files(parts: list[str], joined: str) -> None:
    """Put the stored files ``parts`` behind each other in one file; those never written stay empty."""
    files, target = fs.FileSystem.from_uri(joined)
    found = files.get_file_info([fs.FileSystem.from_uri(part)[1] for part in parts])
    places, at = np.zeros((len(parts), ARRAYS, 4), np.int64), 16 + 32 * len(parts) * ARRAYS
    stored = [(i, info) for i, info in enumerate(found) if info.type != fs.FileType.NotFound]
    for i, info in stored:
        with files.open_input_file(info.path) as source:
            places[i] = _places(source, info.size, at)
        at += info.size
    files.create_dir(target.rpartition("/")[0], recursive=True)
    own = f"{target}_{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        out.write(np.array([len(parts), ARRAYS], np.int64).tobytes() + places.tobytes())
        for _, info in stored:
            with files.open_input_file(info.path) as source:
                while some := source.read(COPIED_BYTES):
                    out.write(some)
    files.move(own, target)


def read_joined(file: str) -> JoinedArrays:
    """The arrays of a joined file, mapped into memory."""
    files, path = fs.FileSystem.from_uri(file)
    if isinstance(files, fs.LocalFileSystem):
        return JoinedArrays(np.asarray(np.memmap(path, np.uint8, "r")))
    with files.open_input_file(path) as source:
        return JoinedArrays(np.frombuffer(source.read(), np.uint8))


def by_count(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys that occur once, which need no value, and the others with their counts."""
    once = counts == 1
    return [(keys[once], np.zeros((int(once.sum()), 0))), (keys[~once], counts[~once, None])]


@dataclass(frozen=True)
class LanguageModel:
    """Where the counts are stored, and what holds for all of them."""

    folder: str
    files: int
    hot: np.ndarray
    tokens: int
    vocabulary: int
    classes: dict[int, np.ndarray]

    @property
    def files_joined(self) -> int:
        """How many stored files each joined one has."""
        return -(-self.files // JOINED_FILES)

    def file_of(self, *words: np.ndarray) -> np.ndarray:
        return (key_of(*words) % np.uint64(self.files)).astype(np.int64)

    def run_files(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Which file has the runs with ``u v`` in front."""
        return np.where(np.isin(v, self.hot), self.file_of(v, u), self.file_of(v))

    def _looked_up(self, kind: np.ndarray, file: np.ndarray, keys: np.ndarray, others: np.ndarray, columns: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The counts of ``keys``, none of them below ``least``, and the ``columns`` stored for ``others``, file by file.

        Keys are only stored together with their others, so those without are not looked for.
        """
        counts, sums = np.zeros(len(keys)), np.zeros((len(keys), columns))
        together = self.files_joined
        place = (file // together * len(_KINDS) + kind).astype(np.uint16)
        order = np.argsort(place, kind="stable")
        at = np.flatnonzero(_starts(place[order])) if len(order) else order
        for start, end in zip(at, np.append(at[1:], len(order)), strict=True):
            rows = order[start:end]
            number, which = divmod(int(place[rows[0]]), len(_KINDS))
            stored = read_joined(f"{self.folder}/{_KINDS[which]}-{number}")
            found, values = stored.find(file[rows] % together, 2, others[rows], columns)
            rows = rows[found]
            sums[rows] = values
            found, values = stored.find(file[rows] % together, 1, keys[rows], 1)
            counts[rows[found]] = values[:, 0]
            if least == 1:
                rows = rows[counts[rows] == 0]
                counts[rows[stored.find(file[rows] % together, 0, keys[rows], 0)[0]]] = 1
        return counts, sums

    def log_probabilities(self, windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each window the log10 probability of its last token after the others, and how often that occurs in the corpus."""
        u, v, w = windows
        word, at = np.unique(w, return_inverse=True)
        continued, known = self._looked_up(np.full(len(word), _WORDS), self.file_of(word), key_of(word), key_of(word), 1)
        taken, classes = discounts(self.classes[1]), self.classes[1]
        seen = max(1, int(classes[5]))
        rest = taken[1] * classes[0] + taken[2] * classes[1] + taken[3] * (classes[4] - classes[0] - classes[1])
        spread = rest / seen if classes[5] else 1.0
        p = (np.maximum(0, continued - taken[np.minimum(3, continued).astype(int)]) / seen + spread / (self.vocabulary + 1))[at]

        pairs = self._looked_up(np.where(np.isin(v, self.hot), _PAIRS, _RUNS), self.file_of(v), key_of(v, w), key_of(v), 4)
        p = _interpolated(*pairs, discounts(self.classes[2]), p, least=1)
        runs = self._looked_up(np.full(len(w), _RUNS), self.run_files(u, v), key_of(u, v, w), key_of(u, v), 4, LEAST_RUN)
        p = _interpolated(*runs, discounts(self.classes[3]), p, least=LEAST_RUN)
        return np.log10(p), known[at, 0]


_KINDS = ("runs", "pairs", "words")
_RUNS, _PAIRS, _WORDS = 0, 1, 2


def _interpolated(counts: np.ndarray, sums: np.ndarray, taken: np.ndarray, shorter: np.ndarray, least: int) -> np.ndarray:
    """Discounted shares of ``counts`` in their contexts, and what was taken off spread as in ``shorter``."""
    total = np.maximum(1, sums[:, 0])
    rest = (1.0 if least > 1 else taken[1]) * sums[:, 1] + taken[2] * sums[:, 2] + taken[3] * sums[:, 3]
    own = np.maximum(0, counts - taken[np.minimum(3, counts).astype(int)]) / total + rest / total * shorter
    return np.where(sums[:, 0] > 0, own, shorter)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[np.ndarray], np.ndarray, pd.DataFrame]]:
    """Token windows of about equally long blocks of the rows of ``batches``."""
    for batch in batches:
        content = [text.encode("utf-8") for text in batch["text"]]
        for start, end in batches_of(content, BLOCK_BYTES):
            yield *token_windows(content[start:end]), batch.iloc[start:end]


def fit_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count all words, pairs and runs of three words of ``docs``, and store them in the session's shared folder.

    Null texts count as empty, that is as their end alone. No rows give a
    model for which all texts are equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(text_of(text_column).alias("text"))
    folder = fresh_folder(spark, "language_model")
    parts = f"{folder}/parts"
    spread = 256  # word counts are summed in as many groups; their number of files is only known afterwards

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (_, _, tokens), _, _ in _blocks(batches):
            words, _, times = counted(tokens)
            yield packed([words], times, (mixed(words) % np.uint64(spread)).astype(np.int64))

    def add_words(group: pd.DataFrame) -> pd.DataFrame:
        (words,), times, _ = combined(*unpacked(group["packed"], 1))
        frequent = np.argsort(-times)[: int(1 / HOT_SHARE / spread) + 100]
        return pd.DataFrame({
            "route": [int(group["route"].iloc[0])], "words": len(words), "tokens": int(times.sum()),
            "packed": packed([words], times, np.zeros(len(words), np.int64))["packed"],
            "top": [words[frequent].view(np.int64)], "times": [times[frequent]]})

    counts = settled(
        texts.mapInPandas(count_words, "route long, packed binary").groupBy("route")
        .applyInPandas(add_words, "route long, words long, tokens long, packed binary, top array<long>, times array<long>"), "language_model_words")
    sizes = counts.agg(F.sum("words").alias("words"), F.sum("tokens").alias("tokens")).first()
    tokens, vocabulary = sizes["tokens"] or 0, sizes["words"] or 0
    least = max(WINDOWS_PER_FILE // 2, int(tokens * HOT_SHARE))
    top = counts.select(F.explode(F.arrays_zip("top", "times")).alias("w")).select("w.*").toPandas().sort_values(["times", "top"], ascending=False)
    frequent = top["top"].to_numpy(np.int64).view(np.uint64)
    hot = np.sort(frequent[(top["times"] >= least).to_numpy()])
    ranks = spark.sparkContext.broadcast(Ranks(frequent))
    model = LanguageModel(folder, max(1, -(-tokens // WINDOWS_PER_FILE)), hot, tokens, vocabulary, {})

    def rows(kind: str, made: pd.DataFrame) -> pd.DataFrame:
        return made.assign(kind=kind)

    def classes(order: int, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"kind": ["classes"], "route": order, "packed": [count_classes(counts).tobytes()]})

    def shortened(u: np.ndarray, v: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
        """Windows by rank. Each token is looked up once, as it comes again in the next two windows."""
        short = ranks.value.shorten(w)
        before = np.where(v == START, START, np.roll(short, 1))
        return [np.where(u == START, START, np.roll(short, 2)), before, short]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = (("", shortened(*windows), model.run_files(*windows[:2])) for windows, _, _ in _blocks(batches))
        for _, made in packs(runs):
            yield made

    def followers(v: np.ndarray, w: np.ndarray, times: np.ndarray) -> tuple[list[np.ndarray], list[pd.DataFrame]]:
        """What to store of whole pairs ``v w``, and what they tell about ``w``."""
        if not len(v):
            return [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, 4), np.int64)], []
        fresh = _starts(v)
        (after,), continued, _ = combined([w], np.ones(len(w), np.int64))
        made = [classes(2, times), rows("words", packed([ranks.value.shorten(after)], continued, model.file_of(after)))]
        return [key_of(v, w), times, key_of(v[fresh]), _group_sums(fresh, times)], made

    def store_runs(group: pd.DataFrame) -> pd.DataFrame:
        columns, times = unpacked(group["packed"], 3)
        (u, v, w), times, _ = combined([ranks.value.restore(c) for c in columns], times)
        fresh = _starts(u, v)
        sums, contexts = _group_sums(fresh, times), key_of(u[fresh], v[fresh])
        frequent, useful = times >= LEAST_RUN, sums[:, 2] + sums[:, 3] > 0
        (pair_v, pair_w), before, _ = combined([v, w], np.ones(len(v), np.int64))
        split = np.isin(pair_v, model.hot)
        stored, made = followers(pair_v[~split], pair_w[~split], before[~split])
        own = [key_of(u[frequent], v[frequent], w[frequent]), times[frequent], contexts[useful], sums[useful]]
        keys, counts, others, values = map(np.concatenate, zip(own, stored, strict=True))
        save_arrays(parts, f"runs-{group['route'].iloc[0]}", *by_count(keys, counts), (others, values))
        partly = packed([ranks.value.shorten(x[split]) for x in (pair_v, pair_w)], before[split], model.file_of(pair_v[split]))
        return pd.concat([classes(3, times), rows("pairs", partly), *made])

    def store_pairs(group: pd.DataFrame) -> pd.DataFrame:
        columns, before = unpacked(group["packed"], 2)
        (v, w), before, _ = combined([ranks.value.restore(c) for c in columns], before)
        (keys, counts, others, values), made = followers(v, w, before)
        save_arrays(parts, f"pairs-{group['route'].iloc[0]}", *by_count(keys, counts), (others, values))
        return pd.concat(made)

    def deal_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value in batch["packed"]:
                (words,), times = unpacked([value], 1)
                yield rows("counts", packed([words], times, model.file_of(words)))

    def store_words(group: pd.DataFrame) -> pd.DataFrame:
        told = group["kind"] == "counts"
        (words,), times, _ = combined(*unpacked(group.loc[told, "packed"], 1))
        (after,), continued = unpacked(group.loc[~told, "packed"], 1)
        (after,), continued, _ = combined([ranks.value.restore(after)], continued)
        save_arrays(parts, f"words-{group['route'].iloc[0]}", *by_count(key_of(after), continued), (key_of(words), times[:, None]))
        return classes(1, continued)

    kinds = "kind string, route long, packed binary"
    runs = settled(texts.mapInPandas(deal, "route long, packed binary").groupBy("route").applyInPandas(store_runs, kinds), "language_model_runs")
    pairs = settled(runs.filter("kind = 'pairs'").groupBy("route").applyInPandas(store_pairs, kinds), "language_model_pairs")
    words = runs.union(pairs).filter("kind = 'words'").union(counts.select("packed").mapInPandas(deal_words, "route long, packed binary, kind string").select("kind", "route", "packed"))
    ends = settled(words.groupBy("route").applyInPandas(store_words, kinds), "language_model_ends")
    _join_all(model, parts, spark)
    for order in (1, 2, 3):
        model.classes[order] = np.zeros(6, np.int64)
    told = runs.union(pairs).union(ends).filter("kind = 'classes'")

    def add_classes(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(value, np.int64) for value in group["packed"])
        return pd.DataFrame({"route": [group["route"].iloc[0]], "classes": [total]})

    for row in told.groupBy("route").applyInPandas(add_classes, "route long, classes array<long>").collect():
        model.classes[row["route"]] = np.array(row["classes"], np.int64)
    return model


def _join_all(model: LanguageModel, parts: str, spark: SparkSession) -> None:
    """Join the files of each kind in ``parts``, each joined file in a task of its own, and remove that folder of this fit."""
    together = model.files_joined
    joined = -(-model.files // together)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, which in (divmod(int(i), len(_KINDS)) for i in batch["id"]):
                members = range(number * together, min(model.files, (number + 1) * together))
                join_files([f"{parts}/{_KINDS[which]}-{member}" for member in members], f"{model.folder}/{_KINDS[which]}-{number}")
            yield batch

    tasks = joined * len(_KINDS)
    spark.range(0, tasks, 1, tasks).mapInPandas(join, "id long").write.format("noop").mode("overwrite").save()
    files, path = fs.FileSystem.from_uri(parts)
    if files.get_file_info(path).type == fs.FileType.Directory:
        files.delete_dir(path)


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely every whole text is: ``score``, the log10 of its probability under ``model``.

    Returns the id column, ``n_tokens`` (words and the end), ``n_known`` of
    them that the model has seen, ``base_score`` (the same by single words
    with half a count added to each) and ``score``. Perplexity is
    ``10 ** (-score / n_tokens)``. Null texts count as empty; copies score the same; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for windows, of, part in _blocks(batches):
            logs, times = model.log_probabilities(windows)
            base = np.log10((times + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            sums = [np.bincount(of, x, len(part)) for x in (np.ones(len(of)), times > 0, base, logs)]
            yield pd.DataFrame({id_column: part["id"].to_numpy(), "n_tokens": sums[0].astype(int), "n_known": sums[1].astype(int),
                                "base_score": sums[2], "score": sums[3]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    return rows.mapInPandas(score, f"`{id_column}` long, n_tokens long, n_known long, base_score double, score double")
