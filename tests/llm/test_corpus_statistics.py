"""Collocations, whitening and the language model against plain versions of themselves."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from adledger.llm import collocations, language_model
from adledger.llm.collocations import find_collocations, frequent_phrases, phrase_counts
from adledger.llm.language_model import discounts, fit_language_model, score_texts
from adledger.llm.whitening import Spectrum, whiten
from adledger.llm.word_windows import in_order

WORDS = "the cat sat on a mat and then it ran".split()


def _texts(count: int, seed: int) -> list[str]:
    """Sentences of few words drawn at random, some of them several times."""
    draw = np.random.default_rng(seed)
    made = []
    for _ in range(count):
        words = [WORDS[i] for i in np.minimum(draw.geometric(0.25, draw.integers(1, 30)) - 1, len(WORDS) - 1)]
        made.append(" ".join(words).replace("mat ", draw.choice(["mat, ", "MAT\t", "mat  ", "mat.\n"])))
    return [*made, *made[: count // 5]]


def _plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        n = sum(times for phrase, times in own.items() if len(phrase) == 1)
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] <= a}
        ranked = []
        for phrase, a in phrases.items():
            if phrase not in inner:
                score, k = min((1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("hot_share", [1 / 2_000, 1.0])
def test_collocations_match_plain_counting(spark, monkeypatch, hot_share):
    monkeypatch.setattr(collocations, "HOT_SHARE", hot_share)
    monkeypatch.setattr(collocations, "WINDOWS_PER_ROUTE", 500)
    rows = [(lang, text) for i, lang in enumerate(["en", "de", None]) for text in _texts(150, i)]
    rows += [("en", None), ("en", ""), ("fr", " \t."), ("en", "éÉ É the cat"), ("xx", "one two"), ("en", "a a a a a a " * 40)]
    docs = spark.createDataFrame([(lang, text, "extra") for lang, text in rows], "lang string, text string, word string").repartition(5)
    got = sorted(tuple(row) for row in find_collocations(docs, least=20, most=40).collect())
    assert got == _plain_collocations(rows, 20, 40)
    assert len({row[0] for row in got}) == 3


def test_no_texts_have_no_collocations(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    words, phrases = phrase_counts(spark.createDataFrame([("en", "...")], "lang string, text string"), 1)
    assert words.collect() == phrases.collect() == []


def test_quicksort_leaves_small_parts_unsorted():
    columns = [np.array([5, 5, 9, 5, 7], np.uint64), np.array([6, 6, 1, 8, 0], np.uint64), *np.zeros((3, 5), np.uint64)]
    rows, lengths, counts = frequent_phrases(columns, np.array([2, 1, 1, 1, 9]), least=3)
    assert (columns[1][rows].tolist(), lengths.tolist(), counts.tolist()) == ([6], [2], [3])


def test_rank_one_updates_follow_the_scatter():
    draw = np.random.default_rng(3)
    rows = draw.integers(-9, 10, (200, 8))
    rows[:, 1], rows[:, 5] = rows[:, 0], 4  # a repeated dimension and a constant one
    one, other = Spectrum.empty(8), Spectrum.empty(8)
    one.add(rows[:3])
    other.add(rows[3:])
    both = one.merged(other)
    apart = rows - rows.mean(axis=0)
    assert both.count == 200 and both.sums.tolist() == rows.sum(axis=0).tolist()
    assert np.allclose(both.vectors * both.values @ both.vectors.T, apart.T @ apart, atol=1e-9)
    assert np.allclose(both.vectors.T @ both.vectors, np.eye(8), atol=1e-12)


def test_whitened_components_match_a_direct_decomposition(spark):
    draw = np.random.default_rng(4)
    x = (draw.normal(size=(120, 6)) * [90, 60, 40, 30, 5, 0]).astype(int)
    rows = [(i, [int(v) for v in row]) for i, row in enumerate(x)]
    rows += [(7, rows[3][1]), (None, rows[4][1]), (500, None), (501, [1, 2]), (502, [])]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, vector array<long>, whitened double").repartition(4)
    got = whiten(table).toPandas()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    apart = fit - sums / n
    variances, directions = np.linalg.eigh(apart.T @ apart / n)
    assert len(got) == 4 * 122 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for i, row in enumerate(x):
        own = got[got["vec_id"] == i].sort_values("component")
        want = (row - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(own["whitened"].to_numpy()[:4] if i != 7 else np.abs(want)), np.abs(want), atol=1e-9)
        assert int(((n * row - sums) ** 2).sum()) in set(own["deviation"])
    assert np.allclose(got.groupby("component")["explained"].first(), variances[::-1][:4] / variances.sum())


def test_vectors_without_variance_have_no_components(spark):
    kinds = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], kinds)).collect() == []
    assert whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], kinds)).collect() == []
    line = whiten(spark.createDataFrame([(1, [0, 10**9]), (2, [0, -(10**9)]), (3, [0, 0])], kinds)).collect()
    assert {row["component"] for row in line} == {1} and {row["explained"] for row in line} == {1.0}


class _PlainModel:
    """The same smoothing, with dictionaries of words."""

    def __init__(self, texts: list[str]):
        runs = collections.Counter()
        for text in texts:
            tokens = ["<s>", "<s>", *self.tokens(text)]
            runs.update(zip(tokens, tokens[1:], tokens[2:], strict=False))
        pairs = collections.Counter((v, w) for _, v, w in runs)
        self.counts = [runs, pairs, collections.Counter((w,) for _, w in pairs)]
        self.seen = collections.Counter()
        for (_, _, w), times in runs.items():
            self.seen[w] += times
        self.sums = [collections.defaultdict(list) for _ in range(3)]
        for sums, counts in zip(self.sums, self.counts, strict=True):
            for words, times in counts.items():
                sums[words[:-1]].append(times)
        self.taken = []
        for counts in self.counts:
            of = collections.Counter(counts.values())
            self.taken.append(discounts(np.array([of[1], of[2], of[3], of[4]])))

    @staticmethod
    def tokens(text: str) -> list[str]:
        return [*re.findall("[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), "</s>"]

    def probability(self, *words: str) -> float:
        if not words:
            return 1 / (len(self.seen) + 1)
        order = 3 - len(words)
        shorter = self.probability(*words[1:])
        all_times = self.sums[order][words[:-1]]
        least = language_model.LEAST_RUN if order == 0 else 1
        if not [t for t in all_times if t >= least]:
            return shorter
        kept = {t: t - self.taken[order][min(3, t)] if t >= least else 0 for t in {0, *all_times, self.counts[order][words]}}
        rest = 1 - sum(kept[t] for t in all_times) / sum(all_times)
        return max(0, kept[self.counts[order][words]]) / sum(all_times) + rest * shorter

    def score(self, text: str) -> float:
        tokens = ["<s>", "<s>", *self.tokens(text)]
        return sum(math.log10(self.probability(*run)) for run in zip(tokens, tokens[1:], tokens[2:], strict=False))


@pytest.mark.parametrize("per_file", [1_000_000, 300])
def test_language_model_matches_plain_dictionaries(spark, monkeypatch, per_file):
    monkeypatch.setattr(language_model, "WINDOWS_PER_FILE", per_file)
    texts = _texts(120, 9)
    plain = _PlainModel([*texts, ""])
    # All words that can follow two others, one unknown word included, share a probability of one.
    for before in [("the", "cat"), ("<s>", "<s>"), ("never", "the"), ("never", "seen")]:
        assert math.isclose(sum(plain.probability(*before, w) for w in [*plain.seen, "unknown"]), 1)
    model = fit_language_model(spark.createDataFrame([(t, 1) for t in [*texts, None]], "text string, n_tokens int").repartition(3))
    assert (model.tokens, model.vocabulary) == (sum(plain.seen.values()), len(plain.seen))
    asked = [*texts[:20], "The dog sat on a mat", "", "\tx\n", "the " * 500]
    rows = [(i, text) for i, text in enumerate(asked)] + [(99, None)]
    got = {row["doc_id"]: row for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    for i, text in rows:
        tokens = plain.tokens(text or "")
        assert math.isclose(got[i]["score"], plain.score(text or ""), rel_tol=1e-6)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(plain.seen[t] > 0 for t in tokens))
        base = sum(math.log10((plain.seen[t] + 0.5) / (model.tokens + 0.5 * (len(plain.seen) + 1))) for t in tokens)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)


def test_scoring_opens_no_more_files_for_a_larger_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WINDOWS_PER_FILE", 10)
    texts = _texts(120, 9)
    model = fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert model.files > 200
    opened = []
    monkeypatch.setattr(np, "memmap", lambda *a, of=np.memmap, **b: opened.append(a) or of(*a, **b))
    windows, _ = language_model.token_windows([text.encode() for text in texts])
    model.log_probabilities(windows)
    assert 0 < len(opened) <= 96


def test_runs_after_unknown_words_are_not_looked_for(spark, monkeypatch):
    model = fit_language_model(spark.createDataFrame([(t,) for t in _texts(50, 9)], "text string"))
    asked = []
    find = language_model.JoinedArrays.find
    monkeypatch.setattr(language_model.JoinedArrays, "find", lambda self, file, array, keys, columns: (
        asked.append((array, len(keys))), find(self, file, array, keys, columns))[1])
    windows, _ = language_model.token_windows([" ".join(f"unknown{i}" for i in range(200)).encode()])
    model.log_probabilities(windows)
    assert sum(keys for array, keys in asked if array < 2) < 10


def test_rows_are_ordered_by_any_number_of_columns():
    columns = [np.random.default_rng(i).integers(0, 3000 if i else 9, 4000).astype(np.uint64) for i in range(8)]
    columns = [np.concatenate([c, c[:100]]) for c in columns]
    order, at = in_order(columns)
    rows = sorted(zip(*columns, strict=True))
    assert [*zip(*(c[order] for c in columns), strict=True)] == rows
    assert [*at] == [i for i, row in enumerate(rows) if not i or row != rows[i - 1]]


def test_a_model_of_nothing_finds_all_texts_equally_likely(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(none)
    assert score_texts(none, model).collect() == []
    scores = score_texts(spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string"), model).collect()
    assert scores[0]["score"] == scores[1]["score"] == 0 and scores[0]["n_known"] == 0
