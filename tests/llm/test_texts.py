"""Corpus operators on documents, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.llm import exact_dedup, language, mixing, near_dedup, packing, quality, queries, repeated_text
from adledger.llm.components import connected_components

# Extra columns have names that operators might use themselves.
SCHEMA = "doc_id long, text string, id string, _key string, spans int"


def documents(spark, texts):
    rows = [(i, text, "x", "y", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentence(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(words))


def test_exact_duplicates_match_a_plain_grouping(spark):
    texts = [None, "", " \t", "a b", "ab", "a  b", "b a", "a b", "long " * 5000, "long" * 5000]
    wide = exact_dedup.exact_duplicates(documents(spark, texts))
    narrow = exact_dedup.exact_duplicates(documents(spark, texts), digest=lambda c: F.length(c).cast("string"))
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for result in (wide, narrow):  # the second digest makes different texts meet
        rows = {r.doc_id: r for r in result.collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(plain):
            same = [j for j, other in enumerate(plain) if other == text]
            best = min(same, key=lambda j: (-len(texts[j] or ""), j))
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (best, len(same), i == best)
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_exact_duplicates(documents(spark, texts)).count() == len(set(plain))


def test_repeated_text_matches_brute_force(spark):
    shared, base = sentence(1, 120), sentence(2, 400)
    texts = [None, "", "short", base, base, base[:900] + "X" + base[900:], shared + sentence(3), sentence(4) + shared,
             "é" * 300, "ab" * 260, "q" * 400, "q" * 400 + "r", sentence(5, 2000), shared[:399]]
    content = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in content:
        for at in range(len(text) - 399):
            seen[text[at : at + 400]] = seen.get(text[at : at + 400], 0) + 1
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(content):
        gone = set()
        for at in range(len(text) - 399):
            if seen[text[at : at + 400]] > 1:
                gone.update(range(at, at + 400))
        assert bytes(got[i].kept) == bytes(b for at, b in enumerate(text) if at not in gone), i
        assert got[i].n_bytes == len(text)


def test_near_duplicates_join_edited_copies_and_nothing_else(spark):
    base = sentence(9, 300).split()
    one, two = base.copy(), base.copy()
    one[50], two[200] = "changed", "other"
    far = base.copy()
    far[::6] = ["new"] * len(far[::6])
    texts = [" ".join(t) for t in (base, one, two, far)] + [" ".join(base).upper() + "!", sentence(10), None, "", "hi", "Hi.", "?!", "?!"]
    rows = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert rows == {0: 0, 1: 0, 2: 0, 3: 3, 4: 0, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10, 11: 10}


def test_near_duplicates_miss_no_pair_of_short_texts(spark):
    texts = [text for i in range(3000) for text in (sentence(i, 13), sentence(i, 13).rsplit(" ", 1)[0] + " changed")]
    assert near_dedup.similarity(texts[0], texts[1]) == pytest.approx(0.8)
    rows = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert rows == {i: i - i % 2 for i in range(len(texts))}


def test_all_of_a_bucket_are_compared_to_the_text_with_the_most_company(spark):
    rows = [(i, [(0, 7)], 50, [1] * near_dedup.SKETCHES, 90 if i == 13 else i % 5) for i in range(40)]
    compared = spark.createDataFrame(
        rows, "id long, shared array<struct<place: int, sketch: long>>, runs long, marks array<short>, company long")
    pairs = {(r.a, r.b) for r in near_dedup._candidates(compared, None, 0).collect()}
    assert {(min(i, 13), max(i, 13)) for i in range(40) if i != 13} <= pairs and len(pairs) < 80


def test_texts_that_share_any_rare_run_are_paired_wherever_it_stands(spark):
    rarest = {1: [10, 50, 60], 2: [20, 50, 60], 3: [50, 55, 60], 4: [30, 55], 5: [40, 70], 6: [10, 50, 61]}
    rows = [(i, 100, runs, [0] * near_dedup.BITMAP) for i, runs in rarest.items()]
    distinct = spark.createDataFrame(rows, "id long, runs long, rarest array<long>, bitmap array<long>")
    pairs = sorted((r.a, r.b) for r in near_dedup._pairs_left(distinct, None).collect())
    assert pairs == [(a, b) for a in rarest for b in rarest if a < b and set(rarest[a]) & set(rarest[b])]


def test_rare_runs_are_sent_packed_to_find_those_of_several_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "RUNS_PER_ROUTE", 50)
    rng = np.random.default_rng(4)
    rows = [(i, i - i % 3, 100, [int(n) for n in rng.choice(400, 20, replace=False)]) for i in range(60)]
    found = near_dedup._shared_runs(spark.createDataFrame(rows, "id long, group long, runs long, rarest array<long>").repartition(3))
    groups = {item: {group for _, group, _, runs in rows if item in runs} for item in range(400)}
    wanted = [(i, group, place, item) for i, group, _, runs in rows for place, item in enumerate(runs) if len(groups[item]) > 1]
    assert sorted((r.id, r.group, r.place, r.item) for r in found.collect()) == sorted(wanted)


def test_runs_are_counted_over_all_texts(spark):
    texts = spark.range(50_000).select("id", F.concat(F.lit("one two three four five "), F.col("id").cast("string")).alias("text"))
    counters = near_dedup._run_counters(texts).value
    runs, _ = near_dedup.word_runs([b"one two three four five 7"])
    shared, own = counters[runs % near_dedup.COUNTERS]
    assert shared == round(8 * np.log2(1 + 50_000)) and 8 <= own < 32


def test_similarity_is_order_sensitive_and_matches_a_full_alignment():
    words = sentence(3, 200).split()
    assert near_dedup.similarity(" ".join(words), " ".join(words[100:] + words[:100])) == 0
    changed = words.copy()
    changed[70] = "zz"
    assert near_dedup.similarity(" ".join(words), " ".join(changed)) == pytest.approx(191 / 201)
    draw = random.Random(4)
    for _ in range(50):
        a, b = (draw.choices("abcd", k=draw.randint(0, 30)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert near_dedup.runs_in_common(a, b, band=40) == table[-1][-1]


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    texts = [None, "", "It's 3 cafés,\tok", "İstanbul ﬁn 　x", sentence(1, 6000), "<|endoftext|> <|x", *[sentence(i) for i in range(40)]]
    packed = packing.pack_documents(documents(spark, texts), path, length=512, keep_ids=True)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [t for r in parts for t in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r.start for r in parts] == list(range(0, len(ids), 512))
        assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(r.ids)}I", *r.ids)) for r in parts)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512
    assert len(filled) <= -(-sum(filled.values()) // 512) + 2
    assert {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()}.keys() == filled.keys()


def test_every_character_of_plain_text_gets_the_tokens_of_the_library():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer, encode = Tokenizer.from_file(path), packing.encoder(path)
    for c in map(chr, range(0x260)):
        for text in (c, f"a{c}b", f".{c}'{c} 's"):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_frequent_words_are_tokenized_once_however_many_rare_ones_pass():
    class Counted:
        def __init__(self, model):
            self.model, self.seen = model, []

        def tokenize(self, piece):
            self.seen.append(piece)
            return self.model.tokenize(piece)

    encode = packing._Encoder(packing.default_tokenizer(), memory=10)
    encode.pieces.model = model = Counted(encode.pieces.model)
    for rare in itertools.product("bcdfg", repeat=3):
        encode(f"The {''.join(rare)}, the")
    assert model.seen.count("the") == model.seen.count(",") == 1
    assert len(encode.pieces) <= 10


def test_best_fit_closes_the_fullest_bin_first():
    packer = packing.BestFit(10, open_bins=2)
    assert [packer.place(n) for n in (6, 7, 3, 8, 9, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (0, 6)]


def test_mix_moves_shortages_to_siblings_first(spark):
    counts = {("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 1000}
    rows = [(i, d, s) for (d, s), n in counts.items() for i in range(n)]
    docs = spark.createDataFrame([(n, d, s, "w") for n, (_, d, s) in enumerate(rows)], "doc_id long, domain string, source string, text string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    mixed = mixing.mix(docs, levels, {"domain": {"a": 0.5, "b": 0.5}}, total_tokens=1000, max_epochs=1.0)
    got = {(r.domain, r.source): r["count"] for r in mixed.groupBy("domain", "source").count().collect()}
    # x has 100 of its 250; y takes the rest of a's half, and b is not touched.
    assert got == {("a", "x"): 100, ("a", "y"): 400, ("b", "z"): 500}
    again = mixing.mix(docs, levels, {"domain": {"a": 0, "b": 1}}, total_tokens=2500, max_epochs=4.0, seed=3)
    assert again.groupBy("domain").count().collect() == [("b", 2500)]
    assert sorted(r["count"] for r in again.groupBy("doc_id").count().collect()) == [2] * 500 + [3] * 500


def test_what_lies_below_a_weight_of_zero_is_no_capacity(spark):
    rows = [("a", "used", 100), ("a", "left out", 900), ("b", "used", 1000)]
    docs = spark.createDataFrame(
        [(1000 * i + j, d, s, "w") for i, (d, s, n) in enumerate(rows) for j in range(n)], "doc_id long, domain string, source string, text string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    mixed = mixing.mix(docs, levels, {"source": {"left out": 0}}, total_tokens=1000, max_epochs=1.0)
    assert {r.domain: r["count"] for r in mixed.groupBy("domain").count().collect()} == {"a": 100, "b": 900}


def test_budgets_match_pouring_token_by_token(spark):
    """A common level rises until the budget is spent, in steps so small that no formula is needed."""
    draw = random.Random(6)
    supply = [(d, s, draw.randint(1, 60)) for d in "abc" for s in "wxyz"[: draw.randint(1, 4)]]
    weights = {"domain": {"a": 1.0, "b": 2.0, "c": 0.5}, "source": {"w": 3.0, "x": 1.0, "y": 0.5, "z": 0.0}}

    def poured(nodes, budget):
        nodes, got = {n: c for n, c in nodes.items() if c[0] > 0}, dict.fromkeys(nodes, 0.0)
        for _ in range(20_000):
            open_ = [n for n, (_, most) in nodes.items() if got[n] < most]
            left = budget - sum(got.values())
            if not open_ or left < 1e-6:
                break
            step = min(left, 0.05)
            for n in open_:
                got[n] = min(nodes[n][1], got[n] + step * nodes[n][0] / sum(nodes[m][0] for m in open_))
        return got

    table = spark.createDataFrame(supply, "domain string, source string, tokens long")
    for budget in (40.0, 150.0, 1000.0):
        found = {(r.domain, r.source): r.budget for r in mixing.leaf_budgets(table, ["domain", "source"], weights, F.lit(budget), 1.0).collect()}
        usable = {d: {s: (weights["source"][s], n) for e, s, n in supply if e == d} for d in "abc"}
        above = poured({d: (weights["domain"][d], sum(n for w, n in usable[d].values() if w)) for d in "abc"}, budget)
        for d in "abc":
            for s, want in poured(usable[d], above[d]).items():
                assert abs(found.get((d, s), 0.0) - want) < 0.2


def test_documents_without_a_listed_language_take_no_budget_from_the_others(spark):
    langs = ["en"] * 550 + ["de"] * 150 + ["fr"] * 150 + ["es"] * 150 + [None] * 16 + ["xx"] * 16
    docs = spark.createDataFrame([(i, lang, "web", "word") for i, lang in enumerate(langs)], "doc_id long, lang string, source string, text string")
    mixed = mixing.mix(docs, queries.mix_columns(), queries.MIX_WEIGHTS)
    got = {r.lang: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert got[None] <= 16 and got["xx"] <= 16 and got["en"] >= 540


def test_quality_and_language_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    from adledger.llm.frames import held_out

    model = quality.fit_quality(docs, labels.filter(~held_out("doc_id")))
    scored = quality.score_quality(docs, model).join(labels, "doc_id").filter(held_out("doc_id"))
    right = scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.9
    languages = language.fit_languages(docs.filter(~held_out("doc_id")))
    told = language.identify_language(docs, languages).join(docs.select("doc_id", "lang"), "doc_id").filter(held_out("doc_id"))
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    odd = language.identify_language(documents(spark, [None, "", "12 %", "the"]), languages).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and odd[3].lang_pred != "und"
    assert quality.score_quality(documents(spark, [None, ""]), model).select("score").distinct().count() == 1


def test_languages_are_learned_from_whole_texts(spark):
    starts = documents(spark, ["7 " * 1500 + text for text in ("the house and the garden " * 9, "das Haus und der Garten " * 9)])
    languages = language.fit_languages(starts.withColumn("lang", F.when(F.col("doc_id") == 0, "en").otherwise("de")))
    assert list(languages.predict(["the garden", "der Garten"])[0]) == ["en", "de"]


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0
    assert mixing.mix(none, {"source": F.col("id")}, {}).count() == 0
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(none, no_labels)
    assert quality.score_quality(none, model).count() == quality.keep_good(none, model).count() == 0
    assert quality.score_quality(documents(spark, ["x"]), model).first().score == 0.5
    languages = language.fit_languages(none.withColumn("lang", F.lit("en")))
    assert language.identify_language(none, languages).count() == 0
    assert language.identify_language(documents(spark, ["x"]), languages).first().lang_pred == "und"


def test_components_extend_known_ones(spark):
    def links(pairs):
        return spark.createDataFrame(pairs, "a long, b long")

    first = connected_components(links([(1, 2), (2, 3), (3, 4), (4, 5), (8, 9), (20, 21)]))
    assert dict(first.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8, 20: 20, 21: 20}
    more = connected_components(links([(9, 5), (21, 30), (40, 41)]), first)
    assert dict(more.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 1, 9: 1, 20: 20, 21: 20, 30: 20, 40: 40, 41: 40}
