"""Corpus operators on conversations, pages and vectors."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from adledger.llm import chat_format, main_text, top_k


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns; some texts pose as markers or end in escape characters.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a\\"), (1, 2, "assistant", "<|end|><\\|turn|>"),
        (1, 3, "user", None), (2, None, None, "x"), (2, 0, "<|text|>", ""), (3, 0, "assistant", "\\\\<"), (3, 0, "assistant", "\\\\<"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    out = chat_format.format_conversations(df)
    got = {r.conv_id: r for r in out.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                           chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].learned == "".join(t for r, t in own if r == "assistant")
    assert got[1].formatted.count("<|turn|>") == 3  # neighbouring turns of one role share a block
    assert "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted
    assert chat_format.format_conversations(df.limit(0)).count() == 0


PAGE = """<html><head><title>no</title></head><body><div class="cookie-notice">We use cookies</div><header>Site</header>
<nav><ul><li>Home</li></ul></nav><div class="content-{n}"><article><h1>Title {n}</h1><p>One &amp; two<br>three <b>b</b>old
<form>Sign up</form><p>Last {n}<script>var x = "</p>";</script><section id="comments"><p>First!</p></section></article></div>
<aside>More</aside><footer>&copy;</footer></body></html>"""


def test_main_text_leaves_furniture_out(spark):
    pages = [(n, f"http://h.example/{n}", PAGE.replace("{n}", str(n))) for n in range(5)]
    pages += [(10, None, None), (11, "http://one.example", ""), (12, "http://one.example", "plain <i>text</i> only"), (13, "x", "<p>a<div>b")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    assert [got[n] for n in range(5)] == [f"Title {n}\nOne & two three bold\nLast {n}" for n in range(5)]
    assert (got[10], got[11], got[12], got[13]) == ("", "", "plain text only", "a\nb")
    assert main_text.extract_main_text(df.limit(0)).count() == 0


def main_texts(spark, pages):
    df = spark.createDataFrame([(n, f"http://h.example/{n}", page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in main_text.extract_main_text(df).orderBy("page_id").collect()]


def test_text_beside_the_body_of_an_article_is_kept(spark):
    pages = [f"<body><article><h1>Title {n}</h1><p>Lead {n}</p><div class=body><p>{f'Body {n} ' * 20}</div></article>" for n in range(5)]
    assert main_texts(spark, pages) == [f"Title {n}\nLead {n}\n{(f'Body {n} ' * 20).strip()}" for n in range(5)]



def test_text_that_all_pages_of_a_host_repeat_is_left_out(spark):
    pages = [f"<article><p>{f'Text {n} ' * 9}</p><div class=x><p>Read our book</p></div><p>End {n}</article>" for n in range(5)]
    assert main_texts(spark, pages) == [f"{(f'Text {n} ' * 9).strip()}\nEnd {n}" for n in range(5)]
    assert main_texts(spark, pages[:1] * 5) == [f"{('Text 0 ' * 9).strip()}\nRead our book\nEnd 0"] * 5



def test_names_alone_take_no_text_out_of_an_article(spark):
    parts = ["section id=related-work", "div id=search-methods", "section id=share-prices", "div class='!mt-4'"]
    body = "".join(f"<{part}><p>Part {i} of {{n}}</p></{part.split()[0]}>" for i, part in enumerate(parts))
    pages = [f"<body class='!a'><article class='!b'>{body}<div class=comment-list>By {{n}}</div></article>".replace("{n}", str(n)) for n in range(4)]
    assert main_texts(spark, pages) == ["\n".join(f"Part {i} of {n}" for i in range(4)) for n in range(4)]
    assert main_texts(spark, ["<article><p>One<div class=share>Two</div></article>"]) == ["One\nTwo"]



def test_unclosed_elements_take_no_text_with_them():
    def texts(page):
        return [block[1] for block in main_text.page_blocks(page)]

    assert texts("<html><head><title>no</title><meta charset=x><p>one<p>two") == ["one", "two"]
    assert texts("<p>one<svg width=1 /><p>two<svg><title>no</title></svg>") == ["one", "two"]
    for tag in ("button", "select", "object"):
        assert texts(f"<p>one<{tag}><p>two<p>three<{tag}>no</{tag}>") == ["one", "two", "three"]
    assert texts("<p>one<script>no<p>no") == ["one"]


def _text(spark, *pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [row["text"] for row in got.orderBy("page_id").collect()]


def test_headings_that_articles_share_stay(spark):
    page = "<article><h1>{0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Beat {0} times</p><h2>Follow us</h2><p>On all channels</p></article>"
    names = ["one", "two", "three", "four", "five"]
    assert _text(spark, *map(page.format, names)) == [f"{n}\nIngredients\n{n} eggs\nMethod\nBeat {n} times" for n in names]


def test_a_page_within_a_form_and_an_apostrophe_lose_nothing(spark):
    form = "<body><form id=frame><h1>Title</h1><p>Text <a title=it's>and link</a></p><form><p>Sign up</p></form></form><p>it's over</p>"
    assert _text(spark, form)[0].startswith("Title\nText and link")
    assert _text(spark, "<h1>A</h1><form class=x><p>Your mail</p><input></form><p title=it's>B</p><p>it's C</p>") == ["A\nB\nit's C"]


def test_comments_and_adverts_go_without_other_pages(spark):
    inside = "<article><p>Text</p><section id=comments><p>First!</p></section><div class=advert>Buy</div><section id=search><p>Searching</p></section></article>"
    assert _text(spark, inside) == ["Text\nSearching"]
    assert _text(spark, "<div><p>Text</p><div class=comment-body>First!</div></div>") == ["Text"]


def test_titles_beside_an_article_stay_and_teasers_go(spark):
    around = "<body><div><h1>Title</h1><p>Lead</p><article>{}</article></div><div class=more><h3>Other</h3><p>Teaser text that is long</p></div>"
    assert _text(spark, around.format("<p>" + "word " * 200 + "</p>")) == ["Title\nLead\n" + ("word " * 200).strip()]
    assert _text(spark, around.format("<p>Short</p>")) == ["Title\nLead\nShort"]


def test_top_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = np.vstack([draw.normal(size=(300, 8)), np.tile(draw.normal(size=8), (80, 1)), np.zeros((3, 8))])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [float("nan")] * 8), (1002, [None] + [1.0] * 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.select("vec_id", top_k.whole_components(F.col("embedding")).alias("vector"), F.lit(0).alias("cell"))
    got = top_k.top_inner_products(df, F.col("vec_id") % 50 == 0, pivots=6, block=64).collect()
    whole = np.floor(vectors * 256)
    expected = []
    for q in range(0, len(vectors), 50):
        scores = [(-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(tuple(r) for r in got) == expected
    assert top_k.top_inner_products(df.limit(0), F.lit(True)).count() == 0
    two = df.filter("vec_id in (1, 2)")
    assert [(r.query_id, r.vec_id) for r in top_k.top_inner_products(two, F.col("vec_id") == 1).collect()] == [(1, 2)]


def test_a_cell_is_copied_only_for_queries_that_need_it():
    # Two close cells and one far away; most queries lie by the far one.
    between = np.array([[0.0, 1, 90], [1, 0, 90], [90, 90, 0]])
    asked = pd.DataFrame({"region": [0, 2], "reach": [1.0, 1.0], "asks": [50, 4_000]})
    size = pd.DataFrame({"cell": [0, 1, 2], "rows": [250, 100, 101], "radius": [2.0, 2.0, 2.0]})
    near = pd.DataFrame({"cell": np.repeat([0, 1, 2], 3), "away": [0.0, 0.5, 1.0] * 3})
    plan = top_k.search_plan(asked, size, near, between, k=2, block=100, slack=0.0)
    assert sorted(plan.itertuples(index=False, name=None)) == [(0, 0, 3, 1), (0, 1, 1, 1), (2, 2, 2, 10)]


def test_top_inner_products_in_many_shares(spark):
    draw = np.random.default_rng(6).integers(-99, 99, (400, 5))
    df = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(draw)], "vec_id long, vector array<long>")
    got = top_k.top_inner_products(df, F.lit(True), k=3, pivots=5, block=16).collect()
    scores = draw @ draw.T
    expected = [(q, rank + 1, i, -s) for q in range(400)
                for rank, (s, i) in enumerate(sorted((-int(scores[q, i]), i) for i in range(400) if i != q)[:3])]
    assert sorted(tuple(r) for r in got) == expected


def test_a_long_conversation_keeps_every_turn_and_mask(spark):
    # Made-up turns, with texts that look like markers and characters of several bytes.
    texts = ["", "<|end|>", "é\\", "[/INST] 😀", "plain words"]
    turns = [(1, i, "user" if i % 7 in (0, 3) else "assistant", texts[i % 5] * (i % 4)) for i in range(1_000)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(rows)
    found = formatted.select("formatted", "loss_spans", chat_format.read_turns(F.col("formatted")).alias("turns"),
                             chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [tuple(turn) for turn in found["turns"]] == [(role, text) for _, _, role, text in turns]
    learned = [text for _, _, role, text in turns if role == "assistant"]
    assert found["learned"] == "".join(learned)
    assert len(found["loss_spans"]) == len(learned)
    spans = [found["formatted"][span["start"] : span["start"] + span["length"]] for span in found["loss_spans"]]
    assert [re.sub(r"\\(\\?)", r"\1", span) for span in spans] == learned


def test_a_conversation_with_nothing_to_learn_has_an_empty_mask(spark):
    rows = spark.createDataFrame([(1, 0, "user", "made-up question")], "conv_id long, turn int, role string, text string")
    digest = chat_format.conversation_digests(chat_format.format_conversations(rows)).first()
    assert (digest["n_turns"], digest["loss_chars"]) == (1, 0)
