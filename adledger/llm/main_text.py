"""Main text of web pages: all of the article, without the furniture around it.

What pages of a host repeat in the same place beside different texts is its
template; the rest fills the template's slots and is kept.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.llm.frames import settled, small_side, text_of

# Quotes count only after an equals sign.
_ATTRIBUTES = r"""(?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements that run to their end tag whatever they hold, or to the end of the page.
_RAW = frozenset("script style iframe textarea".split())
# Other elements whose content is no text of the page. Without an end tag of their own they hold nothing.
_SILENT = frozenset("title noscript template object svg canvas select button".split())
# Elements that a line of text runs through.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that hold blocks; paragraphs and headings are blocks themselves.
_CONTAINERS = frozenset("html body main article section div header footer nav aside form dialog menu fieldset figure details table ul ol dl".split())
# Elements that are furniture wherever they are, and names that are outside of articles.
_FURNITURE_TAGS = frozenset("nav footer aside dialog menu".split())
# A form with one of these in it is the frame of a whole page, not a form of its own.
_PAGE_PARTS = re.compile(r"<(?:article|main|h1|nav|header|footer)[\s>]", re.IGNORECASE)
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-]|\d)", re.IGNORECASE)
# Names of these are furniture inside an article too; others only if several pages of the host have them.
_NEVER_TEXT = re.compile(r"(?:^|[_-])(?:ads?|advert\w*|comments?|cookies?|disqus|newsletter|promo\w*|sharing|social|sponsor\w*)(?:$|[_-])", re.IGNORECASE)
# Words that say where furniture is or what it is made of. Any other word, as in "related-work", makes it a topic.
_PLACES = re.compile(
    r"(?:area|article|author|bar|block|body|bottom|box|buttons?|container|content|entry|form|global|header|icons?|inner|items?|left|links?|list|main|outer|"
    r"page|panel|posts?|primary|right|secondary|section|signup|site|text|thread|top|wrap|wrapper|wp|\d+)?", re.IGNORECASE)
_ARTICLE = re.compile(r".*?/(?:article|main)[./]")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_DIGITS = re.compile(r"\d+")
_BLOCK_END = re.compile(r"\s+")


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where each ``tag`` element that has an end tag of its own ends, by the end of its start tag."""
    ends: dict[int, int] = {}
    starts: list[int] = []
    for found in re.finditer(rf"<(/?){tag}(?=[\s/>]){_ATTRIBUTES}>", page, re.IGNORECASE):
        if not found[1]:
            if not found[0].endswith("/>") or tag != "svg":
                starts.append(found.end())
        elif starts:
            ends[starts.pop()] = found.end()
    return ends


def _only_furniture(names: str, kind: re.Pattern = _FURNITURE) -> bool:
    """Whether one of ``names`` is made of words for furniture, one of that ``kind``, and its place alone."""
    return any(kind.search(name) and all(_FURNITURE.fullmatch(part) or _PLACES.fullmatch(part) for part in re.split("[_-]", name))
               for name in names.split())


def page_blocks(page: str) -> list[tuple[str, str, bool, str | None, int | None]]:
    """The text blocks of a page in order, each with the path of containers around it.

    A path lists containers from the outside, like ``/page/body/div.post/``.
    After path and text come whether the block is furniture, the path of a
    container in an article that is furniture by its name only, and 1 for a
    heading. References are decoded and white space is made single blanks.
    Unclosed and stray tags do no harm.
    """
    blocks: list[tuple[str, str, bool, str | None, int | None]] = []
    heading = False
    stack: list[tuple[str, str, bool, bool]] = []
    marked = re.search(r"<(?:article|main)[\s>]", page, re.IGNORECASE) is not None
    words: list[str] = []
    ends: dict[str, dict[int, int]] = {}

    def close_block() -> None:
        text = _BLOCK_END.sub(" ", html.unescape("".join(words))).strip()
        words.clear()
        if text:
            named = next((i + 1 for i, container in enumerate(stack) if container[3]), 0)
            path, around = ("/page/" + "".join(container[1] + "/" for container in part) for part in (stack, stack[:named]))
            blocks.append((path, text, any(container[2] for container in stack), around if named else None, 1 if heading else None))

    at = 0
    while True:
        found = _MARKUP.search(page, at)
        if found is None:
            words.append(page[at:])
            break
        words.append(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW:
            if not found[1]:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in _SILENT:
            if tag not in ends:
                ends[tag] = _ends(page, tag)
            at = ends[tag].get(at, at)
            continue
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
            continue
        close_block()
        heading = tag in _HEADINGS and not found[1]
        if tag not in _CONTAINERS:
            continue
        if found[1]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
        elif tag not in _EMPTY:
            names = " ".join("".join(n) for n in _NAMES.findall(found[3]))
            within = any(t in ("article", "main") for t, *_ in stack)
            furniture = tag in _FURNITURE_TAGS or (tag == "header" and not within)
            if tag in ("form", "fieldset"):
                if tag not in ends:
                    ends[tag] = _ends(page, tag)
                furniture = at in ends[tag] and not _PAGE_PARTS.search(page, at, ends[tag][at])
            named = tag not in ("html", "body", "main", "article") and (
                bool(_FURNITURE.search(names)) if marked and not within else _only_furniture(names))
            name = _DIGITS.sub("#", ".".join([tag, *names.split()])).replace("/", "|")
            sure = named and (not within or _only_furniture(names, _NEVER_TEXT))
            stack.append((tag, name, furniture or sure, named and within))
    close_block()
    return blocks


def host_of(url: Column) -> Column:
    """The host in an address, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def article_blocks(blocks: list[tuple]) -> list[tuple]:
    """``blocks`` without furniture, each heading with the place of the next other block.

    If there is an ``article`` or ``main``, text outside counts only where it stands
    in the containers around that, as a title and a lead do; text in containers of its own is a teaser.
    """
    own = [block for block in blocks if not block[2]]
    articles = {found[0] for block in own if (found := _ARTICLE.match(block[0]))}
    if articles:
        own = [block for block in own if _ARTICLE.match(block[0]) or any(path.startswith(block[0]) for path in articles)]
    out, following = [], None
    for place in range(len(own) - 1, -1, -1):
        *rest, heading = own[place]
        if not heading:
            following = place
        out.append((*rest, following if heading else None))
    return out[::-1]


def longest_block(blocks: list[tuple]) -> int:
    """A hash of the longest text, which tells articles apart but not copies of one."""
    longest = max((block[1] for block in blocks), key=len, default="")
    return int.from_bytes(hashlib.blake2b(longest.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def deduce_templates(pages: DataFrame, least_articles: int = 3, most_share: float = 0.5) -> DataFrame:
    """For each ``host`` the ``constant`` parts of its template, as hashes.

    These are blocks, by path and text, and containers named as furniture that more than one page has.

    A block is constant if it stands beside at least ``least_articles`` different
    longest blocks, and beside ``most_share`` of all that the host has. Copies of
    an article thus don't make its text a template.
    """
    articles = pages.groupBy("host").agg(F.count_distinct("longest").alias("all")).filter(F.col("all") >= least_articles)
    blocks = pages.select("host", "longest", F.explode("blocks").alias("block"))
    beside = blocks.groupBy("host", F.xxhash64("block.path", "block.text").alias("key")).agg(F.count_distinct("longest").alias("n"))
    constant = beside.filter(F.col("n") >= least_articles).join(articles, "host").filter(F.col("n") >= most_share * F.col("all"))
    named = pages.select("host", "page_id", F.explode("blocks.named").alias("named")).filter("named is not null")
    named = named.groupBy("host", F.xxhash64("named").alias("key")).agg(F.count_distinct("page_id").alias("n")).filter("n > 1")
    return constant.select("host", "key").union(named.select("host", "key")).groupBy("host").agg(F.collect_list("key").alias("constant"))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", id_column: str = "page_id",
                      most_hosts: int = 200_000) -> DataFrame:
    """The ``text`` of every page: its article, blocks joined by line breaks.

    Returns the id and address columns and ``text``. Furniture is left out:
    menus, headers, footers, sidebars, notices, adverts, forms, comments by
    readers, and what the host's pages have in common. Null, empty and text-free pages give an empty text; rows that
    repeat an id are all kept. Other columns are ignored; an empty table gives an empty result.
    """
    block = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("text", T.StringType()),
                                      T.StructField("furniture", T.BooleanType()), T.StructField("named", T.StringType()),
                                      T.StructField("leads", T.IntegerType())]))
    kinds = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                          T.StructField("host", T.StringType()), T.StructField("longest", T.LongType()), T.StructField("blocks", block)])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [article_blocks(page_blocks(page)) for page in batch["html"]]
            yield batch.assign(longest=[longest_block(b) for b in blocks], blocks=blocks).drop(columns="html")

    url = F.col(url_column).cast("string")
    source = pages.select(F.col(id_column).cast("long").alias("page_id"), url.alias("url"), host_of(url).alias("host"), text_of(html_column).alias("html"))
    parsed = settled(source.mapInPandas(parse, kinds), "main_text_blocks")
    templates = small_side(settled(deduce_templates(parsed), "main_text_templates"), most_hosts)
    constant = F.transform("blocks", lambda b: F.array_contains("constant", F.xxhash64(b["path"], b["text"])) | (
        b["named"].isNotNull() & F.array_contains("constant", F.xxhash64(b["named"]))))
    # Articles may share headings: one stays if what it leads to does.
    stays = F.transform("blocks", lambda b, i: ~F.col("fixed")[i] | F.coalesce(~F.get("fixed", b["leads"]), F.lit(False)))
    parsed = parsed.join(templates, "host", "left").withColumn("fixed", F.when(F.col("constant").isNotNull(), constant)).withColumn(
        "stays", F.when(F.col("fixed").isNotNull(), stays))
    slots = F.filter("blocks", lambda b, i: F.col("stays")[i])
    return parsed.select(
        F.col("page_id").alias(id_column), F.col("url").alias(url_column),
        F.array_join(F.transform(F.when(F.col("constant").isNull(), F.col("blocks")).otherwise(slots), lambda b: b["text"]), "\n").alias("text"))
