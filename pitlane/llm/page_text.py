"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share templates.  Every page scores its containers and votes
for the one that holds its running text, named by a generalised path of tags and
classes.  Votes are summed per host in Spark; then every page is read again, and
its text is taken from the place that most of its host's pages agree on.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.stored import input_columns, small_batches, stored

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
#: Elements that never belong to an article's text.
DROPPED = frozenset("head script style title noscript template iframe object svg math canvas audio video nav footer aside "
                    "form button input select textarea dialog menu xmp noembed noframes".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre "
                   "search section summary table tbody tfoot thead tr ul".split())
#: Elements that may hold an article.
CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())
#: Open elements that a new one ends: itself, and up to which element to look.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}
#: Words in classes, ids and roles that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promotion promotions banner banners "
    "nav navbar navigation menu menus breadcrumb breadcrumbs pager pagination toolbar sidebar sidebars aside complementary "
    "footer contentinfo masthead cookie cookies consent gdpr notice notices notification notifications alert popup modal overlay "
    "newsletter subscribe subscription signup login search share sharing social related recommended recommendations "
    "comment comments commentlist discussion disqus respond replies reply hidden".split())
#: Class words after which the next one says what else a page has, not what the element is.
ABOUT = frozenset("has with without no is not show hide".split())

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|$)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """An element of a page, with the text it holds directly as (block, text)."""

    __slots__ = ("tag", "names", "up", "dropped", "path", "weight")

    def __init__(self, tag: str, names: dict[str, str], up: Element | None):
        self.tag, self.names, self.up, self.weight = tag, names, up, 0
        self.dropped = bool(up and up.dropped) or self._surrounds()
        self.path = up.path if up else ""
        if tag in CONTAINERS:
            marks = ""
            if tag not in ("html", "body"):     # whose classes tell pages apart, not places
                classes = sorted({c for word in names.get("class", "").split() if (c := _general(word))})
                marks = "".join(f".{c}" for c in classes) + (f"#{i}" if (i := _general(names.get("id", ""))) else "")
            self.path += f"/{tag}{marks}"

    def _surrounds(self) -> bool:
        if self.tag in DROPPED or "hidden" in self.names or self.names.get("aria-hidden", "").lower() == "true":
            return True
        if _INVISIBLE.search(self.names.get("style", "")):
            return True
        if self.tag == "header":        # that of an article holds its title
            up = self.up
            while up and up.tag not in ("article", "section", "main", "body"):
                up = up.up
            return not up or up.tag != "article"
        if self.tag in ("html", "body", "main"):
            return False
        for name in (*self.names.get("class", "").split(), self.names.get("id", ""), self.names.get("role", "")):
            words = [w.lower() for w in _WORD.findall(name)]
            if any(w in AROUND and not (i and words[i - 1] in ABOUT) for i, w in enumerate(words)):
                return True
        return False


def _general(name: str) -> str:
    """A class or id without the parts that hold digits, which number or hash."""
    return "-".join(part for part in re.split(r"[-_:]+", name.lower()) if part and not re.search(r"\d", part))


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name or text, attributes) with kind text, start or end."""
    at, end, quotes = 0, len(page), 16      # after so many unclosed quotes, quoting is given up
    while at < end:
        mark = page.find("<", at)
        if mark < 0:
            yield "text", page[at:], ""
            return
        if mark > at:
            yield "text", page[at:mark], ""
        found = quotes and _TAG.match(page, mark)
        if not found:
            found = _LOOSE_TAG.match(page, mark)
            quotes -= bool(found and quotes)
        if not found:
            if gap := _COMMENT.match(page, mark):
                at = gap.end()
            elif page[mark + 1:mark + 2].isalpha() and page[mark + 1:mark + 2].isascii():
                return                      # the page breaks off within a tag
            else:
                yield "text", "<", ""
                at = mark + 1
            continue
        at, tag = found.end(), found[2].lower()
        yield "end" if found[1] else "start", tag, found[3]
        if not found[1] and tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            at = close.start() if close else end


def read_blocks(page: str) -> list[tuple[Element, str]]:
    """The blocks of text of a page in order, each with the element it lies in."""
    root = Element("html", {}, None)
    body = Element("body", {}, root)
    here, blocks, parts = body, [], []
    place = here

    def finish() -> None:
        if parts and (text := " ".join("".join(parts).split())):
            blocks.append((place, text))
        parts.clear()

    for kind, value, attributes in _tokens(page):
        if kind == "text":
            if not here.dropped:
                if not parts:
                    place = here
                parts.append(html.unescape(value))
            continue
        if value in BLOCKS:
            finish()
        elif value in ("br", "td", "th"):
            parts.append(" ") if parts else None
        if value in ("html", "body"):
            if kind == "start" and here is body:
                names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(attributes)}
                if value == "body":
                    here = body = Element("body", names, root)
            continue
        if kind == "end":
            up = here
            while up is not body and up.tag != value:
                if value not in BLOCKS and up.tag in BLOCKS:
                    break                   # a stray end tag of inline markup ends no block
                up = up.up
            if up is not body and up.tag == value:
                here = up.up
            continue
        ended, limit = ENDS.get(value, ({"p"}, {"button", "td", "th", "table"}) if value in BLOCKS else ((), ()))
        up = here
        while ended and up is not body and up.tag not in limit:
            if up.tag in ended:
                here = up.up
                break
            up = up.up
        if value not in VOID:
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(attributes)} if attributes else {}
            here = Element(value, names, here)
    finish()
    return blocks


def _inside(element: Element | None, path: str) -> bool:
    while element:
        if element.path == path and element.tag in CONTAINERS:
            return True
        element = element.up
    return False


def choose_container(blocks: list[tuple[Element, str]], share: float = 0.7) -> str | None:
    """The path of the smallest container with at least ``share`` of the page's
    text, None for a page without text."""
    total, weights = 0, {}
    for element, text in blocks:
        total += len(text)
        while element:
            if element.tag in CONTAINERS:
                element.weight += len(text)
                weights[id(element)] = element
            element = element.up
    fitting = [e for e in weights.values() if e.weight >= share * total]
    return max(fitting, key=lambda e: e.path.count("/")).path if total else None


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [choose_container(read_blocks(page)) for page in batch.column("page").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def main_text(page: str, agreed: list[str] | None = None) -> str:
    """The text of a page in the first of the ``agreed`` containers that it has,
    or else in the one that it would vote for itself."""
    blocks = read_blocks(page)
    for path in agreed or []:
        if found := [text for element, text in blocks if _inside(element, path)]:
            return "\n\n".join(found)
    own = choose_container(blocks)
    return "\n\n".join(text for element, text in blocks if _inside(element, own)) if own else ""


@F.pandas_udf(T.StringType())
def _texts(pages: pd.Series, agreed: pd.Series) -> pd.Series:
    return pages.combine(agreed, lambda page, paths: main_text(page, None if paths is None else list(paths)))


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, NULL without one."""
    return F.nullif(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      least_share: float = 0.01) -> DataFrame:
    """``pages`` with their main text in a new column ``main_text``.

    The text is that of an article without menus, headers, footers, sidebars,
    notices, adverts, forms, reader comments and markup.  Character references are
    decoded, white space within a block becomes one space, and blocks are joined
    by an empty line.  Nothing else is dropped, whatever its length.

    A container counts for a host once two pages and ``least_share`` of its pages
    vote for it; pages without such a container, and those without host, go by
    their own vote.  A NULL or empty page has an empty text.  Repeated rows are
    kept and vote each.  An empty table gives no rows.
    """
    spark = pages.sparkSession
    small_batches(spark)
    whole = F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit(""))
    rows = pages.select(url_host(F.col(f"`{url_col}`")).alias("host"), whole.alias("page"))
    votes = (rows.where("host is not null and page <> ''").mapInArrow(_vote, "host string, path string")
             .where("path is not null").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    votes = stored(votes, "container-votes")
    voters = votes.groupBy("host").agg(F.sum("votes").alias("voters"))
    agreed = (votes.join(voters, "host").where((F.col("votes") >= 2) & (F.col("votes") >= least_share * F.col("voters")))
              .groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("votes"), "path"))).alias("paths")))
    agreed = stored(agreed.select(F.col("host").alias("_host"), F.col("paths.path").alias("_agreed")), "agreed-containers")
    joined = pages.join(agreed, url_host(pages[url_col]) == F.col("_host"), "left")
    return joined.select(*(pages[c] for c in pages.columns if c != "main_text"),
                         _texts(whole, F.col("_agreed")).alias("main_text"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet"))
    texts = extract_main_text(input_columns(pages, page_id="page_id", url="url", html="html"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
