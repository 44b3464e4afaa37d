"""Main text of web pages, by templates deduced from the pages of the same host.

A page is read as a sequence of tokens: its containers, told apart by the path of tags that
leads to them, and the words of the blocks of text in each.  Within a host, tokens with the
same occurrence vector (which pages hold them) form an equivalence class.  Classes of
several tokens that most of the host's pages hold are its template, inside the article as
well as around it: a notice repeated on each page goes wherever it stands.  What remains
are slots that differ from page to page.  The main text stands in the slots of the article
element, or in all slots of a page that marks no article; slots in menus, footers, forms
and the like never count, unless they hold the article itself.

Pages with the same main text count as one page, so that an article is no template for
having many copies.
An occurrence vector is as long as its host has pages, so it is never built: a hash of each page, combined by exclusive or over the pages, stands for it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices
from ridgeline.sources.scratch import fresh_folder

# Elements whose content is not text of the page.
HIDDEN = frozenset("head script style template noscript svg math iframe object canvas audio video textarea select "
                   "datalist title".split())
RAW = frozenset("script style textarea title iframe noscript".split())

# Elements and whole class names, ids or roles that mark something else than the article.
ASIDE_TAGS = frozenset("nav footer aside dialog menu button".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo promotion related "
    "reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary "
    "ad-container comment-form comment-list comments-area cookie-banner cookie-notice main-nav nav-menu related-articles "
    "related-posts share-buttons sidebar-widget site-footer site-nav social-links social-share widget-area".split())
# These mark a page's head outside an article, and the article's own title inside one.
HEADER_NAMES = frozenset("header masthead site-header page-header".split())
FRAME_TAGS = frozenset(("html", "body"))

# Elements that hold others and end with their own tag; the template is made of them.
CONTAINERS = frozenset("html head body article main section header nav footer aside div form dialog menu ul ol li dl table "
                       "tbody thead tfoot tr td th figure fieldset details button".split()) | HIDDEN
# Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)



class Container(NamedTuple):
    """Where a text stands: the tags that lead to it, the asides around it, and the article or main element it belongs to."""

    path: str = ""
    asides: int = 0
    owner: str = ""
    hidden: bool = False


ROOT = Container()
# Elements made for asides weigh more than any number of forms and class names.
ASIDE_TAG = 1_000_000

MIN_PAGES = 3


def _enter(parent: Container, name: str, attributes: str) -> Container:
    path = f"{parent.path}/{name}"
    if parent.hidden or name in HIDDEN:
        return Container(path, hidden=True)
    if name in FRAME_TAGS:
        return parent._replace(path=path)
    if name == "article" or name == "main":
        return parent._replace(path=path, owner=parent.owner if parent.owner == "article" else name)
    names = {n for a, b, c in _MARKS.findall(attributes) for n in (a or b or c).lower().split()} if attributes else frozenset()
    if name in ASIDE_TAGS or not parent.owner and name == "header":
        return Container(path, parent.asides + ASIDE_TAG)
    if name == "form" or names & ASIDE_NAMES or not parent.owner and names & HEADER_NAMES:
        return Container(path, parent.asides + 1)
    return parent._replace(path=path)


def read_page(page: str) -> list[tuple[Container, str]]:
    """(container, text) of each block in page order; texts keep their character references.

    Tags that were never opened are ignored, and an end tag closes all it contains.
    """
    stack, names, blocks, held, at = [ROOT], [""], [], [], 0
    end = len(page)
    while at < end:
        found = _MARKUP.search(page, at)
        if not found:
            held.append(page[at:])
            break
        if found.start() > at:
            held.append(page[at:found.start()])
        at = found.end()
        name = found[2]
        if not name:
            continue
        name = name.lower()
        if name in VOID and name != "hr":
            if name not in INLINE:
                held.append(" ")
        elif name not in INLINE and held:
            blocks.append((stack[-1], "".join(held)))
            held = []
        if name not in CONTAINERS:
            continue
        if found[1]:
            if name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del names[keep:], stack[keep:]
            continue
        if name in RAW:  # its content is no markup; it ends with its own end tag
            close = re.compile(f"</{name}", re.I).search(page, at)
            at = close.start() if close else end
            if close:
                at = page.find(">", at) + 1 or end
            continue
        if name == "li" and names[-1] == "li":  # an open item ends where the next begins
            names.pop(), stack.pop()
        if not found[3].endswith("/"):
            stack.append(_enter(stack[-1], name, found[3]))
            names.append(name)
    if held:
        blocks.append((stack[-1], "".join(held)))
    return [(c, words) for c, text in blocks if not c.hidden and (words := " ".join(text.split()))]


def _hash(*parts: object) -> int:
    """A signed 64-bit hash."""
    value = xxhash.xxh3_64_intdigest("\0".join(map(str, parts)))
    return value - (1 << 64) if value >> 63 else value


def host_of(url: str = "url"):
    """The host in a URL in lower case, without port; empty for a NULL or odd one."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed): hashes of the (container, text) pairs that belong to each host's template.

    ``pages`` has host and html.  A token needs MIN_PAGES different pages at least;
    with fewer, nothing tells a template from content.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = []
            for host, page in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
                blocks = read_page(page)
                seen = _hash(_choose(blocks))
                # The page itself is a token too; it counts the host's pages.
                own = {(0, 0, 0)}
                for container, text in blocks:
                    path = _hash(container.path)
                    own |= {(path, 0, 1), (path, _hash(container.path, text), text.count(" ") + 1)}
                found += [(host, *token, seen) for token in own]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["host", "path", "text", "words", "seen"])

    path = fresh_folder(pages.sparkSession, "page-tokens")
    (pages.mapInArrow(tokens, "host string, path long, text long, words long, seen long").distinct()
     .groupBy("host", "path", "text", "words").agg(F.bit_xor("seen").alias("vector"), F.count(F.lit(1)).alias("pages"))
     .where(F.col("pages") >= MIN_PAGES).write.parquet(path))
    vectors = pages.sparkSession.read.parquet(path)
    totals = vectors.where("path = 0 AND text = 0").select("host", F.col("pages").alias("host_pages"))
    # A class: tokens of one host with one vector.  Containers have text 0.
    classes = vectors.join(totals, "host").where(2 * F.col("pages") > F.col("host_pages")).groupBy("host", "vector", "pages").agg(
        F.sum("words").alias("tokens"), F.collect_set(F.when(F.col("text") != 0, F.col("text"))).alias("texts"))
    return (classes.where("tokens >= 2").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))
            .where(F.size("fixed") > 0))


def _choose(blocks: list[tuple[Container, str]]) -> str:
    """The blocks of the article, or of a page without one all that stand in no aside, joined by spaces.

    Whatever holds the article is no aside.  The article is the one with the fewest asides
    around it, or a main element's own text when that has fewer still and is longer.
    """
    sizes: dict[tuple[str, int], int] = {}
    for c, text in blocks:
        sizes[c.owner, c.asides] = sizes.get((c.owner, c.asides), 0) + len(text)
    nearest = {owner: min(a for o, a in sizes if o == owner) for owner in {o for o, _ in sizes}}
    owners = [o for o in ("article", "main") if o in nearest]
    if owners:
        depth = nearest[owners[0]]
        if len(owners) == 2 and nearest["main"] < depth and sizes["main", nearest["main"]] > sizes["article", depth]:
            depth = nearest["main"]
        return " ".join(text for c, text in blocks if c.owner and c.asides <= depth)
    depth = nearest.get("", 0)
    return " ".join(text for c, text in blocks if c.asides == depth < ASIDE_TAG)


def main_text(page: str, fixed: frozenset[int] = frozenset()) -> str:
    """The page's main text: blocks joined by one space, references decoded."""
    slots = [(c, text) for c, text in read_page(page) if not fixed or _hash(c.path, text) not in fixed]
    return " ".join(html.unescape(_choose(slots)).split())


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html",
                  text: str = "text") -> DataFrame:
    """(page_id, url, text, n_chars) for every page; a NULL page counts as empty and has an empty text."""
    given = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host_of(url).alias("host"),
                         F.coalesce(F.col(markup), F.lit("")).alias("html"))
    spark = pages.sparkSession
    path = fresh_folder(spark, "page-templates")
    deduce_templates(given.select("host", "html")).write.parquet(path)
    # One short row per host; Spark broadcasts it when it is small and else splits large hosts.
    placed = given.join(spark.read.parquet(path), "host", "left").select("page_id", "url", "html", "fixed")
    kind = pages.schema[page_id].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(p, frozenset(f or ())) for p, f in zip(batch.column("html").to_pylist(), batch.column("fixed").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return placed.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long").select(
        F.col("page_id").alias(page_id), F.col("url").alias(url), F.col("text").alias(text), "n_chars")
