"""Main text of web pages: rules for elements that never hold it, and removal of each site's template.

A page is read into blocks of text. Blocks inside menus, page headers and
footers, sidebars, notices, adverts, forms and reader comments are left out,
told by element, role and words in class or id; where a page marks its
article, only that part counts.

Where a page marks no article, what is left may still hold text that a site
repeats everywhere. Every element's subtree gets a hash of its text, the hashes
are counted per host in Spark, and subtrees on a large share of a host's pages
are deleted. Pages with the same main text count once, so a story that a site
serves under many addresses is no template. A marked article stays whole,
whatever recurs in it. Counting is an aggregation with partial sums, so a host
with very many pages is no burden to one task.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_slices
from orderlens.session import work_dir

# A subtree is template if it is on this share of a host's distinct pages, and on this many of them at least.
TEMPLATE_SHARE = 0.2
TEMPLATE_PAGES = 10

# Elements whose start and end also end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold main text.
OUTSIDE = frozenset("aside button canvas dialog footer form head iframe menu nav object select svg".split())
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in class or id that tell the same.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(("article", "main"))

# Words before them that tell of a layout with or without such a part, as in "with-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
# Words that always tell of reader comments, which may be articles of their own.
COMMENT_WORDS = frozenset("comment comments disqus".split())
# Elements whose content is no markup.
UNREAD = frozenset("noscript script style template textarea title".split())

# A quote only opens a value right after "=". No part gives back what it has read, so reading time grows with the length.
_ATTRIBUTE = r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
# A comment, a tag (slash, name, attributes) or another declaration. What is not closed runs to the end of the page.
_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:" + re.sub(r"\((?![?])", "(?:", _ATTRIBUTE) + r")*+)([\s/]*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))", re.DOTALL
)
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass
class Page:
    """Blocks of text in page order, what the rules say of each, and the block ranges of all elements with text."""

    blocks: list[str] = field(default_factory=list)
    outside: list[bool] = field(default_factory=list)
    article: list[bool] = field(default_factory=list)
    subtrees: set[tuple[int, int]] = field(default_factory=set)

    def digest(self, subtree: tuple[int, int]) -> int:
        """A signed 64-bit hash of the text in a range of blocks."""
        return xxhash.xxh64_intdigest("\n".join(self.blocks[slice(*subtree)])) - (1 << 63)

    def has_article(self, first: int = 0, last: int | None = None) -> bool:
        """Whether a range of blocks holds text of the part that the page marks as its article."""
        return any(a and not o for a, o in zip(self.article[first:last], self.outside[first:last]))

    def repeatable(self) -> set[int]:
        """Hashes of the subtrees that can be template: those with text the rules leave, and none of the article."""
        return {self.digest(s) for s in self.subtrees if not all(self.outside[slice(*s)]) and not self.has_article(*s)}

    def text(self, template: set[int]) -> str:
        """The marked article, or else the main text without subtrees whose hash is in ``template``."""
        if self.has_article():
            return "\n".join(b for b, o, a in zip(self.blocks, self.outside, self.article) if a and not o)
        drop = list(self.outside)
        if template:
            for subtree in self.subtrees:
                if self.digest(subtree) in template:
                    drop[slice(*subtree)] = [True] * (subtree[1] - subtree[0])
        return "\n".join(b for b, d in zip(self.blocks, drop) if not d)


def _names_outside(value: str) -> set[str]:
    """The words of a class or id that tell a part without main text."""
    found = set()
    for name in value.split():
        words = re.split(r"[^a-z]+", name)
        if LAYOUT_WORDS.isdisjoint(words):
            found |= OUTSIDE_WORDS.intersection(words)
    return found


def _outside(tag: str, attributes: str, in_article: bool) -> int:
    """2 if an element never holds main text, 1 if only a word in its class or id says so, else 0."""
    if tag in OUTSIDE or tag == "header" and not in_article:
        return 2
    level = 0
    for name, *values in _ATTRIBUTES.findall(attributes):
        name, value = name.lower(), html.unescape("".join(values)).lower()
        if name == "hidden" or name == "role" and value.strip() in OUTSIDE_ROLES or name == "style" and _NOT_SHOWN.search(value):
            return 2
        if name in ("class", "id") and tag not in ("html", "body", *ARTICLE) and (words := _names_outside(value)):
            level = max(level, 1 if COMMENT_WORDS.isdisjoint(words) and not in_article else 2)
    return level


def read_page(source: str | None) -> Page:
    """Read HTML, also when elements are not closed; an empty or null page has no blocks.

    A word in a class or id never empties a page: if all text is outside by such
    words, the marked article below them counts.
    """
    page = Page()
    source = source or ""
    # Open elements: tag, first block, how surely outside of the main text, whether inside the article.
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
    opened: Counter[str] = Counter()
    pending: list[str] = []
    levels: list[int] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            page.blocks.append(text)
            levels.append(stack[-1][2])
            page.article.append(stack[-1][3])

    def close(depth: int) -> None:
        for tag, first, _, _ in stack[depth:]:
            opened[tag] -= 1
            if len(page.blocks) > first:
                page.subtrees.add((first, len(page.blocks)))
        del stack[depth:]

    at = 0
    while m := _TAG.search(source, at):
        pending.append(source[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in UNREAD and not m[1]:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        if tag == "br" or tag in UNREAD or m[0].startswith("<!--"):
            pending.append(" ")
        if tag not in BLOCKS and tag not in OUTSIDE:
            continue
        end_block()
        if m[1]:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if stack[-1][0] == "p" or tag == stack[-1][0] in ("li", "dt", "dd", "tr", "td", "th"):
            close(len(stack) - 1)
        if tag != "hr" and not m[4].endswith("/"):
            _, _, level, article = stack[-1]
            opened[tag] += 1
            stack.append((tag, len(page.blocks), max(level, _outside(tag, m[3], article)), article or tag in ARTICLE))
    pending.append(source[at:])
    end_block()
    close(1)
    page.outside = [level > 0 for level in levels]
    if all(page.outside):
        page.outside = [level > 1 or not article for level, article in zip(levels, page.article)]
    return page


def host(url: str = "url") -> Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """One row (host, template) per host with the hashes of its template's subtrees.

    A page has a limited number of elements and each hash stands for a share
    of the host's pages, so the list of a host stays short. Pages whose URL
    names no host belong to no site and have no template.
    """

    def read(part: pa.RecordBatch) -> dict:
        found = [read_page(source) for source in part["html"].to_pylist()]
        return {
            "host": part["host"],
            "content": [xxhash.xxh64_intdigest(page.text(set())) - (1 << 63) for page in found],
            # null counts the page itself
            "subtrees": [[None, *sorted(page.repeatable())] for page in found],
        }

    named = pages.select(host().alias("host"), "html").where("host != ''")
    found = map_slices(named, {"host": "string", "content": "long", "subtrees": "array<long>"}, read, "html")
    # Copies may differ in their elements; the smallest list stands for all, so that reruns agree.
    found = found.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees")).select("host", F.explode("subtrees").alias("subtree"))
    found = found.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    sizes = found.where("subtree is null").select("host", F.col("n").alias("pages"))
    often = found.where("subtree is not null").join(sizes, "host").where(F.col("n") >= share * F.col("pages"))
    return often.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """One row (page_id, url, text, n_chars) per page.

    Blocks are joined by line breaks; white space within a block becomes one
    space, and character references are decoded.
    """
    spark = pages.sparkSession
    # Written first, so that Spark knows the table's size when it picks the join.
    folder = work_dir(spark, "site-templates")
    site_templates(pages, share, least).write.parquet(folder)
    known = spark.read.schema("host string, template array<long>").parquet(folder)

    def make(part: pa.RecordBatch) -> dict:
        rows = zip(part["html"].to_pylist(), part["template"].to_pylist())
        texts = [read_page(source).text(set(template or ())) for source, template in rows]
        return {"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    joined = pages.select("page_id", "url", "html", host().alias("host")).join(known, "host", "left").drop("host")
    return map_slices(joined, {"page_id": "long", "url": "string", "text": "string", "n_chars": "long"}, make, "html")
