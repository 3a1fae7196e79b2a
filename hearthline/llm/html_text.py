"""Main text of web pages, with a style tree for each site.

The pages of a host are merged into one tree of styles (tags with their
classes). A style whose pages all show the same content in the same form is
template text; its entropy is low, and the branch is cut from every page.
Elements that HTML or their class names mark as menus, adverts, comments and
the like are never text, and plain paragraphs of an article always are.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.storage import text_bytes, written
from hearthline.llm.url_filter import url_parts

# Elements that hold no main text.
NOISE_TAGS = frozenset("""
head title script style noscript template nav footer aside form button select textarea iframe
object svg canvas audio video menu dialog annotation annotation-xml
""".split())
# Words in class, id or role that mark such a branch.
NOISE_WORDS = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
notice notices alert popup modal overlay nav navbar navigation menu menus breadcrumb breadcrumbs footer sidebar
comment comments disqus share sharing social related recommended newsletter subscribe subscription signup login
search pagination pager contentinfo complementary masthead
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike
strong sub sup time tt u var
math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder
mover munderover mmultiscripts mprescripts mtable mtr mtd maction
""".split())
TEXT_TAGS = INLINE_TAGS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption hgroup".split())
ARTICLE_TAGS = frozenset(("article", "main"))
MIN_PAGES = 5
LOW_ENTROPY = 0.2


LONGEST_PATH = 256


class Element(NamedTuple):
    """An open element: its style, whether its text is noise, and whether it lies in an article."""

    tag: str = ""
    style: str = ""
    noise: bool = False
    article: bool = False
    first_block: int | None = None  # for the outermost noise element: the number of blocks before it


@lru_cache(maxsize=1 << 16)
def marked(tag: str, classes: str, name: str, role: str, article: bool) -> tuple[bool, str]:
    """Whether an element's class, id and role mark it as noise, and its tag and all their words as one style.

    ``article`` says that it lies in one. Any word of a class or id counts
    (``cookie-notice``), but only whole ones in places where such words have
    other uses: for an article, text elements in it (``notice-period``), and ids
    in it, which are often made from its headings.
    """
    classes, name, role = classes.lower(), name.lower(), role.lower()
    marks = re.findall(r"[a-z]+", f"{classes} {name} {role}")
    counted = [*classes.split(), name.strip(), *role.split()]
    if not (tag in ARTICLE_TAGS or article and tag in TEXT_TAGS):
        counted += re.findall(r"[a-z]+", f"{classes} {role}") if article else marks
    return not NOISE_WORDS.isdisjoint(counted) and tag not in ("html", "body"), ".".join([tag, *marks])


class _Page(HTMLParser):
    """Collects blocks as (style, in an article, text), without the branches that are never text.

    An article in a noise element is kept until that element is closed: then it
    was a teaser or a comment. If it never is, its end tag was forgotten.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, str]] = []
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()
        self.words: list[str] = []

    def parse_html_declaration(self, i: int) -> int:
        """Take a marked section of unknown kind for a comment, as browsers do."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _state(self) -> Element:
        return self.open[-1] if self.open else Element()

    def _cut(self, size: int) -> None:
        self.tags.subtract(e.tag for e in self.open[size:])
        del self.open[size:]

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append((self._state().style, self._state().article, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.words.append(" ")
            return
        if tag not in INLINE_TAGS:
            self._end_block()
        if tag in ("p", "li", "dt", "dd", "option") and any(e.tag == tag for e in self.open[-3:]):
            self._close(tag)
        if tag == "body":
            while self._state().noise and not self._state().article:
                self._cut(len(self.open) - 1)
        outer, given = self._state(), dict(attrs)
        path, article = outer.style, outer.article or tag in ARTICLE_TAGS
        own, style = marked(tag, *[given.get(k) or "" for k in ("class", "id", "role")], outer.article)
        own = own or tag in NOISE_TAGS or tag == "header" and not outer.article or "hidden" in given
        noise = own or outer.noise and tag not in ARTICLE_TAGS
        if tag not in INLINE_TAGS and not (outer.article and tag in TEXT_TAGS and style == tag):
            if len(path) > LONGEST_PATH:
                path = hashlib.blake2b(path.encode("utf-8", "replace"), digest_size=16).hexdigest()
            path = f"{path}/{style}"
        self.open.append(Element(tag, path, noise, article and not noise, len(self.blocks) if own and not outer.noise else None))
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            element = self.open[i]
            if element.tag == tag:
                if element.first_block is not None:
                    del self.blocks[element.first_block:]
                self._cut(i)
                return
            if element.tag in ARTICLE_TAGS and tag in TEXT_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if not self._state().noise:
            self.words.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The (style, text) blocks of a page that may be main text, in order.

    In a page with an article or main element only what lies in it counts.
    The style is empty for plain text of an article, which is always kept.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page._end_block()
    inside = any(article for _, article, _ in page.blocks)
    return [("" if re.search(r"/(article|main)[^/]*$", style) else style, text)
            for style, article, text in page.blocks if article or not inside]


def site_styles(pages: DataFrame) -> DataFrame:
    """On how many different pages each style of a host shows each content: (host, style, content, n).

    Pages of a host with equal blocks count once, as copies of a page say
    nothing about what its site repeats.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_seen, rows = set(), []
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                blocks = page_blocks(html.decode("utf-8", "replace"))
                page = hashlib.blake2b(repr(blocks).encode("utf-8", "replace"), digest_size=16).digest()
                if (host, page) in pages_seen:
                    continue
                pages_seen.add((host, page))
                shown: dict[str, list[str]] = {}
                for style, text in blocks:
                    if style:
                        shown.setdefault(style, []).append(text)
                rows += [(host, page, style, "\n".join(texts)) for style, texts in shown.items()]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            types = (pa.string(), pa.binary(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["host", "page", "style", "content"])

    host, _ = url_parts(F.col("url"))
    return (pages.select(host.alias("host"), text_bytes("html").alias("html")).mapInArrow(run, "host string, page binary, style string, content string")
            .select("host", "page", "style", F.xxhash64("content").alias("content")).distinct()
            .groupBy("host", "style", "content").agg(F.count(F.lit(1)).alias("n")))


def template_styles(styles: DataFrame, min_pages: int = MIN_PAGES, low: float = LOW_ENTROPY) -> DataFrame:
    """(host, styles): the styles of each host whose importance is low.

    The importance of a style is the entropy of its contents over its pages,
    as a share of the entropy of all-different pages; copies of a page count once. Styles of fewer than
    ``min_pages`` pages are never judged.
    """
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    return (styles.groupBy("host", "style").agg(total.alias("pages"), entropy.alias("importance"))
            .filter((F.col("pages") >= min_pages) & (F.col("importance") < low))
            .groupBy("host").agg(F.collect_list("style").alias("styles")))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, low: float = LOW_ENTROPY) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends in page order. Null and empty
    pages, and pages without main text, give the empty text. Pages without a
    host form one site. Every input row gives one result row; other columns of
    ``pages`` are not read.
    """
    cut = written(template_styles(site_styles(pages), min_pages, low), "template-styles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_id, url, html, styles = batch.columns
            texts = ["\n".join(text for style, text in page_blocks(h.decode("utf-8", "replace")) if style not in (c or ()))
                     for h, c in zip(html.to_pylist(), styles.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([page_id, url, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    host, _ = url_parts(F.col("url"))
    return (pages.select("page_id", "url", text_bytes("html").alias("html"), host.alias("host")).join(cut, "host", "left")
            .select("page_id", "url", "html", "styles").mapInArrow(run, "page_id long, url string, text string, n_chars long"))
