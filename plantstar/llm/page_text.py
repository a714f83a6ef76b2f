"""Main text of web pages, without what a site repeats on its pages.

Every element subtree is hashed and counted per host, over pages of different content. A subtree that recurs on many pages
of its host belongs to the site's template and is deleted, as are elements whose tag or class says that they are
navigation, adverts, forms, comments and the like. The article is spared by its place: neither it nor
an element around it is ever deleted.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.tables import sent_if_small
from plantstar.session import materialize

#: A subtree is a template if pages of this many different contents on its host have it, and at least the root of their number.
MIN_PAGES = 3

#: Elements that never hold the article.
_SKIP = frozenset("head title script style noscript template nav footer aside form menu dialog button select option "
                  "textarea input iframe object svg canvas audio video map".split())
#: Class names, ids and ARIA roles of the same, as whole names or after the name of a place (``site-footer``).
_SKIP_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar footer "
    "masthead comment comments disqus reply replies respond share sharing social related recommended newsletter "
    "subscribe subscription signup login search widget toolbar contentinfo complementary".split())
_PLACES = frozenset("site page main top bottom left right user reader post article global cookie social".split())
#: Elements that stay within a line; all others end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of running text; inside an article they are never taken for a template.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split()) | _INLINE
#: A start tag of these closes an open one of the same kind; any block closes an open paragraph.
_SIBLINGS = frozenset(("li", "dt", "dd", "tr", "td", "th", "option", "p"))

# Quotes count after an equals sign only, and a tag that isn't closed ends where the next one starts.
_PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>?"
                    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>=]++|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>?", re.S | re.I)
_NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))


def _is_boilerplate(attributes: str) -> bool:
    """Whether a class name, id or role says that an element isn't part of an article."""
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            place, _, rest = name.replace("_", "-").partition("-")
            if name in _SKIP_NAMES or (place in _PLACES and rest in _SKIP_NAMES):
                return True
    return False


@dataclass
class _Element:
    tag: str
    above: int
    marked: bool
    digest: int
    size: int = 0


class Page:
    """Elements of a page in the order of their start tags, and its text runs, each with the element right around it."""

    def __init__(self, source: str):
        #: The page itself is the first element; its text runs have no other around them. None marks the end of a block.
        self.elements = [_Element("", -1, False, 0)]
        self.runs: list[tuple[str, int] | None] = []
        self._read(source)
        self.main = self._find_main()
        #: The article and all elements around it.
        self.around, at = set(), self.main
        while at > 0:
            self.around.add(at)
            at = self.elements[at].above

    def _read(self, source: str) -> None:
        elements, runs, stack = self.elements, self.runs, [0]
        open_tags: Counter[str] = Counter()

        def close(down_to: int) -> None:
            while len(stack) > down_to:
                done = elements[stack.pop()]
                open_tags[done.tag] -= 1
                above = elements[stack[-1]]
                above.digest = (above.digest * _FACTOR + done.digest + 1) & _MASK
                above.size += done.size

        def text(raw: str) -> None:
            value = markup.unescape(raw)
            runs.append((value, stack[-1]))
            inner = elements[stack[-1]]
            inner.size += len(value.strip())
            inner.digest = (inner.digest * _FACTOR + _digest(raw)) & _MASK

        at = 0
        for m in _PARTS.finditer(source):
            if m.start() > at:
                text(source[at: m.start()])
            at = m.end()
            if not m[3]:
                continue
            tag = m[3].lower()
            if tag not in _INLINE:
                runs.append(None)
            if m[2]:
                if open_tags[tag] > 0:
                    while elements[stack[-1]].tag != tag:
                        close(len(stack) - 1)
                    close(len(stack) - 1)
                continue
            if tag in _VOID:
                continue
            if tag not in _INLINE:
                for i in range(len(stack) - 1, max(0, len(stack) - 8), -1):
                    tag_above = elements[stack[i]].tag
                    if tag_above == "p" or (tag in _SIBLINGS and tag_above == tag):
                        close(i)
                        break
                    if tag_above not in _INLINE:
                        break
            marked = tag in _SKIP or (bool(m[4]) and tag not in ("html", "body") and _is_boilerplate(m[4]))
            elements.append(_Element(tag, stack[-1], marked, _digest(m[0])))
            stack.append(len(elements) - 1)
            open_tags[tag] += 1
        if at < len(source):
            text(source[at:])
        close(1)

    def _find_main(self) -> int:
        """The article with most text, else the main element with most; one in marked surroundings only if there is no other. 0: none."""
        hidden = self._inherited([e.marked and e.tag not in ("article", "main") for e in self.elements])
        return max(range(len(self.elements)), key=lambda i: (
            (e := self.elements[i]).tag in ("article", "main") and e.size > 0, not hidden[i], e.tag == "article", e.size, -i)
        ) if any(e.tag in ("article", "main") and e.size for e in self.elements) else 0

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Flags of elements that also hold for everything inside them."""
        for i in range(1, len(flags)):
            flags[i] = flags[i] or flags[self.elements[i].above]
        return flags

    def inside_main(self) -> list[bool]:
        return self._inherited([i == self.main for i in range(len(self.elements))])

    def candidates(self) -> dict[int, int]:
        """Blocks that may belong to a template, by element, with their hashes (signed, 64 bits)."""
        inside = self.inside_main() if self.main else [False] * len(self.elements)
        return {i: e.digest - (1 << 63) for i, e in enumerate(self.elements)
                if i and e.size and i not in self.around and e.tag not in _INLINE and e.tag not in ("html", "head", "body")
                and not (inside[i] and e.tag in _TEXT)}

    def text(self, templates: set[int]) -> str:
        """The main text, without the subtrees whose hashes are in ``templates``."""
        skip = [(e.marked or (e.tag == "header" and not self.main)) and i not in self.around for i, e in enumerate(self.elements)]
        if templates:
            for i, digest in self.candidates().items():
                skip[i] = skip[i] or digest in templates
        skip, inside = self._inherited(skip), self.inside_main()
        kept = [" " if run is None else run[0] for run in self.runs if run is None or (inside[run[1]] and not skip[run[1]])]
        return " ".join("".join(kept).split())


def main_text(source: str | None, templates: set[int]) -> str:
    """The main text of one page; ``templates`` holds the hashes of the subtrees to delete."""
    return Page(source).text(templates) if source else ""


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each page's subtrees, and of its content."""
    for batch in batches:
        found, contents = [], []
        for source in batch.column("html").to_pylist():
            page = Page(source or "")
            found.append(sorted(set(page.candidates().values())))
            contents.append(_digest(page.text(set())) - (1 << 63))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("page"), pa.array(contents, pa.int64()),
             pa.array(found, pa.list_(pa.int64()))], names=["host", "page", "content", "subtrees"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(source, set(own or ())) for source, own in
                 zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(np.array([len(t) for t in texts], np.int64))], names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, spark: SparkSession) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    The main text is the article with most text, or the main element if there is no article. Pages without either give all
    text that is left. White space inside it becomes one space. Null and empty pages give an empty text; pages without a url share
    one nameless host. Rows that share an id or are equal each give a row, and an empty table gives none.
    Time and memory for one page grow with its length, however deeply it is nested.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").cast("string").alias("html"), host.alias("host"),
                          F.xxhash64("url", "html").alias("page"))
    held = materialize(source.select("host", "page", "html").mapInArrow(
        _subtrees, "host string, page long, content long, subtrees array<long>"), spark, "subtrees")
    sizes = held.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    each = held.select("host", "page", "content", F.explode("subtrees").alias("subtree"))
    recurring = (each.select("host", "subtree", "content").distinct().groupBy("host", "subtree")
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES).join(sizes, "host")
                 .where(F.col("n") * F.col("n") >= F.col("pages")).select("host", "subtree"))
    recurring = sent_if_small(materialize(recurring, spark, "templates"))
    own = materialize(each.join(recurring, ["host", "subtree"]).groupBy("page")
                      .agg(F.collect_set("subtree").alias("templates")), spark, "page-templates")
    return source.join(sent_if_small(own, F.size("templates")), "page", "left").select("page_id", "url", "html", "templates").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
