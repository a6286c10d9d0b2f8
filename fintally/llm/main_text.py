"""The main text of web pages, by a minimum cut.

A page becomes a row of text blocks. Each block has a cost for being called content
and one for being called boilerplate, from the elements around it, its links
and its length. Blocks that follow each other, and blocks of one element, pay for being
told apart. The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
#: Elements that hold no article text.
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "fieldset"}
CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements of a page's head. Any other one ends it, also without an end tag.
IN_HEAD = {"title", "meta", "link", "script", "style", "base", "noscript", "template"}
#: Elements that hold a piece of running text. Their names say less than those of the parts around them.
PIECES = {"p", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption"} | HEADINGS
#: Words of class, id and role that name a part of a page which isn't the article.
BOILERPLATE_WORDS = set("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice
    overlay pager pagination popup promo promoted promotion recommended related search share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget""".split())
CONTENT_WORDS = set("article content entry main post story".split())
#: Elements that stand in a line of text and don't end its block.
INLINE = set("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that end when one of these starts, with all inside them, unless a list or table lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
        "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "menu", "select", "table", "tr"}
_WORD = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Text blocks of a page: ``texts``, their ``costs`` (above 0: content) and ``parents``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.costs: list[float] = []
        self.parents: list[int] = []
        # Open elements: tag, standing (-1 boilerplate, -0.5 perhaps, 0 unknown, 1 content), hidden, number.
        self.open: list[tuple[str, float, bool, int]] = [("", 0, False, 0)]
        self.elements = 0
        self.parts: list[str] = []
        self.linked = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            standing = next(e for e in reversed(self.open) if e[0] not in INLINE)[1]
            cost = 4.0 * standing + min(len(text) / 80, 2.0) - 0.7 - 3.0 * min(self.linked / len(text), 1.0)
            cost += 0.6 * any(e[0] in HEADINGS for e in self.open[-3:])
            self.texts.append(text)
            self.costs.append(cost if standing > -1 else min(cost, -4.0))
            # The paragraphs of one part of the page are neighbours in its tree.
            self.parents.append(next(e[3] for e in reversed(self.open) if e[0] not in INLINE and e[0] not in PIECES))
        self.parts, self.linked = [], 0

    def standing(self, tag: str, attributes: list[tuple[str, str | None]], around: float) -> float:
        if around == -1 or tag in BOILERPLATE:
            return -1
        if tag in CONTENT:
            return 1
        if tag == "header" and around == 0:
            return -1
        names = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower().split()
        words = {w for n in names if not n.startswith(("has-", "with-", "no-")) for w in _WORD.findall(n)}
        if tag not in ("html", "body") and tag not in INLINE and words & BOILERPLATE_WORDS and not words & CONTENT_WORDS:
            return min(around, -0.5) if tag in PIECES else -1
        return 1 if words & CONTENT_WORDS and tag != "body" else around

    def end_before(self, tag: str) -> None:
        """Close the elements that the start of another one ends."""
        if self.open[-1][0] == "p" or (self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.close_from(len(self.open) - 1)
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ENDS.get(tag, ()):
                self.close_from(k)
            elif self.open[k][0] in LISTS:
                break

    def close_from(self, k: int) -> None:
        self.links -= sum(e[0] == "a" for e in self.open[k:])
        del self.open[k:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            self.end_before(tag)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.elements += 1
        self.links += tag == "a"
        _, around, hidden, _ = self.open[-1]
        hidden = hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attributes)
        self.open.append((tag, self.standing(tag, attributes, around), hidden, self.elements))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.close_from(k)
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def content_side(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling with the least total cost: True for blocks on the source's side of a minimum cut.

    A block whose own cost outweighs all its edges has its label in every minimum cut, so
    it is settled first. What remains is solved by shortest augmenting paths.
    """
    around: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        around[a][b] = around[a].get(b, 0.0) + weight
        around[b][a] = around[b].get(a, 0.0) + weight
    rest, label = list(costs), [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        n = waiting.popleft()
        if label[n] is None and abs(rest[n]) >= sum(around[n].values()):
            label[n] = rest[n] > 0
            for m, weight in around[n].items():
                rest[m] += weight if label[n] else -weight
                del around[m][n]
                waiting.append(m)
            around[n] = {}
    sources = [n for n, x in enumerate(label) if x is None and rest[n] > 0]
    while True:
        came = {n: -1 for n in sources if rest[n] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            n = queue.popleft()
            for m, room in around[n].items():
                if room > 1e-9 and m not in came:
                    came[m] = n
                    if rest[m] < -1e-9:
                        end = m
                        break
                    queue.append(m)
        if end is None:
            return [n in came if x is None else x for n, x in enumerate(label)]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(rest[path[-1]], -rest[end], *(around[b][a] for a, b in zip(path, path[1:], strict=False)))
        rest[path[-1]] -= flow
        rest[end] += flow
        for a, b in zip(path, path[1:], strict=False):
            around[b][a] -= flow
            around[a][b] += flow


def extract_main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if there are none."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    edges, last = [], {}
    for n, parent in enumerate(page.parents):
        if n:
            edges.append((n - 1, n, 0.5))
        if parent in last:
            edges.append((last[parent], n, 0.5))
        last[parent] = n
    return "\n".join(t for t, keep in zip(page.texts, content_side(page.costs, edges), strict=True) if keep)


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the page's main text as ``text`` in place of the html; a null page's is empty.

    All other columns stay as they are, but for one named ``text``, which is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html_col}`").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract_main_text(x.as_py()) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)
