"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text at its block-level tags. Each block has a cost for being called content
and one for being called boilerplate, from a fixed logistic classifier on its tags, the names of the
elements around it, its links and its length. Neighbouring blocks, and blocks following each other in the
same element, pay for being told apart, the less the further apart they stand in the document tree. The
labelling of least total cost is a minimum cut, found by maximum flow.

Names such as "sidebar" also stand on elements around whole pages, as in "site no-sidebar", and so do forms.
Their cost fades as less of the page's text is left outside the element, and is gone when nothing is.

Scripts, styles, comments in the markup and form fields are never text. Character references are decoded,
white space within a block becomes one space, and the blocks kept are joined by line breaks in page order.
Null or empty pages, and pages without content, give an empty text.
"""

from __future__ import annotations

import heapq
import html
import math
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^>]*/>"
    r"|<(script|style|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # without an end tag, these are ordinary elements and the text after them stays
    r"|<(noscript|template|svg|select|button|object|canvas|math)\b[^>]*>.*?</\2\s*>"
    r"|<[!?][^>]*>"
    # a quote begins a value only behind an equals sign
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>"""
    r"|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words in the class, id or role of an element that say it isn't part of the article.
BOILERPLATE = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent|gdpr"
    r"|notices?|alerts?|popup|modal|dialog|overlay|newsletter|subscri(?:be|ption)|signup|login|share|sharing|social"
    r"|related|recommended|recommendations|sidebar|aside|complementary|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|contentinfo|(?<!entry-)(?<!post-)(?<!article-)header|masthead|widget|pagination|pager|comments?|commentlist|disqus|respond|replies"
    r"|search|toolbar|copyright|disclaimer|outbrain|taboola)(?:$|[^a-z])", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav footer aside menu dialog fieldset head".split())
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Cost of telling two neighbouring blocks of the same element apart.
SMOOTH = 0.6
#: Cost of calling a block content that stands in an element for something else.
APART = 14.0
#: Least share of the text outside a named element for its name to count in full.
REST = 0.2


class Element(NamedTuple):
    tag: str
    number: int
    depth: int
    outside: bool
    article: bool
    named: int


class Block(NamedTuple):
    text: str
    element: Element
    linked: float


def read_blocks(page: str) -> tuple[list[Block], dict[int, int]]:
    """The page's blocks of text, with white space made single, and the named element around each named one.

    Named elements are forms and those with a word of ``BOILERPLATE``; 0 stands for none.
    """
    blocks: list[Block] = []
    around_named: dict[int, int] = {}
    stack = [Element("", 0, 0, False, False, 0)]
    parts: list[str] = []
    count, linked, in_link = 0, 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, stack[-1], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        name = token["name"]
        if name is None:
            value = token[0]
            if value[0] != "<" or value == "<":
                value = html.unescape(value)
                parts.append(value)
                linked += len(value) if in_link else 0
            continue
        name = name.lower()
        if name == "a":
            in_link = not token["end"]
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close()
        if token["end"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            del stack[at or len(stack):]
        elif name not in EMPTY:
            while len(stack) > 1 and name in CLOSED_BY.get(stack[-1].tag, ()):
                stack.pop()
            around, count = stack[-1], count + 1
            article = around.article or name in ("article", "main")
            outside = around.outside or name in OUTSIDE or name == "header" and not article
            named = around.named
            if not outside and name not in ("html", "body", "article", "main") and name not in HEADINGS and (
                    name == "form" or any(BOILERPLATE.search("".join(x)) for x in NAMES.findall(token["rest"]))):
                named, around_named[count] = count, named
            stack.append(Element(name, count, around.depth + 1, outside, article, named))
    close()
    return blocks, around_named


def name_costs(blocks: list[Block], around_named: dict[int, int]) -> dict[int, float]:
    """What the names around a block cost it, by its innermost named element.

    Where the page has an article, only the article's text counts as text.
    """
    inside = [b for b in blocks if not b.element.outside]
    inside = [b for b in inside if b.element.article] or inside
    own = dict.fromkeys([0, *around_named], 0.0)
    for block in inside:
        own[block.element.named] += len(block.text) * (1 - block.linked)
    whole, within = dict(own), {}
    for number in sorted(around_named, reverse=True):
        whole[around_named[number]] += whole[number]
        within.setdefault(around_named[number], []).append(number)
    # the largest elements first: what they hold is outside of the smaller ones
    costs, rest = {0: 0.0}, own[0]
    queue = [(-whole[n], n) for n in within.get(0, ())]
    heapq.heapify(queue)
    while queue:
        _, number = heapq.heappop(queue)
        share = rest / (rest + whole[number]) if whole[number] else 1.0
        costs[number] = max(costs[around_named[number]], APART * min(1.0, share / REST) ** 2)
        if costs[number] < APART:
            rest += own[number]
        for n in within.get(number, ()):
            heapq.heappush(queue, (-whole[n], n))
    return costs


def content_odds(block: Block, has_article: bool, name_cost: float) -> float:
    """Log odds that a block is content."""
    odds = -1.0 + 0.6 * math.log1p(len(block.text) / 20) - 3.0 * block.linked
    odds += 1.0 if block.element.tag in ("p", "blockquote", "pre") or block.element.tag in HEADINGS else 0.0
    if has_article:
        odds += 5.0 if block.element.article else -6.0
    return odds - (APART if block.element.outside else name_cost)


def distance(a: Element, b: Element) -> int:
    """0 in one element, 1 for elements of the same depth, and more by the difference of their depths."""
    return 0 if a.number == b.number else 1 + abs(a.depth - b.depth)


def label(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling of least cost: which nodes stay on the source's side of a minimum cut.

    A positive entry of ``odds`` is the capacity from the source, a negative one that to the sink; edges
    hold in both directions. Flow is pushed along shortest paths until none is left.
    """
    rest = list(odds)
    near: list[dict[int, float]] = [{} for _ in odds]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    tiny = 1e-9

    def reach(start: int) -> tuple[dict[int, int], int]:
        """What a node's flow can reach, up to the first node with room to the sink."""
        came, queue = {start: -1}, deque([start])
        while queue:
            a = queue.popleft()
            for b, room in near[a].items():
                if room > tiny and b not in came:
                    came[b] = a
                    if rest[b] < -tiny:
                        return came, b
                    queue.append(b)
        return came, -1

    content = [False] * len(odds)
    for start in range(len(odds)):
        while rest[start] > tiny and not content[start]:
            came, end = reach(start)
            if end < 0:
                for a in came:
                    content[a] = True
                break
            path, b = [], end
            while came[b] >= 0:
                path.append((came[b], b))
                b = came[b]
            flow = min(rest[start], -rest[end], *(near[a][b] for a, b in path))
            rest[start] -= flow
            rest[end] += flow
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
    return content


def main_text(page: str | None) -> str:
    """The main text of one page."""
    blocks, around_named = read_blocks(page or "")
    costs = name_costs(blocks, around_named)
    has_article = any(b.element.article for b in blocks)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, SMOOTH / (1 + distance(blocks[i - 1].element, block.element))))
        before = last.get(block.element.number)
        if before is not None and before < i - 1:
            edges.append((before, i, SMOOTH))
        last[block.element.number] = i
    kept = label([content_odds(b, has_article, costs[b.element.named]) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with each page's main text in column ``out``, replacing one of that name, without the html."""
    at = pages.columns.index(page)
    kept = [i for i, c in enumerate(pages.columns) if c not in (page, out)]
    names = [*(pages.columns[i] for i in kept), out]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(x.as_py()) for x in batch.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), texts], names=names)

    return pages.mapInArrow(extract, T.StructType(
        [*(pages.schema.fields[i] for i in kept), T.StructField(out, T.StringType())]))


def page_report(pages: DataFrame) -> DataFrame:
    """Each page's id, address, main text and the text's number of characters."""
    return extract_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
