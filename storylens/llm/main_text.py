"""The main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks.  A scorer gives each block a cost for being called content and one
for being called boilerplate, from its links, its length and the names of the elements around it.  Blocks
next to each other, and blocks in the same element, pay for having different labels.  The cheapest
labelling of the whole page is a minimum cut between two terminals, found by maximum flow: a short line
inside an article stays with it, a long advert beside it does not.  On pages that do not mark their article,
the innermost element with most of the text takes its place.

Parsing, scoring and the flow take time in proportion to the page, however deep or broken its markup.

Defined results: NULL, blank and text-free pages have an empty text; repeated rows get equal texts; an
empty table gives no rows; columns named like a result column are replaced.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import packed, with_new

# Elements whose contents are never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "select", "textarea",
          "button"}
# Elements that end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1": 1, "h2": 2, "h3": 3}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track",
        "wbr"}
# Elements that an opening tag of the same kind closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Elements that are boilerplate by their meaning, and names that hint at it.
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|recommend\w*|related|replies|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
ARTICLE = {"article", "main"}
# Names of these say what the page has, such as has-sidebar.
WHOLE = {"html", "body", "main", "article"}

_OTHER_TOKENS = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|[^<]+|<"
TOKEN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|" + _OTHER_TOKENS, re.S)
# For pages whose quotes do not pair up: every tag ends at the next angle bracket.
UNQUOTED_TOKEN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|" + _OTHER_TOKENS, re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BESIDE = 4
WITHIN = 8
CERTAIN = 1000
NAMED_COST = 24


@dataclass(frozen=True)
class Around:
    """What encloses a text: a boilerplate element, the number of the outermost article and that of the
    innermost element with a name that hints at boilerplate (0: none)."""
    boilerplate: bool = False
    article: int = 0
    named: int = 0


@dataclass
class Block:
    text: str
    linked: int
    # The innermost element, and the one above the block's own.
    element: int
    parent: int
    around: Around
    level: int


@dataclass
class Page:
    """Text blocks in order, and for every element, numbered as they open, the one above it; for the elements
    with a telling name also the next such element above."""
    blocks: list[Block]
    above: list[int]
    named_above: dict[int, int]


class Open(NamedTuple):
    tag: str
    element: int
    around: Around
    # Where the innermost block element is in the list of open elements.
    block: int


def tokens(page: str) -> Iterator[tuple[str, str, str, int]]:
    """``closing, tag, attributes, end`` of every tag, and texts as attributes of an empty tag.

    ``send`` a place to go on from there.
    """
    pattern, at, last = TOKEN, 0, page.rfind(">")
    while at <= last:
        match = pattern.match(page, at)
        if match[0] == "<" and pattern is TOKEN and page[at + 1:at + 3].strip("/")[:1].isalpha():
            # A tag without an end, so a quote is missing; looking for it at every tag would take forever.
            pattern = UNQUOTED_TOKEN
            continue
        at = match.end()
        if match[2]:
            at = (yield match[1], match[2].lower(), match[3], at) or at
        elif match[0] == "<" or match[0][0] != "<":
            yield "", "", match[0], at
    if at < len(page):
        yield "", "", page[at:].partition("<!--")[0], len(page)


def parse(page: str) -> Page:
    """The text blocks of a page, with what surrounds each."""
    found = Page([], [0], {0: 0})
    stack = [Open("", 0, Around(), 0)]
    places: dict[str, list[int]] = {}
    words: list[str] = []
    linked = 0
    endless: set[str] = set()

    def end_block() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(words)).split())
        if text:
            own = stack[-1].block
            found.blocks.append(Block(text, linked, stack[-1].element, stack[own - 1].element if own else 0,
                                      stack[-1].around, HEADINGS.get(stack[own].tag, 0)))
        words.clear()
        linked = 0

    def close(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().tag].pop()

    reader, skip = tokens(page), None
    while True:
        try:
            closing, tag, rest, at = reader.send(skip)
        except StopIteration:
            break
        skip = None
        if not tag:
            words.append(rest)
            linked += len(rest) if places.get("a") else 0
            continue
        if tag == "br" and not closing:
            words.append(" ")
            continue
        if tag in BLOCKS:
            end_block()
        if closing:
            if places.get(tag):
                close(places[tag][-1])
            continue
        if tag in HIDDEN:
            ending = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if ending:
                skip = ending.end()
            elif tag in ("script", "style"):
                break
            endless |= set() if ending else {tag}
            continue
        if tag in VOID or rest.endswith("/"):
            continue
        if tag in SELF_CLOSING and stack[-1].tag == tag:
            close(len(stack) - 1)
        number, above = len(found.above), stack[-1]
        found.above.append(above.element)
        around = above.around
        if tag in ARTICLE and not around.article:
            around = replace(around, article=number)
        if tag in BOILERPLATE and not around.boilerplate and not (tag == "header" and around.article):
            around = replace(around, boilerplate=True)
        names = " ".join(a or b or c for a, b, c in NAMED.findall(rest)) if rest else ""
        if names and tag not in WHOLE and NAMES.search(names):
            found.named_above[number] = around.named
            around = replace(around, named=number)
        places.setdefault(tag, []).append(len(stack))
        stack.append(Open(tag, number, around, len(stack) if tag in BLOCKS else above.block))
    end_block()
    return found


def _named(page: Page, but: set[int]) -> dict[int, tuple[int, int]]:
    """Per named element the innermost and the outermost named one around it, itself included, without ``but``."""
    ends = {0: (0, 0)}
    for number, above in page.named_above.items():
        if number:
            outer = ends[above][1]
            ends[number] = ends[above] if number in but else (number, outer or number)
    return ends


def hints(page: Page) -> list[tuple[int, int]]:
    """The named elements around each block (innermost, outermost), without those that hold the page's title
    or its longest text.

    Such an element is named for something else that it holds, or for its place in the article.
    """
    ends = _named(page, set())
    open_blocks = [b for b in page.blocks if not b.around.boilerplate]
    titles = [b for b in open_blocks if b.level]
    title = min(titles, key=lambda b: (b.level, not b.around.article), default=None)
    # An article within a named element may be a comment or a teaser.
    longest = max(open_blocks, key=lambda b: (in_article(b.around.article, ends[b.around.named][1]),
                                              len(b.text) - b.linked), default=None)
    holders = set()
    for block in (title, longest):
        number = block.around.named if block else 0
        while number:
            holders.add(number)
            number = page.named_above[number]
    ends = _named(page, holders)
    return [ends[b.around.named] for b in page.blocks]


def in_article(article: int, outermost_named: int) -> bool:
    """Whether a text is in an article that no named element encloses."""
    return article > 0 and (not outermost_named or outermost_named > article)


def unmarked_article(page: Page, named: list[tuple[int, int]]) -> range:
    """The innermost element with three quarters of the text, and those in it, for pages that mark no article.

    A block counts by its text outside links, a very long one no more than a few short ones.  Empty if
    marked articles hold half of the text.
    """
    held, marked = [0] * len(page.above), 0
    last = list(range(len(page.above)))
    for block, (inner, outer) in zip(page.blocks, named):
        if not block.around.boilerplate and not inner:
            size = min(len(block.text) - block.linked, 200)
            held[block.element] += size
            marked += size if in_article(block.around.article, outer) else 0
    # Elements are numbered as they open, so those within one follow it directly.
    for number in range(len(held) - 1, 0, -1):
        held[page.above[number]] += held[number]
        last[page.above[number]] = max(last[page.above[number]], last[number])
    if 2 * marked >= held[0]:
        return range(0)
    chosen = max(number for number, size in enumerate(held) if 4 * size >= 3 * held[0])
    return range(chosen, last[chosen] + 1)


def costs(block: Block, named: tuple[int, int], within: bool) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and what to call it content."""
    if block.around.boilerplate:
        return 0, CERTAIN
    article = within or in_article(block.around.article, named[1])
    content = min(len(block.text) // 20, 20) + 12 * article + 6 * (block.level > 0)
    boilerplate = 3 + 24 * block.linked // max(len(block.text), 1) + NAMED_COST * bool(named[0])
    return content, boilerplate


def content_side(wanted: list[tuple[int, int]], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut, as few as possible.

    ``wanted`` has each node's capacity from the source and to the sink, ``edges`` have two nodes and the
    capacity both ways.  The maximum flow is found by reducing the network: a node with one or two neighbours
    gives way to a link that passes the flow which the node let through, for either side each neighbour may
    be on.  Edges that nest, as those between blocks do, always leave such a node, so each is handled once.
    """
    # Flow that is cut off when a node is with the sink (0) or with the source (1), alone and per neighbour.
    own = [[a, b] for a, b in wanted]
    near: list[dict[int, list[list[int]]]] = [{} for _ in wanted]

    def link(a: int, b: int, cut: list[list[int]]) -> None:
        for x, y, part in ((a, b, cut), (b, a, [list(row) for row in zip(*cut)])):
            old = near[x].get(y, ((0, 0), (0, 0)))
            near[x][y] = [[old[i][j] + part[i][j] for j in (0, 1)] for i in (0, 1)]

    for a, b, capacity in edges:
        link(a, b, [[0, capacity], [capacity, 0]])
    ready = [i for i, others in enumerate(near) if len(others) <= 2]
    reduced: list[tuple[int, dict[int, list[list[int]]]]] = []
    gone = [False] * len(wanted)
    while len(reduced) < len(wanted):
        node = ready.pop() if ready else min((i for i, g in enumerate(gone) if not g), key=lambda i: len(near[i]))
        if gone[node]:
            continue
        if len(near[node]) > 2:
            raise ValueError("edges do not nest")
        gone[node] = True
        others = list(near[node].items())
        reduced.append((node, near[node]))
        for other, _ in others:
            del near[other][node]
        least = lambda *sides: min(own[node][i] + sum(cut[i][s] for (_, cut), s in zip(others, sides)) for i in (0, 1))
        if len(others) == 1:
            other = others[0][0]
            own[other] = [own[other][s] + least(s) for s in (0, 1)]
        elif others:
            link(others[0][0], others[1][0], [[least(s, t) for t in (0, 1)] for s in (0, 1)])
        ready += [other for other, _ in others if len(near[other]) <= 2]
    side = [0] * len(wanted)
    for node, others in reversed(reduced):
        sink, source = (own[node][i] + sum(cut[i][side[o]] for o, cut in others.items()) for i in (0, 1))
        side[node] = int(source < sink)
    return [bool(s) for s in side]


def main_text(text: str | None) -> str:
    """The content blocks of a page, one per line."""
    page = parse(text or "")
    named = hints(page)
    article = unmarked_article(page, named)
    within = [b.element in article and not n[0] for b, n in zip(page.blocks, named)]
    edges, latest = [], {}
    for i, block in enumerate(page.blocks):
        # A name sets its element apart from what is around it, and so does an article found by its text.
        group = (named[i][0], within[i])
        if i and (named[i - 1][0], within[i - 1]) == group:
            edges.append((i - 1, i, BESIDE))
        if (place := (block.parent, *group)) in latest:
            edges.append((latest[place], i, WITHIN))
        latest[place] = i
    wanted = [costs(*about) for about in zip(page.blocks, named, within)]
    return "\n".join(b.text for b, kept in zip(page.blocks, content_side(wanted, edges)) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``html``) with ``text`` and ``n_chars``, its length, in place of ``html``."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield found.map(main_text, na_action=None)
    rows = pages.select(packed(pages, "html").alias("doc"), extracted("html").alias("text"))
    return with_new(rows, "doc", text=F.col("text"), n_chars=F.length("text").cast("long"))
