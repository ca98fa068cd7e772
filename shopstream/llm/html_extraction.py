"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is read as a row of text blocks. A linear classifier looks at each block's text and at the
elements around it; its costs for calling the block boilerplate or content become the capacities
towards the two terminals of a flow network. Neighbouring blocks, and blocks under one parent
element, are joined by edges whose capacity falls with their distance in the document tree, so a
block of doubtful kind follows its surroundings. The minimum cut is the cheapest labelling.
Names of elements and classes shift the costs. Parts plainly marked as comments, forms, footers, sidebars or
adverts stay out whatever their length; where labels contradict each other the text decides, and a list of
links inside an article goes.

Character references are decoded, white space inside a block becomes one blank, and the content
blocks are joined by line breaks in page order. A line break element counts as white space.
A null or empty page, or one without content, gives an empty text. Broken markup is read leniently:
unclosed elements end with their parent, and a tag cut off at the end of the page is dropped.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field
from math import exp, log1p

from pyspark.sql import DataFrame

from shopstream.llm.arrow import map_texts
from shopstream.session import ship_by_value

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Labels such as "has-sidebar" name what is beside or inside a part, not the part.
BESIDES = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z]+")

# Elements whose text is never shown as part of a page's prose.
HIDDEN = frozenset("script style noscript template iframe object svg canvas audio video select textarea button "
                   "title datalist annotation annotation-xml".split())
# Of these, elements that never hold their own kind: one that meets the next before its end was not closed.
UNNESTED = frozenset("select button".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr math merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same group.
ENDS_PEER = {"p": "p", "li": "li", "tr": "tr", "dt": "dt dd", "dd": "dt dd", "option": "option"}

BOILERPLATE_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
CONTENT_ELEMENTS = frozenset("article main".split())
# Words in class names, ids and roles that mark parts around the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr menu menubar modal nav navbar "
    "navigation newsletter notice notification pagination pager popup promo promoted recommended related replies search "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
# Words that do so outside an article only: articles have headers of their own.
HEADER_WORDS = frozenset("header masthead".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())

CLOSE = 1.0       # capacity between blocks of one parent
FADE = 0.5        # factor for each further level to the common ancestor
BORDER = 0.25     # factor between parts that are marked differently

# Log odds that a marked part adds to its blocks.
# No text outweighs a part that is plainly marked as boilerplate.
CONTENT, MIXED, BOILERPLATE = 2.5, -2.0, -14.0


@dataclass(slots=True)
class Element:
    tag: str
    parent: "Element | None"
    depth: int
    mark: float       # log odds by the labels around it


@dataclass(slots=True)
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def open_element(tag: str, attributes: str, parent: Element) -> Element:
    """A new element below ``parent`` with what its name and labels say about its text."""
    words = set()
    if attributes:
        for groups in NAMES.findall(attributes):
            names = re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(groups)).lower()
            words.update(re.split(r"[^a-z]+", BESIDES.sub(" ", names)))
    return Element(tag, parent, parent.depth + 1, marked(tag, words, parent.mark))


def marked(tag: str, words: set[str], outer: float) -> float:
    """The mark of an element with these words in its labels, inside a part marked ``outer``."""
    if tag in ("html", "body"):  # the labels of the whole page say nothing about its parts
        return outer
    content = not words.isdisjoint(CONTENT_WORDS)
    boilerplate = not words.isdisjoint(BOILERPLATE_WORDS) or outer <= 0 and not words.isdisjoint(HEADER_WORDS)
    if tag in CONTENT_ELEMENTS:  # an article ends an outer mark, unless it is a comment or a teaser
        return outer if boilerplate and not content and outer < 0 else CONTENT
    if tag in BOILERPLATE_ELEMENTS or tag == "header" and outer <= 0 or boilerplate and not content:
        return BOILERPLATE
    if boilerplate:  # as in "content has-sidebar", but also in "post-comments"
        return min(outer, MIXED)
    return CONTENT if content and outer > BOILERPLATE else outer


def read_blocks(page: str) -> list[Block]:
    """The page's text blocks in order."""
    root = current = Element("", None, 0, 0.0)
    blocks: list[Block] = []
    block, links, at, end = Block(root), 0, 0, len(page)
    while at < end:
        found = MARKUP.search(page, at)
        piece = page[at:found.start()] if found else page[at:]
        if piece:
            block.pieces.append(piece)
            if links:
                block.linked += len(piece)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.I).search(page, at)
                if tag in UNNESTED and (not close or re.compile(rf"<{tag}\b", re.I).search(page, at, close.start())):
                    continue  # not closed
                at = close.end() if close else end
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in ("br", "td", "th", "img", "input"):
            block.pieces.append(" ")
        if tag in INLINE or tag in VOID and tag != "hr" or tag in ("td", "th"):
            continue
        blocks.append(block)
        if closing:
            above = current
            while above is not root and above.tag != tag:
                above = above.parent
            current = above.parent if above is not root else current
        elif tag != "hr":
            if current.tag in ENDS_PEER.get(tag, "").split():
                current = current.parent
            current = open_element(tag, attributes, current)
        block, links = Block(current), 0
    blocks.append(block)
    return [b for b in blocks if b.pieces]


def content_score(block: Block, text: str) -> float:
    """Log odds that a block is content: a linear model of its text and its surroundings."""
    words = text.count(" ") + 1
    linked = block.linked / len(text)
    prose = block.element.tag == "p" and block.element.mark == CONTENT  # a paragraph of an article may be one link
    score = 0.3 + 0.12 * min(words, 60) - (1.0 if prose else 5.0) * min(linked, 1.0) + block.element.mark
    if text[-1] in ".!?:;…\"'”)":
        score += 0.5
    if block.element.tag in ("h1", "h2", "h3"):
        score += 1.5
    return score


def closeness(a: Element, b: Element) -> float:
    """Capacity of the edge between blocks of two elements, weaker across the border of a marked part."""
    steps, most = 0, CLOSE if a.mark == b.mark else CLOSE * BORDER
    while a is not b and steps < 12:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return most * FADE ** max(0, steps - 2)


def minimum_cut(content_cost: list[float], boilerplate_cost: list[float],
                edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: content) of the nodes with the least total cost.

    A node costs what its label costs, and an edge costs its capacity if its ends differ. Flow is
    pushed from the source over shortest paths; when a search finds no way to the sink, nothing that
    it reached can send flow any more, so each node is given up only once.
    """
    n = len(content_cost)
    direct = [min(a, b) for a, b in zip(content_cost, boilerplate_cost)]
    supply = [b - d for b, d in zip(boilerplate_cost, direct)]
    demand = [c - d for c, d in zip(content_cost, direct)]
    left: list[dict[int, float]] = [{} for _ in range(n)]
    for i, j, capacity in edges:
        if capacity > 0 and i != j:
            left[i][j] = left[i].get(j, 0) + capacity
            left[j][i] = left[j].get(i, 0) + capacity
    content = [False] * n
    for source in range(n):
        while supply[source] > 1e-9 and not content[source]:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                i = queue.popleft()
                for j, capacity in left[i].items():
                    if capacity > 1e-9 and j not in came and not content[j]:
                        came[j] = i
                        if demand[j] > 1e-9:
                            sink = j
                            break
                        queue.append(j)
            if sink is None:
                for i in came:
                    content[i] = True
                break
            flow, j = min(supply[source], demand[sink]), sink
            while j != source:
                flow, j = min(flow, left[came[j]][j]), came[j]
            supply[source] -= flow
            demand[sink] -= flow
            j = sink
            while j != source:
                i = came[j]
                left[i][j] -= flow
                left[j][i] += flow
                j = i
    return content


def softplus(x: float) -> float:
    return max(x, 0.0) + log1p(exp(-abs(x)))


def main_text(page: str | None) -> str:
    """The main text of a page."""
    blocks = [(b, t) for b in read_blocks(page or "") if (t := b.text())]
    scores = [content_score(b, t) for b, t in blocks]
    edges, last_under = [], {}
    for i, (block, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, closeness(blocks[i - 1][0].element, block.element)))
        sibling = last_under.get(id(block.element.parent))
        if sibling is not None and sibling != i - 1:
            edges.append((sibling, i, closeness(blocks[sibling][0].element, block.element)))
        last_under[id(block.element.parent)] = i
    labels = minimum_cut([softplus(-s) for s in scores], [softplus(s) for s in scores], edges)
    return "\n".join(t for (_, t), content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of ``pages`` (all but the markup by default) and the main ``text`` of every page."""
    keep = [c for c in pages.columns if c != html_column] if keep is None else keep
    return map_texts(pages, html_column, keep, "text string", lambda found, _: {"text": [main_text(p) for p in found]})


ship_by_value(__name__)
