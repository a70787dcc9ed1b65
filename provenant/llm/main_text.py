"""The main text of web pages: content parted from boilerplate by a minimum cut.

A page is a row of text blocks. A linear classifier gives each block a cost for
either label, from its own text and from the elements around it. Costs are the
capacities to the two terminals of a network; blocks that follow each other, or lie
side by side in one element, are joined by edges whose capacity falls with their
distance in the document tree. Maximum flow then finds the cheapest labelling as a
whole, so a short paragraph between long ones stays, and a stray sentence in a menu
goes.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.texts import map_texts, table

#: Elements without text for readers.
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video datalist".split())
#: Elements that stand in a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr "
    "img br ruby rb rt rp nobr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their kind begins.
REPEATED = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements, roles and words in class names or ids that mark boilerplate.
FURNITURE = frozenset("nav footer aside form fieldset button select textarea dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
FURNITURE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu menus "
    "breadcrumb breadcrumbs footer sidebar masthead toolbar topbar cookie cookies consent gdpr notice notices popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended recommendations comment comments commentlist disqus respond "
    "reply replies pagination pager copyright search widget widgets".split()
)
#: Words beside which the others only tell how a page is laid out, as in "with-sidebar".
LAYOUT_WORDS = frozenset("with has no without".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Costs, in tenths: in furniture, in an article, in the header of either.
IN_FURNITURE, IN_ARTICLE, IN_HEADER = -150, 30, -40
#: Of a block as such, of one in a paragraph or heading, per word up to a limit, of a full stop, and of text that is all link.
ANY_BLOCK, PARAGRAPH, HEADING, PER_WORD, MOST_WORDS, SENTENCE, ALL_LINK = -15, 20, 5, 2, 30, 5, -70
#: Capacity between neighbours in one element; each level between them divides it once more.
NEIGHBOURS = 20


class Blocks(HTMLParser):
    """The text blocks of a page: text, score (positive for content) and place in the document tree.

    The place is the depth, that of the element shared with the block before, and the number of the parent.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements that aren't inline: name, cost of what is in them, whether in furniture, an article, unseen, and a number.
        self.open = [("", 0, False, False, False, 0)]
        self.found, self.parts, self.linked, self.links, self.elements, self.shared = [], [], 0, 0, 0, 0

    def handle_starttag(self, tag, attrs):
        nested = tag == self.open[-1][0]
        if tag in INLINE and not attrs and not nested:
            self.inline(tag)
            return
        values = {k: v or "" for k, v in attrs}
        named = f"{values.get('class', '')} {values.get('id', '')}"
        words = {w.lower() for w in WORD.findall(named)} if named != " " else ()
        furniture = tag in FURNITURE or values.get("role", "").lower() in ROLES or (
            tag not in ("html", "body", "main", "article") and not FURNITURE_WORDS.isdisjoint(words) and LAYOUT_WORDS.isdisjoint(words)
        )
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "").lower()
        if tag in INLINE and (tag in EMPTY or not (furniture or hidden or nested)):
            self.inline(tag)
            return
        self.end_block()
        if tag in EMPTY:
            return
        if tag in REPEATED or self.open[-1][0] == "p":
            while self.open[-1][0] == "p" or (tag == self.open[-1][0] and tag in REPEATED):
                self.close_from(len(self.open) - 1)
        if tag == "body":
            self.close_from(1)
        _, cost, in_furniture, in_article, unseen, _ = self.open[-1]
        if furniture and not in_furniture:
            cost, in_furniture = cost + IN_FURNITURE, True
        if tag in ("article", "main") and not in_article:
            cost, in_article = cost + IN_ARTICLE, True
        if tag == "header":
            cost += IN_HEADER if in_article else IN_FURNITURE
        self.elements += 1
        self.open.append((tag, cost, in_furniture, in_article, unseen or hidden or tag in UNSEEN, self.elements))

    def inline(self, tag):
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links = 1

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.end_block()
                self.close_from(k)
                return
            if tag in INLINE:
                return

    def close_from(self, k):
        del self.open[k:]
        self.shared = min(self.shared, k)

    def handle_data(self, data):
        if not self.open[-1][4]:
            self.parts.append(data)
            if self.links:
                self.linked += len("".join(data.split()))

    def end_block(self):
        words = "".join(self.parts).split()
        if words:
            text, tag, cost = " ".join(words), self.open[-1][0], self.open[-1][1]
            if tag in HEADINGS:
                cost += HEADING
                if self.open[-1][3] and len(self.open) > 2 and self.open[-2][0] == "header":
                    cost -= IN_HEADER
            elif tag in ("p", "blockquote", "pre"):
                cost += PARAGRAPH
            cost += ANY_BLOCK + PER_WORD * min(MOST_WORDS, len(words)) + SENTENCE * (text[-1] in ".!?…。！？")
            cost += ALL_LINK * self.linked // max(1, len(text) - len(words) + 1)
            self.found.append((text, cost, (len(self.open), self.shared, self.open[-2][5] if len(self.open) > 1 else 0)))
            self.shared = len(self.open)
        self.parts, self.linked = [], 0


def neighbours(places: list[tuple[int, int, int]]) -> dict[tuple[int, int], int]:
    """Capacities between blocks that follow each other, on the page or within their element."""
    edges, last = {}, {}
    for i, (depth, shared, parent) in enumerate(places):
        if i:
            # Each paragraph is an element of its own, which is no distance.
            edges[i - 1, i] = NEIGHBOURS // max(1, places[i - 1][0] + depth - 2 * shared - 1)
        if last.get(parent, i) < i - 1:
            edges[last[parent], i] = NEIGHBOURS // 2
        last[parent] = i
    return {e: c for e, c in edges.items() if c}


def minimum_cut(scores: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """The labels of least cost: a label against its score costs the score, an edge between labels its capacity.

    A node whose score outweighs all its edges is settled at once, and its edges
    become scores of its neighbours; the flow runs through what is left.
    """
    scores, near = list(scores), [{} for _ in scores]
    for (i, j), c in edges.items():
        near[i][j] = near[j][i] = c
    label, waiting = [None] * len(scores), deque(range(len(scores)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(scores[i]) >= sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, c in near[i].items():
                del near[j][i]
                scores[j] += c if label[i] else -c
                waiting.append(j)
    left = [i for i, x in enumerate(label) if x is None]
    if left:
        content = reached_by_flow({i: scores[i] for i in left}, near)
        for i in left:
            label[i] = i in content
    return label


def reached_by_flow(excess: dict[int, int], room: list[dict[int, int]]) -> dict[int, int]:
    """Nodes on the source's side once as much as possible has flowed from positive to negative ``excess``.

    Flow takes shortest ways only, found in phases, each of which lengthens them.
    """
    while True:
        level = {i: 0 for i, x in excess.items() if x > 0}
        queue = deque(level)
        while queue:
            i = queue.popleft()
            for j, c in room[i].items():
                if c and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not any(excess[i] < 0 for i in level):
            return level
        options, tried = {i: list(room[i]) for i in level}, dict.fromkeys(level, 0)
        for start in [i for i in level if level[i] == 0]:
            way = [start]
            while way and excess[start] > 0:
                i = way[-1]
                if excess[i] < 0:
                    steps = list(zip(way, way[1:]))
                    flow = min(excess[start], -excess[i], *(room[a][b] for a, b in steps))
                    excess[start] -= flow
                    excess[i] += flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    way = [start]
                elif tried[i] == len(options[i]):
                    way.pop()
                    if way:
                        tried[way[-1]] += 1
                elif room[i][j := options[i][tried[i]]] and level.get(j) == level[i] + 1:
                    way.append(j)
                else:
                    tried[i] += 1


def main_text(html: str) -> str:
    """The blocks of a page's article, one per line."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    if not page.found:
        return ""
    texts, scores, places = zip(*page.found)
    return "\n".join(t for t, keep in zip(texts, minimum_cut(scores, neighbours(places))) if keep)


def extract_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """``keep``, the main text of each page, and its length in characters.

    References are decoded, and white space inside a block is one space. A null or
    empty page, or one without an article, has an empty text. Repeated rows are
    each extracted for themselves.
    """

    def of(texts: list[bytes]) -> list:
        found = [main_text(t.decode(errors="replace")) for t in texts]
        return [found, list(map(len, found))]

    return map_texts(pages, [F.col(c) for c in keep], html, lambda: of, "text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, root, "pages"), ["page_id", "url"])
