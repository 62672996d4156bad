"""Extract the main text of web pages with boosted trees over the nodes of the page.

A page is read into a tree of its block elements. Each node is described by its tag, by
words in its class, id and role and in those of its ancestors, by its depth and place
among its siblings, and by how much text and how many links its subtree holds. Boosted
trees give the log-odds that a node belongs to the main text. The nodes are then chosen
together: a node can only stay if all its ancestors stay, and the choice with the
largest sum of log-odds wins, so no paragraph survives inside a rejected comment list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.boosted_trees import BINS, BoostedTrees, fit_trees
from tablewash.llm.sample_pages import sample_pages

TRAINING_PAGES = 1_000
PAGES_AT_ONCE = 64

# Elements that start a block of text of their own, by kind.
BLOCKS = {
    tag: kind
    for kind, tags in enumerate(
        ("html body", "article", "main", "section", "div center", "p", "h1", "h2 h3 h4 h5 h6 hgroup", "ul ol dl menu",
         "li dt dd", "nav", "header", "footer", "aside", "form fieldset", "table thead tbody tfoot tr td th caption",
         "blockquote pre address", "figure figcaption", "details summary dialog hr")
    )
    for tag in tags.split()
}
# Elements whose text is never shown as text, or only labels a control.
UNREAD = set("script style noscript template title svg iframe object canvas video audio select textarea button".split())
LOOSE, HIDDEN, ROOT = 19, 20, 21
# A new block ends an open element of these kinds first.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
NAMES = (
    r"nav|menu|breadcrumbs?|toc",
    r"header|masthead|branding|logo|top",
    r"footer|copyright|colophon|bottom",
    r"side|sidebar|widget|related|recommended|popular|trending|rail|more",
    r"comments?|repl(y|ies)|discussion|responses?|disqus|reviews?",
    r"ads?|advert\w*|promo\w*|sponsor\w*",
    r"cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|banner|message",
    r"share|social|tags|pagination|follow",
    r"search|login|signup|contact|form",
    r"article|post|content|entry|story|main|body|text",
)
_NAMES = [re.compile(rf"(?<![a-z])({n})(?![a-z])") for n in NAMES]
_MARKED_TAGS = ("nav", "header", "footer", "aside", "form", "article", "main")


# A tag's name and the rest of it up to its end, which an attribute's quotes may hide. No
# character is read twice, so a tag that never ends costs time in proportion to its length.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'][^\s]*+))?+""")
_MARKUP = re.compile(r"<(?=[a-zA-Z!?/])")
# Elements whose content is text up to their end tag, whatever it looks like.
_PLAIN = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style title textarea xmp iframe noembed noframes".split()}


def markup_events(html: str) -> Iterator[tuple[str, str, str]]:
    """``("text", text, "")``, ``("start", tag, attributes)`` and ``("end", tag, "")`` of a page in order.

    Comments, declarations and instructions are left out, odd ones too. As in a browser, a
    tag or comment that never ends takes the rest of the page with it.
    """
    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        start = found.start() if found else len(html)
        if start > at:
            yield "text", unescape(html[at:start]), ""
        if not found:
            return
        if tag := _TAG.match(html, start):
            at, name = tag.end(), tag[2].lower()
            yield ("end", name, "") if tag[1] else ("start", name, tag[3])
            if not tag[1] and name in _PLAIN:
                end = _PLAIN[name].search(html, at)
                close = end.start() if end else len(html)
                yield "text", html[at:close], ""
                at = close
        elif html[start + 1].isalpha() or html[start + 1] == "/" and html[start + 2 : start + 3].isalpha():
            return
        else:
            mark = "-->" if html.startswith("<!--", start) and not html.startswith(("<!-->", "<!--->"), start) else ">"
            end = html.find(mark, start + 2)
            at = end + len(mark) if end >= 0 else len(html)


@lru_cache(maxsize=10_000)
def name_flags(names: str) -> int:
    """One bit for each group of ``NAMES`` with a word in the attributes."""
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
    return sum(1 << i for i, pattern in enumerate(_NAMES) if pattern.search(names))


class PageTree:
    """Block elements of a page in page order, as lists with one entry per node.

    Text between blocks becomes a node of its own, so only nodes without children hold
    text. ``end`` is the number after the node's last descendant.
    """

    def __init__(self, html: str):
        self.kind, self.parent, self.end, self.flags, self.above = [ROOT], [0], [0], [0], [0]
        self.depth, self.place, self.children = [0], [0], [0]
        self.text: list[list[str]] = [[]]
        self.linked, self.other = [0], [False]
        self.stack, self.open_tags, self.links = [0], [""], 0
        self.opened = Counter(self.open_tags)
        for event, value, attributes in markup_events(html):
            if event == "text":
                self.add_text(value)
            elif event == "start":
                self.start(value, attributes)
            else:
                self.finish(value)
        while self.stack:
            self.pop()

    def add(self, kind: int, flags: int, other: bool) -> int:
        up = self.stack[-1]
        self.kind.append(kind)
        self.parent.append(up)
        self.end.append(0)
        self.flags.append(flags)
        self.above.append(self.above[up] | self.flags[up])
        self.depth.append(self.depth[up] + 1)
        self.place.append(self.children[up])
        self.children[up] += 1
        self.children.append(0)
        self.text.append([])
        self.linked.append(0)
        self.other.append(other or self.other[up])
        return len(self.kind) - 1

    def split_text(self) -> None:
        """Move the text of the open element into a node of its own."""
        top = self.stack[-1]
        if self.text[top]:
            text, linked = self.text[top], self.linked[top]
            self.text[top], self.linked[top] = [], 0
            if not "".join(text).isspace():
                node = self.add(LOOSE, 0, False)
                self.text[node], self.linked[node], self.end[node] = text, linked, node + 1

    def pop(self) -> None:
        if self.children[self.stack[-1]]:
            self.split_text()
        self.end[self.stack.pop()] = len(self.kind)
        self.opened[self.open_tags.pop()] -= 1

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.add_text(" ")
        kind = HIDDEN if tag in UNREAD else BLOCKS.get(tag)
        if kind is None:
            return
        if self.open_tags[-1] == "p" and kind != HIDDEN:
            self.pop()
        while self.open_tags[-1] in CLOSES.get(tag, ()):
            self.pop()
        if kind != HIDDEN:
            self.links = 0
        self.split_text()
        attrs = {k.lower(): unescape(v.strip("\"'")) for k, v in reversed(_ATTRIBUTE.findall(attributes))} if attributes else {}
        names = " ".join(attrs[k] for k in ("class", "id", "role", "aria-label") if attrs.get(k))
        flags = name_flags(names) if names else 0
        if tag in _MARKED_TAGS:
            flags |= 1 << len(NAMES) + _MARKED_TAGS.index(tag)
        node = self.add(kind, flags, attrs.get("data-part") == "other")
        self.stack.append(node)
        self.open_tags.append(tag)
        self.opened[tag] += 1
        if tag == "hr":
            self.pop()

    def finish(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif self.opened[tag] and tag not in ("html", "body"):
            while self.open_tags[-1] != tag:
                self.pop()
            self.pop()

    def add_text(self, data: str) -> None:
        top = self.stack[-1]
        self.text[top].append(data)
        if self.links:
            self.linked[top] += len(data)


def node_features(trees: list[PageTree]) -> np.ndarray:
    """Features of all nodes of some pages, each from 0 to ``BINS - 1``."""
    sizes = np.array([len(t.kind) for t in trees])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    column = lambda name: np.array([v for t in trees for v in getattr(t, name)], np.int64)
    here = np.arange(len(first))
    parent, end = column("parent") + first, column("end") + first
    kind, flags, above, depth, place = (column(n) for n in ("kind", "flags", "above", "depth", "place"))
    seen = kind != HIDDEN
    chars = np.array([sum(map(len, text)) for t in trees for text in t.text], np.int64) * seen
    stops = np.array([sum(s.count(".") + s.count(",") for s in text) for t in trees for text in t.text], np.int64) * seen
    below = lambda values: np.diff(np.append(0, np.cumsum(values))[np.stack([here, end])], axis=0)[0]
    text, linked, marks, leaves = below(chars), below(column("linked") * seen), below(stops), below(chars > 0)
    siblings = np.bincount(parent, minlength=len(here))[parent]
    alike = np.unique(np.stack([parent, kind]), axis=1, return_inverse=True, return_counts=True)
    same = alike[2][alike[1].reshape(-1)]
    page_text = text[first]
    before = np.cumsum(chars) - chars
    scale = lambda x: np.minimum(2 * np.log2(1 + x), BINS - 1)
    share = lambda a, b: np.minimum(16 * a / np.maximum(b, 1), 16)
    numbers = [
        scale(text), scale(text / np.maximum(leaves, 1)), scale(text / (end - here)), scale(text[parent]), scale(end - here),
        share(linked, text), share(linked[parent], text[parent]), share(8 * marks, text), share(text, page_text),
        share(before - before[first], page_text), np.minimum(depth, 15), np.minimum(place, 31), np.minimum(siblings, 31),
        share(same, siblings),
    ]
    kinds = [kind == k for k in range(LOOSE + 1)] + [kind[parent] == k for k in range(LOOSE)]
    bits = [(f >> b) & 1 for f in (flags, above) for b in range(len(NAMES) + len(_MARKED_TAGS))]
    return np.stack([*numbers, *kinds, *bits], axis=1).astype(np.uint8)


def fit_node_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Fit the trees to ``pages`` sample pages; takes seconds, at any size of the corpus."""
    trees = [PageTree(html) for html in sample_pages(pages)]
    wanted = ~np.array([other for t in trees for other in t.other])
    shown = np.array([k not in (HIDDEN, ROOT) for t in trees for k in t.kind])
    return fit_trees(node_features(trees)[shown], wanted[shown].astype(float))


def best_nodes(tree: PageTree, log_odds: np.ndarray) -> list[bool]:
    """The choice of nodes with the largest sum of log-odds that keeps no node without its parent."""
    worth = log_odds.tolist()
    for node in range(len(worth) - 1, 0, -1):
        if tree.kind[node] == HIDDEN:
            worth[node] = -1.0
        if worth[node] > 0:
            worth[tree.parent[node]] += worth[node]
    kept = [True] * len(worth)
    for node in range(1, len(worth)):
        kept[node] = worth[node] > 0 and kept[tree.parent[node]]
    return kept


def main_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks in page order, one a line, single spaces inside."""
    trees = [PageTree(html or "") for html in pages]
    odds = np.split(model.log_odds(node_features(trees)), np.cumsum([len(t.kind) for t in trees])[:-1]) if trees else []
    found = []
    for tree, log_odds in zip(trees, odds):
        blocks = (" ".join("".join(t).split()) for t, kept in zip(tree.text, best_nodes(tree, log_odds)) if kept and t)
        found.append("\n".join(b for b in blocks if b))
    return found


def extract_main_text(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page; a null or empty page has the empty text.

    Whole pages are read, unclosed elements included. Repeated rows get equal texts, and
    an empty table stays empty. A column named as ``output`` is replaced.
    """
    model = fit_node_model()

    @F.pandas_udf("string")
    def extracted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            found: list[str] = []
            for start in range(0, len(part), PAGES_AT_ONCE):
                found += main_texts(part.iloc[start : start + PAGES_AT_ONCE].tolist(), model)
            yield pd.Series(found, dtype=object)

    return pages.withColumn(output, extracted(html_column))
