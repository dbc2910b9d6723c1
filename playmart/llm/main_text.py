"""Main text of web pages by a tree-structured graphical model.

Block elements and the runs of text inside them are the nodes of a tree, each
either content or not.  A node's names and text speak for one side, and a child
tends to side with its parent, how strongly depends on its tag.  All of that is counted on labelled pages.
Messages passed up and down the tree then give each run's probability of being
content with the whole page in view.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("script style template noscript head title select option textarea button svg math iframe object canvas datalist".split())
#: Elements that can stand in a head; any other ends one that was left open, as text does.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: What an opening tag ends when it was left open, and the elements it can't reach out of.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
UNFINISHED = re.compile("<[A-Za-z/!?]")
LETTERS = re.compile(r"[a-z]+")
CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass
class Node:
    """A block element, or a run of text in one (``text`` set)."""

    parent: int
    tag: str
    features: list[str]
    text: str | None = None
    label: bool | None = None


@dataclass
class PageTree(HTMLParser):
    """The nodes of a page in page order; parents come before their children.

    An attribute ``data-content`` of labelled pages says whether what is inside is content.
    """

    nodes: list[Node] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self._open: list[tuple[str, int, bool | None]] = [("", 0, None)]  # tag, node of the block around, label
        self._depths = Counter()  # how many of each tag are open
        self._unseen = 0
        self._parts: list[str] = []
        self._linked = 0
        self.nodes.append(Node(-1, "page", []))

    def _end_run(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            words, stops = text.count(" ") + 1, sum(map(text.count, ".,;:!?"))
            linked = min(3, self._linked * 4 // len(text))
            # each speaks for itself, so that a rare combination is judged as well
            features = [f"run=length {min(words.bit_length(), 7)}", f"run=linked {linked}", f"run=stops {min(stops, 2)}"]
            self.nodes.append(Node(self._open[-1][1], "text", features, text, self._open[-1][2]))
        self._parts, self._linked = [], 0

    def _close(self, depth: int) -> None:
        closed = [tag for tag, _, _ in self._open[depth:]]
        if not BLOCKS.isdisjoint(closed):
            self._end_run()
        self._depths.subtract(closed)
        self._unseen -= sum(tag in UNSEEN for tag in closed)
        del self._open[depth:]

    def _find(self, tags: set[str], limits: set[str] = frozenset()) -> int | None:
        if not any(self._depths[tag] for tag in tags):
            return None
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                return depth
            if self._open[depth][0] in limits:
                return None
        return None

    def _end_head(self) -> None:
        if depth := self._find({"head"}, UNSEEN - {"head"}):
            self._close(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS and (depth := self._find({"p"}, {"td", "th", "button", "object"})):
            self._close(depth)
        if tag in ENDS and (depth := self._find(*ENDS[tag])):
            self._close(depth)
        if tag in VOID:
            self._parts.append(" " if tag in ("br", "hr", "img", "input") else "")
            return
        _, block, label = self._open[-1]
        named = dict(attrs)
        if "data-content" in named:
            label = named["data-content"] == "yes"
        if tag in BLOCKS:
            self._end_run()
            names = " ".join(named.get(k) or "" for k in ("class", "id", "role", "aria-label"))
            words = sorted(set(LETTERS.findall(CASE.sub(" ", names).lower())))
            self.nodes.append(Node(block, tag, [f"name={w}" for w in words], None, label))
            block = len(self.nodes) - 1
        self._open.append((tag, block, label))
        self._depths[tag] += 1
        self._unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if depth := self._find({tag}, frozenset() if tag in BLOCKS else BLOCKS):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self._unseen:
            self._parts.append(data)
            if self._depths["a"]:
                self._linked += len(data)


def page_tree(html: str | None) -> list[Node]:
    """Nodes of a page; whatever it holds, parsing ends with a tree."""
    tree = PageTree()
    complete, end, rest = (html or "").rpartition(">")
    tree.feed(complete + end)
    tree.feed(UNFINISHED.split(rest, maxsplit=1)[0])  # a tag that the page's end cuts off shows nothing
    tree.close()
    tree._close(1)
    tree._end_run()
    return tree.nodes


@dataclass
class MainTextModel:
    """Log-likelihood ratios of features and log potentials between parent and child."""

    ratios: dict[str, float]
    edges: dict[str, np.ndarray]  # by the child's tag: [parent is content, child is content]
    root: np.ndarray

    def marginals(self, nodes: list[Node]) -> np.ndarray:
        """Probability of content for each node, by sum-product over the tree."""
        own = np.zeros((len(nodes), 2))
        own[:, 1] = [sum(self.ratios.get(f, 0.0) for f in n.features) for n in nodes]
        own[0] += self.root
        edges = [self.edges.get(n.tag, self.edges["any"]) for n in nodes]
        up, sent = own.copy(), np.zeros((len(nodes), 2))
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            sent[i] = np.logaddexp(edges[i][:, 0] + up[i, 0], edges[i][:, 1] + up[i, 1])
            up[nodes[i].parent] += sent[i]
        belief = up.copy()
        for i in range(1, len(nodes)):
            rest = belief[nodes[i].parent] - sent[i]
            belief[i] += np.logaddexp(edges[i][0] + rest[0], edges[i][1] + rest[1])
            belief[i] -= belief[i].max()
        return 1 / (1 + np.exp(np.minimum(belief[:, 0] - belief[:, 1], 700)))

    def text(self, html: str | None) -> str:
        """Content runs in page order, one per line; empty if there are none."""
        nodes = page_tree(html)
        return "\n".join(n.text for n, p in zip(nodes, self.marginals(nodes)) if n.text and p > 0.5)

    def extract(self, html: Column) -> Column:
        """Main text of a column of pages; a null page gives an empty text."""

        @F.arrow_udf("string")
        def of(pages: pa.Array) -> pa.Array:
            return pa.array([self.text(page) for page in pages.to_pylist()], pa.string())

        return of(html)


def fit_main_text(labelled_pages: Iterable[str], smoothing: float = 1.0) -> MainTextModel:
    """Count features and parent-child agreement on pages labelled with ``data-content="yes"`` or ``"no"``.

    Text outside any label is not content; an element is content when most of the text inside is.
    """
    seen, totals = (Counter(), Counter()), np.full(2, smoothing)
    edges, root = {"any": np.full((2, 2), smoothing)}, np.full(2, smoothing)
    for page in labelled_pages:
        nodes = page_tree(page)
        good, size = np.zeros(len(nodes)), np.zeros(len(nodes))
        for i in range(len(nodes) - 1, -1, -1):
            if nodes[i].text:
                size[i], good[i] = len(nodes[i].text), len(nodes[i].text) * bool(nodes[i].label)
            if i:
                size[nodes[i].parent] += size[i]
                good[nodes[i].parent] += good[i]
        content = (good * 2 > size).astype(int)
        root[content[0]] += 1
        for i, node in enumerate(nodes):
            seen[content[i]].update(node.features)
            totals[content[i]] += 1
            if i:
                for tag in ("any", node.tag):
                    edges.setdefault(tag, np.full((2, 2), smoothing))[content[node.parent], content[i]] += 1
    ratios = {
        f: float(np.log((seen[1][f] + smoothing) / totals[1]) - np.log((seen[0][f] + smoothing) / totals[0]))
        for f in seen[0] | seen[1]
    }
    return MainTextModel(ratios, {tag: np.log(e / e.sum(1, keepdims=True)) for tag, e in edges.items()}, np.log(root / root.sum()))
