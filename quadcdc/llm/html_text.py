"""The main text of web pages, by a tree-structured graphical model over their elements.

Every block element of a page is a node that is either content or not.  A
node's own features (its tag, the words of its class, id and role, how much of
its text is links) say something about it, and so does its parent: potentials
between parent and child learned from labelled pages.  Sum-product message
passing, once up the tree and once down, gives each node's exact marginal.
The text of the nodes that are more likely content than not is the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows a tag's name.  A quote opens a string only where a value starts; elsewhere it is an ordinary character.
ATTRIBUTES = r"""(?:[\s/]+|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+)*+"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

#: Elements that hold plain characters up to their end tag, or to the page's end, and all whose text is never shown.
RAW = frozenset("script style title textarea".split())
UNSEEN = RAW | frozenset("noscript template select svg iframe object annotation annotation-xml".split())
#: Elements of formulas; a formula stands inside a line of text.
FORMULA = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms "
                    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements without an end, and elements that stand inside a line of text.
EMPTY = frozenset("area base br col embed hr img input link meta mspace param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var br wbr img mspace".split()) | FORMULA
#: What an opening tag closes when it is still open: another one of its kind, up to the element that may hold both.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
HOLDS = frozenset("ul ol dl table body".split())
#: Elements that every page has, written or not.
WHOLE = frozenset("html head body".split())


@dataclass
class Node:
    """A block element: the position of its parent, its features, and what it holds of text and links itself."""

    parent: int
    tag: str
    words: tuple[str, ...]
    label: int | None = None
    chars: int = 0
    links: int = 0


def _words(attributes: str) -> tuple[tuple[str, ...], int | None]:
    """The words of class, id and role, and the label of a labelled page."""
    words: list[str] = []
    label = None
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            words += re.findall(r"[A-Z]?[a-z]+|[A-Z]+", "".join(values))
        elif name == "data-main-text":
            label = int("".join(values))
    return tuple(sorted({w.lower() for w in words})), label


def _markup(page: str) -> list[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each piece of markup in page order.

    An element that is never shown is one piece without a name, with all that
    it holds.  If its end tag is missing, only its tag is, unless it is raw.
    """
    pieces: list[tuple[int, int, str, str, str]] = []
    opened: dict[str, list[int]] = {}  # by name, the pieces that open an element that is never shown
    at = 0
    while m := MARKUP.search(page, at):
        start, at = m.start(), m.end()
        ending, tag, attributes = m[1] or "", (m[2] or "").lower(), m[3] or ""
        if tag not in UNSEEN:
            pieces.append((start, at, ending, tag, attributes))
            continue
        if ending:
            if opened.get(tag):
                first = opened[tag].pop()
                start = pieces[first][0]
                del pieces[first:]
                for others in opened.values():
                    while others and others[-1] >= first:
                        others.pop()
        elif attributes.endswith("/") and (tag == "svg" or opened.get("svg")):
            pass  # drawings close their elements like XML
        elif tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            opened.setdefault(tag, []).append(len(pieces))
        pieces.append((start, at, "", "", ""))
    return pieces


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page in page order, and its blocks of text, each with its element's position.

    Tags may be missing, out of order or cut off.  White space in a block
    becomes one space; blocks without text are left out.
    """
    nodes = [Node(-1, "body", ())]
    stack: list[tuple[str, int]] = [("body", 0)]  # open elements, inline ones with their block's position
    opened = Counter(["body"])  # how many open elements have each name
    blocks: list[tuple[int, str]] = []
    run: list[str] = []

    def flush() -> None:
        if text := " ".join(html.unescape("".join(run)).split()):
            own = stack[-1][1]
            if not own:  # text that stands in no element makes a paragraph
                own = len(nodes)
                nodes.append(Node(0, "p", (), chars=len(text)))
            blocks.append((own, text))
        run.clear()

    def close(k: int) -> None:
        if any(tag not in INLINE for tag, _ in stack[k:]):
            flush()
        opened.subtract(tag for tag, _ in stack[k:])
        del stack[k:]

    def open_element(tag: str, block: int) -> None:
        stack.append((tag, block))
        opened[tag] += 1

    def add(text: str) -> None:
        if text:
            run.append(text)
            node = nodes[stack[-1][1]]
            node.chars += len(text)
            node.links += len(text) * any(tag == "a" for tag, _ in stack[-4:])

    at = 0
    for start, end, ending, tag, attributes in _markup(page):
        add(page[at:start])
        at = end
        if not tag or tag in WHOLE:
            continue
        if ending:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if tag in INLINE:
            if tag in EMPTY or tag == "mtd":
                run.append(" ")
            if tag not in EMPTY and not (tag in FORMULA and attributes.endswith("/")):
                open_element(tag, stack[-1][1])
            continue
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == "p" or stack[k][0] in CLOSES.get(tag, ()):
                close(k)
                break
            if stack[k][0] in HOLDS or stack[k][0] not in INLINE and tag not in CLOSES:
                break
        flush()
        if tag not in EMPTY:
            words, label = _words(attributes)
            parent = stack[-1][1]
            nodes.append(Node(parent, tag, words, label))
            open_element(tag, len(nodes) - 1)
    add(page[at:])
    flush()
    return nodes, blocks


def markup_features(node: Node, parent: Node) -> list[str]:
    """What an element's markup says: its tag, alone and under its parent's, and the words of its names."""
    return [f"tag {node.tag}", f"tag {parent.tag} > {node.tag}", *(f"word {w}" for w in node.words)]


def text_feature(node: Node) -> str:
    """What an element's own text says: how long it is, and whether it is mostly links."""
    return "links" if node.links * 2 > node.chars else f"text {min(node.chars, 999) // 100}" if node.chars else "none"


@dataclass(frozen=True)
class TreeModel:
    """Potentials of parent and child, from the child's markup, and of an element and its text.

    ``enter`` and ``stay`` weigh markup features for a child being content
    below a parent that isn't, or is; ``text`` has log odds of text features.
    """

    enter: dict[str, float]
    stay: dict[str, float]
    text: dict[str, float]

    def marginals(self, nodes: list[Node]) -> np.ndarray:
        """Each node's probability of being content, by messages up and then down the tree."""
        n = len(nodes)
        belief = np.zeros((n, 2))  # a node's text and its children's messages
        belief[:, 1] = [self.text.get(text_feature(x), 0.0) for x in nodes]
        belief[0] = (0.0, -50.0)  # the page as a whole isn't content
        pair = np.zeros((n, 2, 2))
        for i, x in enumerate(nodes[1:], 1):
            seen = markup_features(x, nodes[x.parent])
            for state, weights in enumerate((self.enter, self.stay)):
                odds = weights[""] + sum(weights.get(f, 0.0) for f in seen)
                pair[i, state] = -np.logaddexp(0, odds), -np.logaddexp(0, -odds)
        up = np.zeros((n, 2))
        for i in range(n - 1, 0, -1):
            up[i] = np.logaddexp(*(pair[i] + belief[i]).T)
            belief[nodes[i].parent] += up[i]
        for i in range(1, n):
            rest = belief[nodes[i].parent] - up[i]
            belief[i] += np.logaddexp(*(pair[i] + (rest - rest.max())[:, None]))
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500)))


def _logistic(seen: list[list[str]], labels: list[int], steps: int = 20, penalty: float = 0.3) -> dict[str, float]:
    names = {f: i for i, f in enumerate(["", *sorted({f for fs in seen for f in fs})])}
    x = np.zeros((len(seen), len(names)))
    for row, fs in zip(x, seen, strict=True):
        row[[0, *(names[f] for f in fs)]] = 1
    w = np.zeros(len(names))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (np.array(labels) - p) - penalty * w)
    return {f: float(w[i]) for f, i in names.items()}


def train(pages: list[str]) -> TreeModel:
    """A model from pages whose elements carry ``data-main-text="1"`` or ``"0"``; others take their parent's label."""
    seen, labels = ([], []), ([], [])
    texts: dict[str, list[float]] = {}
    for page in pages:
        nodes, _ = parse(page)
        for n in nodes:
            n.label = n.label if n.label is not None else nodes[n.parent].label if n.parent >= 0 else 0
        for n in nodes[1:]:
            above = nodes[n.parent]
            seen[above.label].append(markup_features(n, above))
            labels[above.label].append(n.label)
            texts.setdefault(text_feature(n), [1.0, 1.0])[n.label] += 1
    zeros, ones = np.sum(list(texts.values()), 0)
    return TreeModel(_logistic(seen[0], labels[0]), _logistic(seen[1], labels[1]),
                     {f: float(np.log(one / ones) - np.log(zero / zeros)) for f, (zero, one) in texts.items()})


def main_text(page: str | None, model: TreeModel) -> str:
    """The blocks of main text in page order, an empty line between them; empty for a null or empty page."""
    nodes, blocks = parse(page or "")
    likely = model.marginals(nodes)
    return "\n\n".join(text for i, text in blocks if likely[i] > 0.5)


def extracted(page: Column, model: TreeModel) -> Column:
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda p: main_text(p, model))

    return text(page)


def extract(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id, url, text, n_chars`` per page."""
    found = pages.select("page_id", "url", extracted(F.col("html"), model).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
