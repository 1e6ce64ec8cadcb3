"""Main text of web pages by a graphical model over the document tree.

Every element is a node with one of three labels: it frames the page, belongs to the main
text, or belongs to something else (menus, notices, adverts, comments and so on). Tags,
names and text amounts speak for labels; parent-child potentials tie neighbours together.
Sum-product messages, once up and once down the tree, give each element's exact marginal
probability. Text whose element is most likely main text is kept.

The potentials are estimated from labelled pages (``labelled_pages``). A null or empty
page has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.llm.labelled_pages import labelled_pages

FRAME, MAIN, OTHER = range(3)
BLOCK_CHARS = 1 << 21
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style title template noscript iframe textarea svg select".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time "
                   "u var".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                             "header hr main nav ol p pre section table ul".split())
# An opening tag ends an open one of these kinds, unless one of the limits lies between.
SIBLINGS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# A quote opens an attribute's value only right after the equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)""", re.S)
HIDDEN_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in HIDDEN}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Tree:
    """Elements in page order; ``text`` holds (element, text) with a break as (element, None)."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    text: list[tuple[int, str | None]] = field(default_factory=list)


def parse(html: str) -> Tree:
    """The element tree of a page, with missing end tags supplied."""
    tree, open_, at = Tree(), [0], 0

    def close(kinds: frozenset | set, limits: frozenset | set) -> None:
        for k in range(len(open_) - 1, 0, -1):
            tag = tree.tags[open_[k]]
            if tag in kinds:
                del open_[k:]
            elif tag not in limits:
                continue
            return

    while at < len(html):
        found = MARKUP.search(html, at)
        start = found.start() if found else len(html)
        if start > at:
            tree.text.append((open_[-1], html[at:start]))
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            tree.text.append((open_[-1], None))
        if found[1]:
            close({tag}, set())
            continue
        if tag in HIDDEN:
            end = HIDDEN_END[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag in CLOSES_PARAGRAPH:
            close({"p"}, CLOSES_PARAGRAPH | {"td", "th", "li"})
        if tag in SIBLINGS:
            close(*SIBLINGS[tag])
        tree.parents.append(open_[-1])
        tree.depths.append(len(open_))
        open_.append(len(tree.tags))
        tree.tags.append(tag)
        tree.attributes.append(found[3])
    return tree


def features(tree: Tree) -> list[list[str]]:
    """What each element shows: its tag, the words of its names, how much text and linked text it has."""
    size, linked = [0] * len(tree.tags), [0] * len(tree.tags)
    for element, text in tree.text:
        if text:
            size[element] += len(text)
            linked[element] += len(text) * (tree.tags[element] == "a")
    for k in range(len(size) - 1, 0, -1):
        size[tree.parents[k]] += size[k]
        linked[tree.parents[k]] += linked[k]
    out = []
    for tag, names, n, of_links in zip(tree.tags, tree.attributes, size, linked):
        own = [tag, f"text {min(n.bit_length() // 2, 5)}", f"links {4 * of_links // n if n else 0}"]
        if names:
            words = {w.lower() for m in NAMES.finditer(names) for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", m[1] or m[2] or m[3] or "")}
            own += [f"name {w}" for w in words]
        out.append(own)
    return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)


@dataclass(frozen=True)
class PageModel:
    """``of_feature``: log potentials of the labels; ``step[p, c]``: of child label c under parent label p."""

    of_feature: dict[str, np.ndarray]
    step: np.ndarray

    def marginals(self, trees: list[Tree]) -> list[np.ndarray]:
        """The probability of each label for every element of each tree."""
        first = np.cumsum([0] + [len(t.tags) for t in trees])
        parent = np.concatenate([np.array(t.parents) + at for t, at in zip(trees, first)])
        depth = np.concatenate([t.depths for t in trees])
        nothing = np.zeros(3)
        belief = np.array([sum((self.of_feature.get(f, nothing) for f in own), nothing) for t in trees for own in features(t)])
        belief[first[:-1], 1:] = -50.0  # the page itself is a frame
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        up = np.zeros_like(belief)
        for level in reversed(levels[1:]):
            up[level] = _log_sum(self.step[None] + belief[level][:, None, :], 2)
            np.add.at(belief, parent[level], up[level])
        for level in levels[1:]:
            rest = belief[parent[level]] - up[level]
            belief[level] += _log_sum(self.step[None] + rest[:, :, None], 1)
            belief[level] -= belief[level].max(1, keepdims=True)
        chance = np.exp(belief - belief.max(1, keepdims=True))
        return np.split(chance / chance.sum(1, keepdims=True), first[1:-1])

    def main_texts(self, pages: list[str]) -> list[str]:
        trees = [parse(page) for page in pages]
        return [_joined(tree, chance[:, MAIN] >= 0.5) for tree, chance in zip(trees, self.marginals(trees))]


def _joined(tree: Tree, kept: np.ndarray) -> str:
    """The text of kept elements with its references decoded, each run of white space as one space."""
    return " ".join(unescape("".join(" " if text is None else text if kept[k] else " " for k, text in tree.text)).split())


def train(pages: Iterable[str], smoothing: float = 0.1) -> PageModel:
    """Estimate the potentials from pages whose regions are marked data-main and data-other."""
    seen, labels, steps = Counter(), np.zeros(3), np.full((3, 3), smoothing / 5)
    for tree in map(parse, pages):
        own = [FRAME]
        for k in range(1, len(tree.tags)):
            marked = tree.attributes[k]
            own.append(MAIN if "data-main" in marked else OTHER if "data-other" in marked else own[tree.parents[k]])
            steps[own[tree.parents[k]], own[k]] += 1
        for label, shown in zip(own, features(tree)):
            labels[label] += 1
            seen.update((f, label) for f in shown)
    chance = {f: np.array([seen[f, label] + smoothing for label in range(3)]) / (labels + 2 * smoothing) for f, _ in seen}
    return PageModel({f: np.log(c / c.sum()) for f, c in chance.items()}, np.log(steps / steps.sum(1, keepdims=True)))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      model: PageModel | None = None) -> DataFrame:
    """``keep`` columns of every page with the main text of its whole ``html_col`` in ``text``."""
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, block, size = [], [], 0
            for page in batch.column(len(keep)):
                block.append(page.as_py() or "")
                size += len(block[-1])
                if size >= BLOCK_CHARS:
                    texts += shared.value.main_texts(block)
                    block, size = [], 0
            texts += shared.value.main_texts(block) if block else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    columns = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html_col).mapInArrow(extract, f"{columns}, text string")
