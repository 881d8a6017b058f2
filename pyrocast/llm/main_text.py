"""Extract the main text of web pages with a model over the page's element tree.

Each block element is content or not. What it looks like speaks for one or the
other, and so do its parent and children. Messages passed up and down the tree
combine both exactly, which gives every element its probability of being
content. The weights are trained on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pyrocast.llm.labelled_pages import LABEL, labelled_pages
from pyrocast.llm.tables import read_table

#: Elements whose text is never shown as text.
HIDDEN = {"script", "style", "head", "title", "noscript", "template", "textarea", "select", "button", "iframe", "object", "svg", "canvas"}
#: Elements that can stand in a head; any other ends it, since pages may leave out its end tag.
IN_HEAD = {"head", "title", "base", "basefont", "bgsound", "link", "meta", "style", "script", "noscript", "noframes", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"} | VOID - {"hr"}
#: Elements that end when another of their kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TRAINING_STEPS, LEARNING_RATE, RIDGE = 50, 0.5, 0.002


@dataclass
class Block:
    """A block element: its place in the tree and what is known of its text."""

    parent: int
    tag: str
    names: list[str]
    label: int | None = None
    size: int = 0
    linked: int = 0
    own: int = 0


@dataclass
class PageReader(HTMLParser):
    """Reads a page into blocks, parents first, and runs of text with the block they stand in.

    The first block is the body, whether or not the page names it."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "body", [])])
    runs: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.opened = Counter()
        self.new_run = True

    def _open(self, tag: str, block: int) -> None:
        self.open.append((tag, block))
        self.opened[tag] += 1
        self.opened["hidden"] += tag in HIDDEN

    def _close_from(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        for tag, _ in self.open[at:]:
            self.opened[tag] -= 1
            self.opened["hidden"] -= tag in HIDDEN
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            self.new_run |= tag == "hr"
            return
        if tag in INLINE or tag in HIDDEN:
            self._open(tag, self.open[-1][1])
            return
        self._end_open({"p"} | SIBLINGS.get(tag, set()), {"table", "ul", "ol", "dl", "div", "article", "section", "main", "body"})
        attributes = dict(attrs)
        if tag in ("html", "body"):
            self.blocks[0].label = int(attributes.get(LABEL) or self.blocks[0].label or 0)
            self.new_run = True
            return
        names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))).lower())
        label = attributes.get(LABEL)
        self.blocks.append(Block(self.open[-1][1], tag, names, int(label) if label else None))
        self._open(tag, len(self.blocks) - 1)
        self.new_run = True

    def _end_head(self) -> None:
        """End the head if it is the innermost open element."""
        while self.open[-1][0] == "head":
            self._close_from(len(self.open) - 1)
            self.new_run = True

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless an element of ``within`` holds it off."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self._close_from(at)
                self.new_run = True
                return
            if self.open[at][0] in within:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.new_run |= tag not in INLINE
                self._close_from(at)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.opened["hidden"]:
            return
        block = self.open[-1][1]
        if self.new_run or not self.runs or self.runs[-1][0] != block:
            self.runs.append((block, []))
            self.new_run = False
        self.runs[-1][1].append(data)
        size = len(data.split())
        self.blocks[block].size += size
        self.blocks[block].own += size
        self.blocks[block].linked += size * (self.opened["a"] > 0)

    def close(self) -> None:
        """At the end of the page, parents take over the sizes of their children."""
        super().close()
        for own in reversed(self.blocks[1:]):
            parent = self.blocks[own.parent]
            parent.size, parent.linked = parent.size + own.size, parent.linked + own.linked


def read_page(html: str) -> PageReader:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader


def block_features(block: Block, blocks: list[Block]) -> list[str]:
    """What a block's markup and text and the kind of element around it say about it."""
    around = blocks[block.parent].tag if block.parent >= 0 else ""
    links = min(4, 5 * block.linked // block.size) if block.size else 5
    return ["any", f"tag {block.tag}", f"{'named' if block.names else 'plain'} {block.tag} in {around}", f"{'text' if block.own else 'no text'} of {block.tag}", f"size {min(7, block.size.bit_length())}", f"links {links}", *{f"name {n}" for n in block.names}]


def _log_sum(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log1p(math.exp(min(a, b) - top))


def marginals(parents: list[int], score: list[float], pair: list[list[float]], count: bool = True) -> tuple[list[float], np.ndarray]:
    """Sum-product on a tree whose parents come first.

    ``score`` is each node's log-odds of being content and ``pair[p][c]`` the
    log-potential of a parent's and child's states. Returns each node's
    probability of content and, if asked to ``count``, the expected number of
    parent-child links by their two states.
    """
    n = len(parents)
    up = [[0.0, s] for s in score]
    message = [[0.0, 0.0] for _ in range(n)]
    for i in range(n - 1, 0, -1):
        message[i] = [_log_sum(up[i][0] + pair[s][0], up[i][1] + pair[s][1]) for s in (0, 1)]
        up[parents[i]][0] += message[i][0]
        up[parents[i]][1] += message[i][1]
    belief, expected, out = [[0.0, 0.0]] * n, np.zeros((2, 2)), [0.0] * n
    for i in range(n):
        belief[i] = up[i]
        if i:
            above = [belief[parents[i]][s] - message[i][s] for s in (0, 1)]
            joint = [[above[s] + pair[s][c] + up[i][c] for c in (0, 1)] for s in (0, 1)]
            belief[i] = [_log_sum(joint[0][c], joint[1][c]) for c in (0, 1)]
            if count:
                expected += np.exp(np.array(joint) - _log_sum(*belief[i]))
        out[i] = 1 / (1 + math.exp(max(-700.0, min(700.0, belief[i][0] - belief[i][1]))))
    return out, expected


@dataclass
class ContentModel:
    """Feature weights and parent-child potentials."""

    weights: dict[str, float]
    pair: list[list[float]]

    def main_text(self, html: str) -> str:
        """Text blocks that are more likely content than not, one per line."""
        page = read_page(html)
        score = [sum(self.weights.get(f, 0.0) for f in block_features(b, page.blocks)) for b in page.blocks]
        content, _ = marginals([b.parent for b in page.blocks], score, self.pair, False)
        lines = [" ".join("".join(run).split()) for block, run in page.runs if content[block] > 0.5]
        return "\n".join(line for line in lines if line)


def train_content_model(pages: list[str]) -> ContentModel:
    """Maximise the likelihood of the labels in pages whose blocks name theirs.

    A block without a label has its parent's. The pages are read on the driver.
    """
    index: dict[str, int] = {}
    trees, total = [], np.zeros((2, 2))
    for page in pages:
        blocks = read_page(page).blocks
        labels: list[int] = []
        for b in blocks:
            labels.append(b.label if b.label is not None else labels[b.parent] if b.parent >= 0 else 0)
        rows = [[index.setdefault(f, len(index)) for f in block_features(b, blocks)] for b in blocks]
        trees.append(([b.parent for b in blocks], rows, np.array(labels, float)))
        for b, label in zip(blocks[1:], labels[1:]):
            total[labels[b.parent], label] += 1
    node = np.concatenate([np.repeat(np.arange(len(rows)), [len(r) for r in rows]) + at for (_, rows, _), at in
                           zip(trees, np.cumsum([0, *[len(t[1]) for t in trees]]))])
    feature = np.array([f for _, rows, _ in trees for r in rows for f in r])
    truth = np.concatenate([t[2] for t in trees])
    weights, pair, step, step_pair = np.zeros(len(index)), np.zeros((2, 2)), np.full(len(index), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(TRAINING_STEPS):
        score, at, found, expected = np.bincount(node, weights[feature], len(truth)), 0, [], np.zeros((2, 2))
        for parents, rows, _ in trees:
            content, links = marginals(parents, score[at: at + len(rows)].tolist(), pair.tolist())
            at, expected = at + len(rows), expected + links
            found += content
        slope = np.bincount(feature, (truth - found)[node], len(index)) / len(trees) - RIDGE * weights
        slope_pair = (total - expected) / len(trees) - RIDGE * pair
        step, step_pair = step + slope**2, step_pair + slope_pair**2
        weights, pair = weights + LEARNING_RATE * slope / np.sqrt(step), pair + LEARNING_RATE * slope_pair / np.sqrt(step_pair)
    return ContentModel({f: float(weights[i]) for f, i in index.items()}, pair.tolist())


def extract_main_text(pages: DataFrame, model: ContentModel | None = None, html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``page_id`` and ``url``, one row per input row.

    White space within a block becomes one space and blocks are joined by line
    ends. A null or empty page has an empty text, as has one without content.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_content_model(labelled_pages()))
    source = pages.select("page_id", "url", pages[html_col].cast("string").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return source.mapInArrow(extract, f"page_id {source.schema['page_id'].dataType.simpleString()}, url {source.schema['url'].dataType.simpleString()}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
