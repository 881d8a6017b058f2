"""Find and remove passages of benchmark items in training texts.

The words of all items form one generalised suffix automaton. Training words
stream through it, and its state tells at each word how long a match ends
there and in which items. Only stretches whose word pairs all occur in some
item are walked; anything else cannot hold a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pyrocast.llm.tables import keyed_texts, read_table
from pyrocast.llm.words import ALNUM, Texts, Words, slices, split_words

#: Words of items in one automaton; more items are matched part by part.
PART_WORDS = 1_000_000

FOUND = "spans array<struct<first:long,last:long>>, items array<string>"


class ItemAutomaton:
    """A suffix automaton over the word hashes of several items.

    ``window`` consecutive item words are a match; an item of fewer words
    matches as a whole.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        words = [w for _, w in items]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        coded = [np.searchsorted(self.vocabulary, w) for w in words]
        pairs = [w[:-1] * len(self.vocabulary) + w[1:] for w in coded if len(w) > 1]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        self.shortest = min((min(len(w), window) for w in coded if len(w)), default=0)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for w in coded:
            last = 0
            for c in w.tolist():
                last = self._extend(last, c)
        self.items: list[set[int]] = [set() for _ in self.next]
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for item, w in enumerate(coded):
            state = 0
            for c in w.tolist():
                state = self.next[state][c]
                above = state
                while above > 0 and item not in self.items[above]:
                    self.items[above].add(item)
                    above = self.link[above]
            if 0 < len(w) < window:
                self.whole[state].append((len(w), item))

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, c: int) -> int:
        """The state reached from ``state`` by ``c``, split off if longer strings share it."""
        target = self.next[state][c]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(c) == target:
            self.next[state][c] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, c: int) -> int:
        if c in self.next[last]:
            return self._split(last, c)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and c not in self.next[last]:
            self.next[last][c] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, c)
        return new

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where matches are possible: first and last word of each stretch, and all words' codes."""
        size = len(self.vocabulary)
        code = np.minimum(np.searchsorted(self.vocabulary, words.hashes), max(size - 1, 0))
        known = self.vocabulary[code] == words.hashes if size else np.zeros(len(code), bool)
        joined = known[:-1] & known[1:] & (np.diff(words.rows()) == 0)
        at = np.flatnonzero(joined)
        joined[at] = np.isin(code[at] * size + code[at + 1], self.pairs)
        first = np.flatnonzero(known & ~np.concatenate([[False], joined])[: len(known)])
        last = np.flatnonzero(known & ~np.concatenate([joined, [False]])[: len(known)])
        long = last - first + 1 >= max(self.shortest, 1)
        return first[long], last[long], code

    def matches(self, code: np.ndarray, first: int, last: int) -> Iterator[tuple[int, int, set[int]]]:
        """First word, last word and items of every match that ends in a stretch."""
        state = length = 0
        for at in range(first, last + 1):
            c = int(code[at])
            while state and c not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(c, 0)
            length = length + 1 if state else 0
            above = state
            while above > 0:
                if min(length, self.length[above]) >= self.window > self.length[self.link[above]]:
                    yield at - self.window + 1, at, self.items[above]
                for size, item in self.whole[above]:
                    if size <= length:
                        yield at - size + 1, at, {item}
                above = self.link[above]

    def find(self, words: Words) -> list[tuple[list[tuple[int, int]], list[str]]]:
        """Per document, the merged spans of matched words and the items they come from."""
        found: list[tuple[list[list[int]], set[int]]] = [([], set()) for _ in words.first[1:]]
        first, last, code = self.stretches(words)
        rows = np.searchsorted(words.first, first, "right") - 1
        for row, a, b in zip(rows.tolist(), first.tolist(), last.tolist()):
            spans, items = found[row]
            for start, end, own in self.matches(code, a, b):
                items |= own
                start, end = start - int(words.first[row]), end - int(words.first[row])
                while spans and start <= spans[-1][1] + 1:
                    past = spans.pop()
                    start, end = min(start, past[0]), max(end, past[1])
                spans.append([start, end])
        return [([(a, b) for a, b in spans], sorted(self.names[i] for i in items)) for spans, items in found]


def item_automata(items: DataFrame, window: int, id_col: str, text_col: str) -> list[ItemAutomaton]:
    """Automata over all items with words, each of about ``PART_WORDS``."""
    rows = keyed_texts(items, id_col, text_col).toPandas()
    parts: list[list[tuple[str, np.ndarray]]] = [[]]
    size = 0
    if len(rows):
        for part, texts in slices(pa.RecordBatch.from_pandas(rows[["id", "text"]], preserve_index=False)):
            words = split_words(texts, ALNUM, lower=True)
            for row, name in enumerate(part.column("id").to_pylist()):
                own = words.hashes[words.first[row]: words.first[row + 1]]
                if size and size + len(own) > PART_WORDS:
                    parts.append([])
                    size = 0
                parts[-1].append((str(name), own))
                size += len(own)
    return [ItemAutomaton(part, window) for part in parts]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few spans as possible, in reading order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            first, last = merged[-1][0], max(merged.pop()[1], last)
        merged.append((first, last))
    return merged


def _all_spans(part: pa.RecordBatch, words: Words, automaton: ItemAutomaton) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """What an automaton finds in each row, together with what earlier ones found there."""
    found = automaton.find(words)
    if "spans" not in part.schema.names:
        return found
    earlier = zip(part.column("spans").to_pylist(), part.column("items").to_pylist())
    return [(merge_spans([(s["first"], s["last"]) for s in before] + spans), sorted(names + items))
            for (before, names), (spans, items) in zip(earlier, found)]


def _span_columns(found: list[tuple[list[tuple[int, int]], list[str]]]) -> list[pa.Array]:
    fields = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    spans = [[{"first": a, "last": b} for a, b in spans] for spans, _ in found]
    return [pa.array(spans, fields), pa.array([items for _, items in found], pa.list_(pa.string()))]


def _earlier_spans(rows: DataFrame, automata: list[ItemAutomaton]) -> DataFrame:
    """Add ``spans`` and ``items`` of these automata to rows with a ``text``, which stays whole for the next one."""
    columns = rows.columns
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(FOUND).fields])

    def scan(automaton):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in slices(batch):
                    found = _all_spans(part, split_words(texts, ALNUM, lower=True), automaton.value)
                    yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], *_span_columns(found)], [*columns, "spans", "items"])
        return run

    for automaton in automata:
        rows = rows.mapInArrow(scan(rows.sparkSession.sparkContext.broadcast(automaton)), schema)
    return rows


def benchmark_spans(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where each document repeats ``window`` consecutive words of an item.

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII
    characters. Returns per document ``id``, ``n_words``, ``spans`` (numbers
    of the first and last word, counted from 0) and the sorted ``items``. A
    null or empty text has no words, an item without words never matches, and
    no items give no spans. Ids are taken as text for items; documents that
    repeat an id each give a row. The items are test sets, which the driver
    reads whole; the documents are matched once for each million item words.
    """
    automata = item_automata(items, window, item_id_col, item_text_col)
    source = _earlier_spans(keyed_texts(docs, id_col, text_col), automata[:-1])
    automaton = docs.sparkSession.sparkContext.broadcast(automata[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = split_words(texts, ALNUM, lower=True)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(words.first)), *_span_columns(_all_spans(part, words, automaton.value))],
                                                 ["id", "n_words", "spans", "items"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_words long, {FOUND}")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it comes from which benchmark items."""
    found = benchmark_spans(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    words = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    n_hit = F.size(F.array_distinct(words)).cast("long")
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def cut_spans(texts: Texts, words: Words, row: int, spans: list[tuple[int, int]]) -> str:
    """A text without the given word spans; what stands before and after them stays as it is."""
    text, start, at, kept = texts.text(row), texts.offsets[row], 0, []
    for first, last in spans:
        kept.append(text[at: words.starts[words.first[row] + first] - start])
        at = words.ends[words.first[row] + last] - start
    return b"".join([*kept, text[at:]]).decode()


def remove_benchmarks(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Cut benchmark passages out of texts; drop rows of which they cover more than ``max_coverage``.

    Coverage is the share of a text's words. Other rows and columns stay as
    they are, null texts included.
    """
    automata = item_automata(items, window, item_id_col, item_text_col)
    rows = docs.select(F.struct("*").alias("row"), docs[text_col].cast("string").alias("text"))
    schema = rows.schema
    automaton = docs.sparkSession.sparkContext.broadcast(automata[-1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = split_words(texts, ALNUM, lower=True)
                total, kept, stay = np.diff(words.first), part.column("text").to_pylist(), []
                for row, (spans, _) in enumerate(_all_spans(part, words, automaton.value)):
                    if spans:
                        kept[row] = cut_spans(texts, words, row, spans)
                    stay.append(sum(b - a + 1 for a, b in spans) <= max_coverage * total[row])
                cleaned = pa.RecordBatch.from_arrays([part.column("row"), pa.array(kept, pa.string())], ["row", "text"])
                yield cleaned.filter(pa.array(stay))

    rows = _earlier_spans(rows, automata[:-1]).mapInArrow(cut, schema)
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
