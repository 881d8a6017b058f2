"""Count greedy word pieces without building them.

A vocabulary trie carries, at each node, where matching goes on when the next
character does not fit and how many pieces are complete by then. One pass over
a word's bytes thus adds up its longest-match pieces in linear time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm.tables import keyed_texts, read_table
from pyrocast.llm.words import ALNUM, NOT_SPACE, slices, split_words

#: What marks the end of a word in the vocabulary file, and in the automaton.
WORD_END, END = "</w>", 256
#: Word hashes whose counts a task remembers.
REMEMBERED = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Pieces of a byte-level vocabulary file as byte values, ``END`` after a word's last piece.

    Where the longest piece takes a word's last letter without its end, the end
    counts as a piece of its own: such a word has one more piece, not an unknown one.
    """
    letters = _byte_letters()
    with open(path, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    out = []
    for piece in pieces:
        body = piece.removesuffix(WORD_END)
        if all(c in letters for c in body):
            out.append(tuple(letters[c] for c in body) + (END,) * piece.endswith(WORD_END))
    return [p for p in out if p] + [(END,)]


class PieceCounter:
    """The trie with failure links; node 0 is the root, -1 means that no piece fits."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends.add(node)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [(0, c, node) for c, node in self.next[0].items()]
        while level:
            for parent, c, node in level:
                if node in ends:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and c not in self.next[at]:
                    count, at = count + self.popped[at], self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][c], count
            level = [(node, c, below) for _, _, node in level for c, below in self.next[node].items()]

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1 (unknown) if some part fits none."""
        node = total = 0
        for c in (*word, END):
            while c not in self.next[node]:
                if self.fail[node] < 0:
                    return 1
                total += self.popped[node]
                node = self.fail[node]
            node = self.next[node][c]
        while node:
            if self.fail[node] < 0:
                return 1
            total += self.popped[node]
            node = self.fail[node]
        return total


def piece_counts(docs: DataFrame, vocabulary: list[tuple[int, ...]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and word pieces of each text (``id, n_words, n_tokens``), one row per input row.

    A word is a run of digits, letters and non-ASCII characters, or a run of
    other marks. The vocabulary knows lower-case letters only, so those of every
    script are lower-cased first. Null and empty texts have no words, and rows
    that repeat an id are counted each.
    """
    source = keyed_texts(docs, id_col, text_col).withColumn("text", F.lower("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = PieceCounter(shared.value), {}
        for batch in batches:
            for part, texts in slices(batch):
                words, pieces = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                for members in (ALNUM, NOT_SPACE & ~ALNUM):
                    found = split_words(texts, members)
                    key, first, back = np.unique(found.hashes, return_index=True, return_inverse=True)
                    each = np.zeros(len(key), np.int64)
                    for i, (k, a, b) in enumerate(zip(key.tolist(), found.starts[first].tolist(), found.ends[first].tolist())):
                        if k not in known:
                            known[k] = counter.count(texts.data[a:b].tobytes())
                        each[i] = known[k]
                    words += np.diff(found.first)
                    pieces += np.bincount(found.rows(), each[back], minlength=len(part)).astype(np.int64)
                    if len(known) > REMEMBERED:
                        known.clear()
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(words), pa.array(pieces)], ["id", "n_words", "n_tokens"])

    return source.mapInArrow(count, f"id {source.schema['id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_lengths(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Word-piece lengths of all documents; the vocabulary defaults to the word-level file in ``TOKENIZER_DIR``."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return piece_counts(read_table(spark, data_dir, "documents"), read_vocabulary(path)).withColumnRenamed("id", "doc_id")
