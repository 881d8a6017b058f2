"""Remove passages that an earlier document already holds.

Repeats are found level by level. Every window of words is first stood for by
the smallest hash among the half-length windows in it, so neighbouring windows
mostly share one. Only windows whose half repeats in another document are
extended to the full length and compared there. Unique text, usually most of a
corpus, is never compared at full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm.tables import keyed_texts, read_table, store
from pyrocast.llm.words import Texts, Words, signed, slices, split_words, windows


def _running_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window and the smallest hash of the half-length windows in it."""
    half = -(-size // 2)
    begin, hashes = windows(words, half)
    rows = np.searchsorted(words.first, begin, "right") - 1
    whole = np.flatnonzero(begin + size <= words.first[rows + 1])
    if not len(whole):
        return begin[:0], hashes[:0]
    return begin[whole], _running_min(hashes, size - half + 1)[whole]


def _per_row(column: pa.Array) -> list[np.ndarray | None]:
    """List values by row as arrays, None for null."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return [values[end - n: end] if n else None for n, end in zip(sizes.tolist(), ends.tolist())]


def _repeated(rows: DataFrame) -> DataFrame:
    """Of rows ``id, key``, those whose key occurs under several ids, with the smallest as ``first_id``."""
    keys = rows.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id")
    return rows.join(keys.select("key", "first_id"), "key")


def _windows_of(words: Words, rows: list[np.ndarray | None], size: int, anchored: bool) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the windows whose anchor (or own hash) is among their row's keys."""
    counts = np.diff(words.first)
    begin, hashes = windows(words, size)
    keys = signed(window_anchors(words, size)[1] if anchored else hashes)
    ends = np.cumsum(np.maximum(counts - size + 1, 0))
    picked = np.zeros(len(begin), bool)
    for end, n, own in zip(ends.tolist(), np.maximum(counts - size + 1, 0).tolist(), rows):
        if own is not None and n:
            picked[end - n: end] = np.isin(keys[end - n: end], own)
    return begin[picked], hashes[picked]


def repeated_windows(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, hashes of its windows that start in a document with a smaller id too (``id, keys``)."""
    source = keyed_texts(docs, id_col, text_col).filter("id is not null")
    pair = f"id {source.schema['id'].dataType.simpleString()}, key long"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = split_words(texts)
                begin, keys = window_anchors(words, size)
                rows = np.searchsorted(words.first, begin, "right") - 1
                new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]).astype(bool) | np.diff(rows, prepend=-1).astype(bool))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows[new])), pa.array(signed(keys[new]))], ["id", "key"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = split_words(texts)
                begin, keys = _windows_of(words, _per_row(part.column("keys")), size, True)
                rows = np.searchsorted(words.first, begin, "right") - 1
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows)), pa.array(signed(keys))], ["id", "key"])

    halves = store(source.mapInArrow(anchors, pair), "half-windows")
    candidates = _repeated(halves).groupBy("id").agg(F.collect_set("key").alias("keys"))
    full = store(source.join(candidates, "id").select("id", "text", "keys").mapInArrow(extend, pair), "full-windows")
    return _repeated(full).filter("id > first_id").groupBy("id").agg(F.collect_set("key").alias("keys"))


def covered_words(words: Words, begin: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window that starts at one of ``begin``."""
    change = np.zeros(int(words.first[-1]) + 1, np.int64)
    change[begin] += 1
    np.subtract.at(change, begin + size, 1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word in a run of ``size`` words that starts in a document with a smaller id too.

    Words are runs of anything but ASCII white space; runs are judged on the
    input. Returns ``id, text, n_words, n_removed`` for every input row, kept
    words joined by single spaces. A null or empty text has no words. Rows
    that repeat an id do not repeat each other, and a row without id is left
    as it is. Runs are compared by a 64-bit hash of their words after half of
    them has matched by another.
    """
    source = keyed_texts(docs, id_col, text_col)
    found = repeated_windows(docs, size, id_col, text_col).withColumnRenamed("id", "found_id")
    joined = source.join(found, source["id"] == found["found_id"], "left").select("id", "text", "keys")

    def kept_text(texts: Texts, words: Words, row: int, gone: np.ndarray) -> str:
        own = slice(words.first[row], words.first[row + 1])
        text = texts.text(row).split()
        return b" ".join(text if not gone[own].any() else [text[i] for i in np.flatnonzero(~gone[own]).tolist()]).decode()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = split_words(texts)
                begin, _ = _windows_of(words, _per_row(part.column("keys")), size, False)
                gone = covered_words(words, begin, size)
                total = np.concatenate([[0], np.cumsum(gone)])
                kept = [kept_text(texts, words, row, gone) for row in range(len(part))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(kept, pa.string()), pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first]))], ["id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(remove, f"id {source.schema['id'].dataType.simpleString()}, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts before and after removing 50-word repeats, with a digest of what stays."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
