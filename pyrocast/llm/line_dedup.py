"""Drop lines that many documents share.

Distinct keys of common lines are split into shards by hash. Each shard is a
minimal perfect hash with parallel arrays of fingerprints and document counts,
a few bytes a line. The documents' line hashes are sent to the shards and
probe the arrays; the lines themselves never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm.tables import keyed_texts, read_table, store
from pyrocast.llm.words import mix, signed, slices, split_lines, trimmed_keys

#: Common lines in one shard, and probes answered by one copy of a shard.
SHARD_LINES = 100_000
COPY_PROBES = 100_000

SHARD = "shard int, levels array<binary>, ranks array<int>, fingerprints binary, counts binary"
#: Slots for each key that is still without one.
_ROOM = 2


def _at(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(bits)).astype(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[int], bytes, bytes]:
    """A minimal perfect hash of distinct keys with their fingerprints and counts.

    At each level a key takes its slot unless another key wants it too; those
    go on to the next level. A key's number is the rank of its slot.
    """
    levels, ranks, order, total = [], [], [], 0
    left = np.arange(len(keys))
    while len(left):
        slot = _at(keys[left], len(levels), size := 8 * (-(-_ROOM * len(left) // 8)))
        alone = np.bincount(slot, minlength=size) == 1
        placed = alone[slot]
        order.append(left[placed][np.argsort(slot[placed])])
        levels.append(np.packbits(alone).tobytes())
        ranks.append(total)
        total += int(placed.sum())
        left = left[~placed]
    order = np.concatenate(order) if order else left
    return levels, ranks, keys[order].tobytes(), np.minimum(counts[order], 2**32 - 1).astype("<u4").tobytes()


def probe_shard(keys: np.ndarray, levels: list[bytes], ranks: list[int], fingerprints: bytes, counts: bytes) -> np.ndarray:
    """The document count of each key, 0 for keys that are not in the shard."""
    prints, totals = np.frombuffer(fingerprints, np.uint64), np.frombuffer(counts, "<u4")
    found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for level, (bits, rank) in enumerate(zip(levels, ranks)):
        taken = np.unpackbits(np.frombuffer(bits, np.uint8))
        slot = _at(keys[left], level, len(taken))
        hit = taken[slot] == 1
        number = rank + np.cumsum(taken, dtype=np.int64)[slot[hit]] - 1
        rows = left[hit]
        found[rows] = np.where(prints[number] == keys[rows], totals[number], 0)
        left = left[~hit]
    return found


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct line keys of each document, without empty ones."""
    for batch in batches:
        for part, texts in slices(batch):
            lines = split_lines(texts)
            keys, sizes = trimmed_keys(texts, lines)
            pairs = pd.DataFrame({"row": lines.rows(), "key": signed(keys)})[sizes > 0].drop_duplicates()
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(pairs["row"])), pa.array(pairs["key"])], ["id", "key"])


def common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the 64-bit keys of its lines that ``min_docs`` documents hold (``id, keys``).

    A line's key is the line without white space at its ends, A-Z lower-cased;
    lines with an empty key never count. Documents without common lines are absent.
    """
    source = keyed_texts(docs, id_col, text_col)
    lines = store(source.mapInArrow(_line_keys, f"id {source.schema['id'].dataType.simpleString()}, key long"), "line-keys")
    common = store(lines.groupBy("key").count().filter(F.col("count") >= min_docs), "common-lines")
    shards = max(1, -(-common.count() // SHARD_LINES))
    copies = max(1, lines.count() // (shards * COPY_PROBES))
    shard = F.pmod(F.shiftright("key", 20), F.lit(shards)).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy().view(np.uint64)
        return pd.DataFrame([[int(rows["shard"].iloc[0]), *build_shard(keys, rows["count"].to_numpy())]], columns=["shard", "levels", "ranks", "fingerprints", "counts"])

    index = store(common.withColumn("shard", shard).groupBy("shard").applyInPandas(build, SHARD), "line-shards")

    def probe(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(lines) or not len(shard):
            return lines[["id", "key"]][:0]
        counts = probe_shard(lines["key"].to_numpy().view(np.uint64), *shard.iloc[0][["levels", "ranks", "fingerprints", "counts"]])
        return lines[["id", "key"]][counts > 0]

    # Copies of a shard share its probes, so that a line of very many documents meets several tasks.
    probes = lines.withColumn("shard", shard).withColumn("copy", F.pmod(F.xxhash64("id", "key"), F.lit(copies)).cast("int"))
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    hits = probes.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy")).applyInPandas(probe, lines.schema)
    return hits.groupBy("id").agg(F.collect_list("key").alias("keys"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove common lines from every document; the others stay as they are, joined by line ends.

    Returns ``id, text, n_lines, n_dropped``, one row per input row. A null or
    empty text is one empty line, which stays. Ids should be unique: rows that
    repeat one count as so many documents.
    """
    source = keyed_texts(docs, id_col, text_col)
    common = common_lines(docs, min_docs, id_col, text_col).withColumnRenamed("id", "common_id")
    joined = source.join(common, source["id"].eqNullSafe(common["common_id"]), "left").select("id", "text", "keys")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                lines = split_lines(texts)
                keys, sizes = trimmed_keys(texts, lines)
                common = part.column("keys")
                values = common.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                counts = np.diff(lines.first)
                dropped, kept, at = np.zeros(len(counts), np.int64), part.column("text").to_pylist(), 0
                for row, n in enumerate(pa.compute.fill_null(pa.compute.list_value_length(common), 0).to_pylist()):
                    if n:
                        own = slice(lines.first[row], lines.first[row + 1])
                        stays = ~(np.isin(keys[own], values[at: at + n]) & (sizes[own] > 0))
                        at += n
                        dropped[row] = len(stays) - stays.sum()
                        kept[row] = b"\n".join(texts.data[a:b].tobytes() for a, b in zip(lines.starts[own][stays], lines.ends[own][stays])).decode()
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(kept, pa.string()), pa.array(counts), pa.array(dropped)], ["id", "text", "n_lines", "n_dropped"])

    return joined.mapInArrow(drop, f"id {source.schema['id'].dataType.simpleString()}, text string, n_lines long, n_dropped long")


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts before and after dropping lines found in ten or more documents, with a digest of what stays."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
