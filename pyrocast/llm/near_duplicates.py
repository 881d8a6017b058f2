"""Near-duplicate texts: a set-similarity self-join over word shingles.

Sets that agree in a band of min-hashes form cells. Bands are so many that a
pair of exactly the wanted similarity shares none once in ten billion times,
while texts that merely quote the same passage hardly ever share one, which
keeps cells small. Within a cell a signature tree finds all links by exact
comparison: each node holds the OR of its sets' bitmaps and their range of
sizes, and a traversal of node pairs drops those whose largest possible overlap
is too small, or whose members are linked already. So copies cost a few
comparisons each, not one for every pair. A large cell is cut into blocks that
are joined block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.llm.tables import keyed_texts, read_table, store
from pyrocast.llm.words import Texts, mix, signed, slices, split_words, windows
from pyrocast.operators.spatial import connected_components

#: Shingles in one block of a cell. A set larger than this is a block of its own.
BLOCK_SHINGLES = 2_000_000
#: A pair of similarity s shares no band with probability (1 - s ** BAND) ** BANDS.
BANDS, BAND = 60, 5
#: Sets below a leaf of the tree, and 64-bit words of a bitmap.
LEAF, BITMAP = 16, 64
#: Sets of each block that stand for it when blocks are first linked to each other.
DELEGATES = 16


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document in ascending order, and where each document's begin.

    A text with fewer words is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    begin, hashes = windows(words, size)
    rows = np.searchsorted(words.first, begin, "right") - 1
    counts = np.diff(words.first)
    for n in range(1, size):
        if len(short := np.flatnonzero(counts == n)):
            begin, whole = windows(words, n)
            own = np.isin(begin, words.first[short])
            rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, whole[own]])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def band_signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each non-empty set's bands of min-hashes, and the set of each."""
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return np.zeros(0, np.uint64), full
    factors = mix(np.arange(1, BANDS * BAND + 1, dtype=np.uint64)) | np.uint64(1)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), axis=1)
    for i, factor in enumerate(factors):
        bands[i // BAND] = mix(bands[i // BAND] + np.minimum.reduceat(hashes * factor, first[full]))
    return bands.ravel(), np.tile(full, BANDS)


def set_digests(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each set as a whole."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
    return [signed(total[first[1:]] - total[first[:-1]]) for total in sums]


class SignatureTree:
    """Sets in a binary tree whose nodes bound what a set below them can share with others."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        smallest = np.array([sets[i][0] for i in members], np.uint64)
        sizes = np.array([len(sets[i]) for i in members])
        order = np.lexsort((sizes, smallest))
        self.members, self.sizes = members[order], sizes[order]
        self.bits = np.zeros((len(members), BITMAP), np.uint64)
        for row, i in enumerate(self.members):
            slot = mix(sets[i]) % np.uint64(64 * BITMAP)
            np.bitwise_or.at(self.bits[row], (slot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slot & np.uint64(63)))
        self.hidden = self.sizes - np.bitwise_count(self.bits).sum(1)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}
        self._build(0, len(members))

    def _build(self, a: int, b: int) -> tuple[np.ndarray, int, int, int]:
        if b - a <= LEAF:
            node = (np.bitwise_or.reduce(self.bits[a:b]), int(self.sizes[a:b].min()), int(self.sizes[a:b].max()), int(self.hidden[a:b].max()))
        else:
            left, right = (self._build(*half) for half in self.halves(a, b))
            node = (left[0] | right[0], min(left[1], right[1]), max(left[2], right[2]), max(left[3], right[3]))
        self.nodes[a, b] = node
        return node

    @staticmethod
    def halves(a: int, b: int) -> tuple[tuple[int, int], tuple[int, int]]:
        middle = a + LEAF * ((b - a + 2 * LEAF - 1) // (2 * LEAF))
        return (a, middle), (middle, b)


class Linker:
    """Links sets by dual traversal of signature trees, keeping track of what is connected."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, percent: int):
        self.sets, self.root, self.percent = sets, groups.copy(), percent
        self.links: list[tuple[int, int]] = []

    def similar(self, i: int, j: int) -> bool:
        a, b = sorted((self.sets[i], self.sets[j]), key=len)
        at = np.searchsorted(b, a)
        shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)

    def join(self, one: SignatureTree, other: SignatureTree) -> None:
        """Find links between the trees, or within one; sets already connected may stay unlinked."""
        todo = [((0, len(one.members)), (0, len(other.members)))]
        while todo:
            x, y = todo.pop()
            roots = self.root[one.members[x[0]: x[1]]], self.root[other.members[y[0]: y[1]]]
            if roots[0][0] == roots[1][0] and (roots[0] == roots[0][0]).all() and (roots[1] == roots[0][0]).all():
                continue
            (bits, low, high, hidden), (bits2, low2, high2, hidden2) = one.nodes[x], other.nodes[y]
            if 100 * high < self.percent * low2 or 100 * high2 < self.percent * low:
                continue
            most = int(np.bitwise_count(bits & bits2).sum()) + min(hidden, hidden2)
            if (100 + self.percent) * most < self.percent * (low + low2):
                continue
            wide, wide2 = x[1] - x[0] > LEAF, y[1] - y[0] > LEAF
            if not wide and not wide2:
                self._leaves(one, other, x, y)
            elif one is other and x == y:
                a, b = one.halves(*x)
                todo += [(a, b), (b, b), (a, a)]
            else:
                todo += [(a, b) for a in (one.halves(*x) if wide else (x,)) for b in (other.halves(*y) if wide2 else (y,))]

    def _leaves(self, one: SignatureTree, other: SignatureTree, x: tuple[int, int], y: tuple[int, int]) -> None:
        a, b = slice(*x), slice(*y)
        most = np.bitwise_count(one.bits[a][:, None] & other.bits[b][None]).sum(2) + np.minimum(one.hidden[a][:, None], other.hidden[b][None])
        can = (100 + self.percent) * most >= self.percent * (one.sizes[a][:, None] + other.sizes[b][None])
        for i, j in zip(*np.nonzero(can)):
            i, j = int(one.members[x[0] + i]), int(other.members[y[0] + j])
            if self.root[i] != self.root[j] and self.similar(i, j):
                self.links.append((i, j))
                self.root[self.root == self.root[j]] = self.root[i]


def _link_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links among the sets of one block, or between its two sides if it has two."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    _, groups = np.unique(rows["root"].to_numpy(), return_inverse=True)
    linker = Linker(sets, groups, percent)
    trees = [SignatureTree(sets, np.flatnonzero(rows["side"].to_numpy() == side)) for side in sorted(rows["side"].unique())]
    linker.join(trees[0], trees[-1])
    ids = rows["id"].tolist()
    return pd.DataFrame([(ids[i], ids[j]) for i, j in linker.links], columns=["src", "dst"])


def _links(rows: DataFrame, block: list[str], percent: int) -> DataFrame:
    """``rows`` hold ``id, root, side, shingles`` besides the columns that name a block."""
    kind = rows.schema["id"].dataType.simpleString()
    return rows.groupBy(*block).applyInPandas(lambda b: _link_block(b, percent), f"src {kind}, dst {kind}")


def _cells(source: DataFrame, shingle: int) -> DataFrame:
    """Sets with equal bands, directly or through others, as ``digest1, cell``."""

    def pairs(key: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours in a run of equal keys, if they are different sets."""
        equal = np.flatnonzero((key[1:] == key[:-1]) & (own[1:] != own[:-1]))
        return own[equal + 1], own[equal]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch):
                hashes, first = shingle_sets(texts, shingle)
                signature, row = band_signatures(hashes, first)
                key, own = signed(signature), set_digests(hashes, first)[0][row]
                order = np.lexsort((own, key))
                key, own = key[order], own[order]
                # Sets that meet here are linked here; only one of them goes on under the signature.
                src, dst = pairs(key, own)
                once = np.flatnonzero(np.diff(key, prepend=~key[:1]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([key[once], src])), pa.array(np.concatenate([own[once], dst])),
                                                  pa.array(np.arange(len(once) + len(src)) >= len(once))], ["key", "own", "linked"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            key, own, linked = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            rest = [np.concatenate([past, now[~linked]]) for past, now in zip(last, (key, own))]
            found = pairs(*rest)
            last = [x[-1:] for x in rest]
            edges = np.unique(np.stack([np.concatenate([found[0], key[linked]]), np.concatenate([found[1], own[linked]])]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["src", "dst"])

    signed_sets = source.select("text").mapInArrow(sign, "key long, own long, linked boolean")
    edges = signed_sets.repartition("key").sortWithinPartitions("linked", "key", "own").mapInArrow(meet, "src long, dst long")
    return connected_components(store(edges.distinct(), "set-edges")).select(F.col("v").alias("digest1"), F.col("root").alias("cell"))


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the smallest id that ``links`` connect them to as ``root``."""
    roots = connected_components(links).select(F.col("v").alias("id"), F.col("root").alias("found"))
    return sets.join(roots, "id", "left").withColumn("root", F.coalesce("found", "id")).drop("found")


def _large_cell_links(sets: DataFrame, within: DataFrame, percent: int) -> DataFrame:
    """The links between blocks of cells that have several, given the links within blocks.

    First a few sets of each block are joined with those of the others, which
    connects blocks full of copies of one text. Then blocks are formed anew by
    what is connected, and every pair of blocks is joined that still holds
    sets of different groups and of similar sizes.
    """
    order = Window.partitionBy("cell", "block").orderBy(F.xxhash64("id"))
    delegates = _grouped(sets, within).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= DELEGATES)
    among = store(_links(delegates.withColumn("side", F.lit(0)), ["cell"], percent), "delegate-links").unionByName(within)

    grouped = store(_grouped(sets.drop("block"), among), "connected-sets")
    totals = grouped.groupBy("cell", "root").agg(F.floor(F.sum("n") / F.lit(BLOCK_SHINGLES)).alias("own"))
    label = F.when(F.col("own") > 0, F.xxhash64("root", F.pmod(F.xxhash64("id"), F.col("own") + 1))).otherwise(F.pmod(F.xxhash64("root"), F.col("parts")))
    again = store(grouped.join(totals, ["cell", "root"]).withColumn("block", label), "connected-blocks")
    blocks = again.groupBy("cell", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min("root").alias("first"), F.max("root").alias("last"))
    other = blocks.select("cell", *[F.col(c).alias(f"{c}2") for c in ("block", "low", "high", "first", "last")])
    connected = (F.col("first") == F.col("last")) & (F.col("first") == F.col("first2")) & (F.col("first2") == F.col("last2"))
    pairs = blocks.join(other, "cell").filter(
        (F.col("block") <= F.col("block2")) & ~connected
        & (100 * F.col("high") >= percent * F.col("low2")) & (100 * F.col("high2") >= percent * F.col("low")))
    sides = pairs.select("cell", F.col("block").alias("block1"), "block2", F.explode(F.array_distinct(F.array("block", "block2"))).alias("side"))
    rows = sides.join(again.withColumnRenamed("block", "side"), ["cell", "side"])
    return _links(rows, ["cell", "block1", "block2"], percent).unionByName(among)


def linked_texts(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of texts linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text's
    set holds its distinct runs of ``shingle`` words, or all its words as one
    run if there are fewer. Returns one row per input row: ``id``,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to.
    Null and empty texts have no shingles and are linked with nothing. Ids are
    unique; rows that repeat one are taken for one document.
    """
    source = keyed_texts(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                hashes, first = shingle_sets(texts, shingle)
                columns = [part.column("id"), pa.array(np.diff(first)), *map(pa.array, set_digests(hashes, first))]
                yield pa.RecordBatch.from_arrays(columns, ["id", *same])

    same = ["n", "digest1", "digest2"]
    texts = store(source.mapInArrow(describe, f"id {kind}, n long, digest1 long, digest2 long"), "text-sets")
    # Equal sets are one set from here on, so groups of exact copies cost nothing.
    copies = store(texts.filter("n > 0").groupBy(*same).agg(F.min("id").alias("first_id")), "distinct-sets")
    cells = copies.join(_cells(source, shingle), "digest1").select(F.col("first_id").alias("id"), "cell")

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                hashes, first = shingle_sets(texts, shingle)
                own = pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("cell"), pa.array(np.diff(first)), own], ["id", "cell", "n", "shingles"])

    # A merge join moves texts in the same way at every size of corpus.
    members = source.join(store(cells, "set-cells").hint("merge"), "id").select("id", "text", "cell").mapInArrow(with_shingles, f"id {kind}, cell long, n long, shingles binary")
    members = store(members, "cell-sets")
    parts = members.groupBy("cell").agg(F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES)).alias("parts"))
    blocks = members.join(parts, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")))
    links = store(_links(blocks.select("*", F.col("id").alias("root"), F.lit(0).alias("side")), ["cell", "block"], percent), "set-links")
    large = blocks.filter("parts > 1")
    if not large.isEmpty():
        links = store(_large_cell_links(large, links, percent), "all-links")
    roots = connected_components(links).select(F.col("v").alias("first_id"), F.col("root").alias("component_id"))
    component = copies.join(roots, "first_id", "left").select(*same, F.coalesce("component_id", "first_id").alias("component_id"))
    return (texts.join(component, same, "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document (five-word shingles, similarity 0.8)."""
    return linked_texts(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
