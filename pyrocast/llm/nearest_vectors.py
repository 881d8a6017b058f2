"""Approximate nearest neighbours by cross-polytope hashing.

A random rotation (three rounds of random signs and a fast Hadamard transform)
is followed by the signed axis nearest to the rotated vector: that axis is the
vector's bucket. Close vectors tend to share a bucket or lie in buckets near
each other, so a query also probes the axes next in line. Several independent
rotations give several tables; what any of them finds is ranked by the exact
distance of the original vectors.

Buckets are gathered into blocks of bounded size, and a crowded bucket is
dealt over several blocks. A query is sent once to each block that holds a
bucket it probes. Tasks keep one block in memory and stream the queries past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.llm.tables import read_table, store

TABLES = 2
PROBE_SHARE = 0.5  # of a table's buckets; random vectors have no near neighbours and need this many
BLOCK_ROWS = 50_000
QUERY_CHUNK = 64
ROTATIONS = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row (length: a power of two)."""
    n, d = x.shape
    half = 1
    while half < d:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        half *= 2
    return x / np.sqrt(d)


def axis_scores(vectors: np.ndarray, table: int, seed: int = 0) -> np.ndarray:
    """How near each vector is to the signed axes of the rotated space of ``table``."""
    n, d = vectors.shape
    width = 1 << max(0, d - 1).bit_length()
    x = np.zeros((n, width))
    x[:, :d] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (ROTATIONS, width))
    for s in signs:
        x = hadamard(x * s)
    return np.concatenate([x, -x], axis=1)


def probed(scores: np.ndarray, share: float) -> np.ndarray:
    """Which buckets each query looks into: its ``share`` nearest axes."""
    probes = max(1, round(share * scores.shape[1]))
    if probes >= scores.shape[1]:
        return np.ones(scores.shape, bool)
    cut = np.partition(scores, -probes, axis=1)[:, -probes]
    return scores >= cut[:, None]


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions and the matrix of the vectors of each length in a batch."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = column if len(at) == len(column) else column.take(pa.array(at))
        yield at, rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``, without vectors that are null, empty, zero or not finite throughout."""
    v = df[vector_col]
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return df.select(df[id_col].cast("bigint").alias("id"), v.alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda c: c != 0))


class _Layout:
    """Which blocks hold the buckets of each table and vector length."""

    def __init__(self, counts: dict[tuple[int, int], np.ndarray], block_rows: int) -> None:
        self.first: dict[tuple[int, int], np.ndarray] = {}
        self.parts: dict[tuple[int, int], np.ndarray] = {}
        self.table: list[int] = []
        for key, rows in sorted(counts.items()):
            first, parts = np.zeros(len(rows), int), np.ones(len(rows), int)
            filled = block_rows + 1  # no block is open yet
            for bucket, n in enumerate(rows):
                if filled + n > block_rows:
                    parts[bucket] = max(1, -(-n // block_rows))
                    self.table += [key[0]] * int(parts[bucket])
                    first[bucket] = len(self.table) - parts[bucket]
                    filled = n if parts[bucket] == 1 else block_rows
                else:
                    first[bucket] = len(self.table) - 1
                    filled += n
            self.first[key], self.parts[key] = first, parts


def _bucket_counts(vectors: DataFrame, tables: int) -> dict[tuple[int, int], np.ndarray]:
    """Rows per bucket: a few numbers for each table and vector length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _matrices(batch.column("vector")):
                for t in range(tables):
                    scores = axis_scores(matrix, t)
                    bucket, n = np.unique(scores.argmax(axis=1), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"t": np.full(len(n), t), "size": np.full(len(n), matrix.shape[1]),
                                                      "buckets": np.full(len(n), scores.shape[1]), "bucket": bucket, "n": n})
    rows = vectors.select("vector").mapInArrow(count, "t bigint, size bigint, buckets bigint, bucket bigint, n bigint")
    counts: dict[tuple[int, int], np.ndarray] = {}
    for r in rows.groupBy("t", "size", "buckets", "bucket").agg(F.sum("n").alias("n")).collect():
        counts.setdefault((r["t"], r["size"]), np.zeros(r["buckets"], int))[r["bucket"]] = r["n"]
    return counts


def _dealt(vectors: DataFrame, layout: _Layout, tables: int, share: float | None) -> DataFrame:
    """Each vector with the blocks it belongs to: its own bucket's, or with ``share`` those a query probes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at, matrix in _matrices(batch.column("vector")):
                for t in range(tables):
                    key = (t, matrix.shape[1])
                    if key not in layout.first:
                        continue
                    first, parts, scores = layout.first[key], layout.parts[key], axis_scores(matrix, t)
                    if share is None:
                        bucket = scores.argmax(axis=1)
                        mixed = (ids[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                        rows, blocks = at, first[bucket] + (mixed % parts[bucket].astype(np.uint64)).astype(int)
                    else:
                        low, high = first.min(), (first + parts).max()
                        asked = np.zeros((len(at), high - low), bool)
                        hits = probed(scores, share)
                        for bucket in range(len(first)):
                            start = first[bucket] - low
                            asked[:, start:start + parts[bucket]] |= hits[:, bucket, None]
                        row, block = np.nonzero(asked)
                        rows, blocks = at[row], block + low
                    chosen = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array([share is not None] * len(rows)), *chosen.columns],
                                                     ["block", "asks", "id", "vector"])
    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(deal, f"block bigint, asks boolean, id bigint, vector {kind}")


class _Block:
    """The vectors of one block, sorted by bucket, ready for exact ranking."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, table: int, k: int) -> None:
        # Equal vectors are equally far from any query: the smallest k + 1 ids of each can be among the nearest.
        _, group = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(), return_inverse=True)
        by_group = np.lexsort((ids, group))
        starts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
        place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
        kept = by_group[place <= k]
        bucket = axis_scores(vectors[kept], table).argmax(axis=1)
        kept = kept[np.argsort(bucket, kind="stable")]
        self.ids, self.vectors, self.k, self.table = ids[kept], vectors[kept], k, table
        self.squares = (self.vectors ** 2).sum(axis=1)
        self.buckets, self.starts = np.unique(np.sort(bucket), return_index=True)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest vectors of each query within the buckets it probes."""
        hits = probed(axis_scores(queries, self.table), share)
        far = np.full((len(ids), len(self.ids)), np.inf)
        squares = (queries ** 2).sum(axis=1)
        for bucket, start, end in zip(self.buckets, self.starts, np.append(self.starts[1:], len(self.ids))):
            asking = np.flatnonzero(hits[:, bucket])
            far[asking, start:end] = squares[asking, None] + self.squares[start:end] - 2 * queries[asking] @ self.vectors[start:end].T
        far[ids[:, None] == self.ids] = np.inf
        if far.shape[1] > self.k:
            # The expansion above is rounded: keep what may tie with the k-th and measure it exactly.
            limit = np.partition(far, self.k - 1, axis=1)[:, self.k - 1] + 1e-9 * (squares + self.squares.max())
        else:
            limit = np.full(len(ids), np.inf)
        row, column = np.nonzero((far <= limit[:, None]) & np.isfinite(far))
        distance = np.sqrt(((queries[row] - self.vectors[column]) ** 2).sum(axis=1))
        order = np.lexsort((self.ids[column], distance, row))
        row, column, distance = row[order], column[order], distance[order]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        place = np.arange(len(row)) - np.repeat(starts, np.diff(np.append(starts, len(row))))
        top = place < self.k
        return ids[row[top]], self.ids[column[top]], distance[top]


def _search(k: int, share: float, tables: list[int]):
    """Search sorted rows: each block's vectors come first, then its queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, vectors, block = -1, [], [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + np.asarray(batch.column("asks").to_numpy(zero_copy_only=False), int)
            cuts = np.append(np.flatnonzero(np.diff(keys, prepend=-1)), len(keys))
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(start, end - start)
                if keys[start] // 2 != current:
                    current, ids, vectors, block = keys[start] // 2, [], [], None
                column = part.column("vector")
                matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1).astype(float)
                numbers = part.column("id").to_numpy()
                if keys[start] % 2 == 0:
                    ids.append(numbers)
                    vectors.append(matrix)
                elif ids:
                    block = block or _Block(np.concatenate(ids), np.concatenate(vectors), tables[current], k)
                    for at in range(0, len(numbers), QUERY_CHUNK):
                        found = block.nearest(numbers[at:at + QUERY_CHUNK], matrix[at:at + QUERY_CHUNK], share)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])
    return search


def _found(vectors: DataFrame, queries: DataFrame, k: int, tables: int, share: float, block_rows: int) -> DataFrame:
    layout = _Layout(_bucket_counts(vectors, tables), block_rows)
    rows = _dealt(vectors, layout, tables, None).unionByName(_dealt(queries, layout, tables, share))
    blocks = rows.repartition("block").sortWithinPartitions("block", "asks")
    near = blocks.mapInArrow(_search(k, share, layout.table), "query_id bigint, vec_id bigint, score double")
    # A vector found in two tables has the same distance and id twice, so a dense rank counts it once.
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.withColumn("rank", F.dense_rank().over(nearest)).filter(F.col("rank") <= k)
    return ranked.dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    tables: int = TABLES, probe_share: float = PROBE_SHARE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each query by Euclidean distance, ties to the smaller id.

    Rows with the query's own id are left out. Vectors that are null, empty,
    zero or hold null or non-finite entries take no part, and vectors of
    different lengths are never compared. Rows that repeat an id and a vector
    count once; queries with the same id share one list. A query whose buckets hold fewer than ``k`` others is searched
    again through all buckets, so it gets every vector there is."""
    points = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col)
    found = store(_found(points, asked, k, tables, probe_share, block_rows), "near-vectors")
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = store(asked.join(full, "id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    rest = _found(points, short, k, 1, 1.0, block_rows)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(rows, rows.filter(F.col("vec_id") % 100 == 0))
