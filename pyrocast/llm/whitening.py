"""Whitening of embeddings with eigenvectors exact to double precision.

Entries are first put on a grid of 64ths, so sums over any number of rows are
exact integers. Spark adds up the mean and the centred covariance over the
distinct vectors; only those small tables reach the driver. There, single-precision
eigenvectors are refined by matrix products in extended precision
(Ogita and Aishima, 2018 and 2019): each step squares the error, and groups of
eigenvalues too close to tell apart are settled by a small solve of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm.tables import read_table, store

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = 2.0 ** 40  # entries beyond this have no place on the grid
EXACT = 2 ** 53  # whole numbers up to here are exact in double precision


def refined_eigenvectors(matrix: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, in extended precision."""
    a = np.asarray(matrix, np.longdouble)
    size = np.abs(a).max() if a.size else 0
    if size == 0:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, norm, smallest = np.eye(len(a), dtype=np.longdouble), np.sqrt((a ** 2).sum()), np.finfo(np.longdouble).eps
    for _ in range(steps):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        doubt = 2 * (np.sqrt(((s - np.diag(np.diag(s))) ** 2).sum()) + norm * np.sqrt((r ** 2).sum()))
        doubt = max(doubt, 1e3 * smallest)  # equal eigenvalues differ by rounding alone
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= doubt
        change = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        x = x + x @ change
        order = np.argsort(-values)
        groups = np.split(order, np.flatnonzero(-np.diff(values[order]) > doubt) + 1)
        for group in groups:
            if len(group) > 1:
                x[:, group] = x[:, group] @ _within_group(a, x[:, group], values[group].mean())
        if np.abs(change).max() <= 1e-12 and doubt <= 1e4 * smallest:
            break
    for _ in range(3):
        # Rounding can tilt vectors of very close eigenvalues towards each other; this squares them up.
        x = x @ (3 * one - x.T @ x) / 2
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values)
    return values[order] * size, x[:, order]


def _within_group(a: np.ndarray, x: np.ndarray, centre: np.longdouble) -> np.ndarray:
    """The rotation that parts close eigenvalues: without their common value, the differences fill double precision."""
    rest = x.T @ (a @ x - centre * x)
    size = np.abs(rest).max()
    if size == 0:
        return np.eye(x.shape[1], dtype=np.longdouble)
    return np.linalg.eigh(((rest + rest.T) / (2 * size)).astype(float))[1].astype(np.longdouble)


def grid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in 64ths, without vectors that are null or hold unusable entries."""
    v = df[vector_col]
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(LARGEST)))
    kept = df.select(df[id_col].alias("id"), v.alias("v")).filter(F.col("v").isNotNull() & usable & (F.size("v") > 0))
    return kept.select("id", F.transform("v", lambda c: F.floor(c.cast("double") * GRID).cast("bigint") + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def exact_products(y: np.ndarray) -> np.ndarray:
    """The whole-number matrix of column products, exact at any size of entry."""
    largest = int(np.abs(y).max()) ** 2 if y.size else 0
    if largest > EXACT:
        return y.astype(object).T @ y.astype(object)
    total = np.zeros((y.shape[1], y.shape[1]), object)
    rows = EXACT // max(1, largest)
    for start in range(0, len(y), rows):
        part = y[start:start + rows].astype(float)
        total = total + (part.T @ part).astype(np.int64)
    return total


def _summed(df: DataFrame, add, exact: bool = True) -> dict[int, int | float]:
    """Sums of the numbered values that ``add`` makes of each batch of ``x``."""
    kind = "decimal(38,0)" if exact else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = add(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            values = [str(v) for v in total.ravel()] if exact else total.ravel()
            yield pa.RecordBatch.from_pydict({"i": np.arange(total.size), "v": values})

    rows = df.select("x").mapInArrow(partial, f"i bigint, v {'string' if exact else 'double'}")
    return {r["i"]: r["v"] for r in rows.groupBy("i").agg(F.sum(F.col("v").cast(kind)).alias("v")).collect()}


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their leading components, each scaled to variance one.

    Mean and covariance cover each distinct vector once, so copies carry no
    extra weight. One row per vector and component: ``n`` distinct vectors,
    ``deviation`` (the squared distance from the mean, times n squared, exact;
    null beyond 64 bits), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, measured on them).

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are vectors whose length is not the most frequent one.
    Directions without variance have no component, so fewer than two distinct
    vectors give no rows. Repeated ids keep all their rows."""
    columns = "id, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = grid_vectors(df, id_col, vector_col)
    schema = f"{id_col} {rows.schema['id'].dataType.simpleString()}{columns[2:]}"
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return df.sparkSession.createDataFrame([], schema)
    width = sizes["size"]
    rows = rows.filter(F.size("x") == width)
    fit = store(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _summed(fit, lambda x: x.astype(object).sum(axis=0) if np.abs(x).max() > EXACT // len(x) else x.sum(axis=0))
    total = [int(sums[i]) for i in range(width)]
    centre = np.array([round(t / n) for t in total])
    products = _summed(fit, lambda x: exact_products(x - centre))
    # What is left of the mean after taking off whole numbers, times n.
    left = [t - n * int(c) for t, c in zip(total, centre)]
    covariance = np.array([[_ratio(n * int(products[i * width + j]) - left[i] * left[j], n * n) for j in range(width)] for i in range(width)])
    values, vectors = refined_eigenvectors(covariance)
    known = values > values[0] * width * np.finfo(float).eps
    kept = int(min(components, known.sum()))
    explained = (values[:kept] / np.trace(covariance)).astype(float) if kept else np.zeros(0)
    scaled = (vectors[:, :kept] / np.sqrt(values[:kept])).astype(float)
    fraction = np.array([v / n for v in left])

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - fraction) @ scaled

    if not kept:
        return df.sparkSession.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        w = project(x)
        return np.concatenate([w.sum(axis=0)[None, :], w.T @ w])
    sums = _summed(fit, moments, exact=False)
    measured = np.array([sums[i] for i in range((kept + 1) * kept)]).reshape(kept + 1, kept) / n
    error = float(np.abs(measured[1:] - np.outer(measured[0], measured[0]) - np.eye(kept)).max())

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = len(batch)
            if m:
                x = _matrix(batch.column("x"))
                ids = batch.column("id").take(pa.array(np.repeat(np.arange(m), kept)))
                deviation = pa.array(squared_deviation(x - centre, n, left).repeat(kept), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), m)), pa.array(np.full(m * kept, n)), deviation,
                     pa.array(project(x).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * kept, error))],
                    [id_col, *[c.split()[0] for c in columns.split(", ")[1:]]])
    return rows.mapInArrow(output, schema)


def _ratio(a: int, b: int) -> np.longdouble:
    """a / b in extended precision: the whole part and the rest are divided apart."""
    whole, rest = divmod(a, b)
    shifted = (rest << 64) // b
    return np.longdouble(whole) + (np.longdouble(shifted >> 32) * np.longdouble(2) ** -32 + np.longdouble(shifted & 0xFFFFFFFF) * np.longdouble(2) ** -64)


def squared_deviation(y: np.ndarray, n: int, left: list[int]) -> np.ndarray:
    """The summed squares of ``n * y - left`` per row; None where 64 bits are too few."""
    scaled = float(n) * np.abs(y).max() + max(map(abs, left))
    if scaled ** 2 * y.shape[1] < 2.0 ** 62:
        return ((n * y - np.array(left)) ** 2).sum(axis=1).astype(object)
    exact = ((n * y.astype(object) - np.array(left, object)) ** 2).sum(axis=1)
    return np.array([v if v < 2 ** 63 else None for v in exact], object)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their sixteen leading components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
