"""Positions in a global order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.session import checkpoint_root

_IN_TASK = (1 << 33) - 1


def ranked(df: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position``, each row's place from 0 when sorted by ``order``.

    The rows are cut into sorted ranges. A row's place is its place within the
    range plus the sizes of the ranges before it; those sizes are one number per
    range."""
    checkpoint_root(df.sparkSession)
    # monotonically_increasing_id holds the range's number above the row's place in it.
    cut = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)
    sizes = {r["p"]: r["n"] for r in cut.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before, offsets = 0, []
    for p in sorted(sizes):
        offsets.append((p, before))
        before += sizes[p]
    starts = df.sparkSession.createDataFrame(offsets, "_part bigint, _start bigint")
    return cut.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        "position", F.col("_start") + F.col("_id").bitwiseAND(F.lit(_IN_TASK))).drop("_part", "_start", "_id")
