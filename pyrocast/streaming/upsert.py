"""Incremental ingestion: a Structured Streaming read of landed delivery files
into a table that holds the latest row of each key.

The table is a folder that only ever gains sub-folders:

- ``batch-N-*`` holds the rows of micro-batch N, one per key;
- ``snapshot-N-*`` holds the merged rows of all batches up to N;
- ``_stream`` is the stream's checkpoint, kept here because the batch numbers
  belong to it.

A sub-folder counts once Spark has put its ``_SUCCESS`` mark there, the last
step of a write. A stop at any moment therefore leaves the earlier rows as they
were, and the restarted stream repeats the batch that was cut off. A batch
costs one write of its own rows, however large the table has grown.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the greatest (order, other columns), so equal orders
    resolve the same way on every run."""
    rest = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def _complete(spark: SparkSession, table: str, kind: str) -> dict[int, str]:
    """Finished sub-folders of one kind by batch number."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{kind}-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [mark.getPath().getParent() for mark in found]
    return {int(folder.getName().split("-")[1]): folder.toString() for folder in folders}


def _new_folder(table: str, kind: str, batch_id: int) -> str:
    return f"{table}/{kind}-{batch_id}-{uuid.uuid4().hex[:12]}"


def append_batch(rows: DataFrame, batch_id: int, table: str, keys: list[str], order: str) -> None:
    """Add one micro-batch; a repeat of a batch that was already added changes nothing."""
    if batch_id not in _complete(rows.sparkSession, table, "batch"):
        latest_per_key(rows, keys, order).write.parquet(_new_folder(table, "batch", batch_id))


def current_rows(spark: SparkSession, table: str, keys: list[str], order: str) -> DataFrame:
    """The latest row of each key: the last snapshot merged with the batches after it."""
    snapshots, batches = _complete(spark, table, "snapshot"), _complete(spark, table, "batch")
    last = max(snapshots, default=-1)
    newer = [path for batch_id, path in batches.items() if batch_id > last]
    if not newer and not snapshots:
        raise FileNotFoundError(f"no delivery has been ingested into {table}")
    if not newer:
        return spark.read.parquet(snapshots[last])
    base = [snapshots[last]] if snapshots else []
    return latest_per_key(spark.read.parquet(*base, *newer), keys, order)


def compact(spark: SparkSession, table: str, keys: list[str], order: str, cluster_by: list[str]) -> None:
    """Write a snapshot, so that later reads need not merge the batches so far.

    Rows are laid out by ``cluster_by``, which lets filters on those columns skip files. Run it on a schedule of its
    own; older folders stay until the owner of the table removes them."""
    last = max(_complete(spark, table, "batch"), default=-1)
    if last > max(_complete(spark, table, "snapshot"), default=-1):
        rows = current_rows(spark, table, keys, order)
        rows.repartitionByRange(*cluster_by, *keys).write.parquet(_new_folder(table, "snapshot", last))


def run_upsert_stream(spark: SparkSession, source_path: str, source_schema: StructType, prepare: Callable[[DataFrame], DataFrame],
                      table: str, keys: list[str], order: str, max_files_per_trigger: int = 1) -> None:
    """Add every delivery file now present under ``source_path`` (a folder or
    glob) and stop; a later run picks up only files that arrived since."""
    stream = (spark.readStream.schema(source_schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(prepare(batch), batch_id, table, keys, order)

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{table}/_stream")
         .trigger(availableNow=True).start())
    q.awaitTermination()
