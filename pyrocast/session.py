"""Session helpers: shared work folders and table loading."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("pyrocast")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session has none, a fresh folder is created and registered, so later ``checkpoint()`` calls work too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pyrocast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pyrocast-work/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def report(spark: SparkSession, job: str, **figures) -> None:
    """Add a job's check figures to the ``pyrocast-reports`` table in the shared checkpoint folder."""
    log.info("%s %s", job, figures)
    rows = spark.createDataFrame([(job, name, str(value)) for name, value in figures.items()], "job string, figure string, value string")
    rows.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{checkpoint_root(spark)}/pyrocast-reports")
