"""Readers for folders of untidy delimited text files.

Spark's CSV reader takes one header and one delimiter for a whole scan and
aligns columns by position, so files whose headers differ would silently swap
values. These readers first look at every file's header line, then read the
files of each header in a scan of their own, in which delimiter and column
positions are constants. Data lines are neither joined nor shuffled, however
large a file is.

Line numbers are only needed near the top of a file (notes and header), so
lines are numbered where a file's first split is read. Later splits hold data
lines only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.columns import blank_to_null, parse_decimal

DELIMITERS = [";", ",", "\t"]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each file's first split; a task meets a split's lines in order."""
    current, seen = None, 0
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        files, first = batch.column("file"), batch.column("block").to_numpy() == 0
        change = np.append(True, pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False) | (first[1:] != first[:-1]))
        starts = np.flatnonzero(change)
        at = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        key = (files[0].as_py(), bool(first[0]))
        if key == current:
            at[:starts[1] if len(starts) > 1 else n] += seen
        current, seen = (files[n - 1].as_py(), bool(first[-1])), int(at[-1]) + 1
        yield pa.RecordBatch.from_arrays([files, batch.column("value"), pa.array(at, pa.int64(), mask=~first)], ["file", "value", "line_no"])


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of every file under ``paths`` with its file and, for lines of
    a file's first split, its 0-based line number (NULL further on)."""
    raw = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        F.col("_metadata.file_path").alias("file"), "value", F.col("_metadata.file_block_start").alias("block"))
    return raw.mapInArrow(_numbered, "file string, value string, line_no bigint")


# A delimiter counts only outside double quotes: it must be followed by an
# even number of quote characters up to the end of the line.
_OUTSIDE_QUOTES = '(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _split_on(value, d: str):
    """The fields of a line. Each delimiter is checked up to the line's end for quotes, so only lines with quotes pay for it."""
    parts = F.split(value, d + _OUTSIDE_QUOTES, -1)
    unquoted = F.transform(parts, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f))
    return F.when(value.contains('"'), unquoted).otherwise(F.split(value, d, -1))


@dataclass
class DelimitedScan:
    """The parsed rows plus the side outputs of a scan."""

    rows: DataFrame
    skipped_files: DataFrame
    long_lines: DataFrame

    def dropped_line_count(self) -> int:
        return self.long_lines.count()

    def write_side_tables(self, folder: str) -> None:
        """Write what the rows leave out: ``skipped_files`` and ``long_lines``."""
        self.skipped_files.write.parquet(f"{folder}/skipped_files")
        self.long_lines.write.parquet(f"{folder}/long_lines")


def read_delimited(spark: SparkSession, path: str, columns: list[str], skip_lines: int = 0,
                   delimiters: list[str] | None = None) -> DelimitedScan:
    """Read every file under ``path``: skip ``skip_lines`` note lines, take the
    next line as the header, split with the first of ``delimiters`` that splits
    the header, and map fields to ``columns`` by header name (absent columns
    are NULL, empty fields are NULL).

    Fields may be quoted with ``"`` (a doubled quote inside stands for one);
    delimiters inside quotes do not split. Lines with more fields than their
    header are dropped (and listed in ``long_lines``); shorter lines are
    padded with NULL. Files that are not
    valid UTF-8 contribute no rows and are listed in ``skipped_files``."""
    delimiters = delimiters or [";"]
    lines = read_lines(spark, path)
    files = lines.groupBy("file").agg(F.max(F.when(F.col("line_no") == skip_lines, F.col("value"))).alias("header"),
                                      F.bool_and(F.is_valid_utf8("value")).alias("readable"))
    skipped = [(r["file"],) for r in files.filter("NOT readable").collect()]
    groups = files.filter("readable AND header IS NOT NULL").groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    kept, long_lines = [], []
    for group in groups.orderBy("header").collect():
        sep = next((d for d in delimiters if d in group["header"]), delimiters[0])
        data = read_lines(spark, [unquote(f) for f in group["files"]])
        data = data.filter((F.col("line_no").isNull() | (F.col("line_no") > skip_lines)) & (F.col("value") != ""))
        names = [f.strip().strip('"') for f in group["header"].split(sep)]
        data = data.withColumn("fields", _split_on(F.col("value"), sep))
        long_lines.append(data.filter(F.size("fields") > len(names)).select("file", "line_no", "value"))
        found = [blank_to_null(F.get("fields", F.lit(names.index(c)))) if c in names else F.lit(None).cast("string") for c in columns]
        kept.append(data.filter(F.size("fields") <= len(names)).select(*[v.alias(c) for c, v in zip(columns, found)], "file", F.lit(sep).alias("sep")))
    return DelimitedScan(_stacked(spark, kept, ", ".join(f"`{c}` string" for c in [*columns, "file", "sep"])),
                         spark.createDataFrame(skipped, "file string"),
                         _stacked(spark, long_lines, "file string, line_no bigint, value string"))


def _stacked(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def as_numbers(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Parse ``numeric`` text columns written with a decimal comma or point."""
    return df.select(*[parse_decimal(c).alias(c) if c in numeric else F.col(c) for c in df.columns])


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files that each hold one JSON array of flat records (possibly spread over
    many lines), read with a declared schema; a missing key gives NULL."""
    return spark.read.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true").json(path)
