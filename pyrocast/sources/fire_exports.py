"""The two national fire exports as one typed history.

The older export gives a fire's date in three columns, the newer one as a text
whose notation varies from row to row. Both carry notes above the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.columns import date_from_parts, parse_decimal, parse_time
from pyrocast.sources.delimited import read_delimited

COMMON = ["fire_id", "report_year", "region", "site_code", "site_name", "cause", "burned_m2"]
OLDER_NOTES, NEWER_NOTES = 6, 3


def read_fire_exports(spark: SparkSession, older: str, newer: str, alert_column: str = "alert") -> tuple[DataFrame, DataFrame]:
    """The typed history, one row per data line, and the impossible dates as written.

    ``date`` and ``alert_at`` are null where the export gives none or an
    impossible one; the row stays. The older export knows no time of day. Text
    stays as written, and an empty field is null."""
    parts = read_delimited(spark, older, [*COMMON, "year", "month", "day"], OLDER_NOTES).rows
    parts = parts.withColumn("alert_at", F.lit(None).cast("timestamp_ntz")).withColumn("date", date_from_parts("year", "month", "day"))
    parts = parts.withColumn("written", F.concat_ws("-", "year", "month", "day"))
    text = read_delimited(spark, newer, [*COMMON, alert_column], NEWER_NOTES).rows
    text = text.withColumn("alert_at", parse_time(alert_column)).withColumn("date", F.to_date("alert_at"))
    text = text.withColumn("written", F.coalesce(alert_column, F.lit("")))
    both = parts.select(*COMMON, "date", "alert_at", "written").unionByName(text.select(*COMMON, "date", "alert_at", "written"))
    typed = both.select(F.col("fire_id").cast("bigint").alias("fire_id"), F.col("report_year").cast("int").alias("report_year"),
                        *COMMON[2:6], parse_decimal("burned_m2").alias("burned_m2"), "date", "alert_at", "written")
    impossible = typed.filter((F.col("written") != "") & F.col("date").isNull()).select("fire_id", "written")
    return typed.drop("written"), impossible


def import_fire_exports(spark: SparkSession, older: str, newer: str, out: str) -> DataFrame:
    """Read both exports and write ``history`` and ``impossible_dates`` under ``out``; returns the history."""
    history, impossible = read_fire_exports(spark, older, newer)
    history.write.parquet(f"{out}/history")
    impossible.write.parquet(f"{out}/impossible_dates")
    return spark.read.schema(history.schema).parquet(f"{out}/history")
