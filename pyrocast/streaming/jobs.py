"""Streaming jobs over landed deliveries: clean daily weather and the fire log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrocast.functions.columns import MEASURES
from pyrocast.operators import clean
from pyrocast.streaming import upsert

WEATHER_KEY, WEATHER_ORDER = ["station_id", "date"], "received_at"
FIRE_KEY, FIRE_ORDER = ["fire_id"], "entered_at"


def ingest_weather(spark: SparkSession, landing: str, raw_schema, communes: DataFrame, table: str,
                   max_files_per_trigger: int = 1) -> None:
    """Upsert weather deliveries into the clean table, keyed by (station_id,
    date), latest ``received_at`` winning."""
    upsert.run_upsert_stream(spark, landing, raw_schema, lambda batch: clean.weather_clean(batch, communes, MEASURES),
                             table, WEATHER_KEY, WEATHER_ORDER, max_files_per_trigger)


def compact_weather(spark: SparkSession, table: str) -> None:
    """Merge the weather deliveries so far, laid out by region and year."""
    upsert.compact(spark, table, WEATHER_KEY, WEATHER_ORDER, ["region", "year"])


def ingested_weather(spark: SparkSession, table: str) -> DataFrame:
    """The clean station-days ingested so far."""
    return upsert.current_rows(spark, table, WEATHER_KEY, WEATHER_ORDER)


def ingest_fire_reports(spark: SparkSession, landing: str, raw_schema, table: str, max_files_per_trigger: int = 1) -> None:
    """Upsert fire report lines into the fire log keyed by ``fire_id``, the
    latest ``entered_at`` winning."""
    upsert.run_upsert_stream(spark, landing, raw_schema, lambda batch: batch, table, FIRE_KEY, FIRE_ORDER, max_files_per_trigger)


def compact_fire_log(spark: SparkSession, table: str) -> None:
    """Merge the fire reports so far, laid out by report year."""
    upsert.compact(spark, table, FIRE_KEY, FIRE_ORDER, ["report_year"])


def fire_log(spark: SparkSession, table: str) -> DataFrame:
    """The latest report of every fire ingested so far."""
    return upsert.current_rows(spark, table, FIRE_KEY, FIRE_ORDER)
