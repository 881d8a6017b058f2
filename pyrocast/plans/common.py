"""Shared inputs of the jobs, built lazily from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.columns import CORE_MEASURES, MEASURES
from pyrocast.operators import clean, features, panel
from pyrocast.session import read_table

# Columns read from the raw weather: keys, delivery time and the 33 measures.
# Listing them prunes the quality flags and unused measures at the scan.
WEATHER_READ = ["station_id", "obs_date", "received_at", *MEASURES]


def raw_weather(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw weather deliveries; with ``as_of``, only those received by then."""
    df = read_table(spark, data_dir, "weather_daily").select(*WEATHER_READ)
    return df if as_of is None else df.filter(F.col("received_at") <= F.lit(as_of))


def raw_fire_reports(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw fire report lines; with ``as_of``, only those entered by then."""
    df = read_table(spark, data_dir, "fire_reports")
    return df if as_of is None else df.filter(F.col("entered_at") <= F.lit(as_of))


def clean_weather(spark: SparkSession, data_dir: str, measures: list[str] = MEASURES, as_of=None) -> DataFrame:
    """Deduplicated, typed daily weather with commune code and region."""
    communes = read_table(spark, data_dir, "communes")
    return clean.weather_clean(raw_weather(spark, data_dir, as_of), communes, measures)


def fire_records(spark: SparkSession, data_dir: str, as_of=None, columns: list[str] | None = None) -> DataFrame:
    """The latest record of every fire, carrying ``columns`` (all when None)."""
    return clean.fire_records(raw_fire_reports(spark, data_dir, as_of), columns)


def site_panel(spark: SparkSession, data_dir: str, measures: list[str] = CORE_MEASURES, as_of=None) -> DataFrame:
    """The fused site-by-day panel with the given measures."""
    fires = fire_records(spark, data_dir, as_of, ["site_code", "alert_at"])
    return panel.fuse(clean_weather(spark, data_dir, measures, as_of), fires, measures)


def labelled_panel(spark: SparkSession, data_dir: str, measures: list[str] = CORE_MEASURES) -> DataFrame:
    """The panel with ``days_to_event``, ``event_observed`` and ``is_event``."""
    return features.days_until_next_event(site_panel(spark, data_dir, measures))


def commune_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.commune_dimension(read_table(spark, data_dir, "communes"))


def located_sites(spark: SparkSession, data_dir: str, panel_df: DataFrame) -> DataFrame:
    """Distinct panel sites that have coordinates in the commune dimension."""
    dim = commune_dimension(spark, data_dir).select("site_code", "lat", "lon")
    sites = panel_df.select("site_code").distinct()
    return sites.join(dim, "site_code").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet. With partition columns, only the partitions
    present in ``df`` are replaced (dynamic partition overwrite), and rows are
    gathered by partition first, which avoids many small files."""
    w = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def reload(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a written table with the schema and column order of ``like``
    (partition values keep their declared types)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def measure_sql(expr: str, measures: list[str]) -> str:
    """Comma-separated SQL, one ``expr`` per measure with ``{m}`` substituted."""
    return ", ".join(expr.format(m=m) for m in measures)
