"""Download manifest: which station-year files to order and where they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_year_manifest(stations: DataFrame, first_year: int = 2006, last_year: int = 2024) -> DataFrame:
    """One row per open station and year: the order period in ISO form and the
    target path ``REGION/REGION_STATION_NAME_YEAR.csv`` (spaces become ``_``)."""
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    rows = stations.filter(F.col("is_open")).select("station_id", "station_name", "region", years)
    y = F.col("year").cast("string")
    return rows.select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        F.concat(y, F.lit("-01-01T00:00:00Z")).alias("period_start"),
        F.concat(y, F.lit("-12-31T23:59:59Z")).alias("period_end"),
        F.concat_ws("", F.col("region"), F.lit("/"), F.col("region"), F.lit("_"),
                    F.replace(F.col("station_name"), F.lit(" "), F.lit("_")), F.lit("_"), y, F.lit(".csv")).alias("target_path"),
    )
