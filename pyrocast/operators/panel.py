"""The site-by-day panel: clean weather fused with fire days.

Fusing is a full outer join of two tables keyed by (site, day). Both sides
are first reduced to one row per key, so the same result comes from one union
and one aggregation: a single shuffle on
(site_code, date), with partial aggregation before it. A hot commune spreads
over many tasks because the date is part of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.functions.columns import CORE_MEASURES


def fire_days(fires: DataFrame) -> DataFrame:
    """Fire records with a known commune and alert time, as (site_code, date)."""
    return fires.filter(F.col("site_code").isNotNull() & F.col("alert_at").isNotNull()).select(
        "site_code", F.to_date("alert_at").alias("date")
    )


def fuse(clean_weather: DataFrame, fires: DataFrame, measures: list[str] = CORE_MEASURES) -> DataFrame:
    """One row per (site_code, date) present in either clean weather (known
    communes only) or the fire days.

    ``event`` is 1 on a fire day, ``fires`` counts that day's fire records,
    ``stations`` counts that day's weather rows (0 on a fire day without
    weather). Each measure is the non-null value of the lowest station id.
    """
    weather = clean_weather.filter(F.col("region").isNotNull()).select(
        "site_code", "date", "station_id", F.lit(0).alias("_fire"), *measures
    )
    fire = fire_days(fires).select(
        "site_code", "date", F.lit(None).cast("string").alias("station_id"), F.lit(1).alias("_fire"),
        *[F.lit(None).cast("double").alias(m) for m in measures],
    )
    both = weather.unionByName(fire)
    panel = both.groupBy("site_code", "date").agg(
        F.sum("_fire").cast("long").alias("fires"),
        F.count("station_id").alias("stations"),
        *[F.min_by(m, F.when(F.col(m).isNotNull(), F.col("station_id"))).alias(m) for m in measures],
    )
    return panel.select(
        "site_code", "date", (F.col("fires") > 0).cast("int").alias("event"), "fires", "stations", *measures
    )
