"""The panel completed to every site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.columns import FILL_MEASURES
from pyrocast.operators import features, spatial
from pyrocast.plans.common import located_sites, reload, site_panel, write_parquet
from pyrocast.session import checkpoint_root, work_path


def every_day(panel: DataFrame) -> DataFrame:
    """One row per site of ``panel`` and day from its earliest to its latest date; added rows have no fire."""
    span = panel.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    days = F.explode(F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))).alias("date")
    full = panel.select("site_code").distinct().select("site_code", days)
    return full.join(panel, ["site_code", "date"], "left").fillna(0, ["event", "fires"])


def complete_days(panel: DataFrame, sites: DataFrame) -> DataFrame:
    """Every site and day, with missing weather from the nearest site that measured all five quantities that day.

    Only the panel's own values donate. Sites without coordinates, and days
    without a donor, keep their gaps."""
    checkpoint_root(panel.sparkSession)
    full = every_day(panel.select("site_code", "date", "event", "fires", *FILL_MEASURES)).checkpoint()
    filled = spatial.impute_nearest_unbounded(full.select("site_code", "date", *FILL_MEASURES), sites, FILL_MEASURES, FILL_MEASURES)
    out = features.days_until_next_event(full.select("site_code", "date", "event", "fires").join(filled, ["site_code", "date"]))
    return out.select("site_code", "date", "event", "fires", "donor_site", *FILL_MEASURES, "days_to_event")


def complete_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fused panel with quiet days for every site, written and returned."""
    checkpoint_root(spark)
    panel = site_panel(spark, data_dir, FILL_MEASURES).checkpoint()
    table = complete_days(panel, located_sites(spark, data_dir, panel).checkpoint())
    path = work_path(spark, "daily_panel")
    write_parquet(table, path)
    return reload(spark, path, table)
