"""Spatial jobs: nearest donor sites, neighbour imputation and fire hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.columns import EARTH_RADIUS_KM, FILL_MEASURES, MEASURES
from pyrocast.operators import spatial
from pyrocast.plans.common import located_sites, measure_sql, site_panel
from pyrocast.plans.fires import fire_location_frequency
from pyrocast.plans.labels import PANEL_CTE
from pyrocast.plans.weather import COMMUNE_DIM_CTE
from pyrocast.session import checkpoint_root


def km_sql(a: str, b: str) -> str:
    """Haversine km between two rows with ``lat`` and ``lon``, rounded for ordering."""
    return (f"round(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
            f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))), 6)")


# Panel sites with coordinates, and panel rows with all five filled measures.
SITES_CTE = f"""{PANEL_CTE}, {COMMUNE_DIM_CTE}, sites AS (
  SELECT DISTINCT p.site_code, d.lat, d.lon FROM panel p JOIN dim d ON p.site_code = d.site_code WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL
), full_row AS (
  SELECT p.*, s.lat, s.lon FROM panel p JOIN sites s ON p.site_code = s.site_code WHERE {" AND ".join(f"p.{m} IS NOT NULL" for m in FILL_MEASURES)}
)"""

IMPUTE_NEAREST_UNBOUNDED_SQL = f"""WITH {SITES_CTE}, best AS (
  SELECT p.site_code, p.date, arg_min(f, ({km_sql("s", "f")}, f.site_code)) AS f
  FROM panel p JOIN sites s ON p.site_code = s.site_code JOIN full_row f ON f.date = p.date
  WHERE {" OR ".join(f"p.{m} IS NULL" for m in FILL_MEASURES)} GROUP BY 1, 2
)
SELECT p.site_code, p.date, b.f.site_code AS donor_site, {measure_sql("coalesce(p.{m}, b.f.{m}) AS {m}", FILL_MEASURES)}
FROM panel p LEFT JOIN best b ON p.site_code = b.site_code AND p.date = b.date"""

IMPUTE_NEAREST_ANY_DAY_SQL = f"""WITH {SITES_CTE}, earliest AS (
  SELECT arg_min(full_row, date) AS f FROM full_row GROUP BY site_code
), best AS (
  SELECT s.site_code, arg_min(e.f, ({km_sql("s", "e.f")}, e.f.site_code)) AS f FROM sites s, earliest e GROUP BY 1
), need AS (
  SELECT p.site_code, p.date, b.f FROM panel p JOIN best b ON p.site_code = b.site_code WHERE {" OR ".join(f"p.{m} IS NULL" for m in FILL_MEASURES)}
)
SELECT p.site_code, p.date, n.f.site_code AS donor_site, n.f.date AS donor_date, {measure_sql("coalesce(p.{m}, n.f.{m}) AS {m}", FILL_MEASURES)}
FROM panel p LEFT JOIN need n ON p.site_code = n.site_code AND p.date = n.date"""


def _stored_panel(spark: SparkSession, data_dir: str, measures: list[str] = MEASURES):
    """The panel with ``measures`` only, and its located sites."""
    checkpoint_root(spark)
    pn = site_panel(spark, data_dir, measures).select("site_code", "date", *measures).checkpoint()
    return pn, located_sites(spark, data_dir, pn).checkpoint()


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every located site, the closest site with a row complete in all 33 measures."""
    pn, sites = _stored_panel(spark, data_dir)
    return spatial.nearest_site(pn, sites, MEASURES)


def k_nearest_sites(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every located site, its ``k`` nearest donor sites."""
    pn, sites = _stored_panel(spark, data_dir)
    return spatial.k_nearest_sites(pn, sites, MEASURES, k)


def impute_knn_same_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Missing measures filled from the first of the 5 nearest donor sites
    with a complete row on the same day."""
    pn, sites = _stored_panel(spark, data_dir)
    return spatial.impute_knn_same_day(pn, sites, MEASURES, k)


def impute_nearest_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rain, temperatures, wind and humidity filled from the nearest
    site with those five that day, at any distance."""
    pn, sites = _stored_panel(spark, data_dir, FILL_MEASURES)
    return spatial.impute_nearest_unbounded(pn, sites, FILL_MEASURES, FILL_MEASURES)


def impute_nearest_any_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rain, temperatures, wind and humidity filled from the nearest
    donor site's earliest complete row."""
    pn, sites = _stored_panel(spark, data_dir, FILL_MEASURES)
    out = spatial.impute_nearest_any_day(pn, sites, FILL_MEASURES, FILL_MEASURES)
    return out.select("site_code", "date", "donor_site", "donor_date", *FILL_MEASURES)


def fire_hotspot_clusters(spark: SparkSession, data_dir: str, eps_km: float = 5.0, min_fires: int = 20) -> DataFrame:
    """Density clusters of fire locations weighted by their fires."""
    checkpoint_root(spark)
    freq = fire_location_frequency(spark, data_dir)
    pts = freq.groupBy("lat", "lon").agg(F.sum("fires").alias("weight"))
    return spatial.dbscan(pts, eps_km, min_fires)
