"""Reviews for planners: reach of the fire services, past seasons, and how far filled weather can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.columns import FILL_MEASURES, nan_to_null, region_code
from pyrocast.operators import spatial, stats
from pyrocast.plans.common import (clean_weather, commune_dimension, fire_records, located_sites, measure_sql, reload, site_panel,
                                   write_parquet)
from pyrocast.plans.fires import FACILITY_MAP_LAYER_SQL, REC_CTE, facility_map_layer
from pyrocast.plans.spatial import SITES_CTE, km_sql
from pyrocast.plans.weather import CLEAN_WEATHER_CTE, COMMUNE_DIM_CTE
from pyrocast.session import checkpoint_root, work_path

FACILITY_COVERAGE_SQL = f"""WITH {REC_CTE}, {COMMUNE_DIM_CTE}, fac AS ({FACILITY_MAP_LAYER_SQL}),
place AS (SELECT * FROM dim WHERE lat IS NOT NULL AND lon IS NOT NULL),
near AS (
  SELECT p.site_code, f.category, arg_min(f.facility_id, ({km_sql("p", "f")}, f.facility_id)) AS facility_id, min({km_sql("p", "f")}) AS km
  FROM place p, fac f GROUP BY 1, 2
), n AS (SELECT site_code, count(*) AS fires FROM rec GROUP BY 1)
SELECT near.site_code, p.region, near.category, near.facility_id, near.km, coalesce(n.fires, 0) AS fires
FROM near JOIN place p ON p.site_code = near.site_code LEFT JOIN n ON n.site_code = near.site_code"""


def facility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located commune's nearest fire-fighting facility of each kind, beside its number of fires."""
    checkpoint_root(spark)
    places = commune_dimension(spark, data_dir).filter("lat IS NOT NULL AND lon IS NOT NULL").select("site_code", "region", "lat", "lon")
    facilities = facility_map_layer(spark, data_dir).select("facility_id", "category", "lat", "lon").checkpoint()
    # A handful of kinds: each commune asks once for every kind that exists.
    kinds = [r["category"] for r in facilities.select("category").distinct().collect()]
    asked = places.select("*", F.explode(F.lit(kinds).cast("array<string>")).alias("category"))
    near = spatial.k_nearest(asked, facilities, 1, ["site_code", "category"], "facility_id", keys=["category"], base_km=spatial.SITE_CELL_KM)
    fires = fire_records(spark, data_dir, columns=["site_code"]).groupBy("site_code").agg(F.count(F.lit(1)).alias("fires"))
    table = near.join(places, "site_code").join(fires, "site_code", "left").select(
        "site_code", "region", "category", "facility_id", F.round("km", 6).alias("km"), F.coalesce("fires", F.lit(0)).alias("fires"))
    path = work_path(spark, "facility_coverage")
    write_parquet(table, path)
    return reload(spark, path, table)


FIRE_SEASON_REVIEW_SQL = f"""WITH {CLEAN_WEATHER_CTE}, {REC_CTE}, f AS (
  SELECT reg AS region, CAST(year(alert_at) AS INTEGER) AS year, fire_id, CASE WHEN isnan(burned_m2) THEN NULL ELSE burned_m2 / 10000 END AS ha
  FROM rec WHERE alert_at IS NOT NULL
), season AS (
  SELECT region, year, count(*) AS fires, coalesce(sum(ha), 0) AS burned_ha,
         count(*) FILTER (WHERE ha < 1) AS small_fires, coalesce(sum(ha) FILTER (WHERE ha < 1), 0) AS small_ha,
         count(*) FILTER (WHERE ha > 10) AS large_fires, coalesce(sum(ha) FILTER (WHERE ha > 10), 0) AS large_ha,
         arg_min(fire_id, (-ha, fire_id)) FILTER (WHERE ha IS NOT NULL) AS largest_fire, max(ha) AS largest
  FROM f GROUP BY 1, 2
), rain AS (
  SELECT region, year, rr, avg(rr) OVER (PARTITION BY station_id, month(date)) AS normal FROM clean WHERE rr IS NOT NULL
), ratio AS (SELECT region, year, sum(rr) / nullif(sum(normal), 0) AS rain_ratio FROM rain GROUP BY 1, 2)
SELECT s.region, s.year, fires, burned_ha, small_fires, small_ha, large_fires, large_ha, largest_fire,
       largest / nullif(burned_ha, 0) AS largest_share, rain_ratio
FROM season s LEFT JOIN ratio r ON s.region = r.region AND s.year = r.year"""


def fire_season_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's fire years: fires, burned area, the largest fire's share, and rain against normal."""
    fires = fire_records(spark, data_dir, columns=["region", "alert_at", "burned_m2"]).filter("alert_at IS NOT NULL").select(
        region_code("region").alias("region"), F.year("alert_at").alias("year"), "fire_id", (nan_to_null("burned_m2") / 10_000).alias("ha"))

    def area(chosen):
        return F.coalesce(F.sum(F.when(chosen, F.col("ha"))), F.lit(0.0))

    small, large = F.col("ha") < 1, F.col("ha") > 10
    known = F.when(F.col("ha").isNotNull(), F.struct("ha", (-F.col("fire_id")).alias("minus_id"), "fire_id"))
    season = fires.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("fires"), area(F.lit(True)).alias("burned_ha"), F.count_if(small).alias("small_fires"), area(small).alias("small_ha"),
        F.count_if(large).alias("large_fires"), area(large).alias("large_ha"), F.max(known).alias("_top"))
    # A station's normal is its mean of the month over all years: both sums need one row per station and month only.
    rain = clean_weather(spark, data_dir, ["rr"]).filter("rr IS NOT NULL").groupBy("station_id", "region", "year", F.month("date").alias("month")).agg(
        F.sum("rr").alias("rr"), F.count("rr").alias("days"))
    normal = rain.groupBy("station_id", "month").agg((F.sum("rr") / F.sum("days")).alias("normal"))
    ratio = rain.join(normal, ["station_id", "month"]).groupBy("region", "year").agg(
        (F.sum("rr") / F.nullif(F.sum(F.col("days") * F.col("normal")), F.lit(0.0))).alias("rain_ratio"))
    return season.join(ratio, ["region", "year"], "left").select(
        "region", "year", "fires", "burned_ha", "small_fires", "small_ha", "large_fires", "large_ha", F.col("_top.fire_id").alias("largest_fire"),
        (F.col("_top.ha") / F.nullif("burned_ha", F.lit(0.0))).alias("largest_share"), "rain_ratio")


WEATHER_FILL_ACCURACY_SQL = f"""WITH {SITES_CTE}, med AS (
  SELECT {measure_sql("median({m}) AS {m}", FILL_MEASURES)} FROM clean
), pair AS (
  SELECT t.site_code, t.date, any_value(t) AS t, arg_min(f, ({km_sql("t", "f")}, f.site_code)) AS f,
         min({km_sql("t", "f")}) FILTER (WHERE f.site_code IS NOT NULL) AS km
  FROM full_row t LEFT JOIN full_row f ON f.date = t.date AND f.site_code <> t.site_code GROUP BY 1, 2
), long AS (
  {" UNION ALL ".join(f"SELECT site_code, km, '{m}' AS measure, t.{m} AS truth, f.{m} AS filled, med.{m} AS median FROM pair, med" for m in FILL_MEASURES)}
)
SELECT d.region, measure, count(km) AS tested, count(*) - count(km) AS no_donor, avg(km) AS mean_km,
       avg(truth) FILTER (WHERE km IS NOT NULL) AS mean_true, avg(filled) FILTER (WHERE km IS NOT NULL) AS mean_filled,
       avg(abs(truth - filled)) FILTER (WHERE km IS NOT NULL) AS mae, avg(abs(truth - median)) FILTER (WHERE km IS NOT NULL) AS median_mae
FROM long l JOIN dim d ON l.site_code = d.site_code GROUP BY 1, 2"""


def weather_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wrong weather borrowed from the nearest other site is, per department and measure.

    Known values are hidden and filled; the error of filling with the median shows what borrowing gains."""
    checkpoint_root(spark)
    panel = site_panel(spark, data_dir, FILL_MEASURES).checkpoint()
    sites = located_sites(spark, data_dir, panel).checkpoint()
    full = panel.filter(spatial.complete(FILL_MEASURES)).join(sites.select("site_code"), "site_code", "left_semi").select("site_code", "date", *FILL_MEASURES)
    near = spatial.nearest_on_day(full, full.select(F.col("site_code").alias("donor_site"), "date"), sites, others_only=True)
    lent = full.select(F.col("site_code").alias("donor_site"), "date", *[F.col(m).alias(f"d_{m}") for m in FILL_MEASURES])
    pairs = full.join(near.join(lent, ["donor_site", "date"]), ["site_code", "date"], "left")
    median = stats.exact_quantiles(clean_weather(spark, data_dir, FILL_MEASURES), FILL_MEASURES, [0.5])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("truth"), F.col(f"d_{m}").alias("filled"),
                                        F.lit(median[(m, 0.5)]).cast("double").alias("median")) for m in FILL_MEASURES]))
    rows = pairs.join(commune_dimension(spark, data_dir).select("site_code", "region"), "site_code").select("region", F.round("km", 6).alias("km"), each.alias("_m"))
    rows = rows.select("region", "km", "_m.*")
    tested = F.col("km").isNotNull()
    return rows.groupBy("region", "measure").agg(
        F.count_if(tested).alias("tested"), F.count_if(~tested).alias("no_donor"), F.avg("km").alias("mean_km"),
        F.avg(F.when(tested, F.col("truth"))).alias("mean_true"), F.avg("filled").alias("mean_filled"),
        F.avg(F.abs(F.col("truth") - F.col("filled"))).alias("mae"), F.avg(F.when(tested, F.abs(F.col("truth") - F.col("median")))).alias("median_mae"))
