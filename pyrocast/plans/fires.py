"""Fire-history jobs: the located fire log and its summaries.

Every summary counts fire records, the latest entry of each fire. The
counts are plain aggregations with partial aggregation before the shuffle;
rankings keep only their top rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import month_abbr, parse_decimal, region_code, strip_edges, thousands
from pyrocast.operators import clean, stats
from pyrocast.plans.common import commune_dimension, fire_records, reload, write_parquet
from pyrocast.plans.labels import FIRE_RECORDS_CTE
from pyrocast.plans.weather import COMMUNE_DIM_CTE
from pyrocast.session import read_table, report, work_path

# Fire records with the department code padded to two characters.
REC_CTE = f"""{FIRE_RECORDS_CTE}, rec AS (
  SELECT *, CASE WHEN length(region) = 1 THEN '0' || region ELSE region END AS reg FROM fire_rec
)"""

FIRE_HISTORY_PREPARE_SQL = f"""WITH {REC_CTE}, {COMMUNE_DIM_CTE}
SELECT r.fire_id, r.reg AS region, r.site_code, trim(r.site_name) AS site_name, r.alert_at,
       CAST(r.alert_at AS DATE) AS date, r.cause, d.lat, d.lon, 1 AS event
FROM rec r LEFT JOIN dim d ON r.site_code = d.site_code
WHERE r.site_name IS NOT NULL AND trim(r.site_name) <> ''"""


def fire_history_prepare(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The located fire log: deduplicated, normalised, located and flagged;
    the row count is checked across the coordinate join, and the log is written."""
    reports = read_table(spark, data_dir, "fire_reports")
    communes = read_table(spark, data_dir, "communes")
    log = clean.fire_history(reports, communes)
    path = out_path or work_path(spark, "fire_log")
    write_parquet(log, path)
    out = reload(spark, path, log)
    named = clean.fire_records(reports, ["site_name"]).filter(
        strip_edges("site_name").isNotNull() & (strip_edges("site_name") != "")
    ).count()
    after = out.count()
    report(spark, "fire_history_prepare", rows_before_join=named, rows_after_join=after)
    if named != after:
        raise AssertionError(f"coordinate join changed the row count: {named} -> {after}")
    return out


def _causes(spark: SparkSession, data_dir: str) -> DataFrame:
    cause = F.lower(strip_edges("cause"))
    return fire_records(spark, data_dir, columns=["cause"]).select(cause.alias("cause")).filter(
        F.col("cause").isNotNull() & (F.col("cause") != "")
    )


CAUSE_VALUE_COUNTS_SQL = f"""WITH {FIRE_RECORDS_CTE}
SELECT lower(trim(cause)) AS cause, count(*) AS fires FROM fire_rec
WHERE cause IS NOT NULL AND trim(cause) <> '' GROUP BY 1"""


def cause_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per normalised cause, largest first."""
    return _causes(spark, data_dir).groupBy("cause").agg(F.count(F.lit(1)).alias("fires")).orderBy(
        F.desc("fires"), "cause"
    )


CAUSE_SHARES_SQL = f"""WITH {FIRE_RECORDS_CTE}, c AS (
  SELECT lower(trim(cause)) AS cause, count(*) AS fires FROM fire_rec
  WHERE cause IS NOT NULL AND trim(cause) <> '' GROUP BY 1
)
SELECT cause, fires, fires / sum(fires) OVER () AS share FROM c"""


def cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cause's share of all fires with a known cause."""
    counts = _causes(spark, data_dir).groupBy("cause").agg(F.count(F.lit(1)).alias("fires"))
    total = counts.agg(F.sum("fires").alias("_t"))
    return counts.crossJoin(total).select("cause", "fires", (F.col("fires") / F.col("_t")).alias("share"))


FIRES_BY_MONTH_YEAR_SQL = f"""WITH {FIRE_RECORDS_CTE}, c AS (
  SELECT CAST(year(alert_at) AS INTEGER) AS year, CAST(month(alert_at) AS INTEGER) AS month, count(*) AS n
  FROM fire_rec WHERE alert_at IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT y.year, CAST(m.month AS INTEGER) AS month FROM (SELECT DISTINCT year FROM c) y, range(1, 13) m(month)
)
SELECT g.year, g.month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][g.month] AS month_abbr,
       CAST(coalesce(c.n, 0) AS BIGINT) AS fires
FROM g LEFT JOIN c ON g.year = c.year AND g.month = c.month"""


def fires_by_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per calendar month and year; every month of every year seen, empty cells 0."""
    rec = fire_records(spark, data_dir, columns=["alert_at"]).filter(F.col("alert_at").isNotNull())
    counts = rec.groupBy(F.year("alert_at").alias("year"), F.month("alert_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = counts.select("year").distinct().select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return grid.join(counts, ["year", "month"], "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"), month_abbr("month").alias("month_abbr"),
        F.coalesce("n", F.lit(0)).cast("long").alias("fires"),
    ).orderBy("year", "month")


FIRES_BY_YEAR_SQL = f"""WITH {FIRE_RECORDS_CTE}
SELECT CAST(year(alert_at) AS INTEGER) AS year, count(*) AS fires FROM fire_rec WHERE alert_at IS NOT NULL GROUP BY 1"""


def fires_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per calendar year of the first alert."""
    rec = fire_records(spark, data_dir, columns=["alert_at"]).filter(F.col("alert_at").isNotNull())
    return rec.groupBy(F.year("alert_at").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("fires")).orderBy("year")


def _region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = fire_records(spark, data_dir, columns=["region"])
    return rec.groupBy(region_code("region").alias("region")).agg(F.count(F.lit(1)).alias("fires"))


FIRES_BY_REGION_SQL = f"""WITH {REC_CTE}
SELECT reg AS region, count(*) AS fires FROM rec GROUP BY 1"""


def fires_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per department, codes padded to two characters."""
    return _region_counts(spark, data_dir).orderBy(F.desc("fires"), "region")


TOP_REGIONS_SQL = f"""WITH {REC_CTE}, c AS (SELECT reg AS region, count(*) AS fires FROM rec GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY fires DESC, region) AS INTEGER) AS rank, region, fires
FROM c ORDER BY rank LIMIT 10"""


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` by fires (ties: region ascending). The ranking window runs
    over the per-department counts, a table of a few hundred rows."""
    w = Window.orderBy(F.desc("fires"), F.asc("region"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_regions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten departments with the most fires."""
    return _ranked(_region_counts(spark, data_dir), k).select("rank", "region", "fires").orderBy("rank")


TOP_REGIONS_MERGED_SQL = f"""WITH {REC_CTE}, c AS (
  SELECT CASE WHEN reg IN ('2A', '2B') THEN '2A/2B' ELSE reg END AS region, count(*) AS fires FROM rec GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY fires DESC, region) AS INTEGER) AS rank, region, fires,
         fires / sum(fires) OVER () AS share_all FROM c
), t AS (SELECT * FROM r WHERE rank <= 10)
SELECT rank, region, fires, format('{{:,}}', fires) AS label, fires / sum(fires) OVER () AS share_top10, share_all
FROM t"""


def top_regions_merged(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top departments after merging 2A and 2B, with a thousands-separated
    label, the share among the listed rows and the share of all fires."""
    rec = fire_records(spark, data_dir, columns=["region"])
    reg = region_code("region")
    merged = F.when(reg.isin("2A", "2B"), F.lit("2A/2B")).otherwise(reg)
    counts = rec.groupBy(merged.alias("region")).agg(F.count(F.lit(1)).alias("fires"))
    total = counts.agg(F.sum("fires").alias("_all"))
    top = _ranked(counts, k)
    top_total = top.agg(F.sum("fires").alias("_top"))
    return top.crossJoin(total).crossJoin(top_total).select(
        "rank", "region", "fires", thousands("fires").alias("label"),
        (F.col("fires") / F.col("_top")).alias("share_top10"), (F.col("fires") / F.col("_all")).alias("share_all"),
    ).orderBy("rank")


FIRE_LOCATION_FREQUENCY_SQL = f"""WITH {FIRE_RECORDS_CTE}, {COMMUNE_DIM_CTE}
SELECT f.site_code, d.lat, d.lon, count(*) AS fires
FROM fire_rec f JOIN dim d ON f.site_code = d.site_code
WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL GROUP BY 1, 2, 3"""


def fire_location_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per located commune: the weights behind the hot-spot map."""
    rec = fire_records(spark, data_dir, columns=["site_code"]).filter(F.col("site_code").isNotNull())
    counts = rec.groupBy("site_code").agg(F.count(F.lit(1)).alias("fires"))
    dim = commune_dimension(spark, data_dir).select("site_code", "lat", "lon")
    return counts.join(dim, "site_code").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "site_code", "lat", "lon", "fires"
    )


FIRE_REGION_CHOROPLETH_SQL = f"""WITH {REC_CTE}, c AS (SELECT reg AS region, count(*) AS fires FROM rec GROUP BY 1)
SELECT s.dep_code, s.dep_name, CAST(coalesce(c.fires, 0) AS BIGINT) AS fires, s.geometry
FROM department_shapes s LEFT JOIN c ON s.dep_code = c.region"""


def fire_region_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire counts attached to department shapes by padded code; shapes
    without fires get 0."""
    shapes = read_table(spark, data_dir, "department_shapes")
    counts = _region_counts(spark, data_dir)
    return shapes.join(counts, shapes["dep_code"] == counts["region"], "left").select(
        "dep_code", "dep_name", F.coalesce("fires", F.lit(0)).cast("long").alias("fires"), "geometry"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the raw fire history, and the grand total."""
    return stats.null_profile(read_table(spark, data_dir, "fire_reports"))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every numeric and text column of the raw fire history."""
    return stats.describe_all(read_table(spark, data_dir, "fire_reports"))


def approx_distinct_sites_by_region(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct communes with a fire per department and year
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    rec = fire_records(spark, data_dir, columns=["region", "site_code", "alert_at"]).filter(
        F.col("site_code").isNotNull() & F.col("alert_at").isNotNull())
    return rec.groupBy(region_code("region").alias("region"), F.year("alert_at").cast("int").alias("year")).agg(
        F.approx_count_distinct("site_code", rsd).cast("double").alias("sites_est")
    )


# Facility categories: the first keyword found in the name (case-insensitive) wins.
FACILITY_CATEGORIES = [
    ("centre", "Centre d'incendie et de secours"),
    ("base", "Base forestière"),
    ("sslia", "SSLIA (aérodromes)"),
    ("citerne", "Citerne"),
    ("borne", "Borne incendie"),
]
FACILITY_DEFAULT = "Autre"


def facility_category(name) -> F.Column:
    low = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = None
    for key, label in FACILITY_CATEGORIES:
        cond = low.contains(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(FACILITY_DEFAULT))


FACILITY_MAP_LAYER_SQL = """WITH f AS (
  SELECT facility_id, facility_name,
         TRY_CAST(trim(replace(latitude, ',', '.')) AS DOUBLE) AS lat,
         TRY_CAST(trim(replace(longitude, ',', '.')) AS DOUBLE) AS lon
  FROM facilities
)
SELECT facility_id, facility_name, lat, lon,
       CASE WHEN lower(facility_name) LIKE '%centre%' THEN 'Centre d''incendie et de secours'
            WHEN lower(facility_name) LIKE '%base%' THEN 'Base forestière'
            WHEN lower(facility_name) LIKE '%sslia%' THEN 'SSLIA (aérodromes)'
            WHEN lower(facility_name) LIKE '%citerne%' THEN 'Citerne'
            WHEN lower(facility_name) LIKE '%borne%' THEN 'Borne incendie'
            ELSE 'Autre' END AS category
FROM f WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"""


def facility_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities with parsed coordinates and a category from name keywords;
    unlocated facilities are dropped."""
    fac = read_table(spark, data_dir, "facilities")
    return fac.select(
        "facility_id", "facility_name",
        parse_decimal("latitude").alias("lat"), parse_decimal("longitude").alias("lon"),
        facility_category("facility_name").alias("category"),
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def fire_commune_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fire log with commune codes recovered from names.

    Writes the log, the records left without a code for review, and the number
    of records per kind of match."""
    records = fire_records(spark, data_dir, columns=["region", "site_code", "site_name"])
    recovered = clean.recover_communes(records, read_table(spark, data_dir, "communes"))
    path = work_path(spark, "fire_communes")
    write_parquet(recovered, f"{path}/log")
    log = reload(spark, f"{path}/log", recovered)
    write_parquet(log.filter("match in ('ambiguous', 'unmatched')"), f"{path}/review")
    write_parquet(log.groupBy("match").count(), f"{path}/report")
    return log.select("fire_id", "region", "site_code", "match")
