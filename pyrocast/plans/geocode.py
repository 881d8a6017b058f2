"""Locating jobs: stored geocoder answers, the pending-name work list, the
coordinate cache and the commune listings extracted from stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.operators import clean
from pyrocast.plans.common import reload, write_parquet
from pyrocast.session import read_table, report, work_path
from pyrocast.sources import semistructured

CACHE_SCHEMA = "site_name string, region string, lat double, lon double, citycode string"


def geojson_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candidate feature of every stored geocoder answer."""
    resp = read_table(spark, data_dir, "geocoder_responses")
    return semistructured.flatten_features(resp, ["request_id", "query"])


def read_cache(spark: SparkSession, cache_path: str | None) -> DataFrame:
    """The coordinate cache; empty when it does not exist yet."""
    if cache_path:
        try:
            return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    return spark.createDataFrame([], CACHE_SCHEMA)


def pending_keys(fire_log: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct (site_name, region) with an unlocated fire and no cache entry."""
    unlocated = fire_log.filter(F.col("lat").isNull() | F.col("lon").isNull()).select("site_name", "region").distinct()
    return unlocated.join(cache.select("site_name", "region"), ["site_name", "region"], "left_anti")


def _fire_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fire_history(read_table(spark, data_dir, "fire_reports"), read_table(spark, data_dir, "communes"))


def pending_geocode_keys(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """The geocoder's work list: names with unlocated fires not yet cached."""
    return pending_keys(_fire_log(spark, data_dir), read_cache(spark, cache_path))


def resolve(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Coordinates of each pending (site_name, region) from the latest
    successful answer to the same name (case ignored): the first feature whose
    id starts with the region and has at most 5 characters."""
    ok = responses.filter(F.col("status") == 200).select(
        F.lower("query").alias("_q"), "requested_at", "request_id", semistructured.parse_features("body").alias("_f")
    )
    latest = ok.groupBy("_q").agg(F.max_by("_f", F.struct("requested_at", "request_id")).alias("_f"))
    joined = pending.join(latest, F.lower(pending["site_name"]) == latest["_q"], "left")
    hit = F.try_element_at(
        F.filter(F.col("_f"), lambda f: F.startswith(f["properties"]["id"], F.col("region")) & (F.length(f["properties"]["id"]) <= 5)),
        F.lit(1),
    )
    return joined.select(
        "site_name", "region",
        F.get(hit["geometry"]["coordinates"], 1).alias("lat"),
        F.get(hit["geometry"]["coordinates"], 0).alias("lon"),
        hit["properties"]["citycode"].alias("citycode"),
    )


def patch_coordinates(fire_log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Resolved coordinates win over existing ones; fires still unlocated drop out."""
    r = resolved.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "site_name", "region", F.col("lat").alias("_nlat"), F.col("lon").alias("_nlon")
    )
    patched = fire_log.join(r, ["site_name", "region"], "left").withColumn(
        "lat", F.when(F.col("_nlat").isNotNull(), F.col("_nlat")).otherwise(F.col("lat"))
    ).withColumn("lon", F.when(F.col("_nlat").isNotNull(), F.col("_nlon")).otherwise(F.col("lon")))
    return patched.drop("_nlat", "_nlon").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*fire_log.columns)


def site_geocode_resolve(spark: SparkSession, data_dir: str, cache_path: str | None = None,
                         located_path: str | None = None) -> DataFrame:
    """Resolve pending names from stored answers, append them to the cache,
    and write the fire log with patched coordinates. A rerun resolves only
    names missing from the cache."""
    cache_path = cache_path or work_path(spark, "geocode_cache")
    log = _fire_log(spark, data_dir)
    cache = read_cache(spark, cache_path)
    todo = pending_keys(log, cache)
    resolved = resolve(todo, read_table(spark, data_dir, "geocoder_responses"))
    stage = work_path(spark, "geocode_batch")
    write_parquet(resolved, stage)
    batch = reload(spark, stage, resolved)
    batch.write.mode("append").parquet(cache_path)
    full_cache = read_cache(spark, cache_path)
    located = patch_coordinates(log, full_cache)
    located_path = located_path or work_path(spark, "fire_log_located")
    write_parquet(located, located_path)
    report(spark, "site_geocode_resolve", resolved=batch.count(), cache_rows=full_cache.count())
    return batch


def commune_codes_extract(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Postcode, name and code records from the stored listing pages, written
    as JSON records (earlier output replaced)."""
    pages = read_table(spark, data_dir, "commune_pages")
    recs = semistructured.html_table_records(pages)
    path = out_path or work_path(spark, "commune_codes_json")
    recs.write.mode("overwrite").json(path)
    return spark.read.schema(recs.schema).json(path).select(*recs.columns)


def _pending_sql() -> str:
    from pyrocast.plans.fires import REC_CTE
    from pyrocast.plans.weather import COMMUNE_DIM_CTE
    return f"""WITH {REC_CTE}, {COMMUNE_DIM_CTE}, log AS (
  SELECT trim(r.site_name) AS site_name, r.reg AS region, d.lat, d.lon
  FROM rec r LEFT JOIN dim d ON r.site_code = d.site_code
  WHERE r.site_name IS NOT NULL AND trim(r.site_name) <> ''
)
SELECT DISTINCT site_name, region FROM log WHERE lat IS NULL OR lon IS NULL"""


PENDING_GEOCODE_KEYS_SQL = _pending_sql()
