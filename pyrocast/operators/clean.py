"""Cleaning of the raw inputs: weather deliveries, fire reports, communes, stations.

Each function is a lazy ``DataFrame -> DataFrame`` step. Dimensions (communes,
stations) are small, fixed-size lists; Spark's size-based join selection and
adaptive execution broadcast them, and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrocast.functions.columns import (
    MEASURES,
    compact_date,
    nan_to_null,
    pad_left,
    region_code,
    strip_edges,
    title_case,
)


def commune_codes(communes: DataFrame) -> DataFrame:
    """One row per commune code with its region and the old Corsican alias.

    Corsican communes (``2A``/``2B``) are also known to station ids by the old
    department number ``20``: ``2A004`` is ``20004``.
    """
    codes = communes.groupBy("site_code").agg(F.min_by("region", "postcode").alias("region"))
    alias = F.when(
        F.substring("site_code", 1, 2).isin("2A", "2B"),
        F.concat(F.lit("20"), F.substring("site_code", 3, 3)),
    ).otherwise(F.col("site_code"))
    return codes.select("site_code", "region", alias.alias("alias_code"))


def attach_site_code(df: DataFrame, communes: DataFrame, station_col: str = "station_id") -> DataFrame:
    """Add ``site_code`` (first 5 characters of the station id, Corsican alias
    resolved) and ``region`` (NULL when the code is not a known commune)."""
    codes = commune_codes(communes).select(
        F.col("alias_code").alias("_alias"), F.col("site_code").alias("_site"), F.col("region").alias("_region")
    )
    prefix = F.substring(F.col(station_col), 1, 5)
    joined = df.withColumn("_prefix", prefix).join(codes, F.col("_prefix") == F.col("_alias"), "left")
    return joined.withColumn("site_code", F.coalesce("_site", "_prefix")).withColumn(
        "region", F.col("_region")
    ).drop("_prefix", "_alias", "_site", "_region")


def weather_clean(weather: DataFrame, communes: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Typed, deduplicated daily weather: one row per (station_id, date).

    The station id is zero-padded to 8 characters, the date parsed from
    ``yyyyMMdd`` and NaN turned into NULL. Of several deliveries of a
    station-day the one received last wins; exact repeats count once, and the
    tie between copies is broken on the values so the result never depends on
    row order. Quality flags and unused raw measures are dropped.
    """
    typed = weather.select(
        pad_left("station_id", 8).alias("station_id"),
        compact_date("obs_date").alias("date"),
        "received_at",
        *[nan_to_null(m).alias(m) for m in measures],
    ).filter(F.col("date").isNotNull())
    latest = typed.groupBy("station_id", "date").agg(
        F.max(F.struct("received_at", *measures)).alias("_w")
    )
    flat = latest.select("station_id", "date", *[F.col(f"_w.{c}").alias(c) for c in ["received_at", *measures]])
    coded = attach_site_code(flat, communes)
    return coded.select(
        "station_id", "date", "site_code", "region", F.year("date").alias("year"), "received_at", *measures
    )


def fire_records(fire_reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest entry of every fire: per ``fire_id``, the row with the latest
    ``entered_at``. Rows equal in both are copies, so the survivor is unique.

    With ``columns``, only those columns are carried (plus the key and the
    entry time), so the scan reads no more than the job needs."""
    if columns is not None:
        keep = ["fire_id", *[c for c in columns if c not in ("fire_id", "entered_at")], "entered_at"]
        fire_reports = fire_reports.select(*keep)
    cols = [c for c in fire_reports.columns if c not in ("fire_id", "entered_at")]
    latest = fire_reports.groupBy("fire_id").agg(F.max(F.struct("entered_at", *cols)).alias("_r"))
    return latest.select("fire_id", *[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r.entered_at").alias("entered_at")).select(
        *fire_reports.columns
    )


def commune_dimension(communes: DataFrame) -> DataFrame:
    """One row per commune code: title-cased name, region, smallest postcode,
    number of postcodes and coordinates parsed from ``geo_point``."""
    g = communes.groupBy("site_code").agg(
        F.min("postcode").alias("postcode"),
        F.count_distinct("postcode").alias("postcodes"),
        F.min_by(F.struct("commune_name", "region", "geo_point"), "postcode").alias("_c"),
    )
    parts = F.split(F.col("_c.geo_point"), ",")
    return g.select(
        "site_code",
        title_case(F.col("_c.commune_name")).alias("commune_name"),
        F.col("_c.region").alias("region"),
        "postcode",
        "postcodes",
        strip_edges(F.get(parts, 0)).try_cast("double").alias("lat"),
        strip_edges(F.get(parts, 1)).try_cast("double").alias("lon"),
    )


def fire_history(fire_reports: DataFrame, communes: DataFrame) -> DataFrame:
    """Located fire log: latest record per fire, padded region, trimmed name
    (unnamed fires dropped), alert date, commune coordinates and ``event = 1``."""
    rec = fire_records(fire_reports, ["region", "site_code", "site_name", "alert_at", "cause"]).select(
        "fire_id",
        region_code("region").alias("region"),
        "site_code",
        strip_edges("site_name").alias("site_name"),
        "alert_at",
        F.to_date("alert_at").alias("date"),
        "cause",
    ).filter(F.col("site_name").isNotNull() & (F.col("site_name") != ""))
    dim = commune_dimension(communes).select("site_code", "lat", "lon")
    return rec.join(dim, "site_code", "left").select(
        "fire_id", "region", "site_code", "site_name", "alert_at", "date", "cause", "lat", "lon",
        F.lit(1).alias("event"),
    )


def station_commune_map(stations: DataFrame, communes: DataFrame) -> DataFrame:
    """Every catalogued station with its commune code, whether the commune is
    known, the commune's region and the catalogue's own region."""
    padded = stations.select(pad_left("station_id", 8).alias("_sid"), "station_id", F.col("region").alias("station_region"))
    coded = attach_site_code(padded, communes, "_sid")
    return coded.select(
        "station_id",
        "site_code",
        F.col("region").isNotNull().alias("known"),
        F.col("region").alias("commune_region"),
        "station_region",
    )


def weather_with_communes(clean: DataFrame, communes: DataFrame, measures: list[str]) -> DataFrame:
    """Clean weather left-joined to the commune dimension; the row count is kept
    because the dimension has one row per code."""
    dim = commune_dimension(communes).select("site_code", "commune_name", "lat", "lon")
    return clean.join(dim, "site_code", "left").select(
        "station_id", "date", "site_code", "commune_name", "lat", "lon", *measures
    )


def spelling_key(name: str) -> Column:
    """A name without case, accents, white space at its ends and kinds of apostrophe."""
    # Accents may be part of a letter or marks that follow it.
    plain = F.translate(F.regexp_replace(F.lower(name), r"\p{M}", ""), "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ\u2019\u2018`´", "aaaaaaceeeeiiiinooooouuuuyy''''")
    return F.regexp_replace(plain, r"(?U)^\s+|\s+$", "")


def recover_communes(fires: DataFrame, communes: DataFrame) -> DataFrame:
    """Fill missing commune codes of fires from commune name and department.

    ``match`` says whether a code was given, recovered, ambiguous (several
    communes of the department have the name) or unmatched. Columns besides
    ``region``, ``site_code`` and ``match`` stay."""
    names = communes.groupBy(F.col("region").alias("_region"), spelling_key("commune_name").alias("_name")).agg(
        F.min("site_code").alias("_code"), F.max("site_code").alias("_other"))
    padded = F.when(F.length("region") == 1, F.lpad("region", 2, "0")).otherwise(F.col("region"))
    fires = fires.withColumn("region", padded).withColumn("_key", F.nullif(spelling_key("site_name"), F.lit("")))
    joined = fires.join(names, F.col("site_code").isNull() & (F.col("region") == F.col("_region")) & (F.col("_key") == F.col("_name")), "left")
    match = (F.when(F.col("site_code").isNotNull(), "given").when(F.col("_code").isNull(), "unmatched")
             .when(F.col("_code") == F.col("_other"), "recovered").otherwise("ambiguous"))
    code = F.when(F.col("match") == "recovered", F.col("_code")).otherwise(F.col("site_code"))
    return joined.withColumn("match", match).withColumn("site_code", code).drop("_region", "_name", "_code", "_other", "_key")
