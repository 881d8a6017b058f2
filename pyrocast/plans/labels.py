"""Panel jobs: fusion, labels, counters, streaks, totals, splits and the
distributions of the fire counter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import CORE_MEASURES, seeded_unit
from pyrocast.operators import features, stats, survival
from pyrocast.operators.panel import fire_days
from pyrocast.plans.common import fire_records, labelled_panel, reload, site_panel, write_parquet
from pyrocast.plans.weather import CLEAN_WEATHER_CTE
from pyrocast.session import report, work_path

# Fire records in DuckDB: the latest entry of every fire.
FIRE_RECORDS_CTE = """
fire_rec AS (
  SELECT * FROM fire_reports
  QUALIFY row_number() OVER (PARTITION BY fire_id ORDER BY entered_at DESC) = 1
)"""

# The fused panel in DuckDB: one row per (site_code, date) of known-commune
# weather or fire days; measures from the lowest station with a value.
PANEL_CTE = f"""{CLEAN_WEATHER_CTE}, {FIRE_RECORDS_CTE},
fday AS (
  SELECT site_code, CAST(alert_at AS DATE) AS date, count(*) AS fires
  FROM fire_rec WHERE site_code IS NOT NULL AND alert_at IS NOT NULL GROUP BY ALL
), wday AS (
  SELECT site_code, date, count(*) AS stations,
         {", ".join(f"arg_min({m}, CASE WHEN {m} IS NOT NULL THEN station_id END) AS {m}" for m in CORE_MEASURES)}
  FROM clean WHERE region IS NOT NULL GROUP BY ALL
), panel AS (
  SELECT coalesce(w.site_code, f.site_code) AS site_code, coalesce(w.date, f.date) AS date,
         CAST(CASE WHEN f.fires > 0 THEN 1 ELSE 0 END AS INTEGER) AS event,
         CAST(coalesce(f.fires, 0) AS BIGINT) AS fires, coalesce(w.stations, 0) AS stations,
         {", ".join(f"w.{m}" for m in CORE_MEASURES)}
  FROM wday w FULL OUTER JOIN fday f ON w.site_code = f.site_code AND w.date = f.date
)"""

PANEL_COLUMNS = ["site_code", "date", "event", "fires", *CORE_MEASURES]

# The panel with the next fire date of each row.
LABEL_CTE = f"""{PANEL_CTE}, lab AS (
  SELECT *, min(CASE WHEN event = 1 THEN date END) OVER (PARTITION BY site_code ORDER BY date DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS next_fire FROM panel
)"""

FIRE_WEATHER_FUSION_SQL = f"WITH {PANEL_CTE} SELECT {', '.join(PANEL_COLUMNS)} FROM panel"


def fire_weather_fusion(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fuse clean weather and fire days into the site-by-day panel; the number
    of fire days is checked before and after, and the panel is written."""
    pn = site_panel(spark, data_dir).select(*PANEL_COLUMNS)
    path = out_path or work_path(spark, "site_panel")
    write_parquet(pn, path)
    out = reload(spark, path, pn)
    before = fire_days(fire_records(spark, data_dir, columns=["site_code", "alert_at"])).distinct().count()
    after = out.filter(F.col("event") == 1).count()
    report(spark, "fire_weather_fusion", fire_days_before=before, fire_days_after=after)
    if before != after:
        raise AssertionError(f"fusion changed the number of fire days: {before} -> {after}")
    return out


FUSION_COVERAGE_REPORT_SQL = f"""WITH {LABEL_CTE}
SELECT count(DISTINCT site_code) AS sites, count(*) AS panel_rows,
       (SELECT count(*) FROM fire_rec WHERE site_code IS NOT NULL AND alert_at IS NOT NULL) AS fires,
       count(*) FILTER (WHERE event = 1) AS fire_days,
       count(*) FILTER (WHERE event = 1 AND stations = 0) AS fire_days_no_weather,
       count(*) FILTER (WHERE next_fire IS NULL) AS censored_rows,
       count(*) FILTER (WHERE rr IS NULL OR tx IS NULL) AS missing_rr_or_tx
FROM lab"""


def fusion_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts that check the fused panel, in one row."""
    lab = labelled_panel(spark, data_dir)
    fires = fire_records(spark, data_dir, columns=["site_code", "alert_at"]).filter(
        F.col("site_code").isNotNull() & F.col("alert_at").isNotNull())
    counts = lab.agg(
        F.count_distinct("site_code").alias("sites"),
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_if(F.col("event") == 1).alias("fire_days"),
        F.count_if((F.col("event") == 1) & (F.col("stations") == 0)).alias("fire_days_no_weather"),
        F.count_if(F.col("days_to_event").isNull()).alias("censored_rows"),
        F.count_if(F.col("rr").isNull() | F.col("tx").isNull()).alias("missing_rr_or_tx"),
    )
    nf = fires.agg(F.count(F.lit(1)).alias("fires"))
    return counts.crossJoin(nf).select(
        "sites", "panel_rows", "fires", "fire_days", "fire_days_no_weather", "censored_rows", "missing_rr_or_tx"
    )


DAYS_UNTIL_NEXT_EVENT_SQL = f"""WITH {LABEL_CTE}
SELECT site_code, date, event = 1 AS is_event, CAST(date_diff('day', date, next_fire) AS INTEGER) AS days_to_event,
       CAST(CASE WHEN next_fire IS NULL THEN 0 ELSE 1 END AS INTEGER) AS event_observed
FROM lab"""


def days_until_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from each site-day to the site's next fire day."""
    return labelled_panel(spark, data_dir).select("site_code", "date", "is_event", "days_to_event", "event_observed")


INTER_EVENT_COUNTER_SQL = f"""WITH {PANEL_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY date) AS rn FROM panel),
r AS (
  SELECT site_code, date, rn, sum(event) OVER w AS seen, sum(event) OVER (PARTITION BY site_code) AS total,
         max(CASE WHEN event = 1 THEN rn END) OVER w AS last_rn
  FROM p WINDOW w AS (PARTITION BY site_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c AS (
  SELECT site_code, date, CAST(CASE WHEN seen >= 1 AND seen < total THEN rn - last_rn END AS INTEGER) AS n FROM r
)
SELECT site_code, date, n AS rows_since_event, ln(1 + n) AS rows_since_event_log,
       CAST(n AS BIGINT) * n AS rows_since_event_sq
FROM c"""


def inter_event_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows since the previous fire day, with its log and square."""
    pn = features.inter_event_counter(site_panel(spark, data_dir))
    return pn.select("site_code", "date", "rows_since_event", "rows_since_event_log", "rows_since_event_sq")


PERIOD_EVENT_TOTALS_SQL = f"""WITH {PANEL_CTE}
SELECT site_code, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(event) OVER (PARTITION BY site_code, year(date)) AS BIGINT) AS events_in_year,
       CAST(sum(event) OVER (PARTITION BY site_code, year(date), month(date)) AS BIGINT) AS events_in_month
FROM panel"""


def period_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's fire days in the row's calendar year and month."""
    pn = features.period_event_totals(site_panel(spark, data_dir))
    return pn.select("site_code", "date", F.col("year").cast("int"), F.col("month").cast("int"), "events_in_year", "events_in_month")


def _streak_sql(cond: str, value: str, out: str) -> str:
    return f"""WITH {PANEL_CTE}, s AS (
  SELECT site_code, date, {value} AS v,
         sum(CASE WHEN {value} IS NOT NULL AND ({cond}) THEN 1 ELSE 0 END) OVER w AS hits
  FROM panel WINDOW w AS (PARTITION BY site_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), t AS (
  SELECT *, coalesce(max(CASE WHEN v IS NOT NULL AND NOT ({cond.replace(value, 'v')}) THEN hits END) OVER
         (PARTITION BY site_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS reset FROM s
)
SELECT site_code, date, CAST(CASE WHEN v IS NULL THEN NULL WHEN {cond.replace(value, 'v')} THEN hits - reset ELSE 0 END AS BIGINT) AS {out}
FROM t"""


DRY_STREAK_SQL = _streak_sql("rr = 0", "rr", "dry_streak")
HOT_STREAK_SQL = _streak_sql("tx > 30", "tx", "hot_streak")


def dry_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive rain-free rows per site; missing rain neither counts nor resets."""
    return features.dry_streak(site_panel(spark, data_dir)).select("site_code", "date", "dry_streak")


def hot_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive rows above 30 degrees per site; missing values neither count nor reset."""
    return features.hot_streak(site_panel(spark, data_dir)).select("site_code", "date", "hot_streak")


TRAILING_MEAN_SQL = f"""WITH {PANEL_CTE}
SELECT site_code, date, avg(etpgrille) OVER (PARTITION BY site_code ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS etp_grid_mean7
FROM panel"""


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grid evapotranspiration over the row and its six predecessors."""
    return features.trailing_mean(site_panel(spark, data_dir)).select("site_code", "date", "etp_grid_mean7")


CAUSAL_EVENT_FEATURES_SQL = f"""WITH {PANEL_CTE}, r AS (
  SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY date) AS rn FROM panel
)
SELECT site_code, date,
       CAST(rn - max(CASE WHEN event = 1 THEN rn END) OVER (PARTITION BY site_code ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS rows_since_prev_event,
       CAST(coalesce(sum(event) OVER (PARTITION BY site_code, year(date) ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS events_before_year,
       CAST(coalesce(sum(event) OVER (PARTITION BY site_code, year(date), month(date) ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS events_before_month
FROM r"""


def causal_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire-history features from earlier rows only."""
    pn = features.causal_event_features(site_panel(spark, data_dir))
    return pn.select("site_code", "date", "rows_since_prev_event", "events_before_year", "events_before_month")


SURVIVAL_FRAME_SQL = f"""WITH {LABEL_CTE}
SELECT site_code, date, next_fire IS NOT NULL AS event,
       CAST(coalesce(date_diff('day', date, next_fire), 0) AS INTEGER) AS duration
FROM lab"""

SURVIVAL_FRAME_CENSORED_SQL = f"""WITH {LABEL_CTE}
SELECT site_code, date, next_fire IS NOT NULL AS event,
       CAST(coalesce(date_diff('day', date, next_fire),
                     date_diff('day', date, max(date) OVER (PARTITION BY site_code))) AS INTEGER) AS duration
FROM lab"""


def survival_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival target in its simplest form: censored rows get duration 0."""
    return survival.survival_frame(labelled_panel(spark, data_dir))


def survival_frame_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival target censored at the site's last observed day."""
    return survival.survival_frame_censored(labelled_panel(spark, data_dir))


LABEL_BALANCE_SQL = f"""WITH {LABEL_CTE}
SELECT CAST(CASE WHEN next_fire IS NULL THEN 0 ELSE 1 END AS INTEGER) AS event_observed, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM lab GROUP BY 1"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with and without an observed future fire, and their shares."""
    counts = labelled_panel(spark, data_dir).groupBy("event_observed").agg(F.count(F.lit(1)).alias("rows"))
    # The window spans the two counts, not the panel.
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def assign_split(df: DataFrame, keys: list[str], test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """``split`` is 'test' or 'train' from a seeded hash of ``keys`` alone."""
    u = seeded_unit(seed, *keys)
    return df.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))


def train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Rows split about 70/30 by a seeded hash of (site_code, date)."""
    pn = site_panel(spark, data_dir).select("site_code", "date")
    return assign_split(pn, ["site_code", "date"], test_fraction, seed)


def site_grouped_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Sites split about 70/30 by a seeded hash of site_code; a site's days stay together."""
    pn = site_panel(spark, data_dir).select("site_code", "date")
    return assign_split(pn, ["site_code"], test_fraction, seed)


def _counter_long(spark: SparkSession, data_dir: str) -> DataFrame:
    pn = features.inter_event_counter(site_panel(spark, data_dir)).filter(F.col("rows_since_event").isNotNull())
    n = F.col("rows_since_event").cast("double")
    pairs = F.explode(F.array(
        F.struct(F.lit("counter").alias("variable"), n.alias("v")),
        F.struct(F.lit("counter_sq").alias("variable"), (n * n).alias("v")),
        F.struct(F.lit("counter_log").alias("variable"), F.log1p(n).alias("v")),
    ))
    return pn.select(pairs.alias("_p")).select("_p.variable", "_p.v")


def event_counter_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50 equal-width bins of the counter, its square and its log."""
    return stats.equal_width_histogram(_counter_long(spark, data_dir), bins)


def event_counter_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the counter, its square and its log on a grid."""
    return stats.gaussian_kde(_counter_long(spark, data_dir), points)
