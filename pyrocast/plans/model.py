"""Modelling jobs: survival estimators, the model panel, the boosted Cox
model and the risk map with its horizon probabilities."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import FILL_MEASURES, MEASURES
from pyrocast.operators import boosting, features, spatial, survival
from pyrocast.plans import geocode
from pyrocast.operators import clean
from pyrocast.plans.common import (
    commune_dimension, labelled_panel, raw_fire_reports, reload, site_panel, write_parquet,
)
from pyrocast.plans.labels import LABEL_CTE, assign_split
from pyrocast.session import checkpoint_root, log, read_table, report, work_path

# The censored survival target in DuckDB.
TARGET_CTE = f"""{LABEL_CTE}, target AS (
  SELECT site_code, date, next_fire IS NOT NULL AS event,
         CAST(coalesce(date_diff('day', date, next_fire),
                       date_diff('day', date, max(date) OVER (PARTITION BY site_code))) AS INTEGER) AS duration, tx
  FROM lab
)"""

HAZARD_CTE = f"""{TARGET_CTE}, per_t AS (
  SELECT duration AS t, sum(CASE WHEN event THEN 1 ELSE 0 END) AS events, count(*) AS n FROM target GROUP BY 1
), risk AS (
  SELECT t, events, sum(n) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM per_t
), hazard AS (
  SELECT CAST(t AS INTEGER) AS t, CAST(events AS BIGINT) AS events, CAST(at_risk AS BIGINT) AS at_risk,
         sum(events / at_risk) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_hazard
  FROM risk WHERE events > 0
)"""

BASELINE_CUM_HAZARD_SQL = f"""WITH {HAZARD_CTE}
SELECT t, events, at_risk, cum_hazard, exp(-cum_hazard) AS survival FROM hazard"""


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.survival_frame_censored(labelled_panel(spark, data_dir))


def baseline_cum_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nelson-Aalen (Breslow with zero margins) cumulative hazard per event time."""
    return survival.baseline_cum_hazard(_target(spark, data_dir))


HORIZON_PROBABILITIES_SQL = f"""WITH {HAZARD_CTE}, hz AS (SELECT CAST(h AS INTEGER) AS horizon FROM (VALUES (7), (30), (60), (90), (180)) v(h))
SELECT horizon, coalesce(arg_max(cum_hazard, t), 0.0) AS cum_hazard, 1 - exp(-coalesce(arg_max(cum_hazard, t), 0.0)) AS probability
FROM hz LEFT JOIN hazard ON hazard.t <= hz.horizon GROUP BY horizon"""


def horizon_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(fire within 7, 30, 60, 90, 180 days) for a hazard ratio of one."""
    return survival.horizon_probabilities(spark, baseline_cum_hazard(spark, data_dir))


CONCORDANCE_INDEX_SQL = f"""WITH {TARGET_CTE}, cells AS (
  SELECT duration, event, tx AS risk, count(*) AS n FROM target WHERE tx IS NOT NULL GROUP BY 1, 2, 3
), pairs AS (
  SELECT i.n * j.n AS w, i.risk AS ri, j.risk AS rj
  FROM cells i JOIN cells j
    ON i.event AND (j.duration > i.duration OR (j.duration = i.duration AND NOT j.event))
)
SELECT CAST(coalesce(sum(w), 0) AS BIGINT) AS comparable,
       CAST(coalesce(sum(w) FILTER (WHERE ri > rj), 0) AS BIGINT) AS concordant,
       CAST(coalesce(sum(w) FILTER (WHERE ri < rj), 0) AS BIGINT) AS discordant,
       CAST(coalesce(sum(w) FILTER (WHERE ri = rj), 0) AS BIGINT) AS tied,
       (coalesce(sum(w) FILTER (WHERE ri > rj), 0) + 0.5 * coalesce(sum(w) FILTER (WHERE ri = rj), 0)) / nullif(sum(w), 0) AS c_index
FROM pairs"""


def _target_with_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_panel(spark, data_dir)
    return survival.survival_frame_censored(lab).join(lab.select("site_code", "date", "tx"), ["site_code", "date"])


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's C of the day's maximum temperature as a risk score."""
    return survival.concordance_index(_target_with_tx(spark, data_dir), risk="tx")


def cox_ph_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear Cox model of the target on the day's maximum temperature."""
    fit = survival.cox_ph_fit(_target_with_tx(spark, data_dir), "tx")
    return spark.createDataFrame(
        [(fit["coef"], fit["se"], fit["log_likelihood"], fit["rows"], fit["events"])],
        "coef double, se double, log_likelihood double, rows bigint, events bigint",
    )


# The 22 model features, in the order the model expects them.
MODEL_FEATURES = [
    "rr", "um", "etpmon", "tn", "tx",
    "rr_ma31", "rr_ma365", "etpmon_ma31", "etpmon_ma365", "ffm_ma31", "ffm_ma365", "tn_ma31", "tn_ma365",
    "rows_since_event", "rows_since_event_log", "year", "month", "events_in_year", "events_in_month",
    "dry_streak", "hot_streak", "etp_grid_mean7",
]


def fused_panel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The site-by-day panel with all measures, stored.

    Stored copies, not cached ones: they are read by later lazy steps and
    must outlive this call without holding executor memory."""
    checkpoint_root(spark)
    return site_panel(spark, data_dir, MEASURES, as_of).select("site_code", "date", "event", "fires", *MEASURES).checkpoint()


def build_model_panel(spark: SparkSession, data_dir: str, use_geocoder: bool = True, as_of=None, only: DataFrame | None = None,
                      fused: DataFrame | None = None) -> DataFrame:
    """Fuse, locate, impute from neighbours, then derive labels, counters,
    streaks, totals and moving averages per site.

    Sites take their commune's coordinates; with ``use_geocoder``, names
    resolved from stored geocoder answers fill communes without coordinates.
    Missing measures are filled first from the 5 nearest donor sites on the
    same day, then the five core measures from the nearest site with them that
    day, at any distance. With ``as_of``, only deliveries and report lines
    that had arrived by then are used. With ``only`` (``site_code``), just those
    sites are built; the others are read as donors. ``fused`` is the stored
    result of ``fused_panel``, when the caller has it."""
    dim = commune_dimension(spark, data_dir).select("site_code", "lat", "lon")
    coords = dim
    if use_geocoder:
        fires_log = clean.fire_history(raw_fire_reports(spark, data_dir, as_of), read_table(spark, data_dir, "communes"))
        resolved = geocode.resolve(geocode.pending_keys(fires_log, geocode.read_cache(spark, None)),
                                   read_table(spark, data_dir, "geocoder_responses"))
        by_site = fires_log.filter(F.col("site_code").isNotNull()).select("site_code", "site_name", "region").distinct().join(
            resolved.filter(F.col("lat").isNotNull()), ["site_name", "region"]
        ).groupBy("site_code").agg(F.min_by(F.struct("lat", "lon"), "site_name").alias("_g"))
        coords = dim.join(by_site, "site_code", "full").select(
            "site_code", F.coalesce(F.col("_g.lat"), F.col("lat")).alias("lat"), F.coalesce(F.col("_g.lon"), F.col("lon")).alias("lon")
        )
    pn = fused_panel(spark, data_dir, as_of) if fused is None else fused
    sites = pn.select("site_code").distinct().join(coords, "site_code").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).checkpoint()
    rows = pn
    if only is not None:
        own = pn.join(only, "site_code", "left_semi")
        # The second filling borrows from rows that the first one filled, on days on which these sites lack a core measure.
        days = own.filter(~spatial.complete(FILL_MEASURES)).select("date").distinct()
        rows = own.unionByName(pn.join(only, "site_code", "left_anti").join(days, "date", "left_semi"))
    filled = spatial.impute_knn_same_day(pn, sites, MEASURES, 5, rows)
    filled = filled.join(pn.select("site_code", "date", "event", "fires"), ["site_code", "date"])
    checkpoint_root(spark)
    filled = filled.checkpoint()
    donors = filled.select("site_code", "date", *FILL_MEASURES)
    if only is not None:
        filled = filled.join(only, "site_code", "left_semi")
    core = spatial.impute_nearest_unbounded(donors, sites, FILL_MEASURES, FILL_MEASURES, filled.select("site_code", "date", *FILL_MEASURES))
    df = filled.drop(*FILL_MEASURES).join(core.select("site_code", "date", *FILL_MEASURES, F.col("donor_site").alias("core_donor")),
                                          ["site_code", "date"])
    df = df.join(sites, "site_code", "left")
    df = features.days_until_next_event(df)
    df = features.inter_event_counter(df)
    df = features.period_event_totals(df)
    df = features.dry_streak(df)
    df = features.hot_streak(df)
    df = features.trailing_mean(df)
    df = features.moving_averages(df, ["rr", "etpmon", "ffm", "tn"], [31, 365], site="site_code", date="date")
    last = F.max("date").over(Window.partitionBy("site_code"))
    df = df.withColumn("duration", F.coalesce(F.col("days_to_event"), F.datediff(last, F.col("date"))).cast("int")).withColumn(
        "observed", F.col("days_to_event").isNotNull()
    )
    return df


def model_panel_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and write the model panel; returns the written table."""
    df = build_model_panel(spark, data_dir)
    path = out_path or work_path(spark, "model_panel")
    write_parquet(df, path)
    return reload(spark, path, df)


def _training(panel: DataFrame, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    located = panel.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    feats = [c for c in MODEL_FEATURES if c in located.columns]
    t = located.select("site_code", "date", "lat", "lon", *feats, "duration", F.col("observed").alias("event"))
    return assign_split(t, ["site_code", "date"], test_fraction, seed), feats


def boosted_cox_fit(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """Fit the boosted Cox model (100 trees, depth 3, rate 0.05) on the
    training rows; one row per tree with its splits and leaf values."""
    panel = build_model_panel(spark, data_dir, use_geocoder=False)
    data, feats = _training(panel)
    model = boosting.fit_boosted_cox(data.filter(F.col("split") == "train"), feats, n_trees=n_trees)
    rows = [(i, len(t["leaves"]), json.dumps(t["splits"]), json.dumps(t["leaves"])) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, leaves int, splits string, leaf_values string")


def risk_score(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """Score every located panel row with a model fitted on the training rows:
    the margin (log hazard ratio) and the hazard ratio."""
    panel = build_model_panel(spark, data_dir, use_geocoder=False)
    data, feats = _training(panel)
    data = data.checkpoint()
    model = boosting.fit_boosted_cox(data.filter(F.col("split") == "train"), feats, n_trees=n_trees)
    return model.transform(data).select("site_code", "date", "split", "margin", "hazard_ratio")


def risk_map_scoring(spark: SparkSession, data_dir: str, n_trees: int = 100, out_dir: str | None = None) -> DataFrame:
    """Train, evaluate and score: every located site-day gets its probability
    of a fire within 7, 30, 60, 90 and 180 days.

    The test C-index is written beside the saved model, the risk table written and
    a latest-day view per site written beside it."""
    out_dir = out_dir or work_path(spark, "risk_map")
    panel = build_model_panel(spark, data_dir)
    data, feats = _training(panel)
    data = data.checkpoint()
    train = data.filter(F.col("split") == "train")
    model = boosting.fit_boosted_cox(train, feats, n_trees=n_trees)
    model.save(spark, f"{out_dir}/model")
    scored = model.transform(data).checkpoint()
    c_index = survival.concordance_index(scored.filter(F.col("split") == "test"), risk="margin")
    write_parquet(c_index, f"{out_dir}/test_c_index")
    test_c = reload(spark, f"{out_dir}/test_c_index", c_index).first()
    report(spark, "risk_map_scoring", test_c_index=test_c["c_index"], comparable=test_c["comparable"])
    hazard = survival.baseline_cum_hazard(scored.filter(F.col("split") == "train"), margin="margin")
    hz = survival.horizon_hazard(spark, hazard).collect()
    h0 = {r["horizon"]: float(r["cum_hazard"]) for r in hz}
    probs = [(-F.expm1(-F.lit(h0[h]) * F.col("hazard_ratio"))).alias(f"p_{h}d") for h in survival.HORIZONS]
    table = scored.select("site_code", "date", "lat", "lon", *probs)
    write_parquet(table, f"{out_dir}/risk_table")
    out = reload(spark, f"{out_dir}/risk_table", table)
    latest = out.groupBy("site_code").agg(F.max_by(F.struct(*[c for c in out.columns if c != "site_code"]), "date").alias("_r")).select(
        "site_code", "_r.*"
    )
    write_parquet(latest, f"{out_dir}/latest_by_site")
    log.info("risk map written to %s", out_dir)
    return out
