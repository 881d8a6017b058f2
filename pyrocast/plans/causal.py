"""The risk map that never sees the future, and the jobs that use its model.

Features look only at the row and earlier ones, training targets are censored
at a cutoff date, and everything after it is test data. The fitted model is
saved with its medians, scaling and baseline hazard, so bulletins, calibration
and comparisons load it instead of training again. A model belongs to the
tables it was trained on: it is found again by a fingerprint of their content.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import CORE_MEASURES, FILL_MEASURES
from pyrocast.operators import boosting, clean, features, ranking, spatial, survival
from pyrocast.plans import geocode
from pyrocast.plans.common import commune_dimension, raw_fire_reports, raw_weather, reload, site_panel, write_parquet
from pyrocast.plans.labels import assign_split
from pyrocast.session import checkpoint_root, read_table, work_path

WEATHER_FEATURES = [
    "rr", "um", "etpmon", "tn", "tx",
    "rr_past31", "rr_past365", "etpmon_past31", "etpmon_past365", "ffm_past31", "ffm_past365", "tn_past31", "tn_past365",
    "dry_streak", "hot_streak", "etp_grid_mean7",
]
FIRE_FEATURES = ["rows_since_prev_event", "rows_since_prev_event_log", "year", "month", "events_before_year", "events_before_month"]
CAUSAL_FEATURES = WEATHER_FEATURES + FIRE_FEATURES
TRAIN_SHARE = 0.7
INDEX_SCHEMA = "fingerprint string, folder string, saved_at timestamp"


def located_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes with coordinates: their own, or those of a stored geocoder answer."""
    dim = commune_dimension(spark, data_dir).select("site_code", "region", "lat", "lon")
    log = clean.fire_history(raw_fire_reports(spark, data_dir), read_table(spark, data_dir, "communes"))
    resolved = geocode.resolve(geocode.pending_keys(log, geocode.read_cache(spark, None)), read_table(spark, data_dir, "geocoder_responses"))
    answers = resolved.filter("lat IS NOT NULL AND lon IS NOT NULL").groupBy(F.col("citycode").alias("site_code")).agg(
        F.min_by(F.struct("lat", "lon"), "site_name").alias("_g"))
    own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return dim.join(answers, "site_code", "left").select(
        "site_code", "region", F.when(own, F.col("lat")).otherwise(F.col("_g.lat")).alias("lat"),
        F.when(own, F.col("lon")).otherwise(F.col("_g.lon")).alias("lon"),
    ).filter("lat IS NOT NULL AND lon IS NOT NULL")


def weather_features(panel: DataFrame) -> DataFrame:
    """Streaks and means of the row and earlier ones."""
    df = features.trailing_mean(features.hot_streak(features.dry_streak(panel)))
    return features.trailing_means(df, ["rr", "etpmon", "ffm", "tn"], [31, 365])


def fire_features(df: DataFrame) -> DataFrame:
    """The calendar columns and the log of the counter, beside the fire history."""
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "rows_since_prev_event_log", F.log1p(F.col("rows_since_prev_event").cast("double")))


def causal_panel(spark: SparkSession, data_dir: str, sites: DataFrame) -> DataFrame:
    """Panel rows of located sites, gaps filled from the nearest site of the day, with the causal features."""
    checkpoint_root(spark)
    panel = site_panel(spark, data_dir, CORE_MEASURES).join(sites.select("site_code"), "site_code", "left_semi").checkpoint()
    filled = spatial.impute_nearest_unbounded(panel.select("site_code", "date", *FILL_MEASURES), sites, FILL_MEASURES, FILL_MEASURES)
    df = panel.drop(*FILL_MEASURES).join(filled.drop("donor_site"), ["site_code", "date"])
    return fire_features(features.causal_event_features(weather_features(df))).join(sites.select("site_code", "lat", "lon"), "site_code")


def cutoff_date(rows: DataFrame, share: float = TRAIN_SHARE):
    """The earliest date with at least ``share`` of the rows on or before it (None without rows)."""
    # One row per calendar day.
    days = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    reached = days.select("date", F.sum("n").over(Window.orderBy("date")).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all"))
    return reached.filter(F.col("upto") >= share * F.col("all")).agg(F.min("date")).first()[0]


def with_targets(rows: DataFrame, cutoff) -> DataFrame:
    """``split`` and the censored target of each row. Training rows see no fire after the cutoff."""
    def targets(df: DataFrame) -> DataFrame:
        return survival.survival_frame_censored(features.days_until_next_event(df.select("site_code", "date", "event")))

    known = targets(rows.filter(F.col("date") <= F.lit(cutoff))).withColumn("split", F.lit("train"))
    later = targets(rows).filter(F.col("date") > F.lit(cutoff)).withColumn("split", F.lit("test"))
    both = known.unionByName(later).withColumnRenamed("event", "observed")
    return rows.join(both, ["site_code", "date"])


def probabilities(hazard: dict[str, float], ratio: str = "hazard_ratio") -> list[Column]:
    """``p_7d`` to ``p_180d`` from the baseline hazard at each horizon."""
    return [(-F.expm1(-F.lit(hazard[str(h)]) * F.col(ratio))).alias(f"p_{h}d") for h in survival.HORIZONS]


@dataclass
class RiskModel:
    """A saved risk map: its folder and the fitted model."""

    folder: str
    boosted: boosting.BoostedCoxModel

    @property
    def hazard(self) -> dict[str, float]:
        return self.boosted.params["hazard"]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every row with features, split, target, margin and probabilities."""
        return self.table(spark, "rows")


def fingerprint(spark: SparkSession, data_dir: str, n_trees: int) -> str:
    """A hash of what the model is trained on. It does not depend on row order."""
    tables = [raw_weather(spark, data_dir), raw_fire_reports(spark, data_dir).select("fire_id", "site_code", "site_name", "region", "alert_at", "entered_at"),
              read_table(spark, data_dir, "communes"), read_table(spark, data_dir, "geocoder_responses")]
    parts = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in tables]
    return "-".join([str(n_trees), *[f"{n}.{h}" for n, h in parts]])


def train(spark: SparkSession, data_dir: str, folder: str, n_trees: int = 100) -> RiskModel:
    """Fit, test and save the model, its scored rows, the risk table and the test C-index under ``folder``."""
    checkpoint_root(spark)
    sites = located_communes(spark, data_dir).checkpoint()
    rows = causal_panel(spark, data_dir, sites).checkpoint()
    cutoff = cutoff_date(rows)
    data = with_targets(rows, cutoff).checkpoint()
    learn = data.filter("split = 'train'")
    model = boosting.fit_boosted_cox(learn.withColumn("event", F.col("observed")), CAUSAL_FEATURES, n_trees=n_trees)
    scored = model.transform(data).checkpoint()
    target = scored.withColumn("event", F.col("observed"))
    hazard = survival.baseline_cum_hazard(target.filter("split = 'train'"), margin="margin")
    model.params["hazard"] = {str(r["horizon"]): float(r["cum_hazard"]) for r in survival.horizon_hazard(spark, hazard).collect()}
    model.params["cutoff"] = str(cutoff)
    write_parquet(scored.select("*", *probabilities(model.params["hazard"])), f"{folder}/rows")
    write_parquet(survival.concordance_index(target.filter("split = 'test'"), risk="margin"), f"{folder}/test_c_index")
    model.save(spark, f"{folder}/model")
    return RiskModel(folder, model)


def saved_model(spark: SparkSession, data_dir: str, n_trees: int = 100) -> RiskModel:
    """The model saved for these tables; trained and saved first when there is none."""
    index = f"{checkpoint_root(spark)}/pyrocast-models"
    key = fingerprint(spark, data_dir, n_trees)
    try:
        known = spark.read.schema(INDEX_SCHEMA).json(index).filter(F.col("fingerprint") == key).orderBy(F.desc("saved_at")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        known = None
    if known:
        return RiskModel(known["folder"], boosting.BoostedCoxModel.load(spark, f"{known['folder']}/model"))
    model = train(spark, data_dir, work_path(spark, "causal-risk"), n_trees)
    # The entry comes last, so a run that stopped half-way is never found.
    entry = spark.createDataFrame([(key, model.folder)], "fingerprint string, folder string")
    entry.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").json(index)
    return model


def causal_risk_map_scoring(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """Each located site-day's fire probabilities from a model trained on earlier dates only.

    The risk table is written beside the model and its test C-index."""
    model = saved_model(spark, data_dir, n_trees)
    table = model.rows(spark).select("site_code", "date", "split", "lat", "lon", *[f"p_{h}d" for h in survival.HORIZONS])
    path = work_path(spark, "causal_risk_table")
    write_parquet(table, path)
    return reload(spark, path, table)


def commune_risk_bulletin(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """Every located commune's current fire probabilities, from the saved model.

    Weather comes from the nearest site that measured all five main quantities
    on the latest date on which any site did; fire history is the commune's own."""
    model = saved_model(spark, data_dir, n_trees)
    communes = located_communes(spark, data_dir).select("site_code", "lat", "lon").checkpoint()
    panel = site_panel(spark, data_dir, CORE_MEASURES).checkpoint()
    table = bulletin(communes, panel, model)
    path = work_path(spark, "commune_bulletin")
    write_parquet(table, path)
    return reload(spark, path, table)


def bulletin(communes: DataFrame, panel: DataFrame, model: RiskModel) -> DataFrame:
    """The probabilities of every commune as the panel stands; no rows when no site has complete weather."""
    complete = panel.filter(spatial.complete(FILL_MEASURES)).join(communes.select("site_code"), "site_code", "left_semi")
    date = F.lit(complete.agg(F.max("date")).first()[0]).cast("date")
    there = complete.filter(F.col("date") == date).select("site_code").join(communes, "site_code").withColumnRenamed("site_code", "weather_site")
    near = spatial.k_nearest(communes, there, 1, ["site_code"], "weather_site", base_km=spatial.SITE_CELL_KM)
    # Only the sites that lend their weather need its features.
    lent = panel.join(near.select(F.col("weather_site").alias("site_code")).distinct(), "site_code", "left_semi").filter(F.col("date") <= date)
    filled = spatial.impute_nearest_unbounded(panel.select("site_code", "date", *FILL_MEASURES), communes, FILL_MEASURES, FILL_MEASURES)
    lent = lent.drop(*FILL_MEASURES).join(filled.drop("donor_site"), ["site_code", "date"])
    weather = weather_features(lent).filter(F.col("date") == date).select(F.col("site_code").alias("weather_site"), *WEATHER_FEATURES)
    before = panel.filter(F.col("date") < date)
    last = before.filter("event = 1").groupBy("site_code").agg(F.max("date").alias("last_fire"))
    fires = before.join(last, "site_code").groupBy("site_code").agg(
        (F.count_if(F.col("date") > F.col("last_fire")) + 1).cast("int").alias("rows_since_prev_event"),
        F.count_if((F.col("event") == 1) & (F.year("date") == F.year(date))).alias("events_before_year"),
        F.count_if((F.col("event") == 1) & (F.trunc("date", "month") == F.trunc(date, "month"))).alias("events_before_month"))
    rows = communes.join(near, "site_code").join(weather, "weather_site").join(fires, "site_code", "left").withColumn("date", date)
    rows = fire_features(rows.fillna(0, ["events_before_year", "events_before_month"]))
    return model.boosted.transform(rows).select("site_code", "date", "lat", "lon", "weather_site", F.round("km", 6).alias("km"), *probabilities(model.hazard))


def risk_calibration(spark: SparkSession, data_dir: str, groups: int = 10, n_trees: int = 100) -> DataFrame:
    """Predicted and observed fire frequency per horizon and risk group, on the test rows."""
    test = saved_model(spark, data_dir, n_trees).rows(spark).filter("split = 'test'")
    return calibration(test, groups)


def calibration(test: DataFrame, groups: int = 10) -> DataFrame:
    """Cut ``test`` into equal groups by rising risk and compare each group's mean
    probability with the Kaplan-Meier share of fires within the horizon."""
    names = [f"p_{h}d" for h in survival.HORIZONS]
    rows = ranking.ranked(test.select("site_code", "date", "observed", "duration", *names), ["p_180d", "site_code", "date"])
    n = rows.count()
    size, larger = divmod(n, groups)
    edge = larger * (size + 1)
    r = F.col("position")
    group = F.when(r < edge, F.floor(r / (size + 1))).otherwise(larger + F.floor((r - edge) / max(size, 1))) + 1
    rows = rows.withColumn("risk_group", group.cast("int"))
    days = rows.groupBy("risk_group", "duration").agg(F.count(F.lit(1)).alias("n"), F.count_if("observed").alias("events"))
    # One row per group and duration in whole days.
    at_risk = F.sum("n").over(Window.partitionBy("risk_group").orderBy(F.desc("duration")))
    stay = days.withColumn("stay", 1 - F.col("events") / at_risk)
    horizon = F.explode(F.array(*[F.lit(h) for h in survival.HORIZONS])).alias("horizon")
    observed = stay.select("*", horizon).groupBy("risk_group", "horizon").agg(
        (1 - F.product(F.when(F.col("duration") <= F.col("horizon"), F.col("stay")).otherwise(F.lit(1.0)))).alias("observed"))
    means = rows.groupBy("risk_group").agg(F.count(F.lit(1)).alias("site_days"), *[F.avg(c).alias(c) for c in names])
    pairs = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"p_{h}d").alias("predicted")) for h in survival.HORIZONS]))
    predicted = means.select("risk_group", "site_days", pairs.alias("_p")).select("risk_group", "site_days", "_p.*")
    return predicted.join(observed, ["risk_group", "horizon"]).select("horizon", "risk_group", "site_days", "predicted", "observed")


def risk_by_department_horizon(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """Mean and top decile of the fire probabilities per department, month and horizon."""
    rows = saved_model(spark, data_dir, n_trees).rows(spark)
    regions = commune_dimension(spark, data_dir).filter("region IS NOT NULL").select("site_code", "region")
    return by_department(rows.join(regions, "site_code"))


def by_department(rows: DataFrame, quantile: float = 0.9) -> DataFrame:
    """All horizons rise with the hazard ratio, so one ranking by it gives every horizon's exact quantile."""
    names = [f"p_{h}d" for h in survival.HORIZONS]
    keys = ["region", "year", "month"]
    data = rows.withColumn("year", F.year("date")).withColumn("month", F.month("date")).select(*keys, "hazard_ratio", *names)
    placed = ranking.ranked(data, [*keys, "hazard_ratio"])
    sums = placed.groupBy(*keys).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("site_days"), *[F.avg(c).alias(f"mean_{c}") for c in names])
    at = F.lit(quantile) * (F.col("site_days") - 1)
    wanted = sums.select(*keys, "first", F.floor(at).alias("low"), (at - F.floor(at)).alias("part"))
    place = F.col("position") - F.col("first") - F.col("low")
    cut = placed.join(wanted, keys).filter(place.isin(0, 1)).groupBy(*keys).agg(*[
        F.coalesce(F.max(F.when(place == 0, F.col(c))) + F.max("part") * (F.max(F.when(place == 1, F.col(c))) - F.max(F.when(place == 0, F.col(c)))),
                   F.max(F.when(place == 0, F.col(c)))).alias(f"p90_{c}") for c in names])
    each = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"mean_p_{h}d").alias("mean_p"), F.col(f"p90_p_{h}d").alias("p90"))
                               for h in survival.HORIZONS]))
    return sums.join(cut, keys).select(*keys, "site_days", each.alias("_h")).select(*keys, "_h.horizon", "site_days", "_h.mean_p", "_h.p90")


def survival_model_comparison(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """The C-index of the boosted model, a linear model and the time of year on the same test rows.

    The linear model's coefficients are written as a table of their own."""
    model = saved_model(spark, data_dir, n_trees)
    rows = model.rows(spark)
    ready = rows.select("site_code", "date", "split", F.col("event").alias("fire"), F.col("observed").alias("event"), "duration", "margin",
                        *model.boosted.prepared(rows)).checkpoint()
    learn, test = ready.filter("split = 'train'"), ready.filter("split = 'test'")
    fit = survival.linear_cox_fit(learn, model.boosted.features)
    coefficients = spark.createDataFrame(list(fit["coefficients"].items()), "feature string, coefficient double")
    write_parquet(coefficients, work_path(spark, "linear_cox_coefficients"))
    months = learn.groupBy(F.month("date").alias("_m")).agg(F.avg("fire").alias("season"))
    scored = test.join(months, F.month("date") == F.col("_m"), "left").select(
        "event", "duration", F.col("margin").alias("boosted_cox"), survival.linear_margin(fit["coefficients"]).alias("linear_cox"),
        F.coalesce("season", F.lit(0.0)).alias("season")).checkpoint()
    n = scored.count()
    results = []
    for name in ("boosted_cox", "linear_cox", "season"):
        c = survival.concordance_index(scored, risk=name).first()
        results.append((name, n, c["comparable"], c["c_index"]))
    results.sort(key=lambda r: (-(r[3] or 0.0), r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(results)], "model string, test_rows bigint, comparable bigint, c_index double, place int")


def risk_driver_importance(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """What the saved model relies on: the test C-index lost when a feature no longer tells rows apart.

    Every test row gets the feature's training median in place of its value.
    A feature that no tree splits on changes no margin, so it loses nothing."""
    model = saved_model(spark, data_dir, n_trees)
    boosted = model.boosted
    test = model.rows(spark).filter("split = 'test'").select(F.col("observed").alias("event"), "duration", *boosted.features).checkpoint()
    splits = Counter(boosted.features[fi] for tree in boosted.trees for fi, _ in tree["splits"].values())

    def c_index(rows: DataFrame):
        return survival.concordance_index(boosted.transform(rows), risk="margin").first()

    whole, n, results = c_index(test), test.count(), []
    for feature in boosted.features:
        c = c_index(test.withColumn(feature, F.lit(boosted.medians[feature]).cast("double"))) if splits[feature] else whole
        lost = whole["c_index"] - c["c_index"] if c["comparable"] else None
        results.append((feature, splits[feature], n, c["comparable"], c["c_index"], lost))
    results.sort(key=lambda r: (-(r[5] or 0.0), r[0]))
    table = spark.createDataFrame([(*r, i + 1) for i, r in enumerate(results)],
                                  "feature string, splits int, test_rows bigint, comparable bigint, c_index double, lost double, place int")
    path = work_path(spark, "risk_drivers")
    write_parquet(table, path)
    return reload(spark, path, table)


def site_grouped_risk_evaluation(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """The C-index on sites that the model has never seen. The scored test rows are written."""
    rows = saved_model(spark, data_dir, n_trees).rows(spark).select("site_code", "date", F.col("event").alias("fire"), *CAUSAL_FEATURES)
    targets = survival.survival_frame_censored(features.days_until_next_event(rows.select("site_code", "date", F.col("fire").alias("event"))))
    data = assign_split(rows.drop("fire").join(targets, ["site_code", "date"]), ["site_code"]).checkpoint()
    model = boosting.fit_boosted_cox(data.filter("split = 'train'"), CAUSAL_FEATURES, n_trees=n_trees)
    test = model.transform(data.filter("split = 'test'")).select("site_code", "date", "event", "duration", "margin")
    path = work_path(spark, "unseen_sites")
    write_parquet(test, path)
    sizes = data.agg(*[f(F.when(F.col("split") == s, F.col("site_code"))).alias(f"{s}_{n}")
                       for n, f in (("sites", F.count_distinct), ("rows", F.count)) for s in ("train", "test")])
    return sizes.crossJoin(survival.concordance_index(reload(spark, path, test), risk="margin"))
