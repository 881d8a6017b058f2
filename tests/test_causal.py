"""The risk map that never sees the future: its parts against plain Python, and the jobs' laws."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrocast.operators import features, ranking, survival
from pyrocast.plans import causal, common, labels

DAY = dt.date(2020, 1, 1)
PROBABILITIES = ["p_7d", "p_30d", "p_60d", "p_90d", "p_180d"]


def _panel(spark, changed_after=None):
    """Random site-days, made up for the test; those after a date can be replaced."""
    rnd, other = random.Random(4), random.Random(9)
    rows = []
    for site in "ABC":
        for i in range(0, 500, 1 + "ABC".index(site)):
            values = [rnd.choice([None, 0.0, rnd.random() * 40]) for _ in range(7)] + [int(rnd.random() < 0.05)]
            if changed_after and DAY + dt.timedelta(i) > changed_after:
                values = [other.random() * 40 for _ in range(7)] + [int(other.random() < 0.5)]
            rows.append((site, DAY + dt.timedelta(i), *values))
    return spark.createDataFrame(rows, "site_code string, date date, rr double, tn double, tx double, ffm double, um double, "
                                       "etpmon double, etpgrille double, event int")


def test_later_data_changes_no_earlier_feature_or_target(spark):
    def known(panel, cutoff):
        rows = causal.fire_features(features.causal_event_features(causal.weather_features(panel)))
        out = causal.with_targets(rows, cutoff).filter("split = 'train'").orderBy("site_code", "date")
        return out.select("site_code", "date", "observed", "duration", *causal.CAUSAL_FEATURES).collect()

    panel = _panel(spark)
    cutoff = causal.cutoff_date(panel)
    dates = sorted(r["date"] for r in panel.select("date").collect())
    assert cutoff == min(d for d in set(dates) if sum(x <= d for x in dates) >= 0.7 * len(dates))
    rows = known(panel, cutoff)
    assert rows == known(_panel(spark, cutoff), cutoff)
    assert any(not r["observed"] for r in rows) and len(rows) >= 0.7 * len(dates)


def test_trailing_means(spark):
    panel = _panel(spark)
    got = features.trailing_means(panel, ["rr"], [31]).filter("site_code = 'A'").orderBy("date").select("rr", "rr_past31").collect()
    for i, r in enumerate(got):
        seen = [x["rr"] for x in got[max(0, i - 30):i + 1] if x["rr"] is not None]
        assert r["rr_past31"] is None if not seen else abs(r["rr_past31"] - sum(seen) / len(seen)) < 1e-6


def test_ranked_gives_each_row_its_place(spark):
    rnd = random.Random(2)
    values = [(rnd.randint(0, 9), i) for i in range(1000)]
    got = ranking.ranked(spark.createDataFrame(values, "a int, b int").repartition(7), ["a", "b"]).collect()
    assert {(r["a"], r["b"]): r["position"] for r in got} == {v: i for i, v in enumerate(sorted(values))}


def _scored(spark, n=203):
    rnd = random.Random(6)
    rows = []
    for i in range(n):
        ratio = rnd.choice([0.5, 1.0, rnd.random() * 3])
        p = [1 - float(np.exp(-h * ratio)) for h in (0.01, 0.05, 0.1, 0.2, 0.4)]
        rows.append((f"{i % 9}", DAY + dt.timedelta(i), ["01", "02"][i % 3 == 0], rnd.random() < 0.7, rnd.randint(0, 250), ratio, *p))
    schema = "site_code string, date date, region string, observed boolean, duration int, hazard_ratio double, " + ", ".join(f"{c} double" for c in PROBABILITIES)
    return rows, spark.createDataFrame(rows, schema)


def test_calibration_against_plain_kaplan_meier(spark):
    rows, df = _scored(spark)
    got = {(r["horizon"], r["risk_group"]): r for r in causal.calibration(df).collect()}
    order = sorted(rows, key=lambda r: (r[-1], r[0], r[1]))
    groups = [g.tolist() for g in np.array_split(np.arange(len(rows)), 10)]
    assert len(got) == 50
    for k, members in enumerate(groups):
        part = [order[i] for i in members]
        for h, column in zip((7, 30, 60, 90, 180), range(6, 11)):
            stay = 1.0
            for t in sorted({r[4] for r in part if r[3] and r[4] <= h}):
                stay *= 1 - sum(r[3] and r[4] == t for r in part) / sum(r[4] >= t for r in part)
            r = got[h, k + 1]
            assert r["site_days"] == len(part)
            assert abs(r["observed"] - (1 - stay)) < 1e-12 and abs(r["predicted"] - np.mean([x[column] for x in part])) < 1e-12


def test_calibration_of_few_rows(spark):
    _, df = _scored(spark, 4)
    assert sorted({r["risk_group"] for r in causal.calibration(df).collect()}) == [1, 2, 3, 4]


def test_department_quantiles_are_exact(spark):
    rows, df = _scored(spark)
    got = causal.by_department(df).collect()
    groups = {(r[2], r[1].year, r[1].month) for r in rows}
    assert len(got) == 5 * len(groups)
    for r in got:
        values = [x[6 + (7, 30, 60, 90, 180).index(r["horizon"])] for x in rows if (x[2], x[1].year, x[1].month) == (r["region"], r["year"], r["month"])]
        assert r["site_days"] == len(values)
        assert abs(r["p90"] - np.quantile(values, 0.9)) < 1e-12 and abs(r["mean_p"] - np.mean(values)) < 1e-12


def test_linear_cox_reaches_the_maximum(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(600, 3))
    t = (rnd.exponential(1 / np.exp(x @ [0.8, -0.5, 0.0])) * 20).astype(int)
    e = rnd.random(600) < 0.8
    df = spark.createDataFrame([(int(a), bool(b), *map(float, c), 1.0) for a, b, c in zip(t, e, x)],
                               "duration int, event boolean, a double, b double, c double, same double")
    fit = survival.linear_cox_fit(df, ["a", "b", "c", "same"])
    assert list(fit["coefficients"]) == ["a", "b", "c"]
    beta = np.array(list(fit["coefficients"].values()))

    def likelihood(b):
        return sum(x[i] @ b - np.log(np.exp(x[t >= t[i]] @ b).sum()) for i in np.flatnonzero(e))
    assert abs(likelihood(beta) - fit["log_likelihood"]) < 1e-6
    slope = [(likelihood(beta + d) - likelihood(beta - d)) / 2e-4 for d in np.eye(3) * 1e-4]
    assert np.abs(slope).max() < 1e-4 and np.abs(beta - [0.8, -0.5, 0.0]).max() < 0.2
    one = survival.linear_cox_fit(df, ["a"])["coefficients"]["a"]
    assert abs(one - survival.cox_ph_fit(df, "a")["coef"]) < 1e-6


@pytest.fixture(scope="module")
def risk(spark, sf_small):
    return causal.causal_risk_map_scoring(spark, sf_small, n_trees=3).persist()


def _rising(df):
    steps = [F.col(a) <= F.col(b) for a, b in zip(PROBABILITIES, PROBABILITIES[1:])]
    ok = F.col("p_7d") >= 0
    for step in steps:
        ok = ok & step
    return df.filter(~(ok & (F.col("p_180d") <= 1))).count() == 0


def test_risk_map_covers_the_located_panel(spark, sf_small, risk):
    located = labels.fire_weather_fusion(spark, sf_small).join(causal.located_communes(spark, sf_small), "site_code", "left_semi")
    assert risk.count() == located.count() == risk.select("site_code", "date").distinct().count()
    assert _rising(risk)
    assert risk.filter("split = 'train'").agg(F.max("date")).first()[0] < risk.filter("split = 'test'").agg(F.min("date")).first()[0]


def test_jobs_share_the_saved_model(spark, sf_small, risk):
    model = causal.saved_model(spark, sf_small, 3)
    assert causal.saved_model(spark, sf_small, 3).folder == model.folder
    c = model.table(spark, "test_c_index").first()
    compared = {r["model"]: r for r in causal.survival_model_comparison(spark, sf_small, 3).collect()}
    assert compared["boosted_cox"]["c_index"] == c["c_index"]
    assert len({(r["test_rows"], r["comparable"]) for r in compared.values()}) == 1
    assert sorted(r["place"] for r in compared.values()) == [1, 2, 3]


def test_drivers_of_the_saved_model(spark, sf_small, risk):
    model = causal.saved_model(spark, sf_small, 3)
    whole = model.table(spark, "test_c_index").first()
    got = causal.risk_driver_importance(spark, sf_small, 3).orderBy("place").collect()
    assert sorted(r["feature"] for r in got) == sorted(causal.CAUSAL_FEATURES)
    assert sum(r["splits"] for r in got) == sum(len(t["splits"]) for t in model.boosted.trees) > 0
    assert all(abs(r["c_index"] + r["lost"] - whole["c_index"]) < 1e-12 and r["comparable"] == whole["comparable"] for r in got)
    assert all(r["lost"] == 0 for r in got if not r["splits"]) and any(r["lost"] != 0 for r in got)
    assert [r["lost"] for r in got] == sorted((r["lost"] for r in got), reverse=True)


def test_bulletin_covers_every_located_commune(spark, sf_small, risk):
    got = causal.commune_risk_bulletin(spark, sf_small, 3).persist()
    communes = causal.located_communes(spark, sf_small)
    assert got.count() == communes.count() and got.select("date").distinct().count() == 1 and _rising(got)
    # A commune with complete weather that day has the features of its own panel row.
    own = got.filter("site_code = weather_site").join(risk.select("site_code", "date", F.col("p_30d").alias("mapped")), ["site_code", "date"]).collect()
    assert own and all(abs(r["p_30d"] - r["mapped"]) < 1e-12 and r["km"] == 0 for r in own)
    fires = common.fire_records(spark, sf_small, columns=["site_code", "alert_at"])
    quiet = got.join(fires.filter("alert_at IS NOT NULL").select("site_code"), "site_code", "left_anti")
    assert quiet.groupBy("weather_site").agg(F.count_distinct("p_30d").alias("n")).filter("n > 1").isEmpty()


def test_unseen_sites(spark, sf_small, risk):
    r = causal.site_grouped_risk_evaluation(spark, sf_small, 3).first()
    assert r["train_rows"] + r["test_rows"] == risk.count() and r["train_sites"] + r["test_sites"] == risk.select("site_code").distinct().count()
    assert r["concordant"] + r["discordant"] + r["tied"] == r["comparable"]
