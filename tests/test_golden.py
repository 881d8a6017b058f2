"""Hand-worked cases for the window features, the smoothing, the survival
estimators, the clustering, the imputation and the scalar functions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pyrocast.functions import columns as C
from pyrocast.operators import clean, features, spatial, stats, survival


def _panel(spark):
    rows = [
        (1, 0, 0.0, 31.0), (2, 1, 0.0, 32.0), (3, 0, None, None), (5, 0, 0.0, 30.0),
        (6, 1, 1.2, 33.0), (7, 0, 0.0, 34.0), (8, 0, 0.0, 29.0),
    ]
    return spark.createDataFrame(
        [("A", dt.date(2024, 7, d), e, r, t) for d, e, r, t in rows],
        "site_code string, date date, event int, rr double, tx double",
    )


def test_window_features(spark):
    df = _panel(spark)
    df = features.days_until_next_event(df)
    df = features.inter_event_counter(df)
    df = features.dry_streak(df)
    df = features.hot_streak(df)
    df = features.trailing_mean(df, value="tx", out="tx7")
    got = [tuple(r) for r in df.orderBy("date").select("days_to_event", "rows_since_event", "dry_streak", "hot_streak", "tx7").collect()]
    assert [g[0] for g in got] == [1, 0, 3, 1, 0, None, None]
    assert [g[1] for g in got] == [None, 0, 1, 2, None, None, None]
    assert [g[2] for g in got] == [1, 2, None, 3, 0, 1, 2]
    assert [g[3] for g in got] == [1, 2, None, 0, 1, 2, 0]
    assert [g[4] for g in got] == [31.0, 31.5, 31.5, 31.0, 31.5, 32.0, 31.5]


def test_adding_a_fire_changes_only_earlier_rows_back_to_the_previous_fire(spark):
    base = features.days_until_next_event(_panel(spark)).orderBy("date").select("days_to_event").collect()
    more = _panel(spark).withColumn("event", F.when(F.col("date") == dt.date(2024, 7, 8), 1).otherwise(F.col("event")))
    after = features.days_until_next_event(more).orderBy("date").select("days_to_event").collect()
    changed = [i for i, (a, b) in enumerate(zip(base, after)) if a != b]
    assert changed == [5, 6]


def test_causal_features_never_look_ahead(spark):
    df = features.causal_event_features(_panel(spark)).orderBy("date")
    got = [tuple(r) for r in df.select("rows_since_prev_event", "events_before_year", "events_before_month").collect()]
    assert got == [(None, 0, 0), (None, 0, 0), (1, 1, 1), (2, 1, 1), (3, 1, 1), (1, 2, 2), (2, 2, 2)]


@pytest.mark.parametrize("values,width,expected", [
    ([1, 2, 4, 8, 16], 3, [1.33, 2.33, 4.67, 9.33, 13.33]),
    ([1, 2, 4, 8, 16], 5, [1.8, 3.2, 6.2, 9.2, 12.0]),
    ([1, 2, None, 8, 16, 32], 3, [1.33, None, None, None, 18.67, 26.67]),
    ([1, 4], 5, [2.2, 2.8]),
])
def test_centered_moving_average(spark, values, width, expected):
    df = spark.createDataFrame([("S", dt.date(2024, 1, i + 1), None if v is None else float(v)) for i, v in enumerate(values)],
                               "site_code string, date date, x double")
    got = [r[0] for r in features.centered_moving_average(df, "x", width, "ma").orderBy("date").select("ma").collect()]
    assert got == expected


def test_even_width_is_rejected(spark):
    df = spark.createDataFrame([("S", dt.date(2024, 1, 1), 1.0)], "site_code string, date date, x double")
    with pytest.raises(ValueError):
        features.centered_moving_average(df, "x", 4, "ma")


def _target(spark):
    return spark.createDataFrame(
        [(1, True, 0.9), (2, True, 0.5), (2, False, 0.5), (3, True, 0.7), (5, False, 0.1)],
        "duration int, event boolean, risk double",
    )


def test_breslow_hazard_and_horizons(spark):
    hz = survival.baseline_cum_hazard(_target(spark)).orderBy("t").collect()
    assert [r["t"] for r in hz] == [1, 2, 3]
    assert [round(r["cum_hazard"], 6) for r in hz] == [0.2, 0.45, 0.95]
    assert [r["at_risk"] for r in hz] == [5, 4, 2]
    pr = {r["horizon"]: r["probability"] for r in survival.horizon_probabilities(spark, survival.baseline_cum_hazard(_target(spark)), [0, 2, 4]).collect()}
    assert pr[0] == 0.0
    assert math.isclose(pr[2], 1 - math.exp(-0.45))
    assert math.isclose(pr[4], 1 - math.exp(-0.95))


def test_concordance_golden(spark):
    r = survival.concordance_index(_target(spark)).first()
    assert (r["comparable"], r["concordant"], r["discordant"], r["tied"]) == (8, 6, 1, 1)
    assert math.isclose(r["c_index"], 0.8125)


def test_concordance_matches_pair_count(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 40), rnd.random() < 0.6, float(rnd.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame(rows, "duration int, event boolean, risk double")
    comp = conc = tied = 0
    for di, ei, ri in rows:
        if not ei:
            continue
        for dj, ej, rj in rows:
            if dj > di or (dj == di and not ej):
                comp += 1
                conc += ri > rj
                tied += ri == rj
    r = survival.concordance_index(df, buckets=4).first()
    assert (r["comparable"], r["concordant"], r["tied"]) == (comp, conc, tied)


def test_cox_ph_recovers_a_planted_effect(spark):
    import random
    rnd = random.Random(11)
    rows = []
    for _ in range(3000):
        x = rnd.gauss(0, 1)
        t = rnd.expovariate(math.exp(0.7 * x))
        rows.append((int(t * 50) + 1, True, x))
    df = spark.createDataFrame(rows, "duration int, event boolean, x double")
    fit = survival.cox_ph_fit(df, "x")
    assert abs(fit["coef"] - 0.7) < 0.1
    assert fit["rows"] == 3000 and fit["events"] == 3000


def test_nearest_on_day_finds_far_donors_without_ranking_all(spark, monkeypatch):
    places = [(f"s{i:02d}", 40.0 + i / 10, 5.0) for i in range(60)]
    sites = spark.createDataFrame(places, "site_code string, lat double, lon double")
    # Only the two farthest sites have the second day; nobody has the third.
    donors = spark.createDataFrame([(s, 1) for s, _, _ in places[1:]] + [("s58", 2), ("s59", 2)], "donor_site string, date int")
    rows = spark.createDataFrame([("s00", 1), ("s00", 2), ("s00", 3), ("s59", 2)], "site_code string, date int")
    asked, ranked = [], spatial.k_nearest
    monkeypatch.setattr(spatial, "k_nearest", lambda q, p, k, *a, **b: asked.append(k) or ranked(q, p, k, *a, **b))
    got = {(r["site_code"], r["date"]): r["donor_site"] for r in spatial.nearest_on_day(rows, donors, sites).collect()}
    assert got == {("s00", 1): "s01", ("s00", 2): "s58", ("s59", 2): "s59"}
    others = {(r["site_code"], r["date"]): r["donor_site"] for r in spatial.nearest_on_day(rows, donors, sites, others_only=True).collect()}
    assert others == {("s00", 1): "s01", ("s00", 2): "s58", ("s59", 2): "s58"}
    assert max(asked) < len(places) - 1


def test_dbscan_golden(spark):
    pts = spark.createDataFrame([(42.00, 9.0, 12), (42.04, 9.0, 7), (42.08, 9.0, 1), (43.00, 9.0, 20), (41.00, 9.0, 19)],
                                "lat double, lon double, weight long")
    got = {round(r["lat"], 2): (r["role"], r["cluster"]) for r in spatial.dbscan(pts, 5.0, 20).collect()}
    assert got == {42.0: ("border", 0), 42.04: ("core", 0), 42.08: ("border", 0), 43.0: ("core", 1), 41.0: ("noise", -1)}


def test_imputation_golden(spark):
    sites = spark.createDataFrame([("A", 42.00, 9.0), ("B", 42.04, 9.0), ("C", 42.10, 9.0)], "site_code string, lat double, lon double")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    panel = spark.createDataFrame([
        ("A", d1, 1.0, 20.0), ("B", d1, 1.0, 20.0), ("C", d1, 1.0, 20.0),
        ("A", d2, None, 30.0), ("B", d2, 5.0, None), ("C", d2, 2.0, 28.0),
    ], "site_code string, date date, rr double, tx double")
    m = ["rr", "tx"]

    def day2(df):
        return {r["site_code"]: (r["rr"], r["tx"]) for r in df.filter(F.col("date") == d2).collect()}

    assert day2(spatial.impute_knn_same_day(panel, sites, m, k=2)) == {"A": (None, 30.0), "B": (5.0, None), "C": (2.0, 28.0)}
    assert day2(spatial.impute_knn_same_day(panel, sites, m, k=3)) == {"A": (2.0, 30.0), "B": (5.0, 28.0), "C": (2.0, 28.0)}
    assert day2(spatial.impute_nearest_unbounded(panel, sites, m, m)) == {"A": (2.0, 30.0), "B": (5.0, 28.0), "C": (2.0, 28.0)}


def test_knn_is_exact_against_brute_force(spark, monkeypatch):
    import random
    monkeypatch.setattr(spatial, "FEW_POINTS", 0)
    rnd = random.Random(2)
    pts = [(f"p{i:03d}", rnd.uniform(41, 51), rnd.uniform(-5, 9)) for i in range(150)]
    qs = [(f"q{i:03d}", rnd.uniform(41, 51), rnd.uniform(-5, 9)) for i in range(60)]
    P = spark.createDataFrame(pts, "pid string, lat double, lon double")
    Q = spark.createDataFrame(qs, "qid string, lat double, lon double")
    got = {(r["qid"], r["rank"]): r["pid"] for r in spatial.k_nearest(Q, P, 4, ["qid"], "pid", base_km=5.0).collect()}

    def hav(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * C.EARTH_RADIUS_KM * math.asin(math.sqrt(min(1, h)))

    for q in qs:
        best = sorted(pts, key=lambda p: (round(hav(q, p), 6), p[0]))[:4]
        for i, p in enumerate(best):
            assert got[(q[0], i + 1)] == p[0]


def test_scalars(spark):
    df = spark.createDataFrame([("1,5", "6", "L'ÎLE-ROUSSE", 1.015)], "a string, b string, c string, d double")
    r = df.select(C.parse_decimal("a").alias("a"), C.region_code("b").alias("b"), C.title_case("c").alias("c"),
                  C.round_half_even("d").alias("d")).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (1.5, "06", "L'Île-Rousse", 1.01)
    codes = [x[0] for x in spark.createDataFrame([("2A",), ("974",)], "c string").select(C.region_code("c")).collect()]
    assert codes == ["2A", "974"]
    rounded = [x[0] for x in spark.createDataFrame([(0.125,), (0.285,), (2.675,)], "d double").select(C.round_half_even("d")).collect()]
    assert rounded == [0.12, 0.28, 2.68]


def test_exact_quantiles_take_no_more_tasks_for_more_columns(spark):
    names = [f"c{i}" for i in range(12)]
    df = spark.range(20_000).selectExpr(*[f"double(id * {2 * i + 3} % 9973) {c}" for i, c in enumerate(names)])
    tracker = spark.sparkContext.statusTracker()

    def tasks(columns: list[str]) -> int:
        group = f"quantiles of {len(columns)} columns"
        spark.sparkContext.setJobGroup(group, group)
        try:
            found = stats.exact_quantiles(df, columns, [0.5, 0.9])
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for i, c in enumerate(columns):
            values = sorted(k * (2 * i + 3) % 9973 for k in range(20_000))
            assert found[(c, 0.5)] == (values[9999] + values[10_000]) / 2
            assert math.isclose(found[(c, 0.9)], values[17_999] + 0.1 * (values[18_000] - values[17_999]))
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
        return sum(tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds)

    assert tasks(names) <= 1.5 * tasks(names[:2])


def test_exact_median_and_population_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert stats.exact_quantiles(df, ["x"], [0.5])[("x", 0.5)] == 2.5
    assert math.isclose(stats.scale_parameters(df, ["x"])["x"][1], 3.5355339, rel_tol=1e-6)
    filled = [r[0] for r in stats.median_impute(df, ["x"]).collect()]
    assert sorted(filled) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_histogram_rows_sum_to_count(spark):
    df = spark.createDataFrame([("v", float(x)) for x in [0, 1, 1, 2, 5, 9, 10]], "variable string, v double")
    h = stats.equal_width_histogram(df, 5).orderBy("bin").collect()
    assert [r["rows"] for r in h] == [3, 1, 1, 0, 2]
    assert sum(r["rows"] for r in h) == 7


def test_facility_keywords(spark):
    from pyrocast.plans.fires import facility_category
    df = spark.createDataFrame([("Base du centre",), (None,), ("BORNE 3",)], "n string")
    got = [r[0] for r in df.select(facility_category("n")).collect()]
    assert got == ["Centre d'incendie et de secours", "Autre", "Borne incendie"]


def test_delimited_reader_on_small_files(spark, tmp_path):
    from pyrocast.sources import delimited
    a, b = tmp_path / "d" / "a.csv", tmp_path / "d" / "b.csv"
    a.parent.mkdir()
    a.write_text('a;b;c\n1;2;3\n4;5\n6;7;8;9\n"x;y";"say ""hi""";10\n', encoding="utf-8")
    b.write_text("b;a\n20;10\n", encoding="utf-8")
    scan = delimited.read_delimited(spark, str(a.parent), ["a", "b", "c"], 0, [";"])
    got = sorted(tuple(r) for r in scan.rows.select("a", "b", "c").collect())
    assert got == sorted([("1", "2", "3"), ("4", "5", None), ("x;y", 'say "hi"', "10"), ("10", "20", None)])
    assert scan.dropped_line_count() == 1
    assert scan.skipped_files.count() == 0


def test_cox_fit_raises_without_convergence(spark):
    df = spark.createDataFrame([(i % 7 + 1, i % 2, float(i % 5)) for i in range(40)], "duration int, event int, x double")
    with pytest.raises(RuntimeError):
        survival.cox_ph_fit(df, "x", max_iter=1)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r["root"] for r in spatial.connected_components(edges).collect()} == {0}


def test_commune_recovery_ignores_spelling_only(spark):
    fires = spark.createDataFrame([(1, "6", None, " l\u2019\u00cele-d'Or "), (2, "06", None, "Deux"), (3, "06", None, "L Ile-d'Or"), (4, "2A", "2A001", None), (5, "2A", None, " ")],
                                  "fire_id long, region string, site_code string, site_name string")
    communes = spark.createDataFrame([("06001", "06", "L'\u00ceLE-D'OR"), ("06001", "06", "L'\u00ceLE-D'OR"), ("06002", "06", "DEUX"), ("06003", "06", "DEUX"), ("2A009", "2A", "L'ILE-D'OR")],
                                     "site_code string, region string, commune_name string")
    got = {r["fire_id"]: (r["region"], r["site_code"], r["match"]) for r in clean.recover_communes(fires, communes).collect()}
    assert got == {1: ("06", "06001", "recovered"), 2: ("06", None, "ambiguous"), 3: ("06", None, "unmatched"), 4: ("2A", "2A001", "given"), 5: ("2A", None, "unmatched")}


def test_k_nearest_with_fewer_points_than_asked_for(spark):
    queries = spark.createDataFrame([(1, 42.0, 9.0), (2, -42.0, -171.0)], "qid int, lat double, lon double")
    points = spark.createDataFrame([("a", 42.1, 9.0), ("b", 43.0, 9.0)], "pid string, lat double, lon double")
    got = {(r["qid"], r["rank"]): r["pid"] for r in spatial.k_nearest(queries, points, 5, ["qid"], "pid").collect()}
    # The second query lies opposite the first, so its order is the reverse.
    assert got == {(1, 1): "a", (1, 2): "b", (2, 1): "b", (2, 2): "a"}
    assert spatial.k_nearest(queries, points.filter("pid = 'c'"), 5, ["qid"], "pid").isEmpty()


def test_spelling_key_of_composed_and_combining_accents(spark):
    df = spark.createDataFrame([("Évisa",), ("Évisa ",), ("EVISA",)], "n string")
    assert {r[0] for r in df.select(clean.spelling_key("n")).collect()} == {"evisa"}


def test_reports_are_kept(spark):
    from pyrocast.session import checkpoint_root, report
    report(spark, "made_up_job", rows=3, share=0.5)
    kept = spark.read.json(f"{checkpoint_root(spark)}/pyrocast-reports").filter("job = 'made_up_job'")
    assert {(r["figure"], r["value"]) for r in kept.collect()} == {("rows", "3"), ("share", "0.5")}


def test_few_points_are_met_at_once(spark, monkeypatch):
    """The level-by-level search and the one comparison of everything give the same neighbours."""
    points = spark.createDataFrame([(f"p{i:02d}", 41 + i * 7 % 40 / 4, -5 + i * 11 % 40 / 3) for i in range(40)], "pid string, lat double, lon double")
    queries = spark.createDataFrame([(i, 42 + i / 2, i / 3) for i in range(12)], "qid int, lat double, lon double")
    levels, spread = [], spatial._spread
    monkeypatch.setattr(spatial, "_spread", lambda *a: levels.append(1) or spread(*a))

    def found():
        levels.clear()
        rows = spatial.k_nearest(queries, points, 6, ["qid"], "pid", base_km=20.0).collect()
        return len(levels), sorted((r["qid"], r["rank"], r["pid"], round(r["km"], 6)) for r in rows)

    direct, near = found()
    monkeypatch.setattr(spatial, "FEW_POINTS", 0)
    searched, same = found()
    assert direct == 1 and searched > 1
    assert len(near) == 72 and near == same
