"""Jobs without check SQL, checked against short pandas/NumPy versions."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd

from pyrocast.plans import common, fires, geocode, labels


def _pd(sf, name):
    return pd.read_parquet(f"{sf}/{name}.parquet")


def test_null_profile(spark, sf_small):
    got = fires.null_profile(spark, sf_small).toPandas().set_index("column_name")
    raw = _pd(sf_small, "fire_reports")
    for i, c in enumerate(raw.columns):
        assert got.loc[c, "position"] == i + 1
        assert got.loc[c, "null_count"] == raw[c].isna().sum()
    assert got.loc["(all)", "null_count"] == raw.isna().sum().sum()
    assert got.loc["(all)", "row_count"] == len(raw)


def test_describe_all(spark, sf_small):
    got = fires.describe_all(spark, sf_small).toPandas().set_index("column_name")
    raw = _pd(sf_small, "fire_reports")
    for c in ["report_year", "burned_m2", "deaths"]:
        v = raw[c].dropna().astype(float).to_numpy()
        assert got.loc[c, "count"] == len(v)
        assert math.isclose(got.loc[c, "mean"], v.mean(), rel_tol=1e-9)
        assert math.isclose(got.loc[c, "std"], v.std(ddof=1), rel_tol=1e-9)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert math.isclose(got.loc[c, col], np.quantile(v, q), rel_tol=1e-9, abs_tol=1e-9)
    for c in ["region", "cause", "site_name"]:
        v = raw[c].dropna()
        vc = v.value_counts()
        top = sorted(vc[vc == vc.max()].index, key=lambda s: s.encode("utf-8"))[0]
        assert got.loc[c, "count"] == len(v)
        assert got.loc[c, "distinct"] == v.nunique()
        assert got.loc[c, "top"] == top and got.loc[c, "freq"] == vc.max()
    assert "alert_at" not in got.index


def test_geojson_flatten(spark, sf_small):
    got = geocode.geojson_flatten(spark, sf_small).toPandas()
    raw = _pd(sf_small, "geocoder_responses")
    exp = []
    for r in raw.itertuples():
        try:
            doc = json.loads(r.body) if isinstance(r.body, str) else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        for i, f in enumerate(doc.get("features") or []):
            p = f.get("properties") or {}
            c = (f.get("geometry") or {}).get("coordinates") or [None, None]
            exp.append((r.request_id, i, p.get("id"), p.get("citycode"), c[0], c[1]))
    g = sorted(tuple(x) for x in got[["request_id", "feature_no", "feature_id", "citycode", "lon", "lat"]].itertuples(index=False))
    assert g == sorted(exp)


class _Cells:
    """Expected extraction with the standard-library HTML parser."""

    def __init__(self, text):
        from html.parser import HTMLParser

        tables, stack = [], []

        class P(HTMLParser):
            def handle_starttag(self, tag, attrs):
                if tag == "table":
                    t = []
                    tables.append(t)
                    stack.append(t)
                elif tag == "tr" and stack:
                    stack[-1].append([])
                elif tag == "td" and stack and stack[-1]:
                    stack[-1][-1].append({"texts": [], "p": None, "in_p": False})
                elif tag == "p" and stack and stack[-1] and stack[-1][-1]:
                    stack[-1][-1][-1]["in_p"] = True
                    stack[-1][-1][-1]["p"] = ""

            def handle_endtag(self, tag):
                if tag == "table" and stack:
                    stack.pop()
                elif tag == "p" and stack and stack[-1] and stack[-1][-1]:
                    stack[-1][-1][-1]["in_p"] = False

            def handle_data(self, data):
                if stack and stack[-1] and stack[-1][-1]:
                    cell = stack[-1][-1][-1]
                    cell["texts"].append(data)
                    if cell["in_p"]:
                        cell["p"] += data

        P(convert_charrefs=True).feed(text)
        self.tables = tables


def test_commune_codes_extract(spark, sf_small):
    got = geocode.commune_codes_extract(spark, sf_small).toPandas()
    exp = []
    for r in _pd(sf_small, "commune_pages").itertuples():
        tables = _Cells(r.html).tables
        if len(tables) < 3:
            continue
        rows = [row for row in tables[2][1:] if len(row) >= 3]
        for i, row in enumerate(rows):
            pc = (row[0]["p"] or "").strip() or "Pas de code postal"
            name = (row[1]["texts"][0] if row[1]["texts"] else "").strip() or "Pas de nom de la commune"
            code = (row[2]["p"] or "").strip() or "Pas de code INSEE"
            exp.append((r.page_id, i + 1, pc, name, code))
    g = sorted(tuple(x) for x in got[["page_id", "row_no", "postcode", "commune_name", "code"]].itertuples(index=False))
    assert g == sorted(exp)


def test_kernel_density(spark, sf_small):
    got = labels.event_counter_density(spark, sf_small).toPandas()
    n = labels.inter_event_counter(spark, sf_small).toPandas()["rows_since_event"].dropna().to_numpy(dtype=float)
    v = {"counter": n, "counter_sq": n * n, "counter_log": np.log1p(n)}
    for name, x in v.items():
        s = x.std(ddof=1)
        if not s > 0:
            assert (got["variable"] == name).sum() == 0
            continue
        h = s * len(x) ** -0.2
        grid = np.linspace(x.min(), x.max(), 200)
        dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        g = got[got["variable"] == name].sort_values("point")
        assert np.allclose(g["density"].to_numpy(), dens, rtol=1e-9)


def test_histogram_laws(spark, sf_small):
    got = labels.event_counter_histogram(spark, sf_small).toPandas()
    n = labels.inter_event_counter(spark, sf_small).toPandas()["rows_since_event"].dropna()
    for name in ["counter", "counter_sq", "counter_log"]:
        g = got[got["variable"] == name]
        assert len(g) == 50 and g["rows"].sum() == len(n)


def test_splits(spark, sf_mid):
    rows = labels.train_test_split(spark, sf_mid).toPandas()
    share = (rows["split"] == "test").mean()
    assert abs(share - 0.3) <= 0.01
    again = labels.train_test_split(spark, sf_mid).toPandas()
    assert rows.sort_values(["site_code", "date"])["split"].tolist() == again.sort_values(["site_code", "date"])["split"].tolist()
    sites = labels.site_grouped_split(spark, sf_mid).toPandas()
    assert sites.groupby("site_code")["split"].nunique().max() == 1


def test_distinct_estimate_within_bound(spark, sf_mid):
    got = fires.approx_distinct_sites_by_region(spark, sf_mid).toPandas()
    rec = common.fire_records(spark, sf_mid).toPandas()
    rec = rec[rec.site_code.notna() & rec.alert_at.notna()]
    rec["region"] = rec.region.where(rec.region.str.len() != 1, "0" + rec.region)
    exact = rec.groupby([rec.region, rec.alert_at.dt.year]).site_code.nunique()
    for r in got.itertuples(index=False):
        e = exact[(r.region, r.year)]
        assert abs(r.sites_est - e) <= max(0.05 * e, 1)
