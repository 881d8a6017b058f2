"""The completed panel and the search for each day's nearest donor, against plain Python."""

import datetime as dt
import math
import random

from pyrocast.functions.columns import FILL_MEASURES
from pyrocast.operators import spatial
from pyrocast.plans import daily

DAY = dt.date(2021, 12, 20)


def _km(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return round(2 * 6371.0088 * math.asin(math.sqrt(h)), 6)


def _made_up_panel():
    """Forty sites with gaps; some have no coordinates, some never a full row."""
    rnd = random.Random(8)
    places = {f"s{i:02d}": (42 + rnd.random() * 5, 5 + rnd.random() * 4) for i in range(36)}
    places["s35"] = places["s34"]
    rows = {}
    for i in range(40):
        for d in range(0, 25):
            if rnd.random() < 0.5:
                missing = 0.95 if i % 4 else 0.1
                values = [None if rnd.random() < missing / 3 else rnd.random() for _ in FILL_MEASURES]
                fires = int(rnd.random() < 0.1) * 2
                rows[f"s{i:02d}", DAY + dt.timedelta(d)] = (int(fires > 0), fires, *values)
    return places, rows


def test_completed_panel(spark):
    places, rows = _made_up_panel()
    measures = ", ".join(f"{m} double" for m in FILL_MEASURES)
    panel = spark.createDataFrame([(*k, *v) for k, v in rows.items()], f"site_code string, date date, event int, fires bigint, {measures}")
    sites = spark.createDataFrame([(s, *p) for s, p in places.items()], "site_code string, lat double, lon double")
    got = {(r["site_code"], r["date"]): r for r in daily.complete_days(panel, sites).collect()}
    names, dates = {s for s, _ in rows}, [d for _, d in rows]
    days = [min(dates) + dt.timedelta(i) for i in range((max(dates) - min(dates)).days + 1)]
    assert set(got) == {(s, d) for s in names for d in days}
    for (site, day), r in got.items():
        event, fires, *values = rows.get((site, day), (0, 0, *[None] * 5))
        donor = None
        if None in values and site in places:
            full = [(_km(places[site], places[s]), s) for s, d in rows if d == day and s in places and None not in rows[s, d]]
            donor = min(full)[1] if full else None
        if donor:
            values = [v if v is not None else w for v, w in zip(values, rows[donor, day][2:])]
        ahead = [(d - day).days for s, d in rows if s == site and d >= day and rows[s, d][0]]
        assert tuple(r) == (site, day, event, fires, donor, *values, min(ahead, default=None))


def test_donors_far_down_the_list(spark):
    places, rows = _made_up_panel()
    located = [(s, *p) for s, p in places.items()]
    sites = spark.createDataFrame(located, "site_code string, lat double, lon double")
    # Only the last site of the list has a row on the day, so every block is read.
    donors = spark.createDataFrame([("s07", DAY)] + [(s, DAY + dt.timedelta(1)) for s in places], "donor_site string, date date")
    asked = spark.createDataFrame([(s, DAY) for s in places] + [("unknown", DAY)], "site_code string, date date")
    got = spatial.nearest_on_day(asked, donors, sites, blocks=(1, 3, 9)).collect()
    assert sorted((r["site_code"], r["donor_site"]) for r in got) == [(s, "s07") for s in sorted(places)]
    assert all(abs(r["km"] - _km(places[r["site_code"]], places["s07"])) < 1e-5 for r in got)
    assert spatial.nearest_on_day(asked, donors.limit(0), sites).count() == 0
