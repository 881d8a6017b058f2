"""Spatial operators: exact nearest neighbours, neighbour imputation and
density clustering, all as joins on grid cells.

Points are placed on the unit sphere and bucketed into cubic cells. Two
points within chord distance ``s`` lie in the same or adjacent cells of side
``s`` (27 cells in 3-D), which holds at the poles and across the date line.
Nearby points are compared first; only what no smaller cell settles meets all points.

Exact k-nearest search runs level by level with cells growing in size. At a
level, a query is settled when its k-th nearest candidate lies inside the
radius the 27 cells are certain to cover; unsettled queries move up. At the
last level one cell spans the sphere, so every query is settled. A search among
few points goes to that level at once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import EARTH_RADIUS_KM, haversine_km, unit_vector
from pyrocast.session import checkpoint_root

# Sites lie tens of kilometres apart: starting with cells this wide settles most searches at once.
SITE_CELL_KM = 150.0
DONOR_BLOCKS = (4, 32)
# Up to so many points, comparing a query with all of them costs less than searching level by level.
FEW_POINTS = 256
OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _cells(lat: str, lon: str, side: float) -> list:
    return [F.floor(c / F.lit(side)).cast("long") for c in unit_vector(lat, lon)]


def _with_cell(df: DataFrame, side: float, prefix: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    cx, cy, cz = _cells(lat, lon, side)
    return df.withColumn(f"{prefix}cx", cx).withColumn(f"{prefix}cy", cy).withColumn(f"{prefix}cz", cz)


def _spread(df: DataFrame, prefix: str) -> DataFrame:
    """One row per point and each of the 27 cells around its own cell."""
    offs = F.explode(F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in OFFSETS])).alias("_o")
    return df.select("*", offs).select(
        *[c for c in df.columns if c not in (f"{prefix}cx", f"{prefix}cy", f"{prefix}cz")],
        (F.col(f"{prefix}cx") + F.col("_o")[0]).alias(f"{prefix}cx"),
        (F.col(f"{prefix}cy") + F.col("_o")[1]).alias(f"{prefix}cy"),
        (F.col(f"{prefix}cz") + F.col("_o")[2]).alias(f"{prefix}cz"),
    )


def covered_km(side: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Great-circle distance surely inside the 27 cells of chord side ``side``."""
    return 2 * radius * math.asin(min(1.0, side / 2))


def k_nearest(queries: DataFrame, points: DataFrame, k: int, query_id: list[str], point_id: str,
              keys: list[str] | None = None, base_km: float = 10.0, radius: float = EARTH_RADIUS_KM,
              growth: float = 4.0) -> DataFrame:
    """The ``k`` nearest points of every query by haversine distance, ties by
    ``point_id``; both sides must match on ``keys`` (for example the date).

    ``queries`` has ``query_id`` columns, ``keys``, ``lat`` and ``lon``;
    ``points`` has ``point_id``, ``keys``, ``lat`` and ``lon``. The result has
    the query columns, ``rank`` (1-based), ``point_id`` and ``km``. Distances
    are ordered after rounding to 6 decimals, so near-equal distances fall
    back to the id.
    """
    keys = list(keys or [])
    q = queries.select(*query_id, *keys, F.col("lat").alias("_qlat"), F.col("lon").alias("_qlon")).filter(
        F.col("_qlat").isNotNull() & F.col("_qlon").isNotNull()
    )
    p = points.select(F.col(point_id).alias("_pid"), *keys, F.col("lat").alias("_plat"), F.col("lon").alias("_plon")).filter(
        F.col("_plat").isNotNull() & F.col("_plon").isNotNull()
    )
    checkpoint_root(queries.sparkSession)
    # Every level reads the points, and what they derive from can be a whole panel.
    p = p.checkpoint()
    side = 2 * math.sin(base_km / radius / 2)
    if not keys:
        n = p.count()
        # With fewer points than asked for, a query is settled once it has met them all.
        k = min(k, max(n, 1))
        if n <= FEW_POINTS:
            side = 2.0
    results = []
    # Each level's unsettled queries are checkpointed, so the plan of the next
    # level starts from stored rows instead of repeating every earlier level.
    pending = q if side >= 2.0 else q.checkpoint()
    levels = 0
    while True:
        last = side >= 2.0
        qc = _with_cell(pending, side, "_q", "_qlat", "_qlon")
        pc = _spread(_with_cell(p, side, "_q", "_plat", "_plon"), "_q")
        cand = qc.join(pc, [*keys, "_qcx", "_qcy", "_qcz"]).withColumn(
            "km", haversine_km("_qlat", "_qlon", "_plat", "_plon", radius)
        )
        w = Window.partitionBy(*query_id).orderBy(F.round("km", 6), "_pid")
        ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
        if last:
            results.append(ranked.select(*query_id, "rank", F.col("_pid").alias(point_id), "km"))
            break
        limit = covered_km(side, radius) - 1e-3
        settled_ids = ranked.filter(F.col("rank") == k).filter(F.col("km") <= limit).select(*query_id)
        settled = ranked.join(settled_ids, query_id, "left_semi").select(*query_id, "rank", F.col("_pid").alias(point_id), "km")
        settled = settled.checkpoint()
        results.append(settled)
        pending = pending.join(settled.select(*query_id), query_id, "left_anti").checkpoint()
        remaining = pending.count()
        levels += 1
        if remaining == 0:
            break
        side *= growth
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def complete(cols: list[str]):
    """True when every column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def donor_sites(panel: DataFrame, sites: DataFrame, measures: list[str]) -> DataFrame:
    """Located sites with at least one panel row complete in ``measures``."""
    ok = panel.filter(complete(measures)).select("site_code").distinct()
    return sites.join(ok, "site_code", "left_semi").withColumnRenamed("site_code", "donor_site")


def nearest_site(panel: DataFrame, sites: DataFrame, measures: list[str]) -> DataFrame:
    """For every located site, the nearest donor site (itself when it is one)."""
    donors = donor_sites(panel, sites, measures)
    nn = k_nearest(sites, donors, 1, ["site_code"], "donor_site", base_km=SITE_CELL_KM)
    return nn.select("site_code", F.col("donor_site").alias("nearest_site"), "km")


def k_nearest_sites(panel: DataFrame, sites: DataFrame, measures: list[str], k: int = 5) -> DataFrame:
    """For every located site, its ``k`` nearest donor sites ranked by distance."""
    donors = donor_sites(panel, sites, measures)
    return k_nearest(sites, donors, k, ["site_code"], "donor_site", base_km=SITE_CELL_KM).select("site_code", "rank", "donor_site", "km")


def nearest_on_day(rows: DataFrame, donors: DataFrame, sites: DataFrame, blocks: tuple[int, ...] = DONOR_BLOCKS,
                   others_only: bool = False) -> DataFrame:
    """For each of ``rows`` (site_code, date), the nearest site with a row in
    ``donors`` (donor_site, date) on that date: ``donor_site`` and ``km``.

    Each site's nearest donors are ranked once and tried in widening ``blocks``.
    Most rows find theirs there; those that are left meet every donor of their
    day, which is fast because days on which near donors are missing have few.
    Rows without a donor that day are absent. With ``others_only`` a site cannot
    be its own donor."""
    loc = sites.select("site_code", "lat", "lon")
    checkpoint_root(rows.sparkSession)
    donors = donors.checkpoint()
    points = donors.select("donor_site").distinct().join(loc.withColumnRenamed("site_code", "donor_site"), "donor_site").checkpoint()
    pending = rows.select("site_code", "date").join(loc.select("site_code"), "site_code", "left_semi").checkpoint()
    asking = loc.join(pending.select("site_code").distinct(), "site_code", "left_semi")
    ranks = k_nearest(asking, points, max(blocks), ["site_code"], "donor_site", base_km=SITE_CELL_KM)
    if others_only:
        ranks = ranks.filter("donor_site <> site_code")
    ranks = ranks.checkpoint()
    found, seen = [], 0
    for width in sorted(blocks):
        block = ranks.filter((F.col("rank") > seen) & (F.col("rank") <= width))
        best = pending.join(block, "site_code").join(donors, ["donor_site", "date"]).groupBy("site_code", "date").agg(
            F.min_by(F.struct("donor_site", "km"), "rank").alias("_b")
        ).select("site_code", "date", "_b.donor_site", "_b.km").checkpoint()
        found.append(best)
        pending = pending.join(best, ["site_code", "date"], "left_anti").checkpoint()
        seen = width
    if not pending.isEmpty():
        there = donors.join(points.withColumnsRenamed({"lat": "_plat", "lon": "_plon"}), "donor_site")
        met = pending.join(loc, "site_code").join(there, "date").withColumn("km", haversine_km("lat", "lon", "_plat", "_plon"))
        if others_only:
            met = met.filter("donor_site <> site_code")
        found.append(met.groupBy("site_code", "date").agg(
            F.min_by(F.struct("donor_site", "km"), F.struct(F.round("km", 6), "donor_site")).alias("_b")
        ).select("site_code", "date", "_b.donor_site", "_b.km").checkpoint())
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _fill(panel: DataFrame, donor_rows: DataFrame, measures: list[str], fill: list[str], extra: list[str]) -> DataFrame:
    """Left-join chosen donor rows (site_code, date, donor_site, d_<m>...) and
    fill only the NULL cells of ``fill``."""
    joined = panel.join(donor_rows, ["site_code", "date"], "left")
    cols = []
    for m in measures:
        cols.append(F.coalesce(F.col(m), F.col(f"d_{m}")).alias(m) if m in fill else F.col(m))
    return joined.select("site_code", "date", *extra, *cols)


def impute_knn_same_day(panel: DataFrame, sites: DataFrame, measures: list[str], k: int = 5, rows: DataFrame | None = None) -> DataFrame:
    """Fill the NULL measures of a row from the first of the site's ``k``
    nearest donor sites that has a complete row on the same date.

    With ``rows``, a part of the panel, only those are filled and returned; all of the panel donates.

    The ranked candidates are joined to complete rows on (donor, date), and
    the lowest rank wins: each row joins at most ``k`` candidates."""
    ranks = k_nearest_sites(panel, sites, measures, k)
    full = complete(measures)
    rows = panel if rows is None else rows
    needy = rows.filter(~full).select("site_code", "date")
    donors = panel.filter(full).select(F.col("site_code").alias("donor_site"), "date", *[F.col(m).alias(f"d_{m}") for m in measures])
    tried = needy.join(ranks.select("site_code", "rank", "donor_site"), "site_code").join(donors, ["donor_site", "date"])
    best = tried.groupBy("site_code", "date").agg(
        F.min_by(F.struct("donor_site", *[f"d_{m}" for m in measures]), "rank").alias("_b")
    ).select("site_code", "date", F.col("_b.donor_site").alias("donor_site"), *[F.col(f"_b.d_{m}").alias(f"d_{m}") for m in measures])
    return _fill(rows, best, measures, measures, ["donor_site"])


def impute_nearest_unbounded(panel: DataFrame, sites: DataFrame, measures: list[str], fill: list[str], rows: DataFrame | None = None) -> DataFrame:
    """Fill NULLs among ``fill`` from the nearest site, at any distance, whose
    row on the same date has all of ``fill``.

    Complete rows donate; the nearest one of each date is found by ``nearest_on_day``.
    With ``rows``, a part of the panel, only those are filled and returned."""
    full = complete(fill)
    rows = panel if rows is None else rows
    donors = panel.filter(full).select(F.col("site_code").alias("donor_site"), "date")
    nn = nearest_on_day(rows.filter(~full), donors, sites)
    vals = panel.filter(full).select(F.col("site_code").alias("donor_site"), "date", *[F.col(m).alias(f"d_{m}") for m in fill])
    best = nn.select("site_code", "date", "donor_site").join(vals, ["donor_site", "date"])
    return _fill(rows, best, measures, fill, ["donor_site"])


def impute_nearest_any_day(panel: DataFrame, sites: DataFrame, measures: list[str], fill: list[str]) -> DataFrame:
    """Fill NULLs among ``fill`` from the nearest donor site's earliest row
    complete in ``fill``, whatever its date."""
    full = complete(fill)
    donors = donor_sites(panel, sites, fill)
    nn = k_nearest(sites, donors, 1, ["site_code"], "donor_site", base_km=SITE_CELL_KM)
    first = panel.filter(full).groupBy(F.col("site_code").alias("donor_site")).agg(
        F.min_by(F.struct("date", *fill), "date").alias("_r")
    ).select("donor_site", F.col("_r.date").alias("donor_date"), *[F.col(f"_r.{m}").alias(f"d_{m}") for m in fill])
    per_site = nn.select("site_code", "donor_site").join(first, "donor_site")
    needy = panel.filter(~full).select("site_code", "date")
    chosen = needy.join(per_site, "site_code")
    return _fill(panel, chosen, measures, fill, ["donor_site", "donor_date"])


def neighbour_pairs(points: DataFrame, id_cols: list[str], radius_km: float, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """All ordered pairs (a, b) of points within ``radius_km``, a point paired
    with itself included. Cells one radius wide keep candidates local."""
    side = 2 * math.sin(radius_km / radius / 2)
    a = _with_cell(points.select(*[F.col(c).alias(f"a_{c}") for c in id_cols], F.col("lat").alias("_alat"), F.col("lon").alias("_alon")),
                   side, "_c", "_alat", "_alon")
    b = _spread(_with_cell(points.select(*[F.col(c).alias(f"b_{c}") for c in id_cols], F.col("lat").alias("_blat"), F.col("lon").alias("_blon")),
                           side, "_c", "_blat", "_blon"), "_c")
    pairs = a.join(b, ["_ccx", "_ccy", "_ccz"]).withColumn("km", haversine_km("_alat", "_alon", "_blat", "_blon", radius))
    return pairs.filter(F.col("km") <= radius_km).drop("_ccx", "_ccy", "_ccz")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components by alternating large-star and small-star steps
    (Kiveris et al., 2014). ``edges`` has comparable ``src`` and ``dst``
    columns; the result maps every vertex on an edge to the smallest vertex
    of its component as (``v``, ``root``). Rounds go on until every vertex
    points to its root, and each is checkpointed."""
    e = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).filter(
        F.col("hi") != F.col("lo")
    ).distinct()
    checkpoint_root(edges.sparkSession)
    e = e.checkpoint()
    while True:
        # Large star: link every larger neighbour to the smallest of the neighbourhood.
        both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
        large = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        # Small star: link a vertex and its smaller neighbours to the smallest of them.
        m2 = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(m2, "hi").select(F.col("lo").alias("x"), "m", "hi")
        small = small.select(F.col("x").alias("a"), "m").unionByName(large.join(m2, "hi").select(F.col("hi").alias("a"), "m"))
        nxt = small.filter(F.col("a") != F.col("m")).select(F.col("a").alias("hi"), F.col("m").alias("lo")).distinct().checkpoint()
        # Converged when every edge points from a vertex to a root.
        stars = nxt.join(nxt.select(F.col("hi").alias("lo")), "lo", "left_semi").isEmpty()
        single = nxt.groupBy("hi").count().filter(F.col("count") > 1).isEmpty()
        e = nxt
        if stars and single:
            break
    roots = e.select(F.col("lo").alias("v"), F.col("lo").alias("root")).distinct()
    return e.select(F.col("hi").alias("v"), F.col("lo").alias("root")).unionByName(roots)


def dbscan(points: DataFrame, eps_km: float = 5.0, min_weight: float = 20.0, weight: str = "weight") -> DataFrame:
    """Density clustering of weighted points (``lat``, ``lon``, ``weight``).

    A point's neighbours are the points within ``eps_km``, itself included;
    it is core when their weights reach ``min_weight``. Clusters are the
    connected groups of core points, numbered 0, 1, ... by their smallest
    (lat, lon); a non-core point next to a core point is a border point of the
    lowest-numbered adjacent cluster; the rest is noise (-1)."""
    pts = points.select("lat", "lon", weight).withColumn("pt", F.struct("lat", "lon"))
    pairs = neighbour_pairs(pts.select("pt", "lat", "lon"), ["pt"], eps_km)
    w = pts.select(F.col("pt").alias("b_pt"), F.col(weight).alias("_w"))
    dens = pairs.join(w, "b_pt").groupBy("a_pt").agg(F.sum("_w").alias("_dens"))
    core = dens.filter(F.col("_dens") >= min_weight).select(F.col("a_pt").alias("pt"))
    core_edges = pairs.join(core.select(F.col("pt").alias("a_pt")), "a_pt", "left_semi").join(
        core.select(F.col("pt").alias("b_pt")), "b_pt", "left_semi"
    ).select(F.col("a_pt").alias("src"), F.col("b_pt").alias("dst"))
    comp = connected_components(core_edges)
    core_root = core.join(comp.select(F.col("v").alias("pt"), "root"), "pt", "left").select(
        "pt", F.coalesce("root", "pt").alias("root")
    )
    # Clusters are few; numbering them orders the cluster roots only.
    numbers = core_root.select("root").distinct().withColumn(
        "cluster", (F.row_number().over(Window.orderBy("root")) - 1).cast("int")
    )
    core_cluster = core_root.join(numbers, "root").select("pt", "cluster")
    border = pairs.join(core_cluster.select(F.col("pt").alias("b_pt"), "cluster"), "b_pt").groupBy("a_pt").agg(
        F.min("cluster").alias("bcluster")
    )
    out = pts.join(core_cluster, "pt", "left").join(border.select(F.col("a_pt").alias("pt"), "bcluster"), "pt", "left")
    role = F.when(F.col("cluster").isNotNull(), "core").when(F.col("bcluster").isNotNull(), "border").otherwise("noise")
    return out.select(
        "lat", "lon", F.col(weight).cast("long").alias("weight"), role.alias("role"),
        F.coalesce("cluster", "bcluster", F.lit(-1)).cast("int").alias("cluster"),
    )
