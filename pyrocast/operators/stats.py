"""Column statistics: exact and approximate quantiles, imputation, scaling,
histograms, kernel densities, missing-value profiles and descriptions.

Exact quantiles never gather a column in one task. Approximate quantiles first
give a narrow range of values around each wanted rank; one pass counts the
values below it, another reduces those inside to distinct (value, count) pairs,
which also defuses a value that fills a third of the column; only these pairs
are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import nan_to_null


def long_values(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "v") -> DataFrame:
    """Unpivot ``columns`` into (name, value) pairs of doubles, NULL and NaN dropped."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("n"), nan_to_null(F.col(c).cast("double")).alias("x")) for c in columns]))
    return df.select(pairs.alias("_p")).select(F.col("_p.n").alias(name), F.col("_p.x").alias(value)).filter(
        F.col(value).isNotNull()
    )


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> dict:
    """Exact quantiles with linear interpolation at position ``q * (n - 1)`` of
    the sorted non-null values (NaN excluded), for every column and q.

    Returns ``{(column, q): value}``, with ``None`` for a column without values.
    """
    cells = [f"v{i}" for i in range(len(columns))]
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(v) for c, v in zip(columns, cells)]).persist()
    try:
        # The approximate ranks are off by 1 / accuracy at most.
        cuts = [min(max(q + side * 4 / accuracy, 0.0), 1.0) for q in probs for side in (-1, 1)]
        near = values.agg(*[F.count(v).alias(f"n{v}") for v in cells], *[F.percentile_approx(v, cuts, accuracy).alias(v) for v in cells]).first()
        result: dict = {(c, q): None for c in columns for q in probs}
        # Of each wanted quantile: its column's cells, its position and the range of values around it.
        open_ = {(c, q): (v, q * (near[f"n{v}"] - 1), *(near[v][2 * j: 2 * j + 2] if near[f"n{v}"] >= accuracy else (-math.inf, math.inf)))
                 for c, v in zip(columns, cells) if near[f"n{v}"] for j, q in enumerate(probs)}
        while open_:
            found = _ranked_between(values, list(open_.values()))
            missed = {}
            for i, (key, (v, position, _, _)) in enumerate(open_.items()):
                low, high = found.get((i, math.floor(position))), found.get((i, math.ceil(position)))
                if low is None or high is None:
                    missed[key] = (v, position, -math.inf, math.inf)
                else:
                    result[key] = low if low == high else low + (high - low) * (position - math.floor(position))
            open_ = missed
        return result
    finally:
        values.unpersist()


def _ranked_between(values: DataFrame, targets: list[tuple]) -> dict[tuple[int, int], float]:
    """The values at the two ranks around each target's position, by (target, rank), where its range holds them.

    A target is (column, position, lowest value, highest value)."""
    below = values.agg(*[F.count_if(F.col(v) < F.lit(low)).alias(f"t{i}") for i, (v, _, low, _) in enumerate(targets)]).first()
    inside = F.array_compact(F.array(*[F.when(F.col(v).between(low, high), F.struct(F.lit(i).alias("i"), F.col(v).alias("v")))
                                       for i, (v, _, low, high) in enumerate(targets)]))
    counts = values.select(F.explode(inside).alias("_t")).groupBy("_t.i", "_t.v").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranks = [F.array(*[F.lit(r - below[f"t{i}"]) for r in sorted({math.floor(at), math.ceil(at)})]) for i, (_, at, _, _) in enumerate(targets)]
    wanted = F.explode(F.get(F.array(*ranks), F.col("i"))).alias("r")
    hits = counts.withColumn("upto", upto).select("*", wanted).filter((F.col("upto") - F.col("n") <= F.col("r")) & (F.col("r") < F.col("upto")))
    return {(h["i"], h["r"] + below[f"t{h['i']}"]): h["v"] for h in hits.collect()}


def median_impute(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL cells take the exact median of their column; other cells are kept."""
    med = exact_quantiles(df, columns, [0.5])
    return df.select(*[
        F.coalesce(F.col(c), F.lit(med[(c, 0.5)]).cast("double")).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def scale_parameters(df: DataFrame, columns: list[str]) -> dict:
    """Mean and population standard deviation of each column (1 when it is 0)."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = {}
    for c in columns:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if s is None or s == 0 else s)
    return out


def standard_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each non-null cell becomes (x - mean) / sd; NULL stays NULL."""
    p = scale_parameters(df, columns)
    return df.select(*[
        ((F.col(c) - F.lit(p[c][0])) / F.lit(p[c][1])).alias(c) if c in columns else F.col(c) for c in df.columns
    ])


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles (rank error at most ``rank_error * n``) with the
    exact count of values, one row per column."""
    accuracy = max(10000, int(math.ceil(1.0 / rank_error)))
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c))
        aggs += [F.count(v).alias(f"n_{c}"), F.percentile_approx(v, probs, accuracy).alias(f"q_{c}")]
    # One aggregation for all measures; its single row is then turned into one row per measure.
    row = df.agg(*aggs)
    names = [f"p{int(round(q * 100)):02d}" for q in probs]
    each = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"n_{c}").cast("long").alias("count"), *[F.get(F.col(f"q_{c}"), i).alias(nm) for i, nm in enumerate(names)])
        for c in columns
    ]))
    return row.select(each.alias("_m")).select("_m.*")


def equal_width_histogram(long_df: DataFrame, bins: int = 50, variable: str = "variable", value: str = "v") -> DataFrame:
    """``bins`` equal-width bins over [min, max] of each variable ([v - 0.5,
    v + 0.5] when all values are v). Bin b covers [lo, hi); the last bin also
    holds the maximum. Empty bins are listed with 0 rows. Variables are few, so
    their ranges are broadcast."""
    mm = long_df.groupBy(variable).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    mm = mm.select(
        variable,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    b = F.least(F.floor((F.col(value) - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))) + 1, F.lit(bins)).cast("int")
    counts = long_df.join(F.broadcast(mm), variable).groupBy(variable, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = mm.select(variable, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return grid.join(counts, [variable, "bin"], "left").select(
        variable, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("_lo") + F.col("bin") * width).alias("hi"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def gaussian_kde(long_df: DataFrame, points: int = 200, variable: str = "variable", value: str = "v") -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to
    max, bandwidth ``s * m ** (-1/5)`` (Scott's rule, sample deviation).

    Values are reduced to distinct (value, count) pairs first; each pair then
    contributes to every grid point, which keeps the work proportional to the
    number of distinct values, not rows. A variable with s = 0 gives no rows."""
    st = long_df.groupBy(variable).agg(
        F.count(F.lit(1)).alias("_m"), F.stddev_samp(value).alias("_s"), F.min(value).alias("_mn"), F.max(value).alias("_mx")
    ).filter(F.col("_s") > 0)
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_m").cast("double"), F.lit(-0.2)))
    vc = long_df.groupBy(variable, value).agg(F.count(F.lit(1)).alias("_c"))
    x = F.col("_mn") + (F.col("point") - 1) * (F.col("_mx") - F.col("_mn")) / (points - 1)
    expanded = vc.join(F.broadcast(st), variable).select(
        variable, value, "_c", "_m", "_h", "_mn", "_mx", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    ).withColumn("x", x)
    kern = F.col("_c") * F.exp(-F.pow(F.col("x") - F.col(value), 2) / (2 * F.col("_h") * F.col("_h")))
    dens = expanded.groupBy(variable, "point").agg(
        F.first("x").alias("x"), F.sum(kern).alias("_k"), F.first("_m").alias("_m"), F.first("_h").alias("_h")
    )
    return dens.select(
        variable, F.col("point").cast("int").alias("point"), "x",
        (F.col("_k") / (F.col("_m") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Missing cells per column (NaN counts as missing in doubles, empty text
    does not), the percentage of rows, and a grand-total row ``(all)``."""
    types = dict(df.dtypes)

    def missing(c: str):
        cc = F.col(f"`{c}`")
        if types[c] in ("double", "float"):
            return F.count_if(cc.isNull() | F.isnan(cc))
        return F.count_if(cc.isNull())

    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]))
    per_col = row.select("_rows", stack.alias("_s")).select(
        F.col("_s.position").cast("int").alias("position"), F.col("_s.column_name").alias("column_name"),
        F.col("_rows").alias("row_count"), F.col("_s.null_count").cast("long").alias("null_count"),
    ).withColumn("null_pct", F.when(F.col("row_count") > 0, 100.0 * F.col("null_count") / F.col("row_count")))
    total = row.select(
        F.lit(0).alias("position"), F.lit("(all)").alias("column_name"), F.col("_rows").alias("row_count"),
        sum((F.col(f"_n{i}") for i in range(len(df.columns))), F.lit(0)).cast("long").alias("null_count"),
        F.lit(None).cast("double").alias("null_pct"),
    )
    return per_col.unionByName(total)


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def describe_all(df: DataFrame) -> DataFrame:
    """Numbers: count, mean, sample deviation, min, quartiles, max. Text:
    count, distinct values, most frequent value (ties: smallest) and its
    frequency. Timestamps and other types are left out."""
    spark = df.sparkSession
    num = [c for c, t in df.dtypes if t in NUMERIC_TYPES or t.startswith("decimal")]
    txt = [c for c, t in df.dtypes if t == "string"]
    schema = ("column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, "
              "p75 double, max double, distinct bigint, top string, freq bigint")
    parts = []
    if num:
        lv = long_values(df, num)
        basic = lv.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"), F.max("v").alias("max"),
        )
        q = exact_quantiles(df, num, [0.25, 0.5, 0.75])
        qdf = spark.createDataFrame([(c, q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)]) for c in num],
                                    "column_name string, p25 double, p50 double, p75 double")
        names = spark.createDataFrame([(c,) for c in num], "column_name string")
        nums = names.join(basic, "column_name", "left").join(qdf, "column_name", "left").select(
            "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max",
            F.lit(None).cast("long").alias("distinct"), F.lit(None).cast("string").alias("top"), F.lit(None).cast("long").alias("freq"),
        )
        parts.append(nums)
    if txt:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).alias("x")) for c in txt]))
        lt = df.select(pairs.alias("_p")).select(F.col("_p.n").alias("column_name"), F.col("_p.x").alias("s")).filter(F.col("s").isNotNull())
        vc = lt.groupBy("column_name", "s").agg(F.count(F.lit(1)).alias("c"))
        agg = vc.groupBy("column_name").agg(
            F.sum("c").alias("count"), F.count(F.lit(1)).alias("distinct"),
            F.min_by("s", F.struct((-F.col("c")).alias("nc"), F.col("s").alias("s"))).alias("top"),
            F.max("c").alias("freq"),
        )
        names = spark.createDataFrame([(c,) for c in txt], "column_name string")
        texts = names.join(agg, "column_name", "left").select(
            "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
            F.col("distinct").cast("long").alias("distinct"), "top", F.col("freq").cast("long").alias("freq"),
        )
        parts.append(texts)
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
