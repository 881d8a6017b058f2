"""Survival targets and estimators.

Durations are whole days, so every estimator first reduces its rows to one
row per distinct duration (a few thousand over two decades). Only those
tables, never the rows, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import bin_index
from pyrocast.session import checkpoint_root

HORIZONS = [7, 30, 60, 90, 180]


def survival_frame(labels: DataFrame, site: str = "site_code", date: str = "date") -> DataFrame:
    """The simplest target: censored rows get duration 0 (and so carry no
    weight in a Cox fit); see ``survival_frame_censored`` for proper censoring."""
    return labels.select(
        site, date,
        (F.col("event_observed") == 1).alias("event"),
        F.coalesce(F.col("days_to_event"), F.lit(0)).cast("int").alias("duration"),
    )


def survival_frame_censored(labels: DataFrame, site: str = "site_code", date: str = "date") -> DataFrame:
    """Rows after the site's last fire are censored at its last observed day."""
    last = F.max(date).over(Window.partitionBy(site))
    return labels.select(
        site, date,
        F.col("days_to_event").isNotNull().alias("event"),
        F.coalesce(F.col("days_to_event"), F.datediff(last, F.col(date))).cast("int").alias("duration"),
    )


def risk_set_table(target: DataFrame, weight: str | None = None) -> DataFrame:
    """Per distinct duration: events, rows and (optionally) the summed weight.

    ``at_risk`` and ``w_at_risk`` sum over durations >= t. The table has one
    row per distinct duration, so its single ordered window is small."""
    w = F.col(weight) if weight else F.lit(1.0)
    per_t = target.groupBy("duration").agg(
        F.sum(F.col("event").cast("long")).alias("events"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(w).alias("w"),
    )
    down = Window.orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per_t.select(
        F.col("duration").alias("t"), "events",
        F.sum("rows").over(down).alias("at_risk"),
        F.sum("w").over(down).alias("w_at_risk"),
    )


def baseline_cum_hazard(target: DataFrame, margin: str | None = None) -> DataFrame:
    """Breslow baseline cumulative hazard and survival at each event time.

    With no margin every weight is 1 and this is the Nelson-Aalen estimate.
    With a margin column the risk set is weighted by ``exp(margin)``."""
    df = target if margin is None else target.withColumn("_hr", F.exp(F.col(margin)))
    rs = risk_set_table(df, None if margin is None else "_hr").filter(F.col("events") > 0)
    up = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    h = F.sum(F.col("events") / F.col("w_at_risk")).over(up)
    return rs.select(
        F.col("t").cast("int").alias("t"), "events", "at_risk", h.alias("cum_hazard")
    ).withColumn("survival", F.exp(-F.col("cum_hazard")))


def horizon_hazard(spark: SparkSession, hazard: DataFrame, horizons: list[int] = HORIZONS) -> DataFrame:
    """Backward as-of lookup: the cumulative hazard at the latest event time not
    after each horizon, 0 before the first event time."""
    hz = spark.createDataFrame([(h,) for h in horizons], "horizon int")
    joined = hz.join(hazard.select("t", "cum_hazard"), F.col("t") <= F.col("horizon"), "left")
    return joined.groupBy("horizon").agg(F.coalesce(F.max_by("cum_hazard", "t"), F.lit(0.0)).alias("cum_hazard"))


def horizon_probabilities(spark: SparkSession, hazard: DataFrame, horizons: list[int] = HORIZONS) -> DataFrame:
    """P(fire within h days) = 1 - exp(-H0(h)) for a hazard ratio of one."""
    return horizon_hazard(spark, hazard, horizons).withColumn(
        "probability", -F.expm1(-F.col("cum_hazard"))
    ).select("horizon", "cum_hazard", "probability")


def concordance_index(scored: DataFrame, risk: str = "risk", duration: str = "duration", event: str = "event",
                      buckets: int = 1024) -> DataFrame:
    """Harrell's C with its pair counts, without an all-pairs join.

    A pair (i, j) is comparable when i is an event and ``key_j > key_i`` with
    ``key = 2 * duration + (1 - event)``. Every such pair differs first at one
    bit ``b`` of the key, with ``i`` having the bit clear and ``j`` set; so for
    each bit the rows are grouped by the key's higher bits and concordant pairs
    are counted by a running sum over risk. Rows are first reduced to
    (key, risk) counts, and each group is further split into risk ranges, so
    neither a popular risk value nor the top bits put the work in one task.
    """
    base = scored.filter(F.col(risk).isNotNull()).select(
        (F.col(duration).cast("long") * 2 + (1 - F.col(event).cast("long"))).alias("key"),
        F.col(event).cast("boolean").alias("ev"),
        F.col(risk).cast("double").alias("risk"),
    )
    checkpoint_root(scored.sparkSession)
    cells = base.groupBy("key", "risk").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum(F.col("ev").cast("long")).alias("n_ev")
    ).checkpoint()
    spark = scored.sparkSession
    max_key = cells.agg(F.max("key")).first()[0]
    if max_key is None:
        return spark.createDataFrame([(0, 0, 0, 0, None)],
                                     "comparable bigint, concordant bigint, discordant bigint, tied bigint, c_index double")
    bits = max(1, int(max_key).bit_length())
    qs = [i / buckets for i in range(1, buckets)]
    bounds = cells.agg(F.percentile_approx("risk", qs, 10000)).first()[0] or []
    bounds = sorted(set(float(b) for b in bounds))
    # The search over all bounds is long code: store its result instead of repeating it inside the aggregations.
    cells = cells.withColumn("bucket", bin_index("risk", bounds)).checkpoint()
    per_bit = cells.select(
        "risk", "bucket", "n_all", "n_ev", "key", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("b")
    ).select(
        "b", "risk", "bucket",
        F.expr("shiftright(key, b + 1)").alias("prefix"),
        # j side: rows with the bit set; i side: events with the bit clear.
        F.when(F.expr("shiftright(key, b) & 1") == 1, F.col("n_all")).otherwise(0).alias("nj"),
        F.when(F.expr("shiftright(key, b) & 1") == 0, F.col("n_ev")).otherwise(0).alias("ni"),
    )
    grid = per_bit.groupBy("b", "prefix", "bucket", "risk").agg(F.sum("nj").alias("nj"), F.sum("ni").alias("ni"))
    grid = grid.filter((F.col("nj") > 0) | (F.col("ni") > 0))
    # j rows with a lower risk inside the same risk range ...
    inner = Window.partitionBy("b", "prefix", "bucket").orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)
    # ... plus all j rows of lower risk ranges.
    ranges = grid.groupBy("b", "prefix", "bucket").agg(F.sum("nj").alias("nj_bucket"))
    below = Window.partitionBy("b", "prefix").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("nj_below", F.coalesce(F.sum("nj_bucket").over(below), F.lit(0)))
    totals = ranges.groupBy("b", "prefix").agg(F.sum("nj_bucket").alias("nj_group"))
    g = grid.withColumn("nj_lower", F.coalesce(F.sum("nj").over(inner), F.lit(0)))
    g = g.join(ranges.select("b", "prefix", "bucket", "nj_below"), ["b", "prefix", "bucket"])
    g = g.join(totals, ["b", "prefix"])
    agg = g.agg(
        F.sum(F.col("ni") * F.col("nj_group")).alias("comparable"),
        F.sum(F.col("ni") * (F.col("nj_lower") + F.col("nj_below"))).alias("concordant"),
        F.sum(F.col("ni") * F.col("nj")).alias("tied"),
    )
    out = agg.select(
        F.coalesce("comparable", F.lit(0)).cast("long").alias("comparable"),
        F.coalesce("concordant", F.lit(0)).cast("long").alias("concordant"),
        (F.coalesce("comparable", F.lit(0)) - F.coalesce("concordant", F.lit(0)) - F.coalesce("tied", F.lit(0))).cast("long").alias("discordant"),
        F.coalesce("tied", F.lit(0)).cast("long").alias("tied"),
    ).withColumn(
        "c_index",
        F.when(F.col("comparable") > 0, (F.col("concordant") + 0.5 * F.col("tied")) / F.col("comparable")),
    )
    return out.select("comparable", "concordant", "discordant", "tied", "c_index")


def cox_ph_fit(target: DataFrame, covariate: str, max_iter: int = 50, tol: float = 1e-10) -> dict:
    """Linear Cox model with one covariate by Newton's method on the Breslow
    partial likelihood.

    Each step is one distributed aggregation by duration of ``exp(b x)``,
    ``x exp(b x)`` and ``x^2 exp(b x)``; the risk-set sums over that small
    table and the scalar update run on the driver. The covariate is centred
    first, which leaves the coefficient and the likelihood unchanged. Raises
    RuntimeError if ``max_iter`` steps do not bring the step below ``tol``."""
    data = target.filter(F.col(covariate).isNotNull()).select(
        F.col("duration").cast("long").alias("t"), F.col("event").cast("int").alias("e"), F.col(covariate).cast("double").alias("x")
    )
    # Rows with equal (t, e, x) contribute identically: keep their count.
    cells = data.groupBy("t", "e", "x").agg(F.count(F.lit(1)).alias("n")).persist()
    stats = cells.agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("e")).alias("events"),
                      (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean")).first()
    rows, events, mean = int(stats["rows"] or 0), int(stats["events"] or 0), stats["mean"]
    if rows == 0 or events == 0:
        cells.unpersist()
        return {"coef": None, "se": None, "log_likelihood": None, "rows": rows, "events": events}

    def moments(beta: float):
        xc = F.col("x") - F.lit(mean)
        ex = F.exp(F.lit(beta) * xc) * F.col("n")
        tab = cells.groupBy("t").agg(
            F.sum(ex).alias("s0"), F.sum(ex * xc).alias("s1"), F.sum(ex * xc * xc).alias("s2"),
            F.sum(F.col("n") * F.col("e")).alias("d"), F.sum(F.col("n") * F.col("e") * xc).alias("dx"),
        ).orderBy(F.col("t").desc()).toPandas()
        s0 = np.cumsum(tab["s0"].to_numpy())
        s1 = np.cumsum(tab["s1"].to_numpy())
        s2 = np.cumsum(tab["s2"].to_numpy())
        d = tab["d"].to_numpy().astype(float)
        dx = tab["dx"].to_numpy()
        m = d > 0
        ll = float(beta * dx[m].sum() - (d[m] * np.log(s0[m])).sum())
        grad = float(dx[m].sum() - (d[m] * s1[m] / s0[m]).sum())
        hess = float(-(d[m] * (s2[m] / s0[m] - (s1[m] / s0[m]) ** 2)).sum())
        return ll, grad, hess

    beta = 0.0
    ll, grad, hess = moments(beta)
    for _ in range(max_iter):
        if hess >= 0:
            break
        step = -grad / hess
        new_beta = beta + step
        new_ll, new_grad, new_hess = moments(new_beta)
        halvings = 0
        while new_ll < ll - 1e-12 * max(1.0, abs(ll)) and halvings < 30:
            step /= 2
            new_beta = beta + step
            new_ll, new_grad, new_hess = moments(new_beta)
            halvings += 1
        beta, ll, grad, hess = new_beta, new_ll, new_grad, new_hess
        if abs(step) < tol:
            break
    else:
        cells.unpersist()
        raise RuntimeError(f"the Cox model did not converge in {max_iter} steps")
    cells.unpersist()
    se = 1.0 / math.sqrt(-hess) if hess < 0 else None
    return {"coef": beta, "se": se, "log_likelihood": ll, "rows": rows, "events": events}


def linear_margin(coefficients: dict[str, float]) -> Column:
    """The log hazard ratio of a linear Cox model."""
    return F.aggregate(F.array(*[F.col(c) * F.lit(b) for c, b in coefficients.items()] or [F.lit(0.0)]), F.lit(0.0), lambda a, b: a + b)


def linear_cox_fit(target: DataFrame, covariates: list[str], max_iter: int = 50, tol: float = 1e-9) -> dict:
    """Linear Cox model with many covariates by Newton's method on the Breslow
    partial likelihood, without penalty.

    A step needs two passes over the rows. The first sums ``exp(bx)`` and
    ``x exp(bx)`` by duration; sums over the risk sets follow from that small
    table. The second adds up the weighted products of the covariates, each row
    weighted by ``exp(bx)`` and the hazard met during its time at risk. Rows need
    all covariates; constant ones are left out. Where covariates depend on each
    other, the shortest step is taken. Raises RuntimeError without convergence."""
    spread = target.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(covariates)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(covariates)]).first()
    names = [c for i, c in enumerate(covariates) if spread[f"lo{i}"] is not None and spread[f"lo{i}"] < spread[f"hi{i}"]]
    checkpoint_root(target.sparkSession)
    data = target.select(F.col("duration").cast("long").alias("t"), F.col("event").cast("double").alias("e"),
                         F.array(*[F.col(c).cast("double") for c in names]).alias("x")).checkpoint()
    k = len(names)

    def rows_of(pdf: pd.DataFrame) -> np.ndarray:
        return np.array(pdf["x"].tolist(), float).reshape(len(pdf), k)

    def by_duration(beta: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                x = rows_of(pdf)
                w = np.exp(x @ beta)
                cells = np.column_stack([w, x * w[:, None], pdf["e"], x * pdf["e"].to_numpy()[:, None]])
                out = pd.DataFrame(cells).groupby(pdf["t"].to_numpy()).sum()
                yield pd.DataFrame({"t": np.repeat(out.index, out.shape[1]), "i": np.tile(np.arange(out.shape[1]), len(out)), "v": out.to_numpy().ravel()})
        parts = data.mapInPandas(sums, "t bigint, i int, v double").groupBy("t", "i").agg(F.sum("v").alias("v")).toPandas()
        return parts.pivot(index="t", columns="i", values="v").to_numpy()[::-1]

    def products(beta: np.ndarray, times: np.ndarray, hazard: np.ndarray) -> np.ndarray:
        def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((k, k))
            for pdf in batches:
                x = rows_of(pdf)
                met = np.searchsorted(times, pdf["t"].to_numpy(), side="right")
                total += x.T @ (x * (np.exp(x @ beta) * np.append(0.0, hazard)[met])[:, None])
            yield pd.DataFrame({"i": np.arange(k * k), "v": total.ravel()})
        parts = data.mapInPandas(gram, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")
        return parts["v"].to_numpy().reshape(k, k)

    def moments(beta: np.ndarray):
        table = by_duration(beta)
        risk = np.cumsum(table[:, :k + 1], axis=0)
        events, covariate_sum = table[:, k + 1], table[:, k + 2:].sum(axis=0)
        return risk, events, float(beta @ covariate_sum - (events[events > 0] * np.log(risk[events > 0, 0])).sum()), covariate_sum

    beta = np.zeros(k)
    if k == 0 or data.filter("e > 0").isEmpty():
        return {"coefficients": dict.fromkeys(names, 0.0), "log_likelihood": None}
    times = np.sort(data.select("t").distinct().toPandas()["t"].to_numpy())
    risk, events, likelihood, covariate_sum = moments(beta)
    for _ in range(max_iter):
        mean = risk[:, 1:] / risk[:, :1]
        gradient = covariate_sum - (events[:, None] * mean).sum(axis=0)
        hazard = np.cumsum((events / risk[:, 0])[::-1])
        information = products(beta, times, hazard) - (mean * events[:, None]).T @ mean
        step = np.linalg.lstsq(information, gradient, rcond=1e-10)[0]
        while True:
            risk, events, new, covariate_sum = moments(beta + step)
            if new >= likelihood - 1e-9 * abs(likelihood) or np.abs(step).max() < tol:
                break
            step = step / 2
        beta, likelihood = beta + step, new
        if np.abs(step).max() < tol:
            return {"coefficients": dict(zip(names, map(float, beta))), "log_likelihood": likelihood}
    raise RuntimeError(f"the Cox model did not converge in {max_iter} steps")
