"""Per-site window features of the panel: labels, counters, streaks, totals and
moving averages.

All frames count rows, not days. Every window is partitioned by the site and
ordered by the date, so a whole family of features shares one shuffle and one
sort. A site's panel has at most one row per day, which bounds a window
partition by the length of the record, however hot the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.columns import round_half_even


def _w(site: str, date: str):
    return Window.partitionBy(site).orderBy(date)


def days_until_next_event(panel: DataFrame, site: str = "site_code", date: str = "date", event: str = "event") -> DataFrame:
    """``days_to_event``: calendar days to the site's next fire day (0 on a fire
    day, NULL after the last); ``event_observed`` and ``is_event`` flags.

    The next fire date is a running minimum over a descending frame, which is
    linear, unlike a frame that runs to the end of the partition."""
    back = Window.partitionBy(site).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, 0)
    nxt = F.min(F.when(F.col(event) == 1, F.col(date))).over(back)
    days = F.datediff(nxt, F.col(date))
    return panel.withColumn("is_event", F.col(event) == 1).withColumn("days_to_event", days).withColumn(
        "event_observed", F.col("days_to_event").isNotNull().cast("int")
    )


def inter_event_counter(panel: DataFrame, site: str = "site_code", date: str = "date", event: str = "event") -> DataFrame:
    """``rows_since_event``: rows since the latest fire-day row (0 on one). NULL
    before the first fire day and on and after the last (so it never runs past
    the last fire); plus ``ln(1 + n)`` and ``n * n``."""
    w = _w(site, date)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    rn = F.row_number().over(w)
    df = panel.withColumn("_rn", rn)
    last = F.max(F.when(F.col(event) == 1, F.col("_rn"))).over(run)
    seen = F.sum(F.col(event)).over(run)
    total = F.sum(F.col(event)).over(Window.partitionBy(site))
    n = F.when((seen >= 1) & (seen < total), (F.col("_rn") - last).cast("int"))
    df = df.withColumn("rows_since_event", n).drop("_rn")
    return df.withColumn("rows_since_event_log", F.log1p(F.col("rows_since_event").cast("double"))).withColumn(
        "rows_since_event_sq", F.col("rows_since_event").cast("long") * F.col("rows_since_event").cast("long")
    )


def causal_event_features(panel: DataFrame, site: str = "site_code", date: str = "date", event: str = "event") -> DataFrame:
    """Fire-history features that only look at earlier rows: rows since the
    previous fire day (counting on past the last one) and fire days so far in
    the row's year and month, this row excluded."""
    w = _w(site, date)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = panel.withColumn("_rn", F.row_number().over(w))
    prev = F.max(F.when(F.col(event) == 1, F.col("_rn"))).over(before)
    yw = Window.partitionBy(site, F.year(date)).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    mw = Window.partitionBy(site, F.year(date), F.month(date)).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("rows_since_prev_event", (F.col("_rn") - prev).cast("int"))
        .withColumn("events_before_year", F.coalesce(F.sum(event).over(yw), F.lit(0)).cast("long"))
        .withColumn("events_before_month", F.coalesce(F.sum(event).over(mw), F.lit(0)).cast("long"))
        .drop("_rn")
    )


def period_event_totals(panel: DataFrame, site: str = "site_code", date: str = "date", event: str = "event") -> DataFrame:
    """The site's fire days in the row's calendar year and month, later days included."""
    df = panel.withColumn("year", F.year(date)).withColumn("month", F.month(date))
    return df.withColumn(
        "events_in_year", F.sum(event).over(Window.partitionBy(site, "year")).cast("long")
    ).withColumn("events_in_month", F.sum(event).over(Window.partitionBy(site, "year", "month")).cast("long"))


def streak(panel: DataFrame, value: str, predicate: Column, out: str, site: str = "site_code", date: str = "date") -> DataFrame:
    """Run length of rows where ``predicate`` holds. A row where it fails
    resets the count to 0; a row with a NULL ``value`` gives NULL and is
    skipped, neither counting nor resetting.

    Gaps and islands without a second shuffle: the streak is the running
    count of true rows minus that count at the latest false row."""
    run = _w(site, date).rowsBetween(Window.unboundedPreceding, 0)
    known = F.col(value).isNotNull()
    hit = F.when(known & predicate, 1).otherwise(0)
    miss = known & ~predicate
    df = panel.withColumn("_hits", F.sum(hit).over(run))
    reset = F.coalesce(F.max(F.when(miss, F.col("_hits"))).over(run), F.lit(0))
    res = F.when(known, F.when(predicate, F.col("_hits") - reset).otherwise(F.lit(0))).cast("long")
    return df.withColumn(out, res).drop("_hits")


def dry_streak(panel: DataFrame, rain: str = "rr", **kw) -> DataFrame:
    """Consecutive rows without rain (``rr == 0``)."""
    return streak(panel, rain, F.col(rain) == 0, "dry_streak", **kw)


def hot_streak(panel: DataFrame, tmax: str = "tx", threshold: float = 30.0, **kw) -> DataFrame:
    """Consecutive rows with ``tx`` strictly above the threshold."""
    return streak(panel, tmax, F.col(tmax) > threshold, "hot_streak", **kw)


def trailing_mean(panel: DataFrame, value: str = "etpgrille", rows: int = 7, out: str = "etp_grid_mean7",
                  site: str = "site_code", date: str = "date") -> DataFrame:
    """Mean of the non-null values over the row and its ``rows - 1`` predecessors."""
    return panel.withColumn(out, F.avg(value).over(_w(site, date).rowsBetween(-(rows - 1), 0)))


def trailing_means(panel: DataFrame, measures: list[str], widths: list[int], site: str = "site_code", date: str = "date",
                   places: int = 6) -> DataFrame:
    """``<measure>_past<width>``: the mean of the non-null values over the row
    and its ``width - 1`` predecessors, from running sums, so the cost does not
    grow with the width. Rounding hides the sums' last digits."""
    w = _w(site, date)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    df, helpers = panel, []
    for m in measures:
        total, known = f"_{m}_total", f"_{m}_known"
        df = df.withColumn(total, F.sum(F.coalesce(F.col(m), F.lit(0.0))).over(run)).withColumn(known, F.count(m).over(run))
        helpers += [total, known]
        for wd in widths:
            n = F.col(known) - F.coalesce(F.lag(known, wd).over(w), F.lit(0))
            value = (F.col(total) - F.coalesce(F.lag(total, wd).over(w), F.lit(0.0))) / F.when(n > 0, n)
            df = df.withColumn(f"{m}_past{wd}", F.round(value, places))
    return df.drop(*helpers)


def centered_moving_average(df: DataFrame, value: str, width: int, out: str,
                            site: str = "site_code", date: str = "date", places: int = 2) -> DataFrame:
    """Centred mean over ``width`` rows, ends padded with the edge values.

    Any NULL in the padded frame gives NULL. The frame sum comes from running
    sums read back with ``lead``/``lag``, so the cost per row does not grow
    with the width. The mean is rounded half to even on the binary value."""
    return moving_averages(df, [value], [width], site, date, places, names={(value, width): out})


def moving_averages(df: DataFrame, measures: list[str], widths: list[int], site: str, date: str,
                    places: int = 2, names: dict | None = None) -> DataFrame:
    """``<measure>_ma<width>`` for every measure and width (see
    ``centered_moving_average``). The running sums, counts and edge values of
    a measure are computed once and shared by all its widths."""
    for wd in widths:
        if wd % 2 == 0 or wd < 1:
            raise ValueError("width must be an odd positive number")
    names = names or {}
    w = _w(site, date)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(site)
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.withColumn("_i", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(whole))
    helpers = ["_i", "_n"]
    for m in measures:
        v = F.col(m)
        cs, cn, tot, totn, first, last = (f"_{m}_{k}" for k in ("cs", "cn", "tot", "totn", "first", "last"))
        df = (
            df.withColumn(cs, F.sum(F.coalesce(v, F.lit(0.0))).over(run))
            .withColumn(cn, F.sum(v.isNull().cast("int")).over(run))
            .withColumn(tot, F.sum(F.coalesce(v, F.lit(0.0))).over(whole))
            .withColumn(totn, F.sum(v.isNull().cast("int")).over(whole))
            .withColumn(first, F.first(v).over(full))
            .withColumn(last, F.last(v).over(full))
        )
        helpers += [cs, cn, tot, totn, first, last]
        for wd in widths:
            h = wd // 2
            s_ = F.coalesce(F.lead(cs, h).over(w), F.col(tot)) - F.coalesce(F.lag(cs, h + 1).over(w), F.lit(0.0))
            n_ = F.coalesce(F.lead(cn, h).over(w), F.col(totn)) - F.coalesce(F.lag(cn, h + 1).over(w), F.lit(0))
            pad_lo = F.greatest(F.lit(0), F.lit(h + 1) - F.col("_i"))
            pad_hi = F.greatest(F.lit(0), F.col("_i") + F.lit(h) - F.col("_n"))
            total = (s_ + F.when(pad_lo > 0, pad_lo * F.col(first)).otherwise(F.lit(0.0))
                     + F.when(pad_hi > 0, pad_hi * F.col(last)).otherwise(F.lit(0.0)))
            ok = (n_ == 0) & ((pad_lo == 0) | F.col(first).isNotNull()) & ((pad_hi == 0) | F.col(last).isNotNull())
            df = df.withColumn(names.get((m, wd), f"{m}_ma{wd}"), F.when(ok, round_half_even(total / F.lit(float(wd)), places)))
    return df.drop(*helpers)
