"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, dict)) and pd.isna(x)) else x) for x in rec))
    return out


def _key(t):
    return tuple((0, "") if x is None else (1, str(x)) for x in t)


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    a = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    b = sorted(rows_of(duck_df, cols), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    bad = []
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    bad.append((c, x, y))
            elif u != v:
                bad.append((c, x, y))
        if len(bad) > 5:
            break
    assert not bad, bad[:5]
