"""Helpers that read the test tables and compare results row by row."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("video_hits", "video_catalog", "filter_rules", "network_archive", "pacing_goals")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names, coerce_float=False)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    if len(pdf) == 0:
        return out
    for rec in pdf[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    recs = [tuple(r) for r in df.collect()]
    return rows_of(pd.DataFrame.from_records(recs, columns=df.columns, coerce_float=False),
                   df.columns)


def assert_same_rows(spark_df, duck_pdf, rel=1e-9):
    cols = spark_df.columns
    missing = [c for c in cols if c not in duck_pdf.columns]
    assert not missing, missing
    left = spark_rows(spark_df)
    right = rows_of(duck_pdf, cols)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
