"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

RAW_TABLES = [
    "plays", "catalog_tracks", "chart_songs", "track_meta", "artist_snapshots",
    "subscription_events", "watch_terms",
]


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _instant(v: dt.datetime) -> str:
    # DuckDB hands dates to pandas as midnight timestamps; render both the same way.
    if v.time() == dt.time(0):
        return v.date().isoformat()
    return v.isoformat()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return _instant(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _instant(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame, columns) -> Counter:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_rows(sql, folder)
    assert list(want.columns) == list(got.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got, got.columns), _rows(want, got.columns)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
