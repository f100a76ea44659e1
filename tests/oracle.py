"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["tick_lines", "trip_records", "visit_records", "purchase_records", "staff_records",
          "staff_exclusions", "text_lines", "place_names", "person_places", "message_feed",
          "number_feed", "dart_points"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        sset, dset = list(srows), list(drows)
        only_s = [r for r in sset if r not in dset][:5]
        only_d = [r for r in dset if r not in sset][:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} sql rows; only spark: {only_s}; only sql: {only_d}")
    return len(srows)
