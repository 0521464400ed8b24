"""Result comparison helpers: Spark rows against DuckDB rows as normalized multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("airports", "aircraft", "passengers", "flights", "bookings", "bookings_v2", "passenger_updates",
          "booking_text")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):  # numpy scalars
        return norm(v.item())
    return v


def norm_row(row) -> tuple:
    out = []
    for v in row:
        n = norm(v)
        if isinstance(n, Decimal):
            n = float(n) if n != n.to_integral_value() else int(n)
            n = round(n, 9) if isinstance(n, float) else n
        out.append(n)
    return tuple(out)


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def diff(spark_rows, duck_rows) -> tuple[list, list]:
    a = Counter(norm_row(r) for r in spark_rows)
    b = Counter(norm_row(r) for r in duck_rows)
    return list((a - b).elements()), list((b - a).elements())
