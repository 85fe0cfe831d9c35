"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["business", "tips", "checkins", "inspections", "violation_codes", "state_gdp",
          "state_census", "sentiment_words", "stop_words", "tip_log", "inspection_log", "tip_feed"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, dt.datetime) and v.time() != dt.time():
        return ("d", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", str(v)[:10])
    if hasattr(v, "tolist"):
        return ("l", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return ("f", float(f"{float(v):.9g}"))
    except ImportError:
        pass
    return ("s", str(v))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when equal as multisets (floats to 9 significant digits), else a
    short description of the difference."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_duck(con, sql)
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: spark={sc} duck={dc}"
    a = Counter(tuple(_norm(v) for v in r) for r in sr)
    b = Counter(tuple(_norm(v) for v in r) for r in dr)
    if a == b:
        return None
    only_a = list((a - b).elements())[:max_show]
    only_b = list((b - a).elements())[:max_show]
    return (f"rows differ: spark={sum(a.values())} duck={sum(b.values())}\n"
            f"  only spark: {only_a}\n  only duck: {only_b}")
