"""Helpers comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import duckdb

from sharescope.schemas import TABLE_NAMES


def duck_rows(snapshot_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{snapshot_dir}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(_norm(v) for v in r) for r in con.sql(f"SELECT {cols} FROM ({sql})").fetchall()]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(df, snapshot_dir: str, sql: str, columns: list[str] | None = None):
    columns = columns or df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(duck_rows(snapshot_dir, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
