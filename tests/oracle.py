"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("parking_tickets", "ticket_csv_lines", "history_docs", "patrol_observations", "drone_messages")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return sort_rows(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck(tables_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sort_rows(tuple(norm(x) for x in row) for row in cur.fetchall())


def assert_same(df, sql: str, tables_dir: str) -> int:
    cols, expected = duck_rows(sql, tables_dir)
    assert cols == df.columns, (cols, df.columns)
    got = spark_rows(df)
    if got != expected:
        gs, es = set(got), set(expected)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in result: "
            f"{sorted(gs - es, key=str)[:4]}; only expected: {sorted(es - gs, key=str)[:4]}"
        )
    return len(got)
