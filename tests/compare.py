"""Result comparison of a Spark job and a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("feed_messages", "readings_history", "history_csv_lines", "sink_documents")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables registered as views, UTC clock."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalised_rows(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalised_rows(rel.fetchall())


def _one_step_apart(x: tuple, y: tuple) -> bool:
    return len(x) == len(y) and all(
        abs(u - v) < 1.5e-6 if isinstance(u, float) and isinstance(v, float) else u == v for u, v in zip(x, y))


def diff(spark_result: list[tuple], duck_result: list[tuple], limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    if spark_result == duck_result:
        return ""
    from collections import Counter

    a, b = Counter(spark_result), Counter(duck_result)
    only_a = sorted((a - b).elements(), key=_key)
    only_b = sorted((b - a).elements(), key=_key)
    # Equal values may lie on both sides of a rounding step.
    if len(only_a) == len(only_b) and all(map(_one_step_apart, only_a, only_b)):
        return ""
    only_a, only_b = only_a[:limit], only_b[:limit]
    return (f"spark {len(spark_result)} rows, duckdb {len(duck_result)} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
