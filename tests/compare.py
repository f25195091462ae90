"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = ("post_records", "comment_records", "dump_lines", "dump_archives", "community_snapshot")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    rows = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    return df.columns, rows


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = []
    for r in cur.fetchall():
        out = []
        for v in r:
            if isinstance(v, dt.datetime):
                out.append(_norm(v))
            else:
                out.append(_norm(v))
        rows.append(tuple(out))
    return names, rows


def assert_same(df: DataFrame, sql: str, data_dir: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        assert s_rows == d_rows, "row order or content differs"
        return
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"rows differ ({len(s_rows)} spark vs {len(d_rows)} duckdb); "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
