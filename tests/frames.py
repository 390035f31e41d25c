"""Helpers for comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from clinicflow.schema import TABLES


def canon(value):
    """A comparable form: numbers to 6 decimals, nested rows and lists recursively."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        q = decimal.Decimal(str(value)).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        return str(q.normalize()) if q != 0 else "0"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, canon(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def duck(data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, compared as multisets of rows
    over the Spark column order. Empty when they agree."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
        return problems
    a = Counter(tuple(canon(v) for v in r) for r in s_rows)
    b = Counter(tuple(canon(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    if only_spark or only_sql:
        problems.append(f"rows: spark {len(s_rows)} sql {len(d_rows)}; "
                        f"only in spark {len(only_spark)}, only in sql {len(only_sql)}")
        problems += [f"  spark: {r}" for r in sorted(only_spark, key=str)[:limit]]
        problems += [f"  sql:   {r}" for r in sorted(only_sql, key=str)[:limit]]
    return problems
