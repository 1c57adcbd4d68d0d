"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("screenings", "socio_status", "invite_calls", "invite_roster")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, f"{round(v, 9):.9f}")
    if isinstance(v, int):
        return (3, f"{float(v):.9f}")
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str):
    """The Spark result and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}; missing {missing}; extra {extra}"
        )
