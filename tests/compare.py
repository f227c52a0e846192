"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("exposures", "milestones", "user_properties", "metric_specs")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, round(value, 6))
    if isinstance(value, (int,)):
        return (1, float(value))
    if isinstance(value, dt.datetime):
        return (1, value.isoformat())
    return (1, str(value))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    actual.sort(key=lambda row: tuple(_canon(v) for v in row))
    expected.sort(key=lambda row: tuple(_canon(v) for v in row))
    for a_row, e_row in zip(actual, expected):
        for name, a, e in zip(names, a_row, e_row):
            assert _close(a, e, rel, abs_tol), f"{name}: {a!r} != {e!r} in {a_row} vs {e_row}"
