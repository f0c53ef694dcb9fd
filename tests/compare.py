"""Comparison of a Spark result with an independent DuckDB query."""

from __future__ import annotations

import math
import os

from conftest import duckdb_views


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df_rows, columns, digits):
    out = []
    for r in df_rows:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=repr)


def assert_matches_sql(spark_df, sql: str, data_dir: str, digits: int = 6):
    """Same columns, same multiset of rows (floats rounded to ``digits``)."""
    con = duckdb_views(data_dir)
    rel = con.sql(sql)
    expected_cols = rel.columns
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    expected = [dict(zip(expected_cols, t)) for t in rel.fetchall()]
    got = [r.asDict() for r in spark_df.collect()]
    a, b = rows_of(got, expected_cols, digits), rows_of(expected, expected_cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]


def sql_file(module_file: str, name: str) -> str:
    with open(os.path.join(os.path.dirname(module_file), name)) as fh:
        return fh.read()
