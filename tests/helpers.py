"""Comparison helpers for the tests: Spark results against DuckDB SQL stating the expected rows."""

import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def rows_of(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql, table_dir, extra_views=None):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', hive_partitioning=false)")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql, table_dir):
    got = rows_of(df)
    want = duck_rows(sql, table_dir)
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"spark-only {sum(only_got.values())} rows e.g. {list(only_got)[:3]}; "
        f"sql-only {sum(only_want.values())} rows e.g. {list(only_want)[:3]}"
    )
