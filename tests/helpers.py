"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_bag(got_rows, exp_rows):
    g, e = bag(got_rows), bag(exp_rows)
    if g != e:
        extra = list((g - e).items())[:5]
        missing = list((e - g).items())[:5]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(e.values())} expected;\n"
                             f"extra: {extra}\nmissing: {missing}")
