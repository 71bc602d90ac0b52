import datetime
import decimal
import math

import duckdb

TABLES = ("order_items", "order_export", "product_catalog")


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, round(x, 4)))
        elif isinstance(x, (datetime.date, datetime.datetime)):
            out.append((1, x.isoformat()))
        else:
            out.append((1, x))
    return tuple(out)


def close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= abs_tol + rel * max(abs(a), abs(b))
    return a == b


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(got, expected, columns=None, **tol):
    got = sorted(got, key=_key)
    expected = sorted(expected, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        assert all(close(a, b, **tol) for a, b in zip(g, e)), f"{columns}: {g} != {e}"


def assert_matches_sql(df, con, sql, **tol):
    res = con.sql(sql)
    assert df.columns == res.columns
    assert_same_rows(rows_of(df), [tuple(_norm(x) for x in r) for r in res.fetchall()], df.columns, **tol)
