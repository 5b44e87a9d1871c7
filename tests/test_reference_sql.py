"""Queries compared with their DuckDB reference SQL over the sf0.01 tables."""

import decimal
import math
import os

import duckdb
import pytest

from tickhouse.jobs import reports

TABLES = ["stock_history", "symbols", "company_profile", "symbol_extracts", "profile_extracts"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows(values):
    """Rows with decimals as floats, sorted on their non-float values."""
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=_sort_key)


def _sort_key(t):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in t)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def test_null_counts_match_duckdb(spark, sf001):
    con = duck(sf001)
    out = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"]) for r in reports.null_counts(spark, sf001).collect()}
    for t in TABLES:
        cols = [c[0] for c in con.execute(f"DESCRIBE {t}").fetchall()]
        total = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        for c in cols:
            nulls = con.execute(f'SELECT count(*) FROM {t} WHERE "{c}" IS NULL').fetchone()[0]
            assert out[(t, c)] == (total, nulls)
    assert not math.isnan(len(out))
