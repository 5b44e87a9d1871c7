"""Report queries checked against brute-force versions over the test tables."""

import datetime as dt
import os

import duckdb
import pytest

from tickhouse.functions.dates import HOLIDAYS
from tickhouse.jobs import incremental as inc_jobs
from tickhouse.jobs import reports

FOLDERS = ["sf0.01", "odd"]


def date_key(d):
    return d.year * 10000 + d.month * 100 + d.day


def con(folder):
    c = duckdb.connect()
    for t in ["stock_history", "symbols", "company_profile", "symbol_extracts", "profile_extracts"]:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return c


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder absent")
    return path


def test_trading_day_gaps_brute_force(spark, folder):
    c = con(folder)
    spans = c.execute(
        "SELECT symbol, min(date), max(date) FROM stock_history WHERE symbol IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2049-12-31' GROUP BY symbol"
    ).fetchall()
    have = set(c.execute("SELECT DISTINCT symbol, date FROM stock_history WHERE symbol IS NOT NULL AND date IS NOT NULL").fetchall())
    holidays = {dt.date.fromisoformat(h) for h in HOLIDAYS}
    want = set()
    for symbol, lo, hi in spans:
        d = lo
        while d <= hi:
            if d.weekday() < 5 and d not in holidays and (symbol, d) not in have:
                want.add((symbol, d))
            d += dt.timedelta(days=1)
    got = {(r["symbol"], r["date"]) for r in reports.trading_day_gaps(spark, folder).collect()}
    assert got == want


def test_duplicate_bar_conflicts_brute_force(spark, folder):
    rows = con(folder).execute(
        "SELECT symbol, date, open, high, low, close, volume, adjclose, ingested_at FROM stock_history WHERE symbol IS NOT NULL AND date IS NOT NULL"
    ).fetchall()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    want = {}
    for key, g in groups.items():
        if len(g) < 2:
            continue
        measures = [tuple(x[2:8]) for x in g]
        maxima = tuple(max((m[i] for m in measures if m[i] is not None), default=None) for i in range(6))
        last = max(x[8] for x in g)
        latest = [x[5] for x in g if x[8] == last and x[5] is not None]
        want[key] = (len(g), len(set(measures)), maxima[3], max(latest) if latest else None, maxima not in set(measures))
    got = {
        (r["symbol"], r["date"]): (r["deliveries"], r["versions"], r["max_close"], r["latest_close"], r["mixed"])
        for r in reports.duplicate_bar_conflicts(spark, folder).collect()
    }
    assert got == want


def test_approx_distinct_symbols_within_five_percent(spark, folder):
    exact = dict(con(folder).execute(
        "SELECT date, count(DISTINCT symbol) FROM stock_history WHERE date IS NOT NULL GROUP BY date"
    ).fetchall())
    got = {r["date"]: r["approx_symbols"] for r in reports.approx_distinct_symbols_per_date(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_bound(spark, folder):
    values = con(folder).execute(
        """WITH s AS (SELECT symbol, date, max(open) o, max(close) c FROM stock_history GROUP BY symbol, date)
           SELECT date, (c - o)::DOUBLE / o::DOUBLE FROM s
           WHERE symbol IS NOT NULL AND date IS NOT NULL AND o > 0 AND c IS NOT NULL"""
    ).fetchall()
    per_date = {}
    for d, v in values:
        per_date.setdefault(d, []).append(v)
    out = reports.approx_intraday_return_quantiles(spark, folder).collect()
    assert len(out) == len(per_date)
    for r in out:
        vals = sorted(per_date[r["date"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) <= 1e-12]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r["date"], q)


def test_lookback_bounds_and_arrivals_brute_force(spark, folder):
    c = con(folder)
    runs = [r[0] for r in c.execute("SELECT DISTINCT extracted_at FROM profile_extracts ORDER BY 1").fetchall()]
    bars = c.execute("SELECT symbol, date, ingested_at FROM stock_history").fetchall()
    want_bounds, want_arrived = [], []
    prev = None
    for t in runs:
        seen_prev = [b for b in bars if prev is not None and b[2] <= prev and b[0] is not None and b[1] is not None]
        mark = max((date_key(b[1]) for b in seen_prev), default=0)
        rf, wf = max(mark - 178, 0), max(mark - 89, 0)
        seen = {(b[0], b[1]) for b in bars if b[2] <= t and b[0] is not None and b[1] is not None}
        want_bounds.append((t, mark, rf, wf, sum(date_key(d) >= rf for _, d in seen), sum(date_key(d) >= wf for _, d in seen)))
        arrived = [b for b in bars if (prev is None or b[2] > prev) and b[2] <= t]
        prev_keys = {(b[0], b[1]) for b in seen_prev}
        late = sum(1 for b in arrived if b[1] is not None and prev is not None and date_key(b[1]) <= mark) if seen_prev else 0
        new = {(b[0], b[1]) for b in arrived if b[0] is not None and b[1] is not None} - prev_keys
        want_arrived.append((t, len(arrived), sum(1 for b in arrived if b[0] is None or b[1] is None), late, len(new)))
        prev = t
    got_bounds = [tuple(r) for r in inc_jobs.lookback_bounds(spark, folder).collect()]
    got_arrived = [tuple(r) for r in inc_jobs.bars_arrived_per_run(spark, folder).collect()]
    assert got_bounds == want_bounds
    assert got_arrived == want_arrived
