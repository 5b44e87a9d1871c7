"""The replayed incremental fact against a plain-Python simulation of the same runs."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tickhouse.jobs import incremental as inc_jobs

EIGHT = Decimal("0.00000001")
VALUATIONS = ["beta", "mktcap", "lastdiv", "range", "dcf", "dcfdiff"]
MEASURES = ["open", "high", "low", "close", "volume", "adjclose"]


def q8(x):
    return None if x is None else x.quantize(EIGHT, rounding=ROUND_HALF_UP)


def date_key(d):
    return d.year * 10000 + d.month * 100 + d.day


def mean(values):
    vals = [v for v in values if v is not None]
    return q8(sum(vals) / Decimal(len(vals))) if vals else None


def simulate(folder):
    bars = pq.read_table(os.path.join(folder, "stock_history.parquet")).to_pylist()
    profiles = pq.read_table(os.path.join(folder, "profile_extracts.parquet")).to_pylist()
    runs = sorted({p["extracted_at"] for p in profiles})
    fact = {}
    mark = 0
    for t in runs:
        vals = {}
        for p in profiles:
            if p["extracted_at"] == t and p["symbol"] is not None:
                vals.setdefault(p["symbol"], set()).add(tuple(p[c] for c in VALUATIONS))
        if any(len(v) > 1 for v in vals.values()):
            continue  # the run fails at its fact step
        read_from, write_from = max(mark - 178, 0), max(mark - 89, 0)
        staged = {}
        for b in bars:
            if b["ingested_at"] <= t and b["symbol"] is not None and b["date"] is not None and date_key(b["date"]) >= read_from:
                row = staged.setdefault((b["symbol"], date_key(b["date"])), {c: None for c in MEASURES})
                for c in MEASURES:
                    if b[c] is not None and (row[c] is None or b[c] > row[c]):
                        row[c] = b[c]
        by_symbol = {}
        for (s, k), row in staged.items():
            by_symbol.setdefault(s, []).append((k, row))
        for s, series in by_symbol.items():
            series.sort()
            closes = [r["close"] for _, r in series]
            v = next(iter(vals[s])) if s in vals else (None,) * 6
            for i, (k, row) in enumerate(series):
                if k < write_from:
                    continue
                prev = closes[i - 1] if i else None
                c = closes[i]
                change = q8(c - prev) if (c is not None and prev is not None) else None
                pct = Decimal(0) if not prev else (q8(Decimal(100) * (c - prev) / prev) if c is not None else None)
                new = {
                    "company_id": s if s in vals else None, **{m: row[m] for m in MEASURES},
                    "daily_change": change, "daily_change_pct": pct,
                    "moving_avg_7_day": mean(closes[max(0, i - 6): i + 1]),
                    "moving_avg_30_day": mean(closes[max(0, i - 29): i + 1]),
                    "moving_avg_90_day": mean(closes[max(0, i - 89): i + 1]),
                    **dict(zip(VALUATIONS, v)),
                }
                old = fact.get((s, k))
                if old is None or any(old[c] != new[c] for c in new if c != "load_time"):
                    new["load_time"] = t
                    fact[(s, k)] = new
        mark = max([mark] + [k for _, k in fact])
    return fact


def test_replayed_fact_matches_simulation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = simulate(folder)
    got = {(r["symbol"], r["date_key"]): r.asDict() for r in inc_jobs.load_fact_incremental(spark, folder).collect()}
    assert set(got) == set(want)
    columns = [c for c in next(iter(want.values()))]
    bad = [(k, c, got[k][c], want[k][c]) for k in want for c in columns if got[k][c] != want[k][c]]
    assert not bad[:5], bad[:5]
    ids = [r["fact_id"] for r in got.values()]
    assert len(set(ids)) == len(ids)


TRACKED = [("company_name", "companyname"), ("industry", "industry"), ("website", "website"),
           ("description", "description"), ("ceo", "ceo"), ("sector", "sector")]
LIMITS = {"symbol": 16, "company_name": 512, "industry": 64, "website": 64, "description": 2048, "ceo": 64, "sector": 64}


def simulate_dimensions(folder):
    profiles = pq.read_table(os.path.join(folder, "profile_extracts.parquet")).to_pylist()
    symbols = pq.read_table(os.path.join(folder, "symbol_extracts.parquet")).to_pylist()
    bars = pq.read_table(os.path.join(folder, "stock_history.parquet")).to_pylist()
    runs = sorted({p["extracted_at"] for p in profiles})
    company, symbol_rows, calendar = [], [], {}
    for t in runs:
        src = [p for p in profiles if p["extracted_at"] == t and p["symbol"] is not None]
        for row in company:
            if row["is_current"] and any(
                p["symbol"] == row["symbol"] and any(p[s] != row[d] for d, s in TRACKED) for p in src
            ):
                row["is_current"], row["end_date"] = False, t
        current = {r["symbol"] for r in company if r["is_current"]}
        for tup in {(p["symbol"], *[p[s] for _, s in TRACKED]) for p in src}:
            new = dict(zip(["symbol"] + [d for d, _ in TRACKED], tup))
            if new["symbol"] in current or any(v is not None and len(v) > LIMITS[k] for k, v in new.items()):
                continue
            company.append({"company_id": new["symbol"], **new, "is_current": True, "effective_date": t, "end_date": None})
        ssrc = {(s["symbol"], s["name"], s["exchange"]) for s in symbols if s["extracted_at"] == t and s["symbol"] is not None}
        ssrc = {r for r in ssrc if not ((r[1] and len(r[1]) > 256) or (r[2] and len(r[2]) > 64))}
        known = {r[0] for r in symbol_rows}
        per = {}
        for r in ssrc:
            per.setdefault(r[0], []).append(r)
        if any(sym in known and len(rows) > 1 for sym, rows in per.items()):
            per = {}  # an ambiguous merge changes nothing
        for sym, rows in per.items():
            if sym not in known:
                symbol_rows.extend(list(r) for r in rows)
            else:
                for r in symbol_rows:
                    if r[0] == sym:
                        r[1], r[2] = rows[0][1], rows[0][2]
        mark = max(calendar, default=0)
        for b in bars:
            if b["ingested_at"] <= t and b["date"] is not None and date_key(b["date"]) > mark:
                calendar[date_key(b["date"])] = b["date"]
    return company, symbol_rows, calendar


def _canon(values):
    return sorted(tuple((v is None, str(v)) for v in r) for r in values)


def test_replayed_dimensions_match_simulation(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        if not os.path.isdir(folder):
            continue
        company, symbol_rows, calendar = simulate_dimensions(folder)
        columns = ["company_id", "symbol", "company_name", "industry", "website", "description", "ceo", "sector",
                   "is_current", "effective_date", "end_date"]
        got_company = [tuple(r[c] for c in columns) for r in inc_jobs.load_dim_company_scd2(spark, folder).collect()]
        assert _canon(got_company) == _canon(tuple(r[c] for c in columns) for r in company), name
        got_symbols = [tuple(r) for r in inc_jobs.upsert_dim_symbol(spark, folder).collect()]
        assert _canon(got_symbols) == _canon(tuple(r) for r in symbol_rows), name
        got_dates = {r["date_key"]: r["full_date"] for r in inc_jobs.load_dim_date_observed(spark, folder).collect()}
        assert got_dates == calendar, name
