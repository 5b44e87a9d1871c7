"""What successive runs changed in one series of bars and in its trailing means.

A later run sees the bars of the run before, some of them corrected, and new ones of any date. The series is kept once
and brought from run to run, so nothing is repeated for the runs that saw it.
"""

from __future__ import annotations

from decimal import localcontext

import numpy as np
import pandas as pd

#: Decimal places of the values, and of their means.
VALUE_PLACES, MEAN_PLACES = 8, 2


def _units(values: pd.Series) -> np.ndarray:
    """Decimals as whole units of their last place, NULL as 0; as Python's integers if sums of them could leave 64 bits."""
    with localcontext(prec=60):
        units = [0 if v is None else int(v * 10**VALUE_PLACES) for v in values]
    return np.array(units, dtype="int64" if max(map(abs, units)) * 4 * len(units) < 2**63 else object)


def trailing_means(values: np.ndarray, filled: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Means of the filled values over each place and up to ``rows - 1`` before it, in units of their last place and rounded half away
    from zero; and whether there is one."""
    sums, counts = (np.concatenate([np.zeros(rows, x.dtype), np.cumsum(x)]) for x in (values, filled))
    s, n = sums[rows:] - sums[:-rows], counts[rows:] - counts[:-rows]
    unit = np.maximum(n, 1) * 10 ** (VALUE_PLACES - MEAN_PLACES)
    means = (2 * abs(s) + unit) // (2 * unit)
    return np.where(s < 0, -means, means), n > 0


def count_changes(states: pd.DataFrame, runs: pd.DataFrame, sizes: tuple[int, ...]) -> pd.DataFrame:
    """Per run: ``bars``, and how many of them were ``added``, ``rekeyed`` or ``restated`` since the run before.

    ``states`` has a ``day`` and ``value`` for each state of a bar and the number of the run it ``starts`` at; ``runs`` the numbers of the runs
    that hold the series, with its ``key`` in each. After a run without the series all bars count as added.
    """
    columns = ["run", "bars", "added", "rekeyed", "restated"]
    if states.empty or runs.empty:
        return pd.DataFrame({c: np.zeros(0, "int64") for c in columns})
    states, runs = states.sort_values("starts"), runs.sort_values("run")
    days, place = np.unique(states["day"].to_numpy(), return_inverse=True)
    units, known = _units(states["value"]), states["value"].notna().to_numpy().astype("int64")
    held, values, filled = np.zeros(len(days), bool), np.zeros(len(days), units.dtype), np.zeros(len(days), "int64")
    means = {n: (np.zeros(len(days), units.dtype), np.zeros(len(days), bool)) for n in sizes}
    log, seen, last_run, last_key = [], 0, None, None
    for run, key, until in zip(runs["run"], runs["key"], np.searchsorted(states["starts"].to_numpy(), runs["run"].to_numpy(), "right")):
        new, stayed = place[seen:until], held & (run - 1 == last_run)
        held[new], values[new], filled[new] = True, units[seen:until], known[seen:until]
        restated = np.zeros(len(days), bool)
        restated[new] = True
        # Means before the first change stay as they are; those after it need some bars before them.
        rows = np.flatnonzero(held)
        first = np.searchsorted(rows, new.min()) if len(new) else len(rows)
        warm = min(first, max(sizes))
        near, later = rows[first - warm :], rows[first:]
        for n, before in means.items():
            for old, now in zip(before, trailing_means(values[near], filled[near], n)):
                restated[later] |= old[later] != now[warm:]
                old[later] = now[warm:]
        log.append((run, held.sum(), (held & ~stayed).sum(), stayed.sum() * (key != last_key), (stayed & restated).sum()))
        seen, last_run, last_key = until, run, key
    return pd.DataFrame(log, columns=columns)
