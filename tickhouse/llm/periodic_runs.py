"""Periodic runs of words: phrases that a text repeats again and again without a break.

A run with period ``q`` holds a block of words that occurs again ``q`` words later. Blocks of every
power-of-two size are therefore looked up in the words that follow them, at distances that suit the
size. All distances are tried at once: the sum of squared differences between a block and every
place of a window is a convolution, computed exactly with number-theoretic transforms. Where the sum is
zero, the distance is a seed, and comparing words from there to both sides gives the whole run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime that is one more than 3 * 2**18, so that transforms of 3 * 2**k numbers exist, and a primitive root of it.
PRIME, ROOT = 786433, 10

#: Most words of a block that are convolved; the extension compares the rest.
BLOCK_WORDS = 16

#: Windows transformed at once, and words of short texts searched together.
WINDOWS, GROUP_WORDS = 4096, 1 << 17

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers modulo the prime, between minus and plus half of it, in place: sums of products stay exact."""
    times = x * (1 / PRIME)
    np.rint(times, out=times)
    times *= PRIME
    x -= times
    return x


@lru_cache(maxsize=None)
def _transforms(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices that transform a block of ``size``, transform a window of three sizes, and turn products back into places."""
    n = 3 * size
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    powers = _reduced(np.array([pow(root, e, PRIME) for e in range(n)], "float64"))
    exponent = np.outer(np.arange(n), np.arange(n)) % n
    back = powers[-exponent % n]
    return back[:size], powers[exponent], _reduced(back[:, : 2 * size] * pow(n, -1, PRIME))


def seeds(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` words occur again: block starts, ascending, and distances from ``2 * size - 1`` to ``4 * size - 2``.

    Of blocks over :data:`BLOCK_WORDS` the first words count. A sum that only the prime divides gives a false seed now and then.
    """
    used = min(size, BLOCK_WORDS)
    block, window, places = _transforms(used)
    codes = np.concatenate([(words + PRIME // 2) % PRIME - PRIME // 2, np.zeros(5 * size, "int64")])
    squares = np.concatenate([[0], np.cumsum(codes * codes % PRIME)])
    energy = ((squares[used:] - squares[:-used]) % PRIME).astype("float64")
    energies = sliding_window_view(energy, 2 * used)
    views = sliding_window_view(codes.astype("float64"), 3 * used)
    starts = np.arange(0, len(words) - 2 * size + 1, size)
    firsts = 2 * size - 1 + np.arange(0, 2 * size, 2 * used)
    at, first = np.repeat(starts, len(firsts)), np.tile(firsts, len(starts))
    found = []
    for i in range(0, len(at), WINDOWS):
        a, d = at[i : i + WINDOWS], first[i : i + WINDOWS]
        product = _reduced(views[a, :used] @ block)
        product *= _reduced(views[a + d] @ window)
        differences = _reduced(product) @ places
        differences *= -2
        differences += energies[a + d]
        differences += energy[a, None]
        row, lag = np.nonzero(_reduced(differences) == 0)
        found.append((a[row], d[row] + lag))
    at, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, "int64"),) * 2
    inside = at + distance + used <= len(words)
    return at[inside], distance[inside]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches share from their beginning."""
    done, step, length = 0, 64, min(len(a), len(b))
    while done < length:
        upto = min(done + step, length)
        differs = a[done:upto] != b[done:upto]
        if differs.any():
            return done + int(differs.argmax())
        done, step = upto, 2 * step
    return length


def find_runs(words: np.ndarray, longest: int | None = None, shortest: int = 12) -> list[tuple[int, int, int]]:
    """All runs among numbered words as (start, length, period), by start, then period.

    A run is a stretch of at least ``shortest`` words and two periods, where words a period apart are
    equal, no smaller period does it, and no neighbouring word continues it. ``longest`` bounds the
    length of runs, where it is known.
    """
    runs: dict[tuple[int, int], int] = {}
    size = 1
    while 2 * (2 * size - 1) <= (longest or len(words)):
        at, distance = seeds(words, size)
        # Within a known run, multiples of its period only find the run again.
        new = np.ones(len(at), "bool")
        used = min(size, BLOCK_WORDS)
        for (start, end), period in runs.items():
            if end - start >= 2 * size - 1 + used:
                i, j = np.searchsorted(at, (start, end))
                new[i:j] &= (at[i:j] + distance[i:j] + used > end) | (distance[i:j] % period > 0)
        at, distance = at[new], distance[new]
        # Neighbouring blocks with one distance belong together; too few of them can't make up a run.
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(at) != size)])) if len(at) else at
        blocks = np.diff(np.append(first, len(at)))
        at, distance = at[first], distance[first]
        enough = (blocks + 2) * size - 2 >= np.maximum(shortest - distance, distance)
        for place, period, n in zip(at[enough].tolist(), distance[enough].tolist(), blocks[enough].tolist()):
            stop = place + n * size
            while place < stop:
                after = _same(words[place:], words[place + period :])
                before = _same(words[:place][::-1], words[period : place + period][::-1]) if after else 0
                if before + after + period >= max(shortest, 2 * period):
                    runs.setdefault((place - before, place + after + period), period)
                place += max(1, -(-after // size)) * size
        size *= 2
    return sorted(((start, end - start, period) for (start, end), period in runs.items()), key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """Number, runs and collapsed text of each text, in any order; short texts are searched together."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
    split, held = [], 0
    for i in order:
        split.append((i, _WORD.findall(texts[i] or "")))
        held += len(split[-1][1])
        if held >= GROUP_WORDS:
            yield from _runs_of_group(split)
            split, held = [], 0
    yield from _runs_of_group(split)


def _runs_of_group(split: list[tuple[int, list[str]]]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    known = dict(zip(dict.fromkeys(chain.from_iterable(words for _, words in split)), count()))
    numbers, starts = [], []
    for n, (_, words) in enumerate(split):
        starts.append(len(numbers))
        numbers += map(known.__getitem__, words)
        numbers.append(-1 - n)  # a word that occurs once stops every run
    own: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for start, length, period in find_runs(np.array(numbers, "int64"), max((len(w) for _, w in split), default=0)):
        n = int(np.searchsorted(starts, start, side="right")) - 1
        own[n].append((start - starts[n], length, period))
    for (i, words), runs in zip(split, own):
        if runs:
            change = np.zeros(len(words) + 1, "int64")
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
        yield i, runs, " ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``runs`` (start, length and period in words, by start, then period) and the ``collapsed`` text.

    The collapsed text keeps the first period of every run, drops the rest of it, and joins words by
    one space. Words end at ASCII white space and are compared as they are. Null, empty and blank texts have no
    words. Repeated rows come back each, an empty table gives no rows, and other columns are ignored.
    """
    def search(batches):
        for rows in batches:
            ids = rows["id"]
            for at in range(0, len(rows), 500):
                found = pd.DataFrame(runs_of_texts(rows["text"].iloc[at : at + 500].tolist()), columns=["row", "runs", "collapsed"])
                columns = {name: [[run[i] for run in runs] for runs in found["runs"]] for i, name in enumerate(("start", "length", "period"))}
                yield pd.DataFrame({"id": ids.iloc[at + found["row"]].to_numpy(), **columns, "collapsed": found["collapsed"]})

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {named.schema['id'].dataType.simpleString()}, start array<long>, length array<long>, period array<long>, collapsed string"
    return named.mapInPandas(search, schema).select(F.col("id").alias(id_col), F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def summarize(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The longest run of each row of :func:`periodic_runs`, the number of runs, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. ``exponent_milli`` is
    a thousand times the number of periods in it, rounded down. Without runs these columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        id_col,
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
