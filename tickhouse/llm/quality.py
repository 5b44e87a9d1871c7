"""Text quality from trusted examples alone: positive-unlabelled learning.

Good texts are easy to name, while nobody lists all kinds of bad ones. The classifier learns from
trusted good texts and from web text without labels, which is a mix of good and bad. What the
mix would cost if all of it were bad, less the share that good texts have in that cost, is the cost
of the bad ones. This estimate can't truly be below zero; where it falls below, the model has begun to learn
the sample by heart, and the step is taken back.

The share of good texts in the mix is estimated too: where trusted texts are dense and bad ones
absent, the mix is thinner than the trusted texts by just that share.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most trusted and most unlabelled texts that a model is fitted to, about. Other texts are scored only.
SAMPLE = 20_000

#: Marks of ordinary sentences. Other characters that are no letters, digits or white space count as symbols.
SENTENCE_MARKS = ".,;:!?'\"()-’“”«»¿¡"

#: Distances, in words, at which repetition is measured.
REPEATS = (1, 2, 3)

_KINDS = 7


@lru_cache(maxsize=None)
def _kinds() -> np.ndarray:
    """The kind of every character below U+10000: 0 letter, 1 capital, 2 digit, 3 white space, 4 line end, 5 sentence mark, 6 symbol."""
    def kind(c: str) -> int:
        if c.isalpha():
            return int(c.isupper())
        return 2 if c.isdigit() else 4 if c == "\n" else 3 if c.isspace() else 5 if c in SENTENCE_MARKS else 6

    return np.array([kind(chr(i)) for i in range(1 << 16)], "uint8")


def features(text: str | None) -> np.ndarray:
    """How often each kind of character follows each other one, how often words repeat soon, and how long words are; all zero without text."""
    codes = np.frombuffer(f"\n{text or ''}".encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _kinds()[np.minimum(codes, (1 << 16) - 1)].astype("intp")
    pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS) / max(1, len(kinds) - 1)
    words = (text or "").split()
    repeats = [sum(map(operator.eq, words, words[n:])) / len(words) if words else 0 for n in REPEATS]
    return np.sqrt([*pairs, *repeats, len(text or "") / (len(words) or 1) / 100])


@dataclass
class QualityModel:
    """A linear model; ``prior`` is the estimated share of good texts among unlabelled ones."""

    weights: np.ndarray
    offset: float
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that texts with these features are good."""
        return _logistic(rows @ self.weights + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _descend(gradient, width: int, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Adam from zero, with a rate that falls to zero."""
    at, mean, square = np.zeros((3, width))
    for step in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        at = at - rate * (1 - step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at


def estimate_prior(good: np.ndarray, mix: np.ndarray, sure: float = 0.9) -> float:
    """The share of good texts in ``mix``, from scores that are higher for good texts.

    For every score, the share of ``mix`` at or above it is compared with that of ``good``. The smallest quotient counts, after
    allowing for chance in both shares with probability ``sure``.
    """
    cuts = np.sort(good)
    above_good = 1 - np.searchsorted(cuts, cuts) / len(good)
    above_mix = 1 - np.searchsorted(np.sort(mix), cuts) / len(mix)
    chance = np.sqrt(np.log(4 / (1 - sure)) / 2) * (len(good) ** -0.5 + len(mix) ** -0.5)
    best = np.argmin((above_mix + chance) / above_good)
    return float(np.clip(above_mix[best] / above_good[best], 0.01, 0.99))


def fit(good: np.ndarray, mix: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fit to the features of trusted and of unlabelled texts; without either, every text scores one half."""
    if not len(good) or not len(mix):
        return QualityModel(np.zeros(len(features(None))), 0.0, 0.5)
    both = np.concatenate([good, mix])
    centre, spread = both.mean(axis=0), both.std(axis=0) + 0.01
    p, u = (np.column_stack([(x - centre) / spread, np.ones(len(x))]) for x in (good, mix))
    calm = 1e-4

    if prior is None:
        tell_apart = lambda w: u.T @ _logistic(u @ w) / len(u) - p.T @ _logistic(-(p @ w)) / len(p) + calm * w
        w = _descend(tell_apart, p.shape[1])
        prior = estimate_prior(p @ w, u @ w)

    def risk(w: np.ndarray) -> np.ndarray:
        of_good, of_mix = p @ w, u @ w
        bad_cost = np.logaddexp(0, of_mix).mean() - prior * np.logaddexp(0, of_good).mean()
        bad = u.T @ _logistic(of_mix) / len(u) - prior * (p.T @ _logistic(of_good)) / len(p)
        if bad_cost < 0:
            return -bad
        return bad - prior * (p.T @ _logistic(-of_good)) / len(p) + calm * w

    w = _descend(risk, p.shape[1])
    return QualityModel(w[:-1] / spread, float(w[-1] - (w[:-1] / spread) @ centre), prior)


def _sampled_features(texts: DataFrame, id_col: str, text_col: str, sample: int) -> np.ndarray:
    """Features of about ``sample`` rows, or of all if there are fewer, chosen by a hash of their ids."""
    share = min(1.0, sample / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("quality")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def measure(batches):
        for rows in batches:
            yield pd.DataFrame({"x": [features(t) for t in rows["text"]]})

    found = chosen.select(F.col(text_col).alias("text")).mapInPandas(measure, "x array<double>").toPandas()["x"]
    return np.stack(found) if len(found) else np.empty((0, len(features(None))))


def learn(trusted: DataFrame, unlabelled: DataFrame, prior: float | None = None, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit a model to texts known to be good and to texts of which nothing is known.

    ``prior``, the share of good texts among the unlabelled ones, is estimated if not given. At most about ``sample``
    rows of each table are used, chosen by id. Null texts count as empty. With an empty table there is
    nothing to learn, and every text scores one half.
    """
    return fit(_sampled_features(trusted, id_col, text_col, sample), _sampled_features(unlabelled, id_col, text_col, sample), prior)


def score(model: QualityModel, text: Column) -> Column:
    """The probability that ``text`` is good; a null text counts as empty, and equal texts score equally."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack([features(t) for t in texts])) if len(texts) else [], dtype="float64")

    return scores(text)
