"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over all labelled rows. The model is a table of log
probabilities with a fixed number of buckets, so its size depends on the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.shared import stored

#: Buckets that n-grams are hashed into, for each n-gram length.
BUCKETS = 1 << 14

#: Lengths of the n-grams, in characters.
NGRAMS = (1, 2, 3)

#: Prediction for texts without letters, or when there was nothing to learn from.
UNDETERMINED = "und"

#: Languages scored together; their table has under 50 MB. More languages take further passes over the texts.
GROUP_LANGUAGES = 250

#: Characters hashed at once. Longer texts go piece by piece, and shorter ones together.
PIECE = 1 << 20

#: Numbers that a text scored together with others may look up. Longer texts are counted by bucket instead.
LOOKUPS = 1 << 22

#: Numbers looked up at once for texts scored together: few, as each takes several times its size in memory.
LOOKUPS_TOGETHER = 1 << 18


def _spaced(text: str) -> np.ndarray:
    """The characters of a text, lower-cased and with a space on both ends."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")


def _hashed(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every n, the bucket numbers of the n-grams at each place; each n has its own range."""
    mixed = np.zeros(len(codes), "uint32")
    for i, n in enumerate(range(1, max(NGRAMS) + 1)):
        mixed = mixed[: max(0, len(codes) - i)] * np.uint32(0x9E3779B1) + codes[i:]
        if n in NGRAMS:
            yield n, ((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKETS.bit_length() + 1)) + np.uint32(NGRAMS.index(n) * BUCKETS)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's n-grams, some at a time. Pieces overlap, so that n-grams across their ends count once."""
    codes = _spaced(text)
    for at in range(0, len(codes), PIECE):
        for _, buckets in _hashed(codes[at : at + PIECE + max(NGRAMS) - 1]):
            yield buckets[:PIECE]


@dataclass
class LanguageModel:
    """For each group of ``languages``, in order: log probabilities by bucket and language, and those of the languages themselves."""

    languages: list[str]
    tables: list[np.ndarray]
    priors: list[np.ndarray]


def log_likelihoods(texts: list[str], table: np.ndarray) -> np.ndarray:
    """One row per text, one column per language of ``table``: the texts' n-grams are one sparse matrix, multiplied by the table."""
    totals = np.zeros((len(texts), table.shape[1]))
    limit = max(1, min(PIECE, LOOKUPS // max(1, table.shape[1])))
    held: list[tuple[int, np.ndarray]] = []

    def add_held() -> None:
        rows = np.array([i for i, _ in held])
        ends = np.cumsum([len(codes) for _, codes in held])
        starts = np.concatenate([[0], ends[:-1]])
        for n, buckets in _hashed(np.concatenate([codes for _, codes in held])):
            some = ends - (n - 1) > starts  # n-grams across two texts lie between the cuts
            cuts = np.stack([starts[some], ends[some] - (n - 1)], axis=1).ravel()
            if len(cuts):
                found = np.concatenate([table[buckets], np.zeros((1, table.shape[1]), table.dtype)])
                totals[rows[some]] += np.add.reduceat(found, cuts, axis=0, dtype="float64")[::2]
        held.clear()

    size = 0
    for i, text in enumerate(texts):
        if len(text) > limit:
            for buckets in ngram_buckets(text):
                totals[i] += np.bincount(buckets, minlength=len(table)) @ table
            continue
        held.append((i, _spaced(text)))
        size += len(text) + 2
        if size > min(limit, LOOKUPS_TOGETHER // table.shape[1]):
            add_held()
            size = 0
    if held:
        add_held()
    return totals


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model to all rows with a text and a language; each language needs one row at least. Repeated rows count each."""
    width = len(NGRAMS) * BUCKETS

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"]):
                if lang not in counts and len(counts) >= GROUP_LANGUAGES:
                    yield from found(counts)
                    counts.clear()
                own = counts.setdefault(lang, np.zeros(width + 1, "int64"))
                own[width] += 1  # documents
                for buckets in ngram_buckets(text):
                    own[:width] += np.bincount(buckets, minlength=width)
        yield from found(counts)

    def found(counts):
        for lang, own in counts.items():
            used = own.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = stored(rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "ngram-counts")
    documents = {r["lang"]: r["n"] for r in counts.where(F.col("bucket") == width).collect()}  # one row per language
    languages = sorted(documents)
    tables, priors = [], []
    for i in range(0, len(languages), GROUP_LANGUAGES):
        group = languages[i : i + GROUP_LANGUAGES]
        own = counts.where((F.col("lang") >= group[0]) & (F.col("lang") <= group[-1]) & (F.col("bucket") < width)).toPandas()
        table = np.full((width, len(group)), 0.5)
        table[own["bucket"], np.searchsorted(group, own["lang"])] += own["n"]
        by_length = table.reshape(len(NGRAMS), BUCKETS, -1)
        tables.append(np.log(by_length / by_length.sum(axis=1, keepdims=True)).reshape(table.shape).astype("float32"))
        priors.append(np.log(np.array([documents[lang] for lang in group]) / sum(documents.values())))
    return LanguageModel(languages, tables, priors)


def predict(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """The language of ``text`` and its probability, as a struct ``lang`` and ``score``.

    Texts that are null or have no letter get ``und`` and 0, as does everything under a model without
    languages. Of equally likely languages the first by name is taken. Equal texts get equal results.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    known = text.rlike(r"\p{L}")
    readable = F.coalesce(F.when(known, text), F.lit(" "))
    groups = [
        _best_of_group(docs, model.languages[i * GROUP_LANGUAGES : (i + 1) * GROUP_LANGUAGES], table, prior)(readable)
        for i, (table, prior) in enumerate(zip(model.tables, model.priors))
    ]
    best, highest = groups[0], F.greatest(*[g["total"] for g in groups]) if len(groups) > 1 else groups[0]["total"]
    for group in groups[1:]:
        best = F.when(group["best"] > best["best"], group).otherwise(best)
    total = highest + F.log(sum(F.exp(g["total"] - highest) for g in groups))
    score = F.when(known, F.least(F.exp(best["best"] - total), F.lit(1.0))).otherwise(0.0)
    return F.struct(F.when(known, best["lang"]).otherwise(UNDETERMINED).alias("lang"), score.alias("score"))


def _best_of_group(docs: DataFrame, languages: list[str], table: np.ndarray, prior: np.ndarray):
    """A function of texts: the likeliest language of a group, its log likelihood, and that of the whole group."""
    shared = docs.sparkSession.sparkContext.broadcast((languages, table, prior))

    @F.pandas_udf("lang string, best double, total double")
    def best(texts: pd.Series) -> pd.DataFrame:
        languages, table, prior = shared.value
        logs = log_likelihoods(texts.tolist(), table) + prior
        highest = logs.max(axis=1)
        total = highest + np.log(np.exp(logs - highest[:, None]).sum(axis=1))
        return pd.DataFrame({"lang": np.array(languages, "object")[logs.argmax(axis=1)], "best": highest, "total": total})

    return best
