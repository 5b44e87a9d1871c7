"""Token counts of a corpus for every context limit, from an exact length histogram.

Documents are counted by encoded length. Everything asked about a limit (how many documents fit,
how many tokens stay after truncation) is a running sum over that histogram, whose size follows
the longest document and not the corpus.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm.word_encoder import ID_BYTES, encoded

#: Lengths summed up in one group before the groups' own sums are carried on.
LENGTHS_PER_GROUP = 4096


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``documents``: how many texts encode to each length. A null text has length 0."""
    def lengths(batches):
        for _, texts in encoded(tokenizer, batches, "text", "text"):
            yield pd.DataFrame({"n_tokens": [len(t) // ID_BYTES for t in texts]})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(lengths, "n_tokens long").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each occurring length would mean as a context limit.

    * ``documents``: texts of exactly this length
    * ``documents_within``, ``share_within``: texts no longer than the limit; the q-quantile of
      lengths is the smallest limit with ``share_within >= q``
    * ``documents_cut``, ``tokens_cut``: longer texts, and their tokens beyond the limit
    * ``tokens_kept``: all tokens of the corpus after truncation to the limit

    An empty histogram gives no rows.
    """
    rows = histogram.select("n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens")).withColumn("part", F.floor(F.col("n_tokens") / LENGTHS_PER_GROUP))
    longer_parts = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = rows.groupBy("part").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "part",
        F.coalesce(F.sum("d").over(longer_parts), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(longer_parts), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("part").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(parts, "part").select(
        "*",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_documents")).alias("documents_cut"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("later_tokens")).alias("tokens_longer"),
    )
    cut = F.col("tokens_longer") - F.col("documents_cut") * F.col("n_tokens")
    within = F.col("all_documents") - F.col("documents_cut")
    return sums.select(
        "n_tokens", "documents", within.alias("documents_within"), (within / F.col("all_documents")).alias("share_within"),
        "documents_cut", cut.alias("tokens_cut"), (F.col("all_tokens") - cut).alias("tokens_kept"),
    )
