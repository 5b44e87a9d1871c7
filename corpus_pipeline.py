"""Prepare a document corpus for training: known language, no copies, no near-copies, packed sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import exact_copies, language, packing, simhash
from tickhouse.llm.shared import new_folder

#: A document stays if its most likely language has at least this probability.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null and letterless texts, and undecided predictions.

    Documents without a ``lang`` get the predicted one. Repeated rows are judged alike and stay.
    """
    model = language.learn(docs)
    # inline() keeps the filter above the prediction, which would otherwise run once for each of them
    judged = docs.select(F.struct("*").alias("doc"), F.inline(F.array(language.predict(docs, model, F.col("text")))).alias("predicted", "score"))
    kept = judged.where((F.col("predicted") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*[F.coalesce("doc.lang", "predicted").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the smallest id, and one row of it where rows repeat."""
    return exact_copies.mark_exact_copies(docs, only_kept=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id; rows that share an id share its decision."""
    kept = simhash.near_duplicates(docs, shingle_words=4, max_bits=4).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in training sequences of 2048 tokens; each piece comes with its token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048, end_id=0, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to shared storage for the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
