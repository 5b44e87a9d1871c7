"""Exact copies of documents: 128-bit content hash, then byte comparison.

Rows are grouped by their content hash together with the text itself, so Spark's hash
aggregation compares the bytes of texts whose hashes agree: texts that merely collide end in
separate groups. Copies collapse in each map task before the shuffle, which therefore moves
every distinct text about once however often it repeats. The way back from groups to rows joins
digests only; where just the documents that stay are wanted, their groups carry them along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", hash_with=content_hash, only_kept: bool = False) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents belong together when their texts are identical byte for byte. ``keep`` says whether
    the smallest or the largest id of a group stays. A null text counts as empty, so all null and
    empty texts are copies of each other. Rows repeating an id each count and share its decision.
    Other columns of ``docs`` are ignored, whatever their names; an empty table gives an empty result.

    ``only_kept`` returns the documents that stay instead, with all columns of ``docs``, and one row of each where rows repeat.
    """
    if only_kept:
        row_of = {"smallest": F.min_by, "largest": F.max_by}[keep]
        # the group has the text; the rest of the row only says whether it was null
        rest = F.struct(*[(F.col(f"`{c}`").isNull() if c == text_col else F.col(f"`{c}`")).alias(c) for c in docs.columns])
        texts = docs.select(rest.alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).withColumn("_hash", hash_with(F.col("_text")))
        found = texts.groupBy("_hash", "_text").agg(row_of("doc", f"doc.`{id_col}`").alias("doc")).where("doc is not null")
        return found.select(*[F.when(~F.col(f"doc.`{c}`"), F.col("_text")).alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns])
    stays = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).withColumn("_hash", hash_with(F.col("_text")))
    groups = (
        texts.groupBy("_hash", "_text")
        .agg(stays("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
    return rows.join(groups, ["_hash", "text_sha256"]).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", (F.col("_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


#: What :func:`mark_exact_copies` returns when the largest id stays.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER g AS keep_id,
       count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
