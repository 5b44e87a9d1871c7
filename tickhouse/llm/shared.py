"""Intermediate tables in the shared working folder.

A step whose result several later steps read is written there once: no executor has to
keep it, and a lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickhouse.session import working_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the shared working folder."""
    return working_folder(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
