"""Change tests and joins against dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def any_changed(old: list[Column], new: list[Column]) -> Column:
    """OR of ``IS DISTINCT FROM`` over column pairs: NULL to value is a change, NULL to NULL is not."""
    cond = F.lit(False)
    for o, n in zip(old, new, strict=True):
        cond = cond | ~o.eqNullSafe(n)
    return cond


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL child key counts as an orphan."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.join(keys, child[child_key] == keys["_pk"], "left_anti")


def missing_from(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent key (NULLs pass)."""
    return orphans(child.where(F.col(child_key).isNotNull()), parent, child_key, parent_key)
