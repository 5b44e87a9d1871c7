"""Entry points of the streaming jobs: each streams a source table's landed files
to completion (``availableNow``) and returns the table the stream maintains.

Checkpoints and outputs live in a working folder that outlives the session; calling a job again
resumes from its checkpoint and reads only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickhouse.jobs.common import lasting_root, sources
from tickhouse.sources.readers import source_path
from tickhouse.sources.tables import Warehouse
from tickhouse.streaming import bars, extracts


def _bar_stream(spark: SparkSession, source_dir: str, metrics: bool) -> Warehouse:
    root = lasting_root(spark, source_dir, "stream_metrics" if metrics else "stream_bars", ("stock_history",))
    sources(spark, source_dir, "stock_history")
    query = bars.start_bar_stream(spark, source_path(source_dir, "stock_history"), root, f"{root}/_checkpoint", metrics=metrics)
    query.awaitTermination()
    return Warehouse(spark, root)


def stream_dedupe_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged bars kept current by the bar stream (equal to the batch staging once all bars arrived)."""
    return bars.staged_bars(_bar_stream(spark, source_dir, metrics=False))


def stream_fact_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close metrics kept current by the bar stream, recomputing rows late bars affect."""
    return _bar_stream(spark, source_dir, metrics=True).read("close_metrics").drop("month")


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running failure counts of the 15 bar rules, in rule order."""
    root = lasting_root(spark, source_dir, "stream_rules", ("stock_history",))
    symbols = sources(spark, source_dir, "symbols", "stock_history")["symbols"]
    bars.start_rule_count_stream(spark, source_path(source_dir, "stock_history"), root, f"{root}/_checkpoint").awaitTermination()
    return bars.rule_counts(Warehouse(spark, root), symbols)


def stream_profile_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 profile snapshot advanced by the extract stream, run by run."""
    root = lasting_root(spark, source_dir, "stream_profiles", ("profile_extracts",))
    sources(spark, source_dir, "profile_extracts")
    query = extracts.start_profile_snapshot_stream(spark, source_path(source_dir, "profile_extracts"), root, f"{root}/_checkpoint")
    query.awaitTermination()
    wh = Warehouse(spark, root)
    extracts.refresh_snapshot(wh, final=True)
    return wh.read("snapshot")


def stream_symbol_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The symbol dimension maintained by type-1 upserts from the extract stream."""
    root = lasting_root(spark, source_dir, "stream_symbols", ("symbol_extracts",))
    sources(spark, source_dir, "symbol_extracts")
    query = extracts.start_symbol_upsert_stream(spark, source_path(source_dir, "symbol_extracts"), root, f"{root}/_checkpoint")
    query.awaitTermination()
    wh = Warehouse(spark, root)
    extracts.apply_symbol_runs(wh, final=True)
    return wh.read("dim_symbol")
