"""Monthly extracts as a stream: the profile snapshot and the symbol dimension kept current.

Extract rows arrive in ``extracted_at`` order. A run is complete once a later
run's rows arrive, or when the stream ends (``finish_*``). Every micro-batch
appends its rows to a landing table (keyed by batch id, so a replayed batch
lands once) and then applies the runs that became complete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.operators.scd import upsert_symbols
from tickhouse.plans.rebuild import snapshot_profiles
from tickhouse.schemas import DIM_SYMBOL, PROFILE_EXTRACTS, SYMBOL_EXTRACTS
from tickhouse.sources.tables import WHOLE, Warehouse, run_key
from tickhouse.streaming.bars import FILES_PER_BATCH, read_landing


def _land(warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
    warehouse.append("extract_rows", df, _batch_key(batch_id))


def _batch_key(batch_id: int) -> str:
    return f"batch{batch_id:012d}"


def _complete_runs(warehouse: Warehouse, final: bool) -> list[dt.datetime]:
    landed = warehouse.read("extract_rows")
    runs = [r[0] for r in landed.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    return runs if final else runs[:-1]


def refresh_snapshot(warehouse: Warehouse, final: bool = False, batch: DataFrame | None = None) -> None:
    """Bring the snapshot up to date with the landed rows of every complete run.

    Only affected symbols are recomputed: those with rows in runs that just
    became complete, and those of ``batch`` (the rows that just landed) whose
    run was already applied, since a late row applies its run again in full.
    Each affected symbol's versions are rebuilt from all its landed rows of
    complete runs (a symbol's rows are bounded by the number of runs) and
    replace its previous versions; every other symbol's versions stay.
    """
    runs = _complete_runs(warehouse, final)
    if not runs:
        return
    through = runs[-1]
    state = _applied_through(warehouse)
    landed = warehouse.read("extract_rows")
    complete = landed.where(F.col("extracted_at") <= F.lit(through).cast("timestamp_ntz"))
    newly = complete if state is None else complete.where(F.col("extracted_at") > F.lit(state).cast("timestamp_ntz"))
    affected = newly.select("symbol")
    if batch is not None and state is not None:
        late = batch.where(F.col("extracted_at") <= F.lit(state).cast("timestamp_ntz")).select("symbol")
        affected = affected.unionByName(late)
    affected = affected.where(F.col("symbol").isNotNull()).distinct()
    rebuilt, _ = snapshot_profiles(complete.join(affected, "symbol", "left_semi"))
    key = f"through{run_key(through)}-{uuid.uuid4().hex[:8]}"
    if warehouse.exists("snapshot"):
        kept = warehouse.read("snapshot").join(affected, "symbol", "left_anti")
        rebuilt = kept.unionByName(rebuilt)
    else:
        warehouse.ensure_table("snapshot", rebuilt.schema)
    warehouse.switch("snapshot", warehouse.write("snapshot", rebuilt), key, notes={"through": through.isoformat()})


def _applied_through(warehouse: Warehouse) -> dt.datetime | None:
    stored = warehouse.version("snapshot")
    return dt.datetime.fromisoformat(stored["notes"]["through"]) if stored and stored["notes"] else None


def start_profile_snapshot_stream(spark: SparkSession, landing: str, warehouse_root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    """Start the profile-extract stream; each micro-batch lands its rows and advances the snapshot."""
    warehouse = Warehouse(spark, warehouse_root)

    def apply(df: DataFrame, batch_id: int) -> None:
        _land(warehouse, df, batch_id)
        refresh_snapshot(warehouse, batch=warehouse.read("extract_rows", _batch_key(batch_id).__eq__))

    rows = read_landing(spark, landing, PROFILE_EXTRACTS, files_per_batch)
    return (
        rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(availableNow=True).start()
    )


def apply_symbol_runs(warehouse: Warehouse, final: bool = False) -> None:
    """Apply complete runs not applied yet, in order, as type-1 upserts.

    Each run notes how many rows it had. If more have landed since, the dimension goes back to its state before
    that run, and the run and all later ones are applied again.
    """
    warehouse.ensure_table("dim_symbol", DIM_SYMBOL)
    landed = warehouse.read("extract_rows")
    sizes = {run_key(r["extracted_at"]): r["count"] for r in landed.groupBy("extracted_at").count().collect()}
    before, again = "create", False
    for ts in _complete_runs(warehouse, final):
        key = run_key(ts)
        applied = warehouse.version("dim_symbol", key)
        again = again or applied is None or applied["notes"]["rows"] != sizes[key]
        if again:
            state = warehouse.version("dim_symbol", before)
            dim = warehouse.read_folders(list(state["folders"].values()), DIM_SYMBOL)
            dim, rejects = upsert_symbols(dim, landed.where(F.col("extracted_at") == F.lit(ts).cast("timestamp_ntz")))
            warehouse.ensure_table("dim_symbol_rejects", rejects.schema)
            warehouse.switch("dim_symbol_rejects", {key: warehouse.write("dim_symbol_rejects", rejects)[WHOLE]}, key, keep_others=True)
            warehouse.switch("dim_symbol", warehouse.write("dim_symbol", dim), key, notes={"rows": sizes[key]})
        before = key


def start_symbol_upsert_stream(spark: SparkSession, landing: str, warehouse_root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    """Start the symbol-extract stream; each micro-batch lands its rows and applies complete runs."""
    warehouse = Warehouse(spark, warehouse_root)

    def apply(df: DataFrame, batch_id: int) -> None:
        _land(warehouse, df, batch_id)
        apply_symbol_runs(warehouse)

    rows = read_landing(spark, landing, SYMBOL_EXTRACTS, files_per_batch)
    return (
        rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(availableNow=True).start()
    )
