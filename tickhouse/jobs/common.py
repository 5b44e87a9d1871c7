"""Shared plumbing of the job entry points: sources and working folders."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tickhouse.schemas import SOURCE_SCHEMAS
from tickhouse.session import apply_job_conf, short_hash, source_files, working_folder
from tickhouse.sources.readers import read_typed_source
from tickhouse.sources.storage import FileSystem


def sources(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    """The named source tables of ``source_dir``, read with their declared schemas."""
    apply_job_conf(spark)
    return {t: read_typed_source(spark, source_dir, t) for t in (tables or SOURCE_SCHEMAS)}


#: Part of the name of every working folder; a change in what stored results mean raises it.
STATE_VERSION = 6


def warehouse_root(spark: SparkSession, source_dir: str, kind: str) -> str:
    """Working folder for results that hold for exactly the present source files."""
    return working_folder(spark, kind, f"v{STATE_VERSION}-{short_hash([source_dir, source_files(spark, source_dir, SOURCE_SCHEMAS)])}")


def lasting_root(spark: SparkSession, source_dir: str, kind: str, tables: tuple[str, ...]) -> str:
    """Working folder of a load that goes on when new files of ``tables`` land.

    The files seen are noted beside it. While all of them are still there unchanged, the folder stays
    the same; if one was changed or removed, the load starts afresh in a new one.
    """
    base = working_folder(spark, kind, f"v{STATE_VERSION}-{short_hash(source_dir)}")
    fs, files = FileSystem(spark), source_files(spark, source_dir, tables)
    notes = fs.list_names(f"{base}/sources")
    last = json.loads(fs.read_text(f"{base}/sources/{notes[-1]}")) if notes else {"start": 0, "files": {}}
    kept = all(files.get(name) == state for name, state in last["files"].items())
    now = {"start": last["start"] + (not kept), "files": files}
    if now != last or not notes:
        fs.write_text(f"{base}/sources/{len(notes):08d}.json", json.dumps(now))
    return f"{base}/{now['start']}"
