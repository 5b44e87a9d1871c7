"""Typed Parquet tables in a warehouse folder, changed run by run.

Layout of a warehouse folder::

    <root>/<table>/data/<id>/               rows that one write stored; never changed afterwards
    <root>/<table>/versions/NNNNNNNN.<run>.json   schema and folders of the table after each change
    <root>/_log/<run>/<step>.<state>        notes of runs

A run writes its rows to a new folder first. Then one small version file names the folders that hold the
table from now on, which switches all of them at once. Nothing is moved or overwritten: a reader that
started earlier finishes on the folders it knows, and a run that stopped before its version file left
the table as it was. Tables can be cut into partitions, such as months; a change that names only some of them
leaves the others' files alone. Each table has one writer at a time.

Folders that no version file of interest names can be expired by age.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickhouse.sources.storage import FileSystem

#: Name of the only partition of a table that isn't cut.
WHOLE = ""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------ notes of runs
    def _marker(self, run_key: str, step: str, state: str) -> str:
        return f"{self.root}/_log/{run_key}/{step}.{state}"

    def is_done(self, run_key: str, step: str, state: str = "committed") -> bool:
        return self.fs.exists(self._marker(run_key, step, state))

    def mark(self, run_key: str, step: str, state: str = "committed", payload: dict | None = None) -> None:
        marker = self._marker(run_key, step, state)
        if not self.fs.exists(marker):
            self.fs.write_text(marker, json.dumps(payload or {}, default=str))

    def payload(self, run_key: str, step: str, state: str = "committed") -> dict | None:
        text = self.fs.read_text(self._marker(run_key, step, state))
        return None if text is None else json.loads(text)

    def runs_logged(self) -> list[str]:
        return self.fs.list_names(f"{self.root}/_log")

    # ------------------------------------------------------------ versions
    def _version_names(self, table: str) -> list[str]:
        return [n for n in self.fs.list_names(f"{self.path(table)}/versions") if n.endswith(".json")]

    def _version(self, table: str, name: str) -> dict:
        return json.loads(self.fs.read_text(f"{self.path(table)}/versions/{name}"))

    def version(self, table: str, run_key: str | None = None) -> dict | None:
        """``schema``, ``folders`` by partition and ``notes`` of a table, now or right after a run; None if there is no such version."""
        names = self._version_names(table)
        if run_key is not None:
            names = [n for n in names if n[9:-5] == run_key]
        return self._version(table, names[-1]) if names else None

    def runs_of(self, table: str) -> list[str]:
        """The runs that changed the table, in order."""
        return [n[9:-5] for n in self._version_names(table)]

    def has_run(self, table: str, run_key: str) -> bool:
        return run_key in self.runs_of(table)

    def switch(self, table: str, folders: dict[str, str], run_key: str, keep_others: bool = False, notes: dict | None = None, schema: StructType | None = None) -> None:
        """Let ``folders`` hold the table's partitions from now on; with ``keep_others``, those not named stay."""
        latest = self.version(table) or {"folders": {}, "notes": {}}
        state = {
            "schema": schema.jsonValue() if schema else latest["schema"],
            "folders": {**latest["folders"], **folders} if keep_others else folders,
            "notes": latest["notes"] if notes is None else notes,
        }
        number = len(self._version_names(table)) + 1
        self.fs.write_text(f"{self.path(table)}/versions/{number:08d}.{run_key}.json", json.dumps(state))

    # ------------------------------------------------------------ schemas
    def schema(self, table: str) -> StructType | None:
        latest = self.version(table)
        return latest and StructType.fromJson(latest["schema"])

    def exists(self, table: str) -> bool:
        return bool(self._version_names(table))

    def ensure_table(self, table: str, schema: StructType) -> bool:
        """Create an empty table with ``schema`` if it has none; keep an existing one as it is."""
        if self.exists(table):
            return False
        self.switch(table, {}, "create", schema=schema)
        return True

    def clone_schema(self, source: DataFrame, table: str) -> bool:
        """Create an empty ``table`` with ``source``'s columns, order and types, if absent.

        An existing table is left as it is, rows included.
        """
        return self.ensure_table(table, source.schema)

    def add_missing_columns(self, table: str, declared: StructType) -> list[str]:
        """Append declared columns the table lacks; never drop or retype one.

        Only the table's schema changes: stored files without the new columns
        read them as NULL, so no data is rewritten.
        """
        current = self.schema(table)
        if current is None:
            raise ValueError(f"table {table} does not exist")
        missing = [f for f in declared.fields if f.name not in current.names]
        if missing:
            self.switch(table, {}, "columns", keep_others=True, schema=StructType(current.fields + missing))
        return [f.name for f in missing]

    def adopt(self, table: str, other: Warehouse) -> None:
        """Start ``table`` as a copy of another warehouse's, without copying rows: both name the same folders until one changes."""
        latest = other.version(table)
        self.switch(table, latest["folders"], "adopt", notes=latest["notes"], schema=StructType.fromJson(latest["schema"]))

    # ------------------------------------------------------------ reads
    def read(self, table: str, only: Callable[[str], bool] | None = None, after: str | None = None) -> DataFrame:
        """The table's rows now, or as they were right ``after`` a run; of a partitioned table those in the partitions that ``only`` accepts by name."""
        latest = self.version(table, after)
        if latest is None:
            raise ValueError(f"table {table} does not exist" + (f" after run {after}" if after else ""))
        return self.read_folders([f for name, f in latest["folders"].items() if only is None or only(name)], StructType.fromJson(latest["schema"]))

    def read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ writes
    def write(self, table: str, df: DataFrame, by: str | None = None, gather: bool = True) -> dict[str, str]:
        """Store rows beside the table and return the folder of each value of ``by``; the table changes with :meth:`switch` only.

        Rows are gathered by partition first, so that a partition gets as many files as its size needs. Without
        ``gather`` they aren't shuffled, and a partition gets a file from each task that holds rows of it.
        """
        folder = f"{self.path(table)}/data/{uuid.uuid4().hex}"
        if by is None:
            df.write.parquet(folder)
            return {WHOLE: folder}
        # A copy of the column names the folders; the column itself stays in the files.
        parted = df.withColumn("_part", F.col(by))
        (parted.hint("rebalance", "_part") if gather else parted).write.partitionBy("_part").parquet(folder)
        return {n.removeprefix("_part="): f"{folder}/{n}" for n in self.fs.list_names(folder) if n.startswith("_part=")}

    def replace(self, table: str, df: DataFrame, run_key: str) -> None:
        """Make ``df`` the table's content for this run (idempotent per run)."""
        if not self.has_run(table, run_key):
            self.switch(table, self.write(table, df), run_key)

    def replace_partitions(self, table: str, df: DataFrame, run_key: str, by: str = "month", notes: dict | None = None) -> None:
        """Replace the partitions ``df`` holds, of which it must carry every row (idempotent per run)."""
        if not self.has_run(table, run_key):
            self.switch(table, self.write(table, df, by), run_key, keep_others=True, notes=notes)

    def append(self, table: str, df: DataFrame, run_key: str) -> None:
        """Add a run's rows as the partition of that name (idempotent per run)."""
        self.ensure_table(table, df.schema)
        if not self.has_run(table, run_key):
            self.switch(table, {run_key: self.write(table, df)[WHOLE]}, run_key, keep_others=True)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once below the warehouse and read it back.

        Used where a result feeds several later steps: it is computed once,
        and the lineage of iterative runs ends here (unlike an unpersisted
        ``checkpoint()``, which computes its input twice). Reading back with
        the written schema keeps an empty result readable.
        """
        folder = f"{self.root}/_staging/{name}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


class RunInterrupted(RuntimeError):
    """A run was stopped on purpose before its result took effect."""


def run_key(ts) -> str:
    """Folder-safe name of a run time, sortable as text."""
    return ts.strftime("%Y%m%dT%H%M%S%f")
