"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import hashlib
import json
import tempfile
from collections.abc import Iterable

from pyspark.sql import SparkSession

#: Settings the jobs rely on. UTC keeps ``timestamp`` arithmetic free of
#: daylight-saving surprises; ANSI mode (the default) turns decimal overflow and
#: bad casts into errors instead of silent NULLs; AQE re-plans joins and
#: coalesces shuffle partitions from runtime sizes and splits skewed partitions.
#: Rows that lie together by symbol are joined by symbol and date where they are.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickhouse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF``.

    Extra keyword settings use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs depend on in an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.parquet.inferTimestampNTZ.enabled", "spark.sql.requireAllClusterKeysForCoPartition"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickhouse-ckpt-"))
    return sc.getCheckpointDir()


#: Session setting naming where the jobs keep their warehouses; when unset
#: they use a folder below ``spark.checkpoint.dir``.
WAREHOUSE_DIR_CONF = "tickhouse.warehouse.dir"


def working_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs: below ``tickhouse.warehouse.dir`` if set, else ``spark.checkpoint.dir``.

    Spark keeps its own checkpoints in a new folder for every session; job outputs lie beside
    those, where the next session finds them.
    """
    base = spark.conf.get(WAREHOUSE_DIR_CONF, None)
    if base:
        return "/".join([base.rstrip("/"), *parts])
    root = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return "/".join([root, "tickhouse", *parts])


def source_files(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> dict[str, list[int]]:
    """Length and modification time of every data file of the named source tables."""
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for table in sorted(tables):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(hconf)
        for status in fs.listStatus(path) if fs.exists(path) else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):  # markers of finished writes are no data
                found[f"{table}/{name}"] = [status.getLen(), status.getModificationTime()]
    return found


def short_hash(value: object) -> str:
    """Sixteen hex digits that name a folder."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:16]
