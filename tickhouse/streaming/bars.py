"""Raw bars as a stream: staged bars, close metrics and rule counts kept current.

The stream reads the bar landing folder (``maxFilesPerTrigger`` files per
micro-batch, in arrival order). Staging keeps the max of each measure per
(symbol, date). The month-partitioned table of staged bars is the only place
that remembers them: each batch raises the bars it delivers in ``foreachBatch``,
so the stream carries no state that grows with the history, and a bar
is never dropped for arriving late, however late. The batch id is the run key,
so a batch replayed after a failure is applied once.

Offsets live in the query's checkpoint folder; a stopped query started
again with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from tickhouse.functions import dates
from tickhouse.operators.joins import any_changed
from tickhouse.operators.quality import BAR_RULES, bar_rule_counts, bar_rule_totals
from tickhouse.operators.staging import dedupe_bars
from tickhouse.plans.incremental import close_metrics
from tickhouse.schemas import BAR_MEASURES, STOCK_HISTORY
from tickhouse.sources.tables import Warehouse

STAGED_COLUMNS = ["symbol", "date", *BAR_MEASURES]
METRIC_COLUMNS = [
    "symbol", "date_key", "close", "daily_change", "daily_change_pct",
    "moving_avg_7_day", "moving_avg_30_day", "moving_avg_90_day",
]
#: Earlier rows a recomputed row can depend on (the 90-row frame and the previous close).
WARM_UP_ROWS = 89
#: Landed files that one micro-batch takes at most; the rest follow in the next ones.
FILES_PER_BATCH = 1000


def read_landing(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream a landing folder, or a single landed file, of Parquet files."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs_obj = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs_obj.exists(jvm_path) and fs_obj.getFileStatus(jvm_path).isFile():
        parent = str(jvm_path.getParent().toString())
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(parent)
    return reader.parquet(path)


def _month(col):
    return F.coalesce((dates.date_key(col) / 100).cast("int"), F.lit(0))


def _with_month(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("month", IntegerType(), True)])


def _merge_rows(warehouse: Warehouse, table: str, changed: DataFrame, keys: list[str], batch_key: str) -> None:
    """Replace the changed rows (matched NULL-safely on ``keys``) in their month partitions."""
    months = {str(r["month"]) for r in changed.select("month").distinct().collect()}
    current = warehouse.read(table, months.__contains__)
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(changed[k])
        cond = c if cond is None else cond & c
    kept = current.join(changed, cond, "left_anti")
    warehouse.replace_partitions(table, kept.unionByName(changed.select(*current.columns)), batch_key)


def _raise_bars(warehouse: Warehouse, arrived: DataFrame, batch_key: str) -> None:
    """Raise the measures of stored bars to those that arrived, and add new bars.

    Each bar notes in ``batch`` which batch changed it last; a delivery that repeats known values changes nothing.
    """
    months = {str(r["month"]) for r in arrived.select("month").distinct().collect()}
    stored = warehouse.read("staged_bars", months.__contains__)
    both = stored.unionByName(arrived.withColumn("batch", F.lit(None).cast("string")))
    known = lambda c: F.max(F.when(F.col("batch").isNotNull(), F.col(c))).alias(f"_known_{c}")
    merged = both.groupBy("symbol", "date", "month").agg(
        F.max("batch").alias("_last"), *[F.max(c).alias(c) for c in BAR_MEASURES], *[known(c) for c in BAR_MEASURES]
    )
    raised = F.col("_last").isNull() | any_changed([F.col(c) for c in BAR_MEASURES], [F.col(f"_known_{c}") for c in BAR_MEASURES])
    batch = F.when(raised, F.lit(batch_key)).otherwise(F.col("_last")).alias("batch")
    warehouse.replace_partitions("staged_bars", merged.select(*STAGED_COLUMNS, batch, "month"), batch_key)


def apply_bar_batch(warehouse: Warehouse, bars: DataFrame, batch_id: int, metrics: bool = True) -> None:
    """Merge a batch of raw bars into the staged ones, then recompute the close metrics that changed bars affect.

    A changed bar affects its own row and the 89 following rows of its symbol,
    whose previous close or 7/30/90-row frames include it. Only these are recomputed.
    """
    key = f"batch{batch_id:012d}"
    if warehouse.is_done(key, "batch"):
        return
    _raise_bars(warehouse, warehouse.materialize(dedupe_bars(bars).withColumn("month", _month(F.col("date"))), "staged-batch"), key)
    if metrics:
        staged = warehouse.read("staged_bars").where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        staged = staged.withColumn("_changed", F.when(F.col("batch") == key, F.lit(True)))
        staged = staged.join(staged.where("_changed").select("symbol").distinct(), "symbol", "left_semi")
        recomputed = affected_metrics(staged).select(*METRIC_COLUMNS, _month(F.col("date")).alias("month"))
        recomputed = warehouse.materialize(recomputed, "metrics-batch")
        _merge_rows(warehouse, "close_metrics", recomputed, ["symbol", "date_key"], key)
    warehouse.mark(key, "batch")


def affected_metrics(staged: DataFrame) -> DataFrame:
    """Close metrics of the rows that a bar marked in ``_changed`` has a part in.

    The mark spreads to the rows after it whose frames hold the bar, and from those back to the rows their frames need.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    near = lambda before, after: F.coalesce(F.max("_changed").over(by_day.rowsBetween(-before, after)), F.lit(False))
    spread = staged.withColumns({"_affected": near(WARM_UP_ROWS, 0), "_needed": near(WARM_UP_ROWS, WARM_UP_ROWS)}).where("_needed")
    return close_metrics(spread.withColumn("date_key", dates.date_key(F.col("date")))).where("_affected")


def start_bar_stream(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    metrics: bool = True,
):
    """Start the staging stream; returns the running query (``availableNow`` trigger)."""
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.ensure_table("staged_bars", _with_month(STOCK_HISTORY_STAGED))
    warehouse.ensure_table("close_metrics", _with_month(METRICS_SCHEMA))
    return (
        read_landing(spark, landing, STOCK_HISTORY, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: apply_bar_batch(warehouse, df, batch_id, metrics))
        .trigger(availableNow=True)
        .start()
    )


def staged_bars(warehouse: Warehouse) -> DataFrame:
    """The staged bars so far: one per (symbol, date), each measure its maximum."""
    return warehouse.read("staged_bars").select(*STAGED_COLUMNS)


def start_rule_count_stream(spark: SparkSession, landing: str, warehouse_root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    """Keep, per bar symbol, the number of bars and of failures of each rule that a bar alone decides."""
    warehouse = Warehouse(spark, warehouse_root)
    counts = bar_rule_counts(read_landing(spark, landing, STOCK_HISTORY, files_per_batch))

    def write(df: DataFrame, batch_id: int) -> None:
        warehouse.ensure_table("rule_counts", df.schema)
        warehouse.replace("rule_counts", df, f"batch{batch_id:012d}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def rule_counts(warehouse: Warehouse, symbols: DataFrame) -> DataFrame:
    """Failures of the 15 bar rules so far, in rule order."""
    totals = bar_rule_totals(warehouse.read("rule_counts"), symbols)
    stack = ", ".join(f"'{name}', {name}" for name, _, _ in BAR_RULES)
    return totals.selectExpr(f"stack({len(BAR_RULES)}, {stack}) as (rule, failures)").withColumn("passed", F.col("failures") == 0)


STOCK_HISTORY_STAGED = StructType([*[STOCK_HISTORY[c] for c in STAGED_COLUMNS], StructField("batch", StringType(), True)])
METRICS_SCHEMA = StructType(
    [
        STOCK_HISTORY["symbol"],
        StructField("date_key", IntegerType(), True),
        STOCK_HISTORY["close"],
        *[StructField(c, STOCK_HISTORY["close"].dataType, True) for c in METRIC_COLUMNS[3:]],
    ]
)
