"""An alert as soon as an employee's logged hours of a week pass a limit.

Entries arrive as Parquet files in a landing folder, in the order in which they were entered. A table keeps each
entry that counts, with the employee's hours of that week up to it; the entry whose sum passes the limit is the alert.
A batch looks up the sums and entries stored for its months, so a copy delivered later does not count. Nothing is kept for
a week after its alert, so a busy account takes little room.

Each batch is committed atomically as one folder that names the stream and its batch: after a restart
no alert is lost or raised again. Every ``MERGE_AFTER`` batches a folder repeats all that is stored, so that later
batches and readers need not look at the folders before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborlens.operators.common import join_on_keys
from laborlens.sources.schemas import TIMESHEETS
from laborlens.sources.staged_commit import commit_folder
from laborlens.streaming.timesheet_hours import read_batches, stored_batches

LIMIT = 40.0
MERGE_AFTER = 100
WEEK = ["employee_id", "week_start"]
COUNTED = "entry_id long, employee_id string, week_start date, entered_at timestamp, total double, raised boolean, month string"


def _stored(spark: SparkSession, table_path: str) -> tuple[list[str], DataFrame | None]:
    """Names of the folders since the newest that repeats all before it, and their entries."""
    folders = [name for _, name in sorted(stored_batches(spark, table_path).items())]
    whole = max((i for i, name in enumerate(folders) if "_whole_" in name), default=0)
    entries = read_batches(spark, table_path, folders[whole:], COUNTED).drop("batch") if folders else None
    return folders[whole:], entries


def count_entries(entries: DataFrame, stored: DataFrame | None, limit: float = LIMIT) -> DataFrame:
    """The new entries that count, up to the alert of each employee and week (from Monday).

    Entries add up in the order of ``entered_at``, then ``entry_id``. ``total`` is the sum so far and ``raised`` tells whether
    it passes ``limit``. Null, NaN and negative hours add nothing.
    """
    week = F.date_trunc("week", "work_date").cast("date")
    new = (entries.where((F.col("hours") > 0) & ~F.isnan("hours")).dropDuplicates(["entry_id"])
           .select("entry_id", "employee_id", week.alias("week_start"), "entered_at", "hours", F.lit(0.0).alias("before")))
    if stored is not None:
        sums = stored.groupBy(*WEEK).agg(F.max("total").alias("before"))
        new = (join_on_keys(new.drop("before").join(stored.select("entry_id"), "entry_id", "left_anti"), sums, WEEK, "left")
               .fillna(0.0, ["before"]).where(F.col("before") <= limit))
    in_order = Window.partitionBy(*WEEK).orderBy("entered_at", "entry_id")

    def total(last: int) -> Column:
        hours = F.sum("hours").over(in_order.rowsBetween(Window.unboundedPreceding, last))
        return F.round(F.col("before") + F.coalesce(hours, F.lit(0.0)), 6)

    return (new.withColumns({"total": total(0), "_earlier": total(-1)}).where(F.col("_earlier") <= limit)
            .select("entry_id", *WEEK, "entered_at", "total", (F.col("total") > limit).alias("raised"),
                    F.date_format("week_start", "yyyy-MM").alias("month")))


def add_alerts(entries: DataFrame, table_path: str, source: str, merge_after: int = MERGE_AFTER) -> None:
    """Store the entries that count and the alerts that they raise, once per ``source``."""
    spark = entries.sparkSession
    batches = stored_batches(spark, table_path)
    if any(name.endswith(f"_{source}") for name in batches.values()):
        return
    folders, stored = _stored(spark, table_path)
    known = stored
    if stored is not None:
        month = F.date_format(F.date_trunc("week", "work_date"), "yyyy-MM")
        known = stored.where(F.col("month").isin([r[0] for r in entries.select(month).distinct().collect()]))
    new, kind = count_entries(entries, known), ""
    if len(folders) >= merge_after:
        new, kind = new.unionByName(stored), "whole_"
    commit_folder(spark, new, table_path, f"batch={max(batches, default=0) + 1:08d}_{kind}{source}", partition_by="month")


def start_alerts(spark: SparkSession, landing_dir: str, alerts_path: str, checkpoint_path: str,
                 available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream from ``landing_dir``; alerts are added to the table at ``alerts_path``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint, so it tells streams apart.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_alerts(batch, alerts_path, f"{stream}_{batch_id}")

    writer = (spark.readStream.schema(TIMESHEETS).parquet(landing_dir).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """One row per employee and week whose hours passed the limit, with the time and sum of the entry that did it."""
    _, stored = _stored(spark, alerts_path)
    stored = spark.createDataFrame([], COUNTED) if stored is None else stored
    return stored.where("raised").select(*WEEK, F.col("entered_at").alias("alerted_at"), F.col("total").alias("hours"))
