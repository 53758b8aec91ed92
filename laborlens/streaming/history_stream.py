"""The appended roster history, maintained as snapshots arrive in a folder.

A snapshot is one Parquet file or a folder of any number of them, dated by the
``YYYY_MM_DD`` in its name. It has to be moved into the landing folder complete, by a
rename. The file stream source tells which files are new (checkpointed); a
micro-batch then applies, whole and in date order, every snapshot up to the newest
one it has files of that is newer than the stored history. So the history does not
depend on how a snapshot is split into files or batches, and no snapshot is applied
twice. Only file names reach the driver, never rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from laborlens.operators.history import DEFAULT, Layout
from laborlens.plans.history_jobs import RUN, apply_waiting
from laborlens.sources.history_store import RunStore
from laborlens.sources.tables import snapshot_date


def _arrival_date(file: str, landing_dir: str) -> date:
    """Date of the snapshot that a file belongs to: the file's own or its folder's."""
    folder = landing_dir.rstrip("/").rpartition("/")[2]
    return snapshot_date(file.rpartition(f"/{folder}/")[2].split("/")[0])


def start_history_stream(spark: SparkSession, landing_dir: str, store_path: str,
                         checkpoint_path: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         layout: Layout = DEFAULT) -> StreamingQuery:
    """Start applying snapshots that arrive in ``landing_dir``.

    A batch takes all files that are new, unless ``max_files_per_trigger`` limits it. Snapshots are applied one by one
    either way, so a limit saves no memory, and a snapshot of many files then takes many batches.
    """
    key_only = T.StructType([T.StructField(layout.key, T.StringType(), True)])
    reader = spark.readStream.schema(key_only).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(landing_dir).select(F.input_file_name().alias("file"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        dates = [_arrival_date(r["file"], landing_dir) for r in batch.select("file").distinct().collect()]
        if dates:
            apply_waiting(batch.sparkSession, landing_dir, store_path, max(dates), layout)

    writer = (files.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_history(spark: SparkSession, store_path: str) -> DataFrame | None:
    df = RunStore(spark, store_path).read()
    return None if df is None else df.drop(RUN)
