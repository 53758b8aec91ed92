"""Where jobs write their own tables when the caller gives no path.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``, read
from the session. Where it names none, a new folder on the default file system is
used and set; on a cluster that file system must be a shared one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


_written: list[str] = []  # intermediates of this process


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        files = hadoop.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
        if files.getUri().getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        new = files.makeQualified(hadoop.Path(f"/tmp/laborlens-{uuid.uuid4().hex}")).toString()
        spark.sparkContext.setCheckpointDir(new)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), "laborlens", *parts])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the work folder and read it back.

    Used for small intermediates that feed several branches of one report: each
    branch prunes columns differently, which defeats exchange reuse, so without
    this the inputs would be scanned once per branch. The written table also cuts
    the lineage, so a lost executor does not recompute it.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", f"{name}-{uuid.uuid4().hex}")
    _written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def release_intermediates(spark: SparkSession) -> int:
    """Delete the intermediates that this process wrote so far, and return their number.

    Call it when the results built on them have been written; frames that still read them fail afterwards.
    Tables and stores that jobs write as their results stay.
    """
    hadoop, count = spark.sparkContext._jvm.org.apache.hadoop.fs, len(_written)
    while _written:
        path = hadoop.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return count
