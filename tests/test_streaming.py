"""Streaming jobs on small inputs built here (all rows are made up for the test)."""

import uuid
from datetime import date

from pyspark.sql import functions as F

from laborlens.sources.schemas import TIMESHEETS
from laborlens.sources.workspace import work_path
from laborlens.streaming.history_stream import read_history, start_history_stream


def _entries(spark, rows):
    return spark.createDataFrame(
        [(i, e, wd, h, "build", None, at, None) for i, e, wd, h, at in rows], TIMESHEETS)


def test_history_stream_applies_arrivals_in_date_order(spark):
    root = work_path(spark, "test_hstream", uuid.uuid4().hex)
    landing, store, ckpt = f"{root}/landing", f"{root}/store", f"{root}/ckpt"
    schema = "Employee_ID string, Department string"
    snaps = {
        "roster_2024_01_31": [("1", "A"), ("2", "B")],
        "roster_2024_02_29": [("1", "A"), ("2", "C"), ("3", "D")],
    }
    tmp = f"{root}/build"
    for name, rows in snaps.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp}/{name}")
    fs_cls = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def deliver(name):
        src_dir = fs_cls.Path(f"{tmp}/{name}")
        fs = src_dir.getFileSystem(conf)
        part = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().endswith(".parquet")][0]
        fs.mkdirs(fs_cls.Path(landing))
        fs_cls.FileUtil.copy(fs, part, fs, fs_cls.Path(f"{landing}/{name}.parquet"), False, conf)

    deliver("roster_2024_01_31")
    start_history_stream(spark, landing, store, ckpt).awaitTermination()
    deliver("roster_2024_02_29")
    start_history_stream(spark, landing, store, ckpt).awaitTermination()
    start_history_stream(spark, landing, store, ckpt).awaitTermination()
    rows = {(r["Employee_ID"], r["Effective_Date"]): r["Note"]
            for r in read_history(spark, store).collect()}
    assert rows == {
        ("1", date(2024, 1, 31)): "Original/1",
        ("2", date(2024, 1, 31)): "Original/1",
        ("2", date(2024, 2, 29)): "Changed Department",
        ("3", date(2024, 2, 29)): "New Employee",
    }
    assert read_history(spark, store).where(F.col("Employee_ID") == "1").count() == 1


def test_snapshots_in_several_files_give_the_same_history(spark):
    root = work_path(spark, "test_hstream", uuid.uuid4().hex)
    landing, store = f"{root}/landing", f"{root}/store"
    schema = "Employee_ID string, Department string"
    first = [("1", "A"), ("2", "B"), ("3", "C"), ("3", "X")]  # conflicting rows of 3 are set aside
    second = [("1", "A"), ("2", "C"), ("4", "D")]
    for name, rows in (("roster_2024_01_31", first), ("roster_2024_02_29", second)):
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{landing}/{name}.parquet")
        start_history_stream(spark, landing, store, f"{root}/ckpt").awaitTermination()
    got = {(r["Employee_ID"], r["Effective_Date"].month): r["Note"] for r in read_history(spark, store).collect()}
    assert got == {("1", 1): "Original/1", ("2", 1): "Original/1", ("2", 2): "Changed Department",
                   ("4", 2): "New Employee"}


def test_snapshot_of_many_files_is_one_batch(spark):
    root = work_path(spark, "test-history", uuid.uuid4().hex)
    rows = spark.range(12).selectExpr("cast(id as string) AS Employee_ID", "id AS Salary")
    rows.repartition(6).write.parquet(f"{root}/in/roster_2025_01_31.parquet")
    query = start_history_stream(spark, f"{root}/in", f"{root}/history", f"{root}/checkpoint")
    query.awaitTermination()
    assert [p.batchId for p in query.recentProgress if p.numInputRows] == [0]
    assert read_history(spark, f"{root}/history").count() == 12
