"""Intermediates are released after a run, results stay."""

import os
import subprocess
import sys

from laborlens.plans import loads, payroll_reports
from laborlens.sources.workspace import release_intermediates, work_path


def test_repeated_runs_leave_no_intermediates(spark, odd_dir):
    release_intermediates(spark)
    folder = work_path(spark, "materialized")
    before = len(os.listdir(folder)) if os.path.exists(folder) else 0
    table = loads.payroll_load(spark, odd_dir)
    for _ in range(2):
        payroll_reports.cost_benchmark(spark, odd_dir).write.format("noop").mode("overwrite").save()
        assert len(os.listdir(folder)) > before
        assert release_intermediates(spark) > 0
        assert len(os.listdir(folder)) == before
    assert table.count() > 0 and release_intermediates(spark) == 0


UNSET = """
from pyspark.sql import SparkSession
from laborlens.sources.workspace import materialize, work_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialize(spark.range(3), "numbers").count() == 3
assert work_root(spark) == work_root(spark)
"""


def test_sessions_without_a_checkpoint_folder_get_one(tmp_path):
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    run = subprocess.run([sys.executable, "-c", UNSET], cwd=package, capture_output=True, text=True,
                         env=env | {"SPARK_CONF_DIR": str(tmp_path)})
    assert run.returncode == 0, run.stderr[-2000:]
