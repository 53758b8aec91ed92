"""Period totals of payroll kept current while corrected exports arrive, in any order.

Every export has a version. Of a record only its highest version counts, whenever it arrived; a withdrawn
record counts nowhere. The store keeps the totals and, as log, the newest versions that arrived. An export is
compared with the stored versions of its own records only, and the totals change by what it replaces:
new amounts are added, those they replace subtracted, also where a record moved to another
period. Sums are exact, so the totals equal a computation from scratch.

Each export that changes anything is one folder, ``run=N``, renamed into place when complete: a run
that stops midway leaves the totals before it. One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.operators.common import LABOR_SUMS, labor_sums, roll_up
from laborlens.operators.cost import totals_from_sums
from laborlens.sources.history_store import STAGING, FileSystemAt
from laborlens.sources.payroll import dedupe_records, normalize_payroll
from laborlens.sources.workspace import materialize

_RUN = re.compile(r"^run=(\d+)(_all)?$")
MERGE_EVERY = 20  # runs after which one holds the newest version of every record, so that later ones read few folders


def _runs(fs: FileSystemAt) -> list[tuple[int, str]]:
    """Committed runs, oldest first, from the last one that holds all records."""
    runs = sorted((int(m[1]), name) for name in fs.child_dirs() if (m := _RUN.match(name)))
    whole = [i for i, (_, name) in enumerate(runs) if name.endswith("_all")]
    return runs[whole[-1] if whole else 0:]


def _newest(records: DataFrame) -> DataFrame:
    by_version = Window.partitionBy("record_id").orderBy(F.desc("version"))
    return records.withColumn("_n", F.row_number().over(by_version)).where("_n = 1").drop("_n")


def apply_export(spark: SparkSession, export: DataFrame, version: int, store_path: str, withdrawn: bool = False) -> bool:
    """Bring the stored totals up to date with a payroll export; whether it changed anything.

    Of an export that withdraws records only ``record_id`` counts. An older version than the stored one, and an export
    that arrives again, change nothing.
    """
    fs = FileSystemAt(spark, store_path)
    runs = _runs(fs)
    arrived = normalize_payroll(dedupe_records(export)).withColumns(
        {"version": F.lit(version), "withdrawn": F.lit(withdrawn), "stored": F.lit(False)})
    known = None
    if runs:
        known = spark.read.parquet(*[f"{fs.root}/{name}/records" for _, name in runs])
        same = known.join(arrived.select("record_id"), "record_id", "left_semi").withColumn("stored", F.lit(True))
        arrived = arrived.unionByName(_newest(same))
    record = Window.partitionBy("record_id")
    before = F.max(F.when(F.col("stored"), F.col("version"))).over(record)
    changed = materialize(arrived.withColumn("_newer", F.coalesce(before < version, F.lit(True))).where("_newer").drop("_newer"),
                          "changed-records")
    new = changed.where(~F.col("stored")).drop("stored")
    if new.isEmpty():
        return False

    sums = labor_sums(changed.where(~F.col("withdrawn")), ["period", "stored"])
    signed = sums.select("period", *[F.when(F.col("stored"), -F.col(c)).otherwise(F.col(c)).cast(sums.schema[c].dataType).alias(c)
                                     for c in LABOR_SUMS])
    if runs:
        signed = signed.unionByName(spark.read.parquet(f"{fs.root}/{runs[-1][1]}/totals").select(signed.columns))
    merge = len(runs) >= MERGE_EVERY
    staged = f"{STAGING}/{uuid.uuid4().hex}"
    (_newest(known.unionByName(new)) if merge else new).write.parquet(f"{fs.root}/{staged}/records")
    roll_up(signed, ["period"]).where("records > 0").write.parquet(f"{fs.root}/{staged}/totals")
    number = runs[-1][0] + 1 if runs else 1
    fs.rename(staged, f"run={number:06d}{'_all' if merge else ''}")
    return True


def read_labor_totals(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The current totals, one row per period that has a record; None before the first export."""
    fs = FileSystemAt(spark, store_path)
    runs = _runs(fs)
    return totals_from_sums(spark.read.parquet(f"{fs.root}/{runs[-1][1]}/totals")) if runs else None
