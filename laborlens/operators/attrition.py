"""Risk of leaving, learned from who left between earlier roster snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.operators.history import prepare_snapshot

# What the risk depends on. Columns with about as many values as employees would only teach chance.
TRAITS = ["Office", "Department", "Job_Title", "Employment_Type", "Weekly_Hours"]
HASHED_TRAITS = 2 ** 18


def _traits(roster: DataFrame) -> list[Column]:
    """Each trait as trimmed text (a missing one is its own value), and salaries in steps of a quarter."""
    band = F.floor(F.log("Salary") / F.log(F.lit(1.25))) if "Salary" in roster.columns else F.lit(None)
    known = [F.col(c) if c in roster.columns else F.lit(None) for c in TRAITS]
    return [F.coalesce(F.trim(value.cast("string")), F.lit("")).alias(name)
            for name, value in zip([*TRAITS, "Salary_Band"], [*known, band])]


def attrition_risk(snapshots: Sequence[DataFrame]) -> DataFrame:
    """``Employee_ID`` and ``risk`` (0 to 1) for every employee of the newest of ``snapshots``, oldest first.

    A leaver is an employee whom the next snapshot does not list. Rows without a key and keys with
    differing rows are left out, but such a key still counts as listed. The employees of all earlier snapshots
    are counted by their traits, and a logistic regression is fitted on those counts, so
    its input grows with the number of different profiles and not with the rows. The penalty is
    as strong as one unit of evidence: chance differences between small groups weigh little. Where
    there is nothing to learn from, every risk is 0.
    """
    names = [*TRAITS, "Salary_Band"]
    learned = None
    for earlier, later in zip(snapshots, snapshots[1:]):
        listed = later.select("Employee_ID").distinct().withColumn("stays", F.lit(True))
        pair = prepare_snapshot(earlier)[0].join(listed, "Employee_ID", "left").select(
            *_traits(earlier), F.col("stays").isNull().cast("double").alias("left"))
        learned = pair if learned is None else learned.unionByName(pair)
    current = prepare_snapshot(snapshots[-1])[0].select("Employee_ID", *_traits(snapshots[-1]))
    if learned is None:
        return current.select("Employee_ID", F.lit(0.0).alias("risk"))
    profiles = learned.groupBy(*names, "left").agg(F.count(F.lit(1)).cast("double").alias("people")).cache()
    people, leavers = profiles.agg(F.sum("people"), F.sum(F.col("people") * F.col("left"))).first()
    if not leavers or leavers == people:
        return current.select("Employee_ID", F.lit(1.0 if leavers else 0.0).alias("risk"))
    share = leavers / people
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASHED_TRAITS)
    model = LogisticRegression(labelCol="left", weightCol="people", regParam=share * (1 - share)).fit(
        hasher.transform(profiles))
    profiles.unpersist()
    return model.transform(hasher.transform(current)).select(
        "Employee_ID", vector_to_array("probability")[1].alias("risk"))
