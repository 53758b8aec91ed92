"""Sums over everyone under each manager, in hierarchies of any depth that may run in circles.

Chains of managers are followed by pointer jumping: each round doubles the distance that a row looks
ahead, so a chain of n managers takes about log2(n) rounds of one join, and no table of all
pairs of manager and employee is made. A circle is counted as one node, since everyone in it is under
everyone else there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.sources.workspace import materialize


def _followed(chains: DataFrame, *measures: Column) -> DataFrame:
    """Look ever further ahead until ``measures`` stay the same.

    ``chains`` has ``node``, ``ahead`` and ``least``, the smallest of the nodes passed. Rows whose chain ends go.
    """
    before = None
    while True:
        chains = materialize(chains, "chains")
        state = chains.agg(F.count("*"), *measures).first()
        if state == before or not state[0]:
            return chains
        before = state
        target = chains.select(F.col("node").alias("ahead"), F.col("ahead").alias("further"), F.col("least").alias("more"))
        chains = chains.join(target, "ahead").select("node", F.col("further").alias("ahead"), F.least("least", "more").alias("least"))


def circles(parents: DataFrame) -> DataFrame:
    """The nodes whose chain leads back to them, with ``circle``, the smallest node of theirs.

    ``parents`` has ``node`` (distinct) and ``parent``. Only chains that end in a circle never end, and after
    enough steps they all stand on one: while some node ahead is on none, each round loses one.
    """
    chains = parents.where("parent is not null").select("node", F.col("parent").alias("ahead"), F.col("node").alias("least"))
    inside = _followed(chains, F.count_distinct("ahead")).select(F.col("ahead").alias("node")).distinct()
    around = _followed(chains.join(inside, "node", "left_semi"), F.count_distinct("least"))
    return around.select("node", F.col("least").alias("circle"))


def sums_below(parents: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``measures`` of each node added up with those of all nodes below it, itself included.

    ``parents`` has ``node`` (distinct), ``parent`` (null at the top) and the measures, and holds no circle.
    """
    now = materialize(parents.select("node", F.col("parent").alias("ahead"), *measures), "sums-below")
    while not now.where("ahead is not null").isEmpty():
        # A node with very many others below is added up before rows move.
        given = now.where("ahead is not null").groupBy(F.col("ahead").alias("node")).agg(
            *[F.sum(m).alias(f"_{m}") for m in measures])
        target = now.select(F.col("node").alias("ahead"), F.col("ahead").alias("further"))
        now = materialize(now.join(given, "node", "left").join(target, "ahead", "left").select(
            "node", F.col("further").alias("ahead"),
            *[(F.col(m) + F.coalesce(f"_{m}", F.lit(0))).alias(m) for m in measures]), "sums-below")
    return now.drop("ahead")


def org_rollup(employees: DataFrame) -> DataFrame:
    """Per manager with direct reports: their number, and headcount and salary of everyone below.

    ``employees`` has one row per ``Employee_ID`` with ``Manager_ID``, ``Full_Name`` and ``Salary``. Nobody reports
    to themselves. Someone who manages but is no employee ends the chain and has no name. A manager is
    never counted under themselves, also not in a circle. Null salaries add 0.
    """
    reports = employees.select(
        F.col("Employee_ID").alias("node"), F.when(F.col("Manager_ID") != F.col("Employee_ID"), F.col("Manager_ID")).alias("parent"),
        F.col("Full_Name").alias("name"), F.lit(1).cast("long").alias("headcount"), F.coalesce("Salary", F.lit(0)).cast("long").alias("salary"))
    reports = materialize(reports, "reports")
    managers = reports.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("direct_reports"))
    outside = managers.join(reports, "node", "left_anti").select("node")
    nodes = reports.unionByName(outside.select(
        "node", F.lit(0).cast("long").alias("headcount"), F.lit(0).cast("long").alias("salary")), allowMissingColumns=True)
    own = nodes.join(circles(reports), "node", "left")
    own = materialize(own.withColumn("unit", F.coalesce("circle", "node")), "units")

    # Each circle becomes one unit at the top; what reports to a member of it reports to the unit.
    above = own.select(F.col("node").alias("parent"), F.col("unit").alias("upper"))
    units = (own.withColumn("parent", F.when(F.col("circle").isNull(), F.col("parent"))).join(above, "parent", "left")
             .groupBy(F.col("unit").alias("node")).agg(F.max("upper").alias("parent"), F.sum("headcount").alias("headcount"),
                                                       F.sum("salary").alias("salary")))
    below = sums_below(units, ["headcount", "salary"]).select(
        F.col("node").alias("unit"), F.col("headcount").alias("all_heads"), F.col("salary").alias("all_salary"))
    return managers.join(own, "node").join(below, "unit").select(
        F.col("node").alias("manager_id"), "name", "direct_reports", (F.col("all_heads") - F.col("headcount")).alias("headcount"),
        (F.col("all_salary") - F.col("salary")).alias("salary"))
