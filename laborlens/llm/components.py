"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for all nodes in ``links``.

    ``links`` has columns ``a`` and ``b``. Each round points nodes at the smallest node
    around them, first for larger neighbours, then for smaller ones, until every link
    leads straight to the smallest node of its component. That takes few rounds even
    for long chains. Minima are taken before data moves, so a node with very many
    links is no burden on one task.
    """
    def both_ways(rows: DataFrame) -> DataFrame:
        return rows.select("a", "b").unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def state(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links")
    before = state(now)
    while True:
        around = both_ways(now)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a != b").distinct())
        large = materialize(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = materialize(small.select("a", F.col("m").alias("b"))
                          .unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
                          .filter("a != b").distinct(), "links")
        after = state(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
