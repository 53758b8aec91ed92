"""Proposed repairs of misspelt dimension values; no data are changed.

Values are compared by their plain form: lower case, without white space. Candidates come from joins on equal parts
and not from comparing all values: if two plain forms differ by at most two edits, one of three parts of
the one stands unchanged in the other, at most two places from where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
LEAST_LENGTH = 8  # of plain forms that may differ at all


def value_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``dimension``, ``value`` and ``n`` rows, of the named columns of each table; nulls are left out."""
    counts = None
    for table, columns in tables.values():
        pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in columns])
        part = table.select(F.inline(pairs)).where("value is not null").groupBy("dimension", "value").agg(F.count("*").alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _part(length: Column, i: int) -> tuple[Column, Column]:
    """Where part ``i`` of a text of ``length`` begins (from 1), and how long it is."""
    begin = F.floor(length * i / (MOST_EDITS + 1)).cast("int")
    return begin + 1, F.floor(length * (i + 1) / (MOST_EDITS + 1)).cast("int") - begin


def propose_repairs(counts: DataFrame) -> DataFrame:
    """For each value that a more frequent one of its dimension can repair: that value, both counts and the distance.

    Distance 0 (only case or white space differ) is enough at any length; else it is at most two, and both plain forms have
    at least eight characters. The most frequent repairing value is proposed, ties by distance, then text.
    """
    plain = counts.withColumn("plain", F.regexp_replace(F.lower("value"), r"(?U)\s", "")).withColumn("size", F.length("plain"))
    long = plain.where(F.col("size") >= LEAST_LENGTH)
    parts = range(MOST_EDITS + 1)

    def key(i: int, size: Column, text: Column) -> Column:
        return F.struct(F.lit(i).alias("i"), size.alias("of"), text.alias("text"))

    own = F.array(*[key(i, F.col("size"), F.substring("plain", *_part(F.col("size"), i))) for i in parts])
    looked_up = F.array(*[
        key(i, other, F.substring("plain", begin + shift, width))
        for more in range(-MOST_EDITS, MOST_EDITS + 1) for other in [(F.col("size") + more).cast("int")]
        for i in parts for begin, width in [_part(other, i)] for shift in range(-MOST_EDITS, MOST_EDITS + 1)])
    value = F.struct("value", "n", "plain")
    near = (long.select("dimension", value.alias("a"), F.explode(looked_up).alias("key")).distinct()
            .join(long.select("dimension", value.alias("b"), F.explode(own).alias("key")), ["dimension", "key"]))
    same = (plain.select("dimension", "plain", value.alias("a"))
            .join(plain.select("dimension", "plain", value.alias("b")), ["dimension", "plain"]))
    pairs = near.select("dimension", "a", "b").unionByName(same.select("dimension", "a", "b")).where("b.n > a.n").distinct()
    found = pairs.withColumn("distance", F.levenshtein("a.plain", "b.plain", MOST_EDITS)).where("distance >= 0")
    best = F.min(F.struct((-F.col("b.n")).alias("less"), "distance", F.col("b.value").alias("proposed")))
    return (found.groupBy("dimension", "a.value", "a.n").agg(best.alias("best"))
            .select("dimension", "value", F.col("n").alias("value_rows"), "best.proposed",
                    (-F.col("best.less")).alias("proposed_rows"), "best.distance"))
