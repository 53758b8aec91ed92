"""Exact and approximate group medians that never hold a whole group in one task.

Spark's exact ``median`` buffers every distinct value of a group in one task. For
a hot group (one business unit may hold a third of all records) that does not
scale, so the exact median here is a two-pass selection:

1. Per group, the count ``n`` and approximate quantiles just below and above the
   middle (``percentile_approx``, a mergeable sketch with rank error at most
   ``n / accuracy``).
2. Count the rows below the lower bound and, between the two bounds (a band of about
   ``2 * margin * n / accuracy`` rows), the rows of each distinct value. Running
   counts over the distinct values give the exact middle ones, so many equal values
   are no burden on one task.

The margin is several times the sketch's rank error, so the middle is in the band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.operators.common import join_on_keys

ACCURACY = 10_000
MARGIN = 5


def approx_median(df: DataFrame, keys: Sequence[str], value: str, out: str,
                  accuracy: int = ACCURACY, extra: Sequence[Column] = ()) -> DataFrame:
    """A value of each group whose rank is within ``n / accuracy`` of the middle,
    with ``extra`` aggregates of the same pass."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(out), *extra
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str,
                 accuracy: int = ACCURACY, extra: Sequence[Column] = ()) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values for
    an even count. Nulls are ignored.

    ``extra`` aggregate columns are computed in the same pass as the sketch and
    returned beside the median, for every group of ``df`` (the median is null
    for a group without values).
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    eps = MARGIN / accuracy
    stats = df.select(*keys, v.alias("_v"), *[c for c in df.columns if c not in keys]) \
        .groupBy(*keys).agg(
            F.count("_v").alias("_n"),
            F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)
            .alias("_b"),
            *extra,
        )
    extras = [c for c in stats.columns if c not in (*keys, "_n", "_b")]
    rows = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    bounds = stats.where(F.col("_n") > 0).select(
        *keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
        # 1-based ranks of the two middle values
        F.floor((F.col("_n") + 1) / 2).alias("_k1"),
        F.ceil((F.col("_n") + 1) / 2).alias("_k2"),
    )
    joined = join_on_keys(rows, bounds, keys)
    below = joined.groupBy(*keys).agg(
        F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below")
    )
    band = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    counts = band.groupBy(*keys, "_v", "_k1", "_k2").agg(F.count(F.lit(1)).alias("_same"))
    upto = F.col("_below") + F.sum("_same").over(Window.partitionBy(*keys).orderBy("_v"))
    placed = join_on_keys(counts, below, keys).withColumn("_last", upto)

    def value_at(rank: str) -> Column:
        here = (F.col(rank) <= F.col("_last")) & (F.col(rank) > F.col("_last") - F.col("_same"))
        return F.max(F.when(here, F.col("_v")))

    medians = placed.groupBy(*keys).agg(((value_at("_k1") + value_at("_k2")) / 2).alias(out))
    return join_on_keys(stats.select(*keys, *extras), medians, keys, "left")
