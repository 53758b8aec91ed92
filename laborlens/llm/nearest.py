"""Approximate nearest neighbours by cross-polytope hashing, ranked exactly.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) moves a
unit vector to a random place; its hash is the signed axis nearest to it there.
Vectors with a small angle often share that axis. Each of several tables has its own
rotation. A query looks up its few nearest axes in every table, and the vectors
found there are compared with it by their true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.sources.workspace import materialize


@dataclass(frozen=True)
class HashTables:
    """``tables`` rotations; a query looks at ``probes`` axes in each.

    Near-random vectors need many probes: among 2,000 of 64 dimensions, whose fifth
    neighbour has a cosine of only about 0.35, 8 tables with 8 probes find 0.91 of the
    true five nearest, with 16 probes 0.99.
    ``block`` bounds the vectors, and the queries, that one task compares at a time.
    """

    tables: int = 8
    probes: int = 16
    seed: int = 7
    block: int = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                        axis=2).reshape(n, width)
        half *= 2
    return rows


def signed_axes(vectors: np.ndarray, table: int, probes: int, seed: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated vector, nearest first."""
    size = vectors.shape[1]
    width = 1 << max(0, size - 1).bit_length()
    signs = np.random.default_rng((seed, table, size)).choice([-1.0, 1.0], (3, width))
    rows = np.zeros((len(vectors), width))
    rows[:, :size] = vectors
    for flip in signs:
        rows = hadamard(rows * flip)
    both = np.concatenate([rows, -rows], axis=1)
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _buckets(vector: Column, at: HashTables, probes: int) -> Column:
    """array<struct<cell, axis>> of a vector; ``cell`` tells tables and vector sizes apart."""

    @F.pandas_udf("array<struct<cell:long,axis:int>>")
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), dtype=object)
            sizes = batch.map(len).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = np.stack(batch.iloc[rows].to_numpy()).astype(float)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                axes = [signed_axes(vectors, t, probes, at.seed) for t in range(at.tables)]
                for i, row in enumerate(rows):
                    out.iloc[row] = [{"cell": int(size) * at.tables + t, "axis": int(a)}
                                     for t in range(at.tables) for a in axes[t][i]]
            yield out

    return buckets(vector)


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision, the same for equal rows."""
    def unit(rows: np.ndarray) -> np.ndarray:
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))

    return (unit(queries) * unit(vectors)).sum(axis=1)


def _best(queries: pd.DataFrame, found: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows of one block, without its own id."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or found.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "vec_id": "int64"})
    q, v = np.stack(queries["vector"]).astype(float), np.stack(found["vector"]).astype(float)
    ids = found["vec_id"].to_numpy()
    unit = v / np.abs(v).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    parts = []
    for start in range(0, len(q), 256):
        block = q[start:start + 256] / np.abs(q[start:start + 256]).max(axis=1, keepdims=True)
        block /= np.linalg.norm(block, axis=1, keepdims=True)
        rough = block @ unit.T
        for i, row in enumerate(rough, start):
            own = queries["vec_id"].iat[i]
            row[ids == own] = -np.inf
            floor = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= floor - 1e-9) & (row > -np.inf))
            score = cosines(np.broadcast_to(q[i], (len(near), q.shape[1])), v[near])
            first = np.lexsort((ids[near], -score))[:k]
            parts.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][first],
                                       "score": score[first]}, columns=columns))
    return pd.concat(parts, ignore_index=True)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0)


def _compare(queries: DataFrame, index: DataFrame, block: int, k: int) -> DataFrame:
    """Best ``k`` per query and block; both sides have vec_id, vector, cell, axis.

    A large bucket is cut into blocks on both sides, and every block of queries meets
    every block of vectors, so no task holds a whole bucket.
    """
    keys = ["cell", "axis", "a", "b"]

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell", "axis").agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    # One row per axis and table.
    cuts = count(queries, "query_blocks").join(count(index, "blocks"), ["cell", "axis"])

    def dealt(rows: DataFrame, own: str, other: str, own_block: str, other_block: str) -> DataFrame:
        return (rows.join(cuts, ["cell", "axis"])
                .withColumn(own_block, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(other_block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*[F.col(c).alias(c) for c in (*keys, "vec_id", "vector")]))

    return (dealt(queries, "query_blocks", "blocks", "a", "b").groupBy(*keys)
            .cogroup(dealt(index, "blocks", "query_blocks", "b", "a").groupBy(*keys))
            .applyInPandas(lambda q, v: _best(q, v, k), "query_id long, vec_id long, score double"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5,
                    at: HashTables = HashTables()) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by largest cosine.

    Input: ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored except by ``is_query``, which picks the queries. All rows but the query's
    own id are candidates. Vectors that are null, empty, all zero, or that hold null
    or non-finite components take no part; vectors of different length are not
    compared. Rows that repeat an id count once, by their best score. Equal scores
    rank the smaller id first.

    A query that finds fewer than ``k`` vectors in its buckets is compared with every
    axis of the first table, that is, with all vectors.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    rows = (vectors.filter(_usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("query")))

    def placed(of: DataFrame, probes: int) -> DataFrame:
        # Written once: block counts and comparison both read the hashes.
        hashed = materialize(of.select("vec_id", "vector",
                                       _buckets(F.col("vector"), at, probes).alias("buckets")), "hashed")
        return (hashed.select("vec_id", "vector", F.explode("buckets").alias("at"))
                .select("vec_id", "vector", "at.cell", "at.axis"))

    queries = rows.filter("query")
    index = placed(rows, 1)
    found = materialize(_ranked(_compare(placed(queries, at.probes), index, at.block, k), k), "nearest")
    served = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(served, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    first = index.filter(F.col("cell") % at.tables == 0)
    everywhere = (short.withColumn("cell", F.size("vector").cast("long") * at.tables)
                  .join(first.select("cell", "axis").distinct(), "cell")
                  .select("vec_id", "vector", "cell", "axis"))
    rest = _ranked(_compare(everywhere, first, at.block, k), k)
    return found.join(served, F.col("query_id") == served["vec_id"], "left_semi").unionByName(rest)


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector id, searched among all rows."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"),
                           F.col("vec_id") % 50 == 0)
