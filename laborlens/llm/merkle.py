"""A Merkle manifest of a dataset, with an inclusion proof for every document.

Documents are the leaves of one tree per source; the roots of these trees, in the order of
their sources, are the leaves of the tree of the whole dataset. Every node is the SHA-256 of
up to three consecutive nodes below it.

Trees are cut into aligned subtrees of a few levels (blocks), so no task holds a whole source.
The roots of the blocks are the leaves of the next table of blocks, until one is left. Inside a
block the nodes lie in van Emde Boas order: the upper half of the levels first, then each
subtree below it, both halves again laid out in the same way. A node's address follows from
its level and place alone, both when the block is filled and when siblings are looked up.

A path is what a proof consists of: for each level ``siblings before,siblings after;``, from
the leaf up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.sources.workspace import materialize

FAN = 3  # nodes under one
LEVELS = 5  # of a block, above its leaves
BLOCK = FAN ** LEVELS


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each level of a full tree, from its root down, where its nodes lie."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper = levels // 2
    below = addresses(levels - upper)
    inner = (FAN ** upper - 1) // (FAN - 1)
    starts = inner + sum(map(len, below)) * np.arange(FAN ** upper)
    return addresses(upper) + [(starts[:, None] + level).ravel() for level in below]


def height(total: int) -> int:
    """Levels above the leaves of a block, in a tree of ``total`` nodes at that depth."""
    return next(h for h in range(LEVELS + 1) if FAN ** h >= min(total, BLOCK))


def fill_block(leaves: np.ndarray, levels: int) -> np.ndarray:
    """The nodes of a block by address; those that have nothing below them are empty."""
    where = addresses(levels + 1)
    block = np.zeros(sum(map(len, where)), "S64")
    nodes = leaves
    for level in range(levels, 0, -1):
        block[where[level][:len(nodes)]] = nodes
        data, run = nodes.tobytes(), 64 * FAN
        nodes = np.array([sha256(data[i:i + run]).hexdigest() for i in range(0, len(data), run)], "S64")
    block[0] = nodes[0]
    return block


def leaf_paths(block: np.ndarray, levels: int, above: str) -> list[str]:
    """The path of each leaf of a block whose own root has the path ``above``."""
    paths = [above]
    for where in addresses(levels + 1)[1:]:
        nodes = [node.decode() for node in block[where] if node]
        runs = [nodes[i:i + FAN] for i in range(0, len(nodes), FAN)]
        paths = [f"{''.join(run[:j])},{''.join(run[j + 1:])};{path}"
                 for run, path in zip(runs, paths) for j in range(len(run))]
    return paths


def folded(leaf: str, path: str) -> str:
    """The root that a leaf and its path lead to."""
    for level in path.split(";")[:-1]:
        before, after = level.split(",")
        leaf = sha256(f"{before}{leaf}{after}".encode()).hexdigest()
    return leaf


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes; ``-`` stands for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(leaves: DataFrame, order: str) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree (from 0), and ``total``, the leaves there.

    Places come from one sort of all trees together, so a large tree is spread over many tasks.
    """
    rows = materialize(leaves.sort("tree", order, "digest").select(
        "*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part")), "sorted-leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("total"),
                         (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _tables_of_blocks(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks from the leaves up; in the last one each tree has a single block.

    ``nodes`` has ``tree``, ``at``, ``total``, ``digest``; other columns stay with the leaves, as ``items``.
    """
    @F.pandas_udf("binary")
    def filled(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for digests, totals in batches:
            yield pd.Series([fill_block(np.frombuffer(leaves.encode(), "S64"), height(total)).tobytes()
                             for leaves, total in zip(digests, totals)], dtype=object)

    most = nodes.agg(F.max("total")).first()[0] or 0
    tables = []
    while most:
        carried = [c for c in nodes.columns if c not in ("tree", "total")]  # begins with the place
        members = F.sort_array(F.collect_list(F.struct("at", *[c for c in carried if c != "at"])))
        blocks = (nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "total")
                  .agg(members.alias("items")))
        digests = F.array_join(F.transform("items", lambda item: item["digest"]), "")
        blocks = materialize(blocks.withColumn("nodes", filled(digests, F.col("total"))), "blocks")
        tables.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
                              F.substring("nodes", 1, 64).cast("string").alias("digest"))
        most = 0 if most <= BLOCK else -(-most // BLOCK)
    return tables


def _paths(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of ``tables``, each with its ``path``; ``above`` has ``tree`` and the path of its root.

    Further columns of ``above`` are kept.
    """
    more = [f for f in above.schema.fields if f.name not in ("tree", "path")]
    kept = [f.name for f in more]
    above = above.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(tables):
        items = blocks.schema["items"].dataType.elementType

        def unfold(batches: Iterator[pd.DataFrame], kept=kept) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    leaves = pd.DataFrame(list(row.items))
                    leaves["path"] = leaf_paths(np.frombuffer(row.nodes, "S64"), height(row.total), row.path)
                    yield leaves.assign(tree=row.tree, **{name: getattr(row, name) for name in kept})

        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in [*items.fields, *more])
        above = (blocks.join(above.withColumnRenamed("at", "block").drop("digest"), ["tree", "block"])
                 .mapInPandas(unfold, f"{schema}, tree string, path string"))
    return above


def inclusion_proofs(docs: DataFrame) -> DataFrame:
    """Commit to ``docs`` by one root, and check a copy of every text against it.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and ``received``, the text of the copy to
    be checked; other columns are ignored. Leaves are ordered by ``doc_id``, repeated ids by their
    digest; each row is a leaf of its own. Documents without a source form a tree, the first one. An empty table
    has no rows and no root.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``path``, ``folded_root`` (what the copy
    and the path lead to) and ``verified``, whether that is the root.
    """
    def digest(text: str) -> Column:
        return record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    # The sort reads its input twice, so texts are digested before.
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        digest("text").alias("digest"), digest("received").alias("copy")), "leaves")
    sources = _tables_of_blocks(_placed(leaves, "doc_id"))
    if not sources:
        return leaves.select("doc_id", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "path", "folded_root")],
                             F.lit(True).alias("verified"))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                  F.substring("nodes", 1, 64).cast("string").alias("digest"))
    dataset = _tables_of_blocks(_placed(subroots, "name"))
    root = dataset[-1].select("tree", F.lit("").alias("path"), F.substring("nodes", 1, 64).cast("string").alias("root"))
    above = materialize(_paths(dataset, root).select(
        F.col("name").alias("tree"), "path", "root", F.col("digest").alias("subroot")), "source-paths")

    @F.pandas_udf("string")
    def fold(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for copies, paths in batches:
            yield pd.Series(list(map(folded, copies, paths)), dtype=object)

    return (_paths(sources, above)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", fold("copy", "path").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def proof_digests(docs: DataFrame) -> DataFrame:
    """``inclusion_proofs`` with each path as the SHA-256 of its siblings in a row."""
    return inclusion_proofs(docs).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("path", ",;", ""), 256).alias("proof_sha256"),
        "folded_root", "verified")
