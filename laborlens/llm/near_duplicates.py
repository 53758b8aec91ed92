"""Near duplicates by n-gram Jaccard similarity, found through parity sketches.

A text is the set of its word runs (shingles). Two kinds of XOR sketch stand for a set:

- Cells: every shingle is dealt to one of many cells, and a cell holds the XOR of its
  shingles' hashes. One shingle more or less changes one cell, so two sets whose
  symmetric difference is smaller than the number of filled cells agree in one at
  least (pigeonhole). Cells are the join keys. Sets are compared within bands of
  size; a set near the top of its band also takes part in the next.
- Bits: every shingle flips one bit. The Hamming distance of two such sketches is at
  most the symmetric difference, which rules out most wrong pairs before the sets
  themselves are compared.

Equal sets are one node throughout, so exact copies make no pairs. Pairs are formed
with one node per shared cell first. Only where that leaves a cell's nodes in several
groups are pairs made between the groups, so no link between different texts is lost
and a large group of near copies costs about one pair per node and cell.

Texts that share much but not enough (a long template with different contents) crowd the cells of
what they share. Their sets are looked up again with each shingle as a cell of its own: these leave out
more of the frequent keys, as a shingle that is replaced changes one of them and not two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.components import connected_components
from laborlens.llm.hashing import mixed, shingle_hashes
from laborlens.sources.workspace import materialize

WORDS = 5
SIMILARITY = 80  # percent
# Cells per shingle at the bottom of a size band. Sets of up to SINGLE shingles, and the
# rare ones whose shingles fill too few cells, use each shingle as a cell of its own.
CELLS, SINGLE = 0.6, 32
OWN_CELLS = 64  # added to a band's number where each shingle is its own cell
# Groups in one cell from which its nodes are looked up by their shingles instead.
CROWDED = 50
# Rounds of comparing one node per cell, before all remaining pairs between groups are compared.
MOST_TURNS = 3
ROWS = 500_000  # rows that a task hands on at a time
SLOTS = 1 << 25  # bits that mark wanted documents; 4 MiB however many these are


def set_id(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    both = np.bitwise_xor.reduce(mixed(shingles), keepdims=True) + shingles.sum(keepdims=True)
    return int(mixed(both).view(np.int64)[0])


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits as 64-bit words; their number is a power of two that grows with the set."""
    width = max(64, 1 << int(len(shingles) - 1).bit_length()) if len(shingles) else 64
    bits = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def cell_keys(shingles: np.ndarray, similarity: int, single: bool = False) -> Iterator[tuple[int, int, np.ndarray]]:
    """(band, keys to leave out, keys) for each size band that the set takes part in.

    A similar set agrees in all but ``changes`` keys at most, so of the keys in any
    common order, the first ``changes + 1`` are enough and the rest may be left out.
    With ``single`` there is one band for all sizes, in which every shingle is a key.
    """
    n = len(shingles)
    if single:
        yield -1, n - n * (100 - similarity) // 100 - 1, mixed(shingles)
        return
    changes = n * (100 - similarity) // similarity
    low = n.bit_length() - 1
    for band in {low, (n * 100 // similarity).bit_length() - 1}:
        filled = 0
        if 1 << band >= SINGLE:
            cells = np.uint64(CELLS * (1 << band))
            cell = (shingles >> np.uint64(32)) * cells >> np.uint64(32)  # ascending, as the shingles are
            first = np.flatnonzero(np.diff(cell, prepend=np.uint64(1 << 63)))
            sums = np.bitwise_xor.reduceat(mixed(shingles + np.uint64(band)), first)
            filled = len(first)
            yield band, max(0, filled - changes - 1), mixed(sums + mixed(cell[first] + np.uint64(band << 40)))
        if filled <= changes:
            yield band + OWN_CELLS, n - changes - 1, mixed(shingles + np.uint64(band + OWN_CELLS))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_hashes(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in found],
                "node": pd.array([set_id(s) if len(s) else None for s in found], "Int64"),
                "bits": [bit_sketch(s) for s in found]})

    return docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, node long, bits array<long>")


def _keys(docs: DataFrame, words: int, similarity: int, single: bool = False) -> DataFrame:
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies met by the same task send their keys once
        parts, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                found = shingle_hashes(text, words)
                if not len(found) or (node := set_id(found)) in seen:
                    continue
                if len(seen) >= ROWS:
                    seen.clear()
                seen.add(node)
                for band, spare, keys in cell_keys(found, similarity, single):
                    parts.append((keys.view(np.int64), node, band, spare))
                    size += len(keys)
                if size >= ROWS:
                    yield table(parts)
                    parts, size = [], 0
        if parts:
            yield table(parts)

    def table(parts: list) -> pd.DataFrame:
        sizes = [len(p[0]) for p in parts]
        return pd.DataFrame({"key": np.concatenate([p[0] for p in parts])} | {
            name: np.repeat(np.array([p[i] for p in parts], kind), sizes)
            for i, name, kind in ((1, "node", np.int64), (2, "band", np.int32), (3, "spare", np.int32))})

    return docs.select("text").mapInPandas(emit, "key long, node long, band int, spare int")


def _shared(keys: DataFrame, name: str) -> DataFrame:
    """The keys that several sets have, without the most frequent ones that each set may leave out.

    Keys that only one set has are the rarest and lead nowhere.
    """
    frequent_first = Window.partitionBy("node", "band").orderBy(F.desc("n"), "key")
    return materialize(
        keys.repartition("key").dropDuplicates(["key", "node"])  # one shuffle serves both this and the count
        .withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
        .withColumn("weight", F.sum("n").over(Window.partitionBy("node", "band")))
        .withColumn("place", F.row_number().over(frequent_first)).filter("place > spare")
        .select("key", "node", "weight"), name)


def _hamming(a: Column, b: Column) -> Column:
    """Distance of two bit sketches; the wider one is folded, which keeps parities."""
    def fold(bits: Column, to: Column) -> Column:
        half = F.greatest(F.floor(F.size(bits) / 2), F.lit(1)).cast("int")
        folded = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > F.size(to), folded).otherwise(bits)

    return F.aggregate(F.zip_with(fold(a, b), fold(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, x: total + x)


def _may_be_similar(similarity: int) -> Column:
    """What sizes and bit sketches of the nodes ``a`` and ``b`` allow."""
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * similarity)
            & (_hamming(F.col("bits_a"), F.col("bits_b")) * (100 + similarity)
               <= (F.col("n_a") + F.col("n_b")) * (100 - similarity)))


def _side(nodes: DataFrame, name: str, *more: Column) -> DataFrame:
    return nodes.select(*more, F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                        F.col("bits").alias(f"bits_{name}"), F.col("doc_id").alias(f"doc_{name}"))


def _wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids`` (``doc_id``, may repeat).

    How many are wanted grows with the corpus, so their ids are not broadcast. Instead each marks
    one bit of a bitmap of fixed size, and texts without a mark are left out before any text moves.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("marks"))
    eight = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (docs.select("doc_id", "text", bucket.alias("bucket")).join(F.broadcast(marks), "bucket")
              .filter(F.getbit(eight, (place % 8).cast("int")) == 1).select("doc_id", "text"))
    # An inner join: a semi join would be moved below the marks, and all texts with it.
    return marked.join(ids.select("doc_id").distinct().hint("merge"), "doc_id")


def _links(likely: DataFrame, docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of the pairs (``a``, ``b`` with ``doc_a``, ``doc_b``) whose sets are similar enough."""
    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: shingle_hashes(text, words).view(np.int64))

    needed = likely.select(F.col("doc_a").alias("doc_id")).union(likely.select("doc_b"))
    sets = materialize(_wanted(docs, needed).select("doc_id", shingles(F.col("text")).alias("shingles")),
                       "candidate-sets")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(sets.select(F.col("doc_id").alias("doc_a"), F.col("shingles").alias("set_a")), "doc_a")
            .join(sets.select(F.col("doc_id").alias("doc_b"), F.col("shingles").alias("set_b")), "doc_b")
            .filter(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * similarity)
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``similarity`` percent.

    Input: ``doc_id`` (distinct) and ``text``; other columns are ignored. A text of fewer
    than ``words`` words has one shingle; a null, empty or blank one has none and is
    linked with nothing.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that the
    document reaches through links (its own if it has none).
    """
    sets = materialize(_sets(docs, words), "sets")
    nodes = materialize(sets.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bits").alias("bits")), "nodes")

    shared = _shared(_keys(docs, words, similarity), "shared-cells")
    by_key = Window.partitionBy("key")

    def with_parts(cells: DataFrame) -> DataFrame:
        """Those cells whose nodes are in several groups; ``part`` names the group of a node."""
        placed = (cells.join(groups, "node", "left")
                  .withColumn("part", F.coalesce("component", "node")).drop("component"))
        return materialize(placed.withColumn("several", F.min("part").over(by_key) != F.max("part").over(by_key))
                           .filter("several").drop("several"), "split-cells")

    # One node per cell is compared with the others there, a different one each time, as
    # long as that joins groups. Cells whose nodes are all in one group are done. The first
    # is the node whose cells are the most common ones: the original among its edited copies.
    links, tried, split = None, None, shared.withColumn("part", F.col("node"))
    for turn in range(MOST_TURNS):
        order = F.struct(F.xxhash64("node", F.lit(turn)) if turn else -F.col("weight"),
                         F.col("node").alias("a"), F.col("part").alias("of"))
        leader = split.groupBy("key").agg(F.min(order).alias("first")).select("key", "first.a", "first.of")
        pairs = (split.join(leader, "key").filter("part != of")
                 .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        likely = materialize(pairs.join(_side(nodes, "a"), "a").join(_side(nodes, "b"), "b")
                             .filter(_may_be_similar(similarity)).select("a", "b", "doc_a", "doc_b"), "likely-pairs")
        new = materialize(_links(likely, docs, words, similarity), "similar")
        joined = not new.isEmpty()
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = new if links is None else links.unionByName(new)
        if joined or turn == 0:
            groups = connected_components(links)
            split = with_parts(split.drop("part"))
        if not joined:
            break

    crowded = materialize(split.groupBy("key").agg(F.count_distinct("part").alias("parts"))
                          .filter(F.col("parts") > CROWDED).select("key"), "crowded-cells")
    if not crowded.isEmpty():
        again = split.join(crowded, "key", "left_semi").select("node").distinct().join(nodes, "node").select("doc_id")
        finer = _shared(_keys(_wanted(docs, again), words, similarity, single=True), "shared-shingles")
        split = split.join(crowded, "key", "left_anti").unionByName(with_parts(finer))

    # Sizes and sketches are wide, so they join only the cells that are left.
    split = materialize(split.join(nodes, "node"), "split-cells")

    def parts(name: str, part: str) -> DataFrame:
        return split.groupBy("key", F.col("part").alias(part)).agg(
            F.count("*").alias(f"size_{name}"), F.min("n_shingles").alias(f"low_{name}"),
            F.max("n_shingles").alias(f"n_{name}"), F.first("bits").alias(f"bits_{name}"))

    def members(name: str, part: str) -> DataFrame:
        return _side(split, name, F.col("key"), F.col("part").alias(part))

    # Sizes and sketches are compared inside the joins, which hand on likely pairs only. Of
    # groups with several members only the range of sizes is compared at first; the members
    # of the larger group then meet the other group, or its only member.
    larger = F.struct("size_a", "p") > F.struct("size_b", "q")
    meeting = (parts("a", "p").join(parts("b", "q"), "key").filter(larger)
               .filter((F.col("low_a") * similarity <= F.col("n_b") * 100)
                       & (F.col("low_b") * similarity <= F.col("n_a") * 100)
                       & ((F.col("size_a") > 1) | _may_be_similar(similarity)))
               .select("key", "p", "q", "size_b", "n_b", "bits_b"))
    across = (meeting.join(members("a", "p"), ["key", "p"])
              .filter((F.col("size_b") > 1) | _may_be_similar(similarity)).drop("n_b", "bits_b")
              .join(members("b", "q"), ["key", "q"])
              .filter(_may_be_similar(similarity))
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                      F.when(F.col("a") < F.col("b"), F.col("doc_a")).otherwise(F.col("doc_b")).alias("doc_a"),
                      F.when(F.col("a") < F.col("b"), F.col("doc_b")).otherwise(F.col("doc_a")).alias("doc_b"))
              .distinct().join(tried, ["a", "b"], "left_anti"))
    across = materialize(across, "pairs")
    more = materialize(_links(across, docs, words, similarity), "similar")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    member = nodes.select("node", "doc_id").join(groups, "node")
    least = member.groupBy("component").agg(F.min("doc_id").alias("least"))
    named = member.join(least, "component").select("node", "least")
    copies = nodes.select("node", F.col("doc_id").alias("kept"))
    return (sets.join(copies, "node", "left").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "kept", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
