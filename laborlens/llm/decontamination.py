"""Benchmark decontamination by winnowing, with DataFrame functions only.

A benchmark item is cut into windows of ``window`` consecutive words; a shorter item is
one window. To find their occurrences without comparing all windows, both sides keep
few fingerprints: the smallest hash of ``k`` words in each run of ``window - k + 1`` such
hashes. Any shared window has the same smallest hash on both sides, so none is missed.
Documents that share a fingerprint are then read again, and the windows around each hit
are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.sources.workspace import materialize

WINDOW = 10
# Letters of ASCII, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _each(first: Column | int, last: Column, f) -> Column:
    """``f`` of every number from ``first`` to ``last``; empty if there is none."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.transform(F.sequence(first, last), f)).otherwise(F.array())


def fingerprints(words: Column, window: int) -> Column:
    """array<struct<hash, at>>: the selected hashes and the word positions (from 1) they start at."""
    k = (window + 1) // 2
    run = window - k + 1
    hashes = _each(1, F.size(words) - (k - 1),
                   lambda i: F.struct(F.xxhash64(F.slice(words, i, k)).alias("hash"), i.alias("at")))
    if run == 1:
        return hashes
    # Through a one-element array the hashes are computed once per text. Positions, not
    # structs, are made distinct: only simple values are looked up in a hash set.
    return F.flatten(F.transform(F.array(hashes), lambda h: F.transform(
        F.array_distinct(_each(1, F.size(h) - (run - 1), lambda i: F.array_min(F.slice(h, i, run))["at"])),
        lambda at: F.get(h, at - 1))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``size`` and ``text`` of each distinct window of each item."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window))
    return (words.withColumn("size", size)
            .select("item_id", "size", F.explode(_each(1, F.size("words") - F.col("size") + 1, lambda i: F.array_join(
                F.slice("words", i, F.col("size")), " "))).alias("text"))
            .distinct())


def _hit_places(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``doc_id``, ``size`` and the word positions where a fingerprint of a benchmark window lies."""
    def marks(rows: DataFrame, words: Column, size: int, *keep: str) -> DataFrame:
        return (rows.select(*keep, F.explode(fingerprints(words, size)).alias("f"))
                .select(*keep, F.lit(size).alias("size"), "f.hash", "f.at"))

    def union(parts: list[DataFrame]) -> DataFrame:
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    wanted = materialize(union([
        marks(windows.filter(F.col("size") == n), F.split("text", " "), n) for n in sizes])
        .select("size", "hash").distinct(), "benchmark-fingerprints")
    tokens = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    return (union([marks(tokens, F.col("words"), n, "doc_id") for n in sizes])
            .join(wanted, ["size", "hash"])
            .groupBy("doc_id", "size").agg(F.collect_set("at").alias("places")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every occurrence of a benchmark window: ``doc_id``, ``start`` (word, from 1), ``size``, ``text``."""
    windows = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most ``window`` numbers
    if not sizes:
        return docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("size"),
                           F.lit("").alias("text")).limit(0)
    places = materialize(_hit_places(docs, windows, sizes), "fingerprint-hits")
    read = docs.select("doc_id", "text").join(places, "doc_id").select(
        "doc_id", "size", "places", words_of(F.col("text")).alias("words"))
    # A window that holds the k words at a place starts at most size - k words before it.
    back = F.col("size") - F.floor((F.col("size") + 1) / 2).cast("int")
    starts = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(
        F.greatest(at - back, F.lit(1)), at))))
    return (read.withColumn("start", F.explode(starts))
            .filter(F.col("start") + F.col("size") - 1 <= F.size("words"))
            .select("doc_id", "start", "size",
                    F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("text"))
            .join(windows.select("size", "text").distinct(), ["size", "text"], "left_semi")
            .select("doc_id", "start", "size", "text"))


def _covered(hits: Column) -> Column:
    """Words covered by an ascending array of struct<start, size>."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(so_far: Column, hit: Column) -> Column:
        end = hit["start"] + hit["size"] - 1
        new = F.greatest(end - F.greatest(so_far["end"], hit["start"] - 1), F.lit(0))
        return F.struct((so_far["words"] + new).alias("words"), F.greatest(so_far["end"], end).alias("end"))

    return F.aggregate(hits, begin, add, lambda so_far: so_far["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document repeats benchmark items.

    ``docs`` has ``doc_id`` (distinct) and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Null and empty texts have no words: such a
    document is clean, such an item never occurs. An item without id can hit but is
    not listed.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items``, ``item_ids`` (sorted as strings, comma-joined) and ``contaminated``.
    """
    windows = benchmark_windows(benchmark, window)
    hits = materialize(benchmark_hits(docs, benchmark, window), "benchmark-hits")
    covered = hits.groupBy("doc_id").agg(
        _covered(F.sort_array(F.collect_set(F.struct("start", "size")))).alias("n_hit"))
    items = (hits.select("doc_id", "size", "text").distinct().join(windows, ["size", "text"])
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    found = covered.join(items, "doc_id", "left")
    return (docs.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_ANY_CASE))
                        .cast("long").alias("n_words"))
            .join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce(F.array_join("items", ","), F.lit("")).alias("item_ids"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of ``documents`` with ``benchmark``; the item list as a digest."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2("item_ids", 256).alias("items_sha256"), "contaminated")
