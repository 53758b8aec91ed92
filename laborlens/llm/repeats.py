"""Long passages that occur more than once in a corpus, found and removed exactly.

Two equal strings of ``length`` bytes have the same smallest k-gram hash, so every text is
cut into stretches whose windows share that hash, and only stretches of equal hash
can hold equal strings. Equal stretches settle each other. The different ones of a hash are
gathered, one copy each, and indexed by a run-length Burrows-Wheeler transform: text
positions are kept only at the ends of runs, the longest match of a position is compared
there, and it shrinks by one from position to position inside a run. A position whose match
is long enough starts a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.hashing import stretch_hashes
from laborlens.sources.workspace import materialize

LENGTH = 400
GRAM = 100  # bytes per hashed k-gram
PIECE = 4_096  # windows of a stretch; longer ones, such as runs of one character, are cut
# Bytes indexed together, and bytes of different stretches of one hash from which its windows
# are counted one by one instead, spread over all tasks.
INDEX_BYTES, CROWDED = 64 << 10, 1 << 20


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values, in linear time."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.repeat(values[-1:], -len(values) % width)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(hash, start, end, content hash, holds its hash twice) of each stretch of a text."""
    if len(data) < length:
        empty = np.empty(0, np.int64)
        return empty.astype(np.uint64), empty, empty, empty.astype(np.uint64), empty.astype(bool)
    wide = data.astype(np.uint64)
    at = np.arange(len(data) - gram + 1)
    grams = stretch_hashes(wide, at, at + gram)
    width = length - gram + 1
    least = sliding(grams, width, np.minimum)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    parts = (last - first) // PIECE + 1
    place = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
    first, last = np.repeat(first, parts) + place * PIECE, np.repeat(last, parts)
    last = np.minimum(last, first + PIECE - 1)
    edge = np.full(width - 1, least.min(), np.uint64)
    chosen = grams[grams == sliding(np.concatenate([edge, least, edge]), width, np.maximum)]
    values, counts = np.unique(chosen, return_counts=True)
    twice = np.isin(least[first], values[counts > 1])
    return least[first], first, last + length, stretch_hashes(wide, first, last + length), twice


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by sorting pairs of ranks of doubling length; all must differ.

    A rank is the place of the first suffix that is equal so far, so only suffixes that
    still share theirs are sorted again.
    """
    n = len(symbols)
    padded = np.append(symbols + 1, [0, 0]).astype(np.int64)
    key = (padded[:n] << 42) | (padded[1:n + 1] << 21) | padded[2:n + 2]
    order = np.argsort(key)
    places, key, step = np.arange(n), key[order], 3
    rank = np.zeros(n + 1, np.int64)
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = np.maximum.accumulate(np.where(new, places, 0))
        places = places[~(new & np.append(new[1:], True))]
        if not len(places):
            return order
        tied = order[places]
        key = (rank[tied] << 32) | rank[np.minimum(tied + step, n)]
        again = np.argsort(key)
        order[places], key, step = tied[again], key[again], 2 * step


def matching_lengths(texts: list[np.ndarray]) -> np.ndarray:
    """For each position of the texts in a row (one separator each), its longest match elsewhere."""
    symbols = np.concatenate([part for i, text in enumerate(texts) for part in (text, [256 + i])]).astype(np.int64)
    n = len(symbols)
    order = suffix_order(symbols)
    before = symbols[order - 1]  # the transform
    head = np.flatnonzero(np.append(True, before[1:] != before[:-1]))  # where its runs begin
    # Positions sampled at the ends of runs: first row of a run, last row of the run before.
    here, above = order[head], np.append(-1, order[head[1:] - 1])
    padded = np.append(symbols, -1)
    match, active = np.zeros(len(head), np.int64), np.flatnonzero(above >= 0)
    while len(active):
        a = np.minimum(here[active] + match[active], n)
        same = padded[a] == padded[np.minimum(above[active] + match[active], n)]
        active = active[same]
        match[active] += 1
    # In text order a match inside a run is one shorter than that of the position before.
    known = np.full(n, -1, np.int64)
    known[here] = here + match
    at = np.arange(n)
    source = np.maximum.accumulate(np.where(known >= 0, at, 0))
    with_above = np.maximum(known[source] - at, 0)
    in_order = with_above[order]
    longest = np.empty(n, np.int64)
    longest[order] = np.maximum(in_order, np.append(in_order[1:], 0))
    return longest


def covered_runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs covered by strings of ``length`` at ascending ``starts``."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + length


def _as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def _stretch_table(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = []
                for doc_id, text in zip(batch["doc_id"][part:part + 500], batch["text"][part:part + 500]):
                    key, start, end, content, twice = stretches(_as_bytes(text), length, gram)
                    rows.append(pd.DataFrame({"key": key.view(np.int64), "content": content.view(np.int64),
                                              "doc_id": doc_id, "start": start, "end": end, "twice": twice}))
                yield pd.concat(rows, ignore_index=True)

    return docs.select("doc_id", "text").mapInPandas(
        cut, "key long, content long, doc_id long, start int, end int, twice boolean")


def _index(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings among stretches of equal ``key``: ``doc_id``, ``start``, ``end``."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size, last = [], 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if size >= INDEX_BYTES and row.key != last:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row.bytes), row.key
        if rows:
            yield found(rows)

    def found(rows: list) -> pd.DataFrame:
        longest = matching_lengths([np.frombuffer(r.bytes, np.uint8) for r in rows])
        out, at = [], 0
        for row in rows:
            begin, end = covered_runs(np.flatnonzero(longest[at:at + len(row.bytes)] >= length), length)
            out += [(row.doc_id, row.start + int(a), row.start + int(b)) for a, b in zip(begin, end)]
            at += len(row.bytes) + 1
        return pd.DataFrame(out, columns=["doc_id", "start", "end"])

    return (texts.repartition("key").sortWithinPartitions("key")
            .mapInPandas(search, "doc_id long, start int, end int"))


def _count_windows(texts: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many stretches: every string is hashed and counted."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = np.frombuffer(row.bytes, np.uint8).astype(np.uint64)
                at = np.arange(len(data) - length + 1)
                yield pd.DataFrame({
                    "a": stretch_hashes(data, at, at + length).view(np.int64),
                    "b": stretch_hashes(data[::-1].copy(), at, at + length)[::-1].view(np.int64),
                    "doc_id": row.doc_id, "start": row.start + at, "end": row.start + at + length})

    rows = materialize(texts.mapInPandas(windows, "a long, b long, doc_id long, start int, end int"), "windows")
    again = rows.groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1").select("a", "b")
    return rows.join(again, ["a", "b"], "left_semi").select("doc_id", "start", "end")


def repeated_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of what is covered by repeated strings; may overlap."""
    pieces = materialize(_stretch_table(docs, length, gram), "stretches")
    contents = pieces.groupBy("key", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "end")).alias("one"),
        F.max("twice").alias("twice"))
    contents = materialize(contents, "contents")
    copied = contents.filter("copies > 1").select("key", "content")
    whole = pieces.join(copied, ["key", "content"], "left_semi").select("doc_id", "start", "end")

    keys = (contents.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("any"),
                                        F.sum(F.col("one.end") - F.col("one.start")).alias("size"))
            .filter("n > 1 or any").select("key", "n", "size"))
    wanted = (contents.join(keys, "key").filter("copies = 1 or n > 1")
              .select("key", "size", "one.*").groupBy("doc_id").agg(F.collect_list(F.struct("key", "size", "start", "end"))
                                                                    .alias("parts")))

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc in batch.itertuples(index=False):
                data = (doc.text or "").encode("utf-8")
                yield pd.DataFrame([(p["key"], p["size"], doc.doc_id, p["start"], data[p["start"]:p["end"]])
                                    for p in doc.parts], columns=["key", "size", "doc_id", "start", "bytes"])

    texts = materialize(docs.select("doc_id", "text").join(wanted, "doc_id")
                        .mapInPandas(take, "key long, size long, doc_id long, start int, bytes binary"), "passages")
    runs = whole.unionByName(_index(texts.filter(F.col("size") < CROWDED), length))
    crowded = texts.filter(F.col("size") >= CROWDED)
    return runs if crowded.isEmpty() else runs.unionByName(_count_windows(crowded, length))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    ``docs`` has ``doc_id`` (distinct) and ``text``; other columns are ignored. All
    occurrences go, the first one too; strings never cross documents. A null text is empty.

    Returns ``doc_id``, ``kept`` binary (what is left may not be valid UTF-8), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of maximal removed runs.
    """
    by_doc = materialize(repeated_runs(docs, length, gram).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")), "repeated-runs")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = []
            for text, spans in zip(texts, runs):
                data = (text or "").encode("utf-8")
                kept, at, count = [], 0, 0
                for span in spans if spans is not None else ():
                    if span["start"] > at or not count:
                        kept.append(data[at:span["start"]])
                        count += 1
                    at = max(at, span["end"])
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((left, len(data), len(data) - len(left), count))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.select("doc_id", "text").join(by_doc, "doc_id", "left")
            .select("doc_id", cut("text", "runs").alias("c")).select("doc_id", "c.*"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of ``documents`` without repeated passages, as counts and a digest."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
