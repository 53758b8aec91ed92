"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at borders of its units (words, and single other
characters), and the middle goes last. Which units border the cuts is drawn from a
hash of the id, so every run cuts alike.

Cuts are found without listing all units: a Fenwick tree over fixed blocks of bytes holds how
many units and code points begin in each block. A descent by halving steps leads to the
block where a unit begins, and only that block is searched for the border itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others
BLOCK = 512  # bytes


class UnitIndex:
    """Where the units of a text begin: runs of the letters A-Z and a-z, and all other characters one by one."""

    def __init__(self, data: bytes) -> None:
        codes = np.frombuffer(data, np.uint8)
        letter = ((codes | 32) - 97).astype(np.uint8) < 26
        self.chars = (codes & 0xC0) != 0x80  # the first byte of each code point
        self.units = self.chars.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        starts = np.arange(0, len(codes), BLOCK)
        counts = np.stack([np.add.reduceat(flags.astype(np.int64), starts) for flags in (self.units, self.chars)], axis=1)
        self.total = int(counts[:, 0].sum())
        # Node i holds the sums of the blocks from i - (i & -i) to i - 1.
        sums, i = np.concatenate([np.zeros((1, 2), np.int64), counts.cumsum(axis=0)]), np.arange(len(counts) + 1)
        self.tree = (sums - sums[i - (i & -i)]).tolist()

    def begin(self, unit: int) -> tuple[int, int]:
        """Offsets, in bytes and in code points, of where a unit (from 0) begins, or the text ends."""
        block, units, chars = 0, 0, 0
        for step in (1 << i for i in reversed(range(len(self.tree).bit_length()))):
            if block + step < len(self.tree) and units + self.tree[block + step][0] <= unit:
                block += step
                units, chars = units + self.tree[block][0], chars + self.tree[block][1]
        at = block * BLOCK
        if unit >= self.total:
            return len(self.units), chars
        within = int(np.flatnonzero(self.units[at:at + BLOCK])[unit - units])
        return at + within, chars + int(self.chars[at:at + within].sum())


def rearranged(text: str | None, draws: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the output of one text."""
    text = text or ""
    if not text:
        return 0, "plain", None, None, text
    data = text.encode("utf-8")
    index = UnitIndex(data)
    if draws[2] % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.total, "plain", None, None, text
    (a, first), (b, last) = map(index.begin, sorted(draw % (index.total + 1) for draw in draws[:2]))
    prefix, middle, suffix = (part.decode("utf-8") for part in (data[:a], data[a:b], data[b:]))
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        return index.total, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.total, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, for empty texts, texts
    that hold a marker themselves, and a tenth of the rest. A null text counts as empty. Rows of equal
    ``doc_id`` are cut by the same draws; other columns are ignored.
    """
    @F.pandas_udf("n_units long, form string, prefix_chars long, middle_chars long, output string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, draws in batches:
            rows = pd.DataFrame([rearranged(*row) for row in zip(texts, draws)],
                                columns=["n_units", "form", "prefix_chars", "middle_chars", "output"])
            yield rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = F.array(*[F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    return docs.select("doc_id", cut(F.col("text"), draws).alias("cut")).select("doc_id", "cut.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    def parts(*marks: str) -> str:
        return "(?s)^" + "".join(f"{mark}(.*)" for mark in marks) + "$"

    return (F.when(form == "psm", F.regexp_replace(output, parts(PREFIX, SUFFIX, MIDDLE), "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, parts(SUFFIX, PREFIX, MIDDLE), "$2$3$1")).otherwise(output))


def document_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` rearranged, as counts and digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
