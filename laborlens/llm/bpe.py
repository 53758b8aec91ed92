"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece there is exactly one token that ends its encoding. A
token can end a prefix if it and the token that ends the rest stay apart when the
two are encoded together. Storing that last token per prefix gives the encoding of
every prefix at once, so text can be appended without starting over, and after an
edit only the pieces near it are encoded again.

A text is first cut into pieces by a split pattern; each piece is encoded alone.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
# Pieces and token pairs remembered by one Python worker.
MAX_REMEMBERED = 300_000
# A match of the split pattern depends on at most this many characters after it.
LOOKAHEAD = 3


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to ranks, from a file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class PrefixEncoder:
    """Encodes pieces by the last token of each of their prefixes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every beginning of a token: its rank if it is a token itself, else -1.
        self.starts = {token[:n]: -1 for token in ranks for n in range(1, len(token))} | ranks
        self.ranks = ranks
        self.matches = regex.compile(pattern).finditer
        self.split = regex.compile(pattern).findall
        self._halves: dict[int, tuple[int, int]] = {}
        self._pairs: dict[int, bool] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        known = self._halves.get(token)
        if known is None:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                at = min(range(len(parts) - 1),
                         key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 40))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]])
        return known

    def _apart(self, left: int, right: int) -> bool:
        # Undo the merges at the border, newest first. A merge across the border
        # happens if it ranks before the merge that was just undone; of two equal
        # merges the one further left comes first.
        tokens, ranks, undone, undid_right = self.tokens, self.ranks, 1 << 40, False
        while True:
            a, b = tokens[left], tokens[right]
            across = ranks.get(a + b)
            if across is not None and (across < undone or across == undone and undid_right):
                return False
            if len(b) > 1 and (len(a) == 1 or right >= left):
                undone, undid_right, right = right, True, self.halves(right)[0]
            elif len(a) > 1:
                undone, undid_right, left = left, False, self.halves(left)[1]
            else:
                return True

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        key = left << 32 | right
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) >= MAX_REMEMBERED:
                self._pairs.clear()
            known = self._pairs[key] = self._apart(left, right)
        return known

    def last_tokens(self, piece: bytes) -> list[int]:
        """The last token of the encoding of each prefix, shortest prefix first."""
        size, starts, pairs = len(piece), self.starts, self._pairs
        last = [-1] * size
        for start in range(size):
            before = last[start - 1] if start else None
            for end in range(start, size):
                token = starts.get(piece[start:end + 1])
                if token is None:
                    break
                if token >= 0 and last[end] < 0:
                    if before is None:
                        last[end] = token
                        continue
                    apart = pairs.get(before << 32 | token)
                    if apart if apart is not None else self.stay_apart(before, token):
                        last[end] = token
        return last

    def walk(self, last: list[int]) -> tuple[int, ...]:
        """The encoding that a list of last tokens stands for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return tuple(reversed(out))

    def piece(self, text: str) -> tuple[int, ...]:
        ids = self._pieces.get(text)
        if ids is None:
            data = text.encode("utf-8")
            whole = self.ranks.get(data)
            ids = (whole,) if whole is not None else self.walk(self.last_tokens(data))
            if len(self._pieces) >= MAX_REMEMBERED:
                self._pieces.clear()
            if len(text) <= 64:
                self._pieces[text] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.split(text) for i in self.piece(piece)]

    def decode_bytes(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text with its tokens per piece, kept exact under appends and edits."""

    def __init__(self, encoder: PrefixEncoder, text: str = "") -> None:
        self.encoder = encoder
        self.pieces: list[str] = encoder.split(text)
        self.ids: list[tuple[int, ...]] = [encoder.piece(p) for p in self.pieces]
        self.pieces_encoded = len(self.pieces)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def tokens(self) -> list[int]:
        return [i for ids in self.ids for i in ids]

    def append(self, text: str) -> None:
        self.replace(sum(map(len, self.pieces)), 0, text)

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in place of ``length`` characters at ``start``.

        Splitting restarts at the last piece that the edit cannot reach, and stops as
        soon as it meets an old piece boundary behind the edit.
        """
        first, at = 0, 0
        while first < len(self.pieces) and at + len(self.pieces[first]) + LOOKAHEAD <= start:
            at += len(self.pieces[first])
            first += 1
        old_ends, end = {}, at
        for n, piece in enumerate(self.pieces[first:], first + 1):
            end += len(piece)
            if end >= start + length:
                old_ends[end - length + len(new)] = n
        rest = "".join(self.pieces[first:])
        rest = rest[:start - at] + new + rest[start - at + length:]
        made, position, after = [], at, len(self.pieces)
        for match in (m.group() for m in self.encoder.matches(rest)):
            if position >= start + len(new) and position in old_ends:
                after = old_ends[position]
                break
            made.append(match)
            position += len(match)
        self.pieces_encoded = len(made)
        self.pieces[first:after] = made
        self.ids[first:after] = [self.encoder.piece(p) for p in made]


class SharedRanks:
    """A rank file as it is broadcast, with the encoder that a Python worker makes of it.

    The worker drops both at its next task that does not encode, so other steps have that memory.
    """

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def encoder(self) -> PrefixEncoder:
        return PrefixEncoder(read_ranks(self.data))


def _shared_ranks(spark: SparkSession, tokenizer_dir: str | None):
    # One vocabulary file, under 1 MB, sent to each executor once.
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as file:
        return spark.sparkContext.broadcast(SharedRanks(file.read()))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` array<int>; a null text has none. Replaces a column of that name."""
    ranks = _shared_ranks(docs.sparkSession, tokenizer_dir)

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ranks.value.encoder
        for batch in texts:
            yield pd.Series([encoder.encode(t or "") for t in batch], dtype=object)

    return docs.withColumn("token_ids", ids(F.col("text")))


def decode_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``decoded`` binary: the bytes that ``token_ids`` stand for (null: none)."""
    ranks = _shared_ranks(docs.sparkSession, tokenizer_dir)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ranks.value.encoder
        for batch in batches:
            yield pd.Series([encoder.decode_bytes(() if i is None else i) for i in batch], dtype=object)

    return docs.withColumn("decoded", decoded(F.col("token_ids")))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each text, decode the tokens, and return the count and both digests.

    Same tokens as ``encode_texts`` and bytes as ``decode_tokens``, in one pass that
    moves no token lists between Python and the JVM. A null text counts as empty; all
    columns but ``doc_id`` and ``text`` are ignored.
    """
    ranks = _shared_ranks(docs.sparkSession, tokenizer_dir)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ranks.value.encoder
        for batch in texts:
            rows = []
            for text in batch:
                ids = encoder.encode(text or "")
                rows.append((len(ids),
                             hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(encoder.decode_bytes(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text of ``documents``."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
