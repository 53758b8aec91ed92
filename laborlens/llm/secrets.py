"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

Patterns find assignments, access keys and long hexadecimal strings. The field tags a text's
tokens as beginning a secret, continuing it or outside, from their shape, the words beside
them and what kind of text they stand in. The most probable tags of a row of neighbouring
tokens are found together (Viterbi).

A token that could be secret holds a digit and has at least eight characters; all
others are outside by definition, so only rows of such tokens have to be decoded.

The field is trained on made-up lines of common formats of secrets and of harmless look-alikes,
and on a sample of the corpus, where the patterns are the labels.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pattern, group whose length counts, and least length. In order of kind. An assignment that is too short still
# takes up its text; runs of one class of characters may as well ask for their length themselves.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
TAGGED = "tagged"  # kind of the spans that only the field finds

SIGNS = "A-Za-z0-9+/_.~@$%^&*!#-"
TOKEN = re.compile(rf"(?<![{SIGNS}])[A-Za-z+/_.~@$%^&*!#-]*+\d[{SIGNS}]*+={{0,2}}")
LEAST = 8  # characters of a token
WORD = re.compile(r"[^\W\d_]+")
NEAR = 40  # characters on each side in which neighbouring words are looked for
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 13  # of hashed features
SAMPLE = 2_000  # texts of the corpus to learn from, of up to 100,000 characters
LONGEST_ROW = 8  # tokens of a row to learn from
MADE_UP = 4_000  # lines to learn from
CAUTION = 1.0  # log odds that a secret has to win by

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the patterns find, by start, then in the order of kinds."""
    assigns = ":" in text or "=" in text
    found = [(match.start(), rank, kind, match.end()) for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             if assigns or kind != "assign" for match in pattern.finditer(text) if len(match[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def token_rows(text: str) -> list[list[tuple[int, int]]]:
    """Tokens that may be secret, in rows of those with nothing but white space between them."""
    rows: list[list[tuple[int, int]]] = []
    for match in TOKEN.finditer(text):
        start, end = match.start(), match.end()
        while text[end - 1] == ".":
            end -= 1
        if end - start < LEAST:
            continue
        if rows and start - rows[-1][-1][1] <= 2 and text[rows[-1][-1][1]:start].isspace():
            rows[-1].append((start, end))
        else:
            rows.append([(start, end)])
    return rows


def _quarter(part: int, whole: int) -> int:
    return 4 * part // max(whole, 1)


def file_features(text: str) -> list[str]:
    """How much the text looks like settings or code."""
    marks = sum(map(text.count, "={};<>"))
    return [f"file {min(3, 200 * marks // len(text))}", f"lines {min(3, 100 * text.count(chr(10)) // len(text))}"]


def token_features(text: str, start: int, end: int, file: list[str]) -> np.ndarray:
    """Hashed features of one token."""
    token = text[start:end]
    kinds = re.sub(r"[^a0A]", "-", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", token))))
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    letters = len(token) - kinds.count("0") - kinds.count("-")
    before, after = text[max(0, start - NEAR):start], text[end:end + NEAR]
    words = [w.lower() for w in WORD.findall(before)[-2:]]
    following = WORD.search(after)
    features = [
        "always", f"size {min(len(token) // 4, 12)}", f"kinds {''.join(sorted(set(kinds)))}",
        f"changes {_quarter(changes, len(token))}", f"digits {_quarter(kinds.count('0'), len(token))}",
        f"signs {''.join(sorted(set(re.sub('[A-Za-z0-9]', '', token))))}",
        f"vowels {_quarter(len(re.findall('[aeiouAEIOU]', token)), letters)}",
        f"run {min(max(map(len, re.split('[^A-Za-z]+', token))) // 3, 5)}",
        f"lead {re.sub('(.)' + chr(92) + '1+', chr(92) + '1', kinds[:5])}", f"hex {bool(re.fullmatch('[0-9a-fA-F-]+', token))}",
        f"open {before.rstrip()[-1:]}", f"close {after.lstrip(' ')[:1]}", *[f"before {w}" for w in words],
        f"next {following[0].lower() if following else ''}", *file]
    return np.array([crc32(f.encode()) % BUCKETS for f in features])


class Tagger:
    """A linear-chain field over the three tags."""

    def __init__(self) -> None:
        self.weights = np.zeros((BUCKETS, 3))
        self.steps = np.zeros((3, 3))  # from one tag to the next
        self.first = np.array([0.0, 0.0, -1e3])  # nothing to continue at the start
        self.steps[OUTSIDE, INSIDE] = -1e3

    def fit(self, rows: list[list[np.ndarray]], tags: list[list[int]], rounds: int = 120, rate: float = 0.3,
            decay: float = 1e-3) -> Tagger:
        """Maximise the likelihood of ``tags``, with all rows in every round."""
        n, size = len(rows), max(map(len, rows))
        wide = max(len(f) for row in rows for f in row)
        features = np.full((n, size, wide), BUCKETS)
        truth, real = np.zeros((n, size), int), np.zeros((n, size), bool)
        for i, (row, tag) in enumerate(zip(rows, tags)):
            truth[i, :len(tag)], real[i, :len(row)] = tag, True
            for t, found in enumerate(row):
                features[i, t, :len(found)] = found
        hot = np.eye(3)[truth] * real[..., None]
        pairs = np.einsum("nta,ntb->ab", hot[:, :-1], hot[:, 1:])
        squares, step_squares = np.full_like(self.weights, 1e-8), np.full_like(self.steps, 1e-8)
        for _ in range(rounds):
            scores = np.append(self.weights, np.zeros((1, 3)), axis=0)[features].sum(axis=2)
            ahead, back = np.zeros((n, size, 3)), np.zeros((n, size, 3))
            ahead[:, 0] = scores[:, 0] + self.first
            for t in range(1, size):
                ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.steps, axis=1) + scores[:, t]
            for t in range(size - 2, -1, -1):
                later = np.logaddexp.reduce(self.steps + (scores[:, t + 1] + back[:, t + 1])[:, None], axis=2)
                back[:, t] = np.where(real[:, t + 1, None], later, 0)
            total = np.logaddexp.reduce(ahead[:, 0] + back[:, 0], axis=1)
            chance = np.exp(ahead + back - total[:, None, None]) * real[..., None]
            gap, slope = hot - chance, np.zeros((BUCKETS + 1, 3))
            for tag in range(3):
                slope[:, tag] = np.bincount(features.ravel(), np.repeat(gap[..., tag].ravel(), wide), BUCKETS + 1)
            slope = slope[:-1] / n - decay * self.weights
            both = np.exp(ahead[:, :-1, :, None] + self.steps + (scores + back)[:, 1:, None] - total[:, None, None, None])
            step_slope = (pairs - (both * real[:, 1:, None, None]).sum(axis=(0, 1))) / n
            squares += slope ** 2
            step_squares += step_slope ** 2
            self.weights += rate * slope / np.sqrt(squares)
            self.steps += rate * step_slope / np.sqrt(step_squares)
        return self

    def tags(self, row: list[np.ndarray]) -> list[int]:
        """The most probable tags of a row of tokens."""
        scores = [self.weights[found].sum(axis=0) - np.array([0, CAUTION, 0]) for found in row]
        best, came = self.first + scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        path = [int(best.argmax())]
        for source in reversed(came):
            path.append(int(source[path[-1]]))
        return path[::-1]

    def spans(self, text: str) -> list[Span]:
        found: list[Span] = []
        rows = token_rows(text)
        file = file_features(text) if rows else []
        for row in rows:
            for (start, end), tag in zip(row, self.tags([token_features(text, *token, file) for token in row])):
                if tag == BEGIN:
                    found.append((TAGGED, start, end))
                elif tag == INSIDE:
                    found[-1] = (TAGGED, found[-1][1], end)
        return found


# Words before secrets and before harmless look-alikes, in several languages.
CUES = ("pwd pass passphrase password passwort kennwort contraseña clave passe bearer authorization auth credential "
        "credentials secret token key private signing client access login pin apikey пароль").split()
HARMLESS = ("on at see from version order invoice phone call tel fax card account id uuid commit sha checksum hash digest etag "
            "file page room date since am le el the and part model serie isbn ticket build release release mail to by "
            "with reset changed expired").split()
ALPHANUMERIC = string.ascii_letters + string.digits


def made_up_line(draw: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A line with one look-alike or secret in it, and the spans of the secret's tokens."""
    def some(signs: str, least: int, most: int) -> str:
        return "".join(draw.choices(signs, k=draw.randint(least, most)))

    def digits(n: int) -> str:
        return some(string.digits, n, n)

    def word() -> str:
        return some("aeiourstlnmdp", 3, 9)

    def block() -> str:
        return "\n".join(some(ALPHANUMERIC + "+/", 64, 64) for _ in range(draw.randint(2, 5)))

    secrets: list[Callable[[], str]] = [
        lambda: some(ALPHANUMERIC, 16, 44), lambda: some(ALPHANUMERIC + "+/", 30, 64) + draw.choice(["", "=", "=="]),
        lambda: f"{some(string.ascii_lowercase, 2, 5)}{draw.choice('_-')}{some(ALPHANUMERIC, 18, 40)}",
        lambda: ".".join(some(ALPHANUMERIC + "_-", 20, 50) for _ in range(3)),
        lambda: word().capitalize() + digits(draw.randint(1, 4)) + some("!#$%&*", 1, 2) + some(ALPHANUMERIC, 0, 4),
        lambda: some(ALPHANUMERIC + "!#$%&*", 10, 16), block]
    decoys: list[Callable[[], str]] = [
        lambda: f"{draw.randint(1900, 2099)}-{digits(2)}-{digits(2)}", lambda: digits(draw.randint(8, 19)),
        lambda: f"{digits(3)}-{digits(4)}", lambda: " ".join(digits(4) for _ in range(4)),
        lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)), lambda: f"{word()}.{digits(2)}@{word()}{digits(1)}.example.com",
        lambda: f"{word()}/{word()}{digits(2)}.html", lambda: f"v{digits(1)}.{digits(2)}.{digits(1)}-{word()}",
        lambda: f"{some(string.ascii_uppercase, 2, 4)}-{digits(4)}-{digits(3)}", lambda: word() + digits(2) + word().capitalize(),
        lambda: some(string.ascii_uppercase, 2, 2) + digits(20), lambda: f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
        lambda: "-".join(some("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12)), lambda: some("0123456789abcdef", 10, 40),
        lambda: some(ALPHANUMERIC, 10, 20) + "0"]
    hidden = draw.random() < 0.5
    value = draw.choice(secrets if hidden else decoys)()
    cue = draw.choice(CUES if hidden else HARMLESS)
    if draw.random() < 0.3:
        cue = cue.upper() if draw.random() < 0.5 else f"{word()}_{cue}"
    lead = cue + draw.choice([" ", ": ", "=", " = ", ' = "', ": '", " is ", " "] if hidden else [" ", " ", ": ", " = ", "=", " ("])
    if not hidden and draw.random() < 0.2:
        lead = f"{draw.choice(CUES)} {lead}"  # as in: password changed on 2024-05-17
    settings = draw.random() < 0.4
    ahead = "".join(f"{word()} = {word()};\n" if settings else f"{word()} " for _ in range(draw.randint(0, 12)))
    text = ahead + lead + value + draw.choice(["", " ", ".", ")", '"', "\n", ", "]) + "".join(f" {word()}" for _ in range(draw.randint(0, 8)))
    start = len(ahead + lead)
    return text, [(start, start + len(value))] if hidden else []


def _examples(text: str, secret: list[tuple[int, int]]) -> Iterator[tuple[list[np.ndarray], list[int]]]:
    """Rows of tokens with their tags; tokens that touch the same secret continue each other."""
    for row in token_rows(text):
        file, tags, last = file_features(text), [], None
        for start, end in row:
            at = next((s for s in secret if s[0] < end and start < s[1]), None)
            tags.append(OUTSIDE if at is None else INSIDE if at == last else BEGIN)
            last = at
        yield [token_features(text, *token, file) for token in row[:LONGEST_ROW]], tags[:LONGEST_ROW]


def train(docs: DataFrame, sample: int = SAMPLE, lines: int = MADE_UP, seed: int = 5) -> Tagger:
    """Fit the field to ``lines`` made-up lines and to up to ``sample`` texts of ``docs`` picked by a hash of their id."""
    # About twice as many pass the first filter, so no more than that reach the driver from all tasks together.
    share = min(1.0, 2 * sample / max(1, docs.count()))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    picked = (docs.select("doc_id", "text").filter("length(text) between 1 and 100000").filter(chance < share)
              .orderBy(chance, "doc_id", "text").limit(sample).collect())
    draw = random.Random(seed)
    labelled = [made_up_line(draw) for _ in range(lines)]
    labelled += [(row.text, [(a, b) for _, a, b in pattern_spans(row.text)]) for row in picked]
    rows, tags = zip(*[example for text, secret in labelled for example in _examples(text, secret)])
    return Tagger().fit(list(rows), list(tags))


def find_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id`` and ``found``, an array of (kind, start, end) by start; ends are exclusive, in code points.

    All that the patterns find is there, and the field's secrets that touch none of it. A null or empty
    text has none. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # of fixed size

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([spans(text or "") for text in batch], dtype=object)

    def spans(text: str) -> list[dict]:
        fixed = pattern_spans(text)
        more = [s for s in shared.value.spans(text) if not any(a < s[2] and s[1] < b for _, a, b in fixed)]
        order = [*PATTERNS, TAGGED]
        return [{"kind": kind, "start": a, "end": b}
                for kind, a, b in sorted(fixed + more, key=lambda s: (s[1], order.index(s[0])))]

    return docs.select("doc_id", search(F.col("text")).alias("found"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = F.col("found")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, train(docs)).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed(F.filter(found, lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
        listed(found).alias("spans"))
