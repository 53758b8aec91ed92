"""Toxicity scores for texts, disguised words included.

Writers hide words by look-alike characters, by characters put between the letters,
and by repeating letters. A noisy-channel model undoes this: every character of an odd word
stands for one or more letters, or for none, and the Viterbi path through that lattice
that is likeliest under a character trigram model of the corpus is the restored word.
Where letters stand apart, each gap between them is a word border or nothing: there the
likeliest path leads over whole words, by how often the corpus uses them.
A linear model over words and word beginnings then scores the restored text.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.sources.workspace import materialize

# Characters that are written for letters.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou", "€": "e", "£": "l",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i",
}
# Costs in nats: a letter under another character, and a character that stands for nothing.
DISGUISE, BETWEEN, SYMBOL = 1.0, 0.5, 3.0
# In a run of single letters: a word that is not known, and a wide gap inside a word.
UNKNOWN, WIDE = 8.0, 5.0
KNOWN_WORDS = 20_000  # the most frequent ones; others are priced by their letters
LONGEST_WORD = 30  # in a run of single letters
PLAIN_START = re.compile(rf"(?:([^\W\d_{''.join(c for c in LOOKALIKES if c.isalpha())}])(?!\1\1))*")
TRIPLE, LONG_REPEAT = re.compile(r"(.)\1\1"), re.compile(r"(.)\1{3,}")
NUMBER = re.compile(r"[#+$€£]?\d[\d.,:/()+-]*[+*#$€£!]*")  # amounts and the like, signs included
GAP = r"[ .\-_*]{1,2}"
SPACED = re.compile(rf"(?<![^\s\"'(])(?:[^\W_]|[@$!|+*#])(?:{GAP}(?:[^\W_]|[@$!|+*#])){{2,}}(?=[.,;:!?\"')]*(?!\S))")
# Two single letters in a row, as every such run has; quick to rule out.
TWO_APART = re.compile(r"[ .\-_*](?:[^\W_]|[@$!|+*#])[ .\-_*]{1,2}(?:[^\W_]|[@$!|+*#])(?![^\W_])")
SPACED_PART = re.compile(rf"(.)({GAP}|$)")
EDGES = ".,;:?\"'()[]{}<>«»„“”’…-_/\\%&=~`^"
LETTERS = 28  # word border, a to z, any other letter
BEGINNINGS = (4, 5, 6)  # lengths of the word beginnings that count as features
REMEMBERED = 300_000  # words that one Python worker keeps
FEATURES = 20_000  # at most, those that tell toxic texts best
READ_AT_ONCE = 200_000  # words whose features are looked up together
COUNTED_AT_ONCE = 4_000_000  # features that one task holds before it counts them
IDS_PER_WORD = 8  # labelled ids for each 64-bit word of their sketch


def letter_codes(text: str) -> np.ndarray:
    """0 for what is no letter, 1 to 26 for a to z, 27 for other letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where((points >= 97) & (points <= 122), points - 96, np.where(points > 191, 27, 0))


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Letter trigrams of all texts, counted; LETTERS cubed numbers."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = np.concatenate([[0], letter_codes(text or ""), [0]])
                total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:],
                                     minlength=len(total)) if len(codes) > 2 else 0
        yield pd.DataFrame({"gram": np.flatnonzero(total), "n": total[total > 0]})

    found = docs.select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(LETTERS ** 3)
    for gram, n in found.collect():  # one row per trigram at most
        counts[gram] = n
    return counts


class Restorer:
    """Undoes disguises under a character trigram model."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None) -> None:
        total = sum((words or {}).values())
        self.words = {word: math.log(total / n) for word, n in (words or {}).items()}
        grams = counts.reshape(LETTERS, LETTERS, LETTERS) + 0.1
        self.cost = (-np.log(grams / grams.sum(axis=2, keepdims=True))).tolist()
        self.likeliest = lru_cache(REMEMBERED // 10)(self._likeliest)

    def word(self, word: str) -> str:
        """The likeliest plain word, lower-case; a word without disguise is returned as it is."""
        word = word.lower().strip(EDGES)
        if word.isalpha() and not TRIPLE.search(word) and word.isascii():
            return word
        if not any(c.isalpha() for c in word) and (NUMBER.fullmatch(word) or word.isdigit() or len(set(word)) < 2
                                                   or not any(c in LOOKALIKES for c in word)):
            return word
        if not TRIPLE.search(word) and not any(c in LOOKALIKES or not c.isalpha() for c in word):
            return word
        word = LONG_REPEAT.sub(r"\1\1\1", word)
        # Letters that stand for themselves leave no choice; the last two of them are all that the rest depends on.
        start = max(0, PLAIN_START.match(word).end() - 2)
        return word[:start] + self.likeliest(word[start:])

    def _likeliest(self, word: str) -> str:
        """The end of the likeliest path through the letters that the characters can stand for."""
        lettered = any(c.isalpha() for c in word)
        if not lettered:  # every sign is a letter then, but for those that end a sentence
            word = word.rstrip("!")
        # paths: the last two letter codes -> cost and letters so far, the last one first
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for i, char in enumerate(word):
            repeated = word[i - 1:i] == char and char in (word[i - 2:i - 1], word[i + 1:i + 2])  # one of three
            choices = [(letter, DISGUISE) for letter in LOOKALIKES.get(char, "")]
            if char.isalpha() and (char not in LOOKALIKES or not choices):
                choices.append((char, 0.0))
            if repeated:
                choices.append(("", 0.0))
            elif not char.isalnum() and (lettered or char not in LOOKALIKES):
                choices.append(("", BETWEEN if char in ".-_'" else SYMBOL))
            steps: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, made) in paths.items():
                for letter, price in choices or [(char, 0.0)]:
                    code = 27 if letter > "z" else ord(letter) - 96 if letter >= "a" else 0
                    to = (b, code) if letter else (a, b)
                    total = cost + price + (self.cost[a][b][code] if letter else 0.0)
                    if to not in steps or total < steps[to][0]:
                        steps[to] = (total, (made, letter) if letter else made)
            paths = steps
        _, made = min(((cost + self.cost[a][b][0], made) for (a, b), (cost, made) in paths.items()), key=lambda p: p[0])
        letters = []
        while made:
            made, letter = made
            letters.append(letter)
        return "".join(reversed(letters))

    def _word_cost(self, word: str) -> float:
        if word in self.words:
            return self.words[word]
        cost, a, b = UNKNOWN, 0, 0
        for code in [*letter_codes(word).tolist(), 0]:
            cost, a, b = cost + self.cost[a][b][code], b, code
        return cost

    def _spaced(self, run: str) -> str:
        """The likeliest words of a run of single letters."""
        parts = SPACED_PART.findall(run.lower())
        chars = "".join(char for char, _ in parts)
        if not any(c.isalpha() for c in chars):
            return chars
        narrow = min(len(gap) for _, gap in parts[:-1])
        wide = [len(gap) > narrow for _, gap in parts]
        known: dict[str, tuple[float, str]] = {}
        best = [(0.0, 0, "")]  # up to each letter: cost, where the last word begins, that word
        for end in range(1, len(chars) + 1):
            options = []
            for start in range(end - 1, max(-1, end - LONGEST_WORD - 1), -1):
                span = chars[start:end]
                if span not in known:
                    word = self.word(span)
                    known[span] = self._word_cost(word), word
                cost, word = known[span]
                options.append((best[start][0] + cost + WIDE * sum(wide[start:end - 1]), start, word))
            best.append(min(options))
        words, end = [], len(chars)
        while end:
            _, end, word = best[end]
            words.append(word)
        return " ".join(reversed(words))

    def joined(self, text: str) -> str:
        """The text with words that were written letter by letter put together."""
        return SPACED.sub(lambda m: self._spaced(m.group()), text) if TWO_APART.search(text) else text

    def text(self, text: str) -> str:
        """The whole text restored, words separated as before."""
        return re.sub(r"\S+", lambda m: self.word(m.group()), self.joined(text))


def word_features(word: str) -> list[int]:
    """Numbers for the word and for its beginnings."""
    crc = zlib.crc32
    return [crc(word.encode()), *[crc(b"*", crc(word[:n].encode())) for n in BEGINNINGS if len(word) >= n]]


@dataclass(frozen=True)
class ToxicityModel:
    counts: np.ndarray          # letter trigrams of the corpus
    weights: dict[int, float]   # by feature; the others weigh nothing
    bias: float
    words: dict[str, int]        # frequent words of the corpus


class Reader:
    """Finds all features of texts; a table remembers those of words."""

    def __init__(self, restorer: Restorer) -> None:
        self.restorer = restorer
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = array("q", [-1] * (1 + len(BEGINNINGS)))

    def _row(self, word: str) -> int:
        features = word_features(self.restorer.word(word))
        self.table.extend(features + [-1] * (1 + len(BEGINNINGS) - len(features)))
        self.rows[word] = row = len(self.rows) + 1
        return row

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The features of the texts in parts, each feature once for every text that has it."""
        rows, sizes = [], []
        for text in texts:
            words = set(self.restorer.joined(text or "").lower().split())
            rows += [self.rows.get(word) or self._row(word) for word in words]
            sizes.append(len(words))
            if len(rows) >= READ_AT_ONCE:
                yield self._features(rows, sizes)
                rows, sizes = [], []
                if len(self.rows) >= REMEMBERED:
                    self._forget()
        yield self._features(rows, sizes)

    def _features(self, rows: list[int], sizes: list[int]) -> np.ndarray:
        found = np.frombuffer(self.table, np.int64).reshape(-1, 1 + len(BEGINNINGS))[np.array(rows, np.int64)]
        text = np.repeat(np.arange(len(sizes)) << 32, sizes)[:, None]
        pairs = np.sort((found + text)[found >= 0])
        return pairs[np.diff(pairs, prepend=-1) != 0].astype(np.uint32)  # the lower half


class UsedFeatures(dict):
    """From words as they are written to those of their features that a model uses."""

    def __init__(self, restorer: Restorer, used: Container[int]) -> None:
        super().__init__()
        self.restorer, self.used = restorer, used

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = tuple(f for f in word_features(self.restorer.word(word)) if f in self.used)
        return found

    def of(self, text: str | None) -> set[int]:
        words = set(self.restorer.joined(text or "").lower().split())
        return set().union(*filter(None, map(self.__getitem__, words)))


def _feature_counts(texts: DataFrame, counts: np.ndarray, words: dict[str, int]) -> DataFrame:
    """In how many texts of each label a feature occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, found, size = Reader(Restorer(counts, words)), ([], []), 0
        for batch in batches:
            for label in (0, 1):
                for features in read(batch["text"][batch["toxic"] == label]):
                    found[label].append(features)
                    size += len(features)
                    if size >= COUNTED_AT_ONCE:
                        yield from map(rows, found, (0, 1))
                        found, size = ([], []), 0
        yield from map(rows, found, (0, 1))

    def rows(parts: list[np.ndarray], label: int) -> pd.DataFrame:
        features, n = np.unique(np.concatenate([np.empty(0, np.uint32), *parts]), return_counts=True)
        return pd.DataFrame({"feature": features.astype(np.int64), "n": n, "toxic": np.int32(label)})

    partial = texts.select("text", "toxic").mapInPandas(count, "feature long, n long, toxic int")
    return partial.groupBy("feature").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                                          F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))


def _used_features(counts: np.ndarray, words: dict[str, int], used: set[int]) -> Callable[[Column], Column]:
    @F.pandas_udf("array<string>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = UsedFeatures(Restorer(counts, words), used)
        for batch in batches:
            yield batch.map(lambda text: [str(f) for f in known.of(text)])

    return features


def word_counts(docs: DataFrame) -> dict[str, int]:
    """How often all texts together use their most frequent words."""
    counts = materialize(docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
                         .filter("word != ''").groupBy("word").count(), "words")
    # The count that enough words reach; without it every task would send that many words to the driver.
    reached = F.sum("words").over(Window.orderBy(F.desc("count")))
    least = (counts.groupBy("count").agg(F.count("*").alias("words")).withColumn("reached", reached)
             .filter(F.col("reached") >= KNOWN_WORDS).agg(F.max("count")).first()[0])
    return dict(counts.filter(F.col("count") >= (least or 0)).orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).collect())


def _likely_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` is not in ``known``; all that are in it stay.

    Every known id sets one bit of a sketch, so most texts without a label need not be moved for a join.
    """
    slots = known.count() // IDS_PER_WORD + 1
    place = F.xxhash64(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    slot, bit = F.pmod(place, F.lit(slots)), F.call_function("shiftleft", F.lit(1).cast("long"),
                                                             F.shiftrightunsigned(place, 58).cast("int"))
    sketch = known.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    return (docs.withColumn("_slot", slot).join(F.broadcast(sketch), "_slot")
            .filter(F.col("_bits").bitwiseAND(bit) != 0).drop("_slot", "_bits"))


def train(docs: DataFrame, labelled: DataFrame, max_features: int = FEATURES) -> ToxicityModel:
    """Learn from ``labelled`` (``doc_id``, ``toxic`` 0 or 1; other values are ignored).

    Letter trigrams and frequent words are counted in every text of ``docs``. Features and the linear model are learned
    from every labelled text; the model has the ``max_features`` features that tell toxic texts best. Without
    labelled texts of both kinds every text gets the share of label 1 (0 if none).
    """
    counts = trigram_counts(docs)
    known = labelled.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # A merge join at every size: how many texts have labels grows with the corpus.
    texts = materialize(_likely_labelled(docs.select("doc_id", "text"), known).join(known.hint("merge"), "doc_id")
                        .select("toxic", "text"), "labelled-texts")
    words = word_counts(docs)
    sizes = dict(texts.groupBy("toxic").count().collect())
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    same = ToxicityModel(counts, {}, math.log(max(share, 1e-6) / max(1 - share, 1e-6)), words)
    if len(sizes) < 2:
        return same
    in_toxic, in_clean = F.col("toxic") / sizes[1], F.col("clean") / sizes[0]
    best = (_feature_counts(texts, counts, words).filter((F.col("toxic") >= 3) & (in_toxic / (in_clean + 1 / sizes[0]) > 2))
            .orderBy(F.desc(in_toxic - in_clean), "feature").limit(max_features).select("feature"))
    names = [r.feature for r in best.collect()]
    if not names:
        return same
    bags = materialize(texts.select("toxic", _used_features(counts, words, set(names))("text").alias("found")), "features")
    vectors = CountVectorizerModel.from_vocabulary([str(f) for f in names], "found", "features").setBinary(True)
    fitted = LogisticRegression(labelCol="toxic", regParam=2e-5, standardization=False).fit(vectors.transform(bags))
    return ToxicityModel(counts, dict(zip(names, fitted.coefficients.toArray().tolist())), fitted.intercept, words)


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, higher where label 1 is likelier.

    Reads ``text`` alone; a null text is scored as an empty one. An earlier column of
    that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by FEATURES and LETTERS

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        known, weight = UsedFeatures(Restorer(model.counts, model.words), model.weights), model.weights.__getitem__

        def one(text: str | None) -> float:
            z = model.bias + math.fsum(map(weight, known.of(text)))
            return 1 / (1 + math.exp(-max(-700.0, min(700.0, z))))

        for batch in batches:
            yield batch.map(one).astype(float)

    return docs.withColumn(name, scores(F.col("text")))


def in_held_out_fold(doc_id: Column) -> Column:
    """One document in four, by the CRC-32 of its id as text; never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score ``documents`` with a model learned from ``labels`` outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~in_held_out_fold(F.col("doc_id")))
    return (score(docs.select("doc_id", "text"), train(docs, labels))
            .select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
