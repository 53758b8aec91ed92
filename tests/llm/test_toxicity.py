"""Toxicity scores; texts, insults and disguises are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from laborlens.llm import toxicity
from laborlens.llm.toxicity import Restorer, in_held_out_fold, score, train


@pytest.fixture(scope="module")
def learned(texts):
    rnd = random.Random(8)
    plain = "the house and garden were green with many flowers around old trees near water stone".split()
    rows, labels = [], []
    for i in range(400):
        words = [rnd.choice(plain) for _ in range(rnd.randint(5, 30))]
        if i % 4 == 0:
            words.insert(rnd.randint(0, 5), rnd.choice(["stupid", "idiot", "moron"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = texts(rows)
    known = docs.sparkSession.createDataFrame(labels, "doc_id long, toxic int")
    return docs, known, train(docs, known.filter(~in_held_out_fold(F.col("doc_id"))))


def test_held_out_accuracy(learned):
    docs, known, model = learned
    rows = score(docs, model).join(known, "doc_id").filter(in_held_out_fold(F.col("doc_id"))).collect()
    assert rows and sum((r.score >= 0.3) == bool(r.toxic) for r in rows) >= 0.97 * len(rows)


def test_disguised_words_are_restored(learned):
    restorer = Restorer(learned[2].counts)
    for disguised in ("stup1d", "$tupid", "s.t.u.p.i.d", "stuuupid", "STUPID!!!", "s-t-u-p-i-d"):
        assert restorer.word(disguised) == "stupid"
    assert restorer.text("an i d i o t here") == "an idiot here"
    for plain in ("garden", "straße", "2024", "flowers,"):
        assert restorer.word(plain) == plain.strip(",")


def test_long_and_letterless_disguises(learned):
    restorer = Restorer(learned[2].counts)
    assert restorer.word("stu" + "u" * 30 + "pid") == "stupid"
    assert restorer.word("-".join("stupid" * 6)) == "stupid" * 6
    assert restorer.word("@$$") == restorer.word("@$$!!") == "ass"
    for plain in ("$100", "2024!", "+49", "###", "1,000.50€"):
        assert restorer.word(plain) == plain


def test_spaced_runs_are_split_into_words(learned):
    words = {"a": 300, "i": 200, "am": 90, "or": 150, "on": 150, "you": 200, "the": 400, "idiot": 5, "moron": 5, "stupid": 5}
    restorer = Restorer(learned[2].counts, words)
    for run, plain in {"a m o r o n": "a moron", "y o u i d i o t": "you idiot", "I a m": "i am",
                       "such a s t u p i d m o r o n.": "such a stupid moron", "t.h.e 1 d 1 0 t": "the idiot"}.items():
        assert restorer.text(run) == plain


def test_spaced_runs_count_in_scores(learned, texts):
    docs, known, model = learned
    runs = [(1, "t h e i d i o t"), (2, "w a t e r m o r o n"), (3, "t h e g a r d e n")]
    got = {r.doc_id: r.score for r in score(texts(runs), model).collect()}
    assert got[3] < 0.3 < min(got[1], got[2])


def test_odd_texts_and_labels(learned, texts):
    docs, known, model = learned
    got = {r.doc_id: r.score for r in score(texts([(1, None), (2, ""), (3, "you idiot " * 20_000)]), model).collect()}
    assert got[1] == got[2] < 0.3 < got[3] <= 1
    assert score(texts([]), model).count() == 0
    nothing = train(docs.limit(0), known.limit(0))
    assert 0 <= score(texts([(1, "a")]), nothing).first().score < 0.3


def test_every_labelled_text_is_learned_from(texts):
    rows = [(i, f"garden {i}" if i % 100 else f"stupid garden {i}") for i in range(9_000)]
    docs = texts(rows)
    model = train(docs, docs.select("doc_id", (F.col("doc_id") % 100 == 0).cast("int").alias("toxic")))
    assert model.words == {"garden": 9_000, "stupid": 90}


def test_words_are_counted_in_unlabelled_texts_too(texts):
    docs = texts([(i, "garden stupid" if i < 10 else "garden water") for i in range(40)] + [(40, None)])
    model = train(docs, docs.filter("doc_id < 20").select("doc_id", (F.col("doc_id") < 10).cast("int").alias("toxic")))
    assert model.words == {"garden": 40, "water": 30, "stupid": 10}


def test_few_texts_without_a_label_are_moved(texts):
    docs = texts([(i, f"text {i}") for i in range(4_000)] + [(7, "again"), (None, "no id")])
    known = docs.filter("doc_id % 10 = 7").select("doc_id", F.lit(1).alias("toxic"))
    kept = [r.doc_id for r in toxicity._likely_labelled(docs, known).select("doc_id").collect()]
    assert sorted(i for i in kept if i % 10 == 7) == [7, *range(7, 4_000, 10)] and len(kept) < 1_200


def test_most_frequent_words(texts, monkeypatch):
    monkeypatch.setattr(toxicity, "KNOWN_WORDS", 3)
    assert toxicity.word_counts(texts([(1, "a a a b b"), (2, "e d c c, d E"), (3, None)])) == {"a": 3, "b": 2, "c": 2}
