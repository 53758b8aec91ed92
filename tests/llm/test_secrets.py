"""Secrets found by patterns and by the tagger. All credentials here are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from laborlens.llm import secrets


@pytest.fixture(scope="module")
def tagger(spark):
    prose = spark.createDataFrame([(i, f"plain words number {i} and token = \"{'0a1b2c3d' * 5}\" here") for i in range(50)],
                                  "doc_id long, text string")
    return secrets.train(prose, lines=3_000)


def brute_force(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_patterns_find_what_single_searches_find():
    draw = random.Random(3)
    parts = ["token", "=", ":", " ", "secret", "Password", "api_key", '"', "abc", "abcdef12", "AKIA", "Q7" * 8, "é", "0a" * 12, "ſecret", "\n"]
    for _ in range(3_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert secrets.pattern_spans(text) == brute_force(text)


def test_new_lines_of_the_known_formats(tagger):
    draw, right, wrong, missed = random.Random(1234), 0, 0, 0
    for _ in range(1_500):
        text, secret = secrets.made_up_line(draw)
        found = tagger.spans(text)
        wrong += bool(found) and not secret
        missed += bool(secret) and not found
        right += bool(secret) and bool(found)
    assert right / (right + missed) > 0.85 and right / (right + wrong) > 0.98


def test_decoding_finds_the_most_probable_tags(tagger):
    row = [secrets.token_features(text, 0, len(text), []) for text in ("Ab3xK9vQ2m", "2024-05-17", "zzz9zzzz", "qW8eR7tY6u")]
    scores = [tagger.weights[f].sum(axis=0) - [0, secrets.CAUTION, 0] for f in row]

    def total(tags):
        steps = sum(tagger.steps[a, b] for a, b in zip(tags, tags[1:]))
        return tagger.first[tags[0]] + steps + sum(s[t] for s, t in zip(scores, tags))

    every = [[a, b, c, d] for a in range(3) for b in range(3) for c in range(3) for d in range(3)]
    assert tagger.tags(row) == max(every, key=total)


def test_documents(texts, tagger):
    key = "ghx_16C7e42F292c6912E7710c838347Ae178B4a"
    rows = [(1, None), (2, ""), (3, "Call +1 555-123-4567 on 2024-05-17, mail jan.9@mail4.example.com"), (4, f"é Bearer {key}."),
            (5, "token = 'abc' and token: abcdef"), (6, "word " * 100_000 + "passwd=" + "x" * 300_000), (6, "a" * 24)]
    got = [(r.doc_id, [tuple(s) for s in r.found]) for r in secrets.find_secrets(texts(rows), tagger).collect()]
    assert sorted(got) == [(1, []), (2, []), (3, []), (4, [("tagged", 9, 9 + len(key))]), (5, [("assign", 18, 31)]),
                           (6, [("assign", 500_000, 800_007)]), (6, [("hex", 0, 24)])]
    assert secrets.find_secrets(texts(rows).limit(0), tagger).count() == 0


def test_clean_documents_stay_clean(spark, small_tables):
    digests = secrets.document_secrets(spark, small_tables)
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    clean = ~F.coalesce(F.col("text"), F.lit("")).rlike("(?i)token|AKIA|secret|passw|api_?key|[0-9a-f]{24}")
    assert digests.join(docs.filter(clean), "doc_id").filter("spans != ''").count() == 0
    assert digests.count() == docs.count()
    for row in digests.where("spans != ''").collect():
        kinds = [span.split(":")[0] for span in row.spans.split(",")]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, secrets.PATTERNS))
