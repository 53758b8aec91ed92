"""Tokens against an independent encoder with the same ranks."""

import gc
import os
import random
import time

import pandas as pd
import pytest
import tiktoken

from laborlens.llm.bpe import (
    RANK_FILE, SPLIT_PATTERN, EncodedText, PrefixEncoder, decode_tokens, encode_texts, read_ranks, token_digests,
)


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return PrefixEncoder(read_ranks(file.read()))


@pytest.fixture(scope="module")
def other(encoder):
    return tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def random_text(rnd, most=40):
    return "".join(rnd.choice("abcdeht's re12é漢\n\t!-=") for _ in range(rnd.randint(0, most)))


def test_same_tokens_as_the_other_encoder(encoder, other):
    rnd = random.Random(1)
    for text in [*(random_text(rnd) for _ in range(3000)), "a" * 3000, " " * 2000 + "x", "é" * 500, "<|endoftext|>"]:
        assert encoder.encode(text) == other.encode_ordinary(text)


def test_edits_keep_the_encoding_exact_and_local(encoder, other):
    rnd = random.Random(2)
    for _ in range(300):
        text = random_text(rnd)
        encoded = EncodedText(encoder, text)
        for _ in range(3):
            at = rnd.randint(0, len(text))
            length, new = rnd.randint(0, min(5, len(text) - at)), random_text(rnd, 6)
            encoded.replace(at, length, new)
            text = text[:at] + new + text[at + length:]
            assert encoded.text == text and encoded.tokens() == other.encode_ordinary(text)
        encoded.append("'re")
        assert encoded.tokens() == other.encode_ordinary(text + "'re")
    long = EncodedText(encoder, "some words " * 1000)
    long.replace(5000, 1, "x")
    assert long.pieces_encoded < 10


def test_tables(spark, texts, other):
    rows = [(1, "Hello  world"), (2, None), (3, ""), (4, "漢字 " * 3000), (5, "Hello  world")]
    docs = texts(rows)
    back = {r.doc_id: r for r in decode_tokens(encode_texts(docs)).collect()}
    for i, text in rows:
        assert back[i].token_ids == other.encode_ordinary(text or "")
        assert bytes(back[i].decoded).decode() == (text or "")
    assert {r.doc_id: r.n_tokens for r in token_digests(docs).collect()} == {
        i: len(back[i].token_ids) for i, _ in rows}
    assert token_digests(docs.limit(0)).count() == 0


def test_workers_keep_no_encoder_for_other_steps(spark, texts):
    def encoders(batches):
        for _ in batches:
            time.sleep(0.2)  # so that every idle worker gets a task
            yield pd.DataFrame({"n": [sum(type(x).__name__ == "PrefixEncoder" for x in gc.get_objects())]})

    token_digests(texts([(i, "some words") for i in range(32)]).repartition(8)).collect()
    assert {r.n for r in spark.range(0, 32, 1, 32).mapInPandas(encoders, "n long").collect()} == {0}
