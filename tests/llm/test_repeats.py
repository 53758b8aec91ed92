"""Repeated passages against a count of every substring."""

import random
from collections import Counter

import numpy as np
import pytest

from laborlens.llm import repeats


def test_longest_matches():
    rnd = random.Random(5)
    for _ in range(100):
        texts = [bytes(rnd.choice(b"ab") for _ in range(rnd.randint(1, 12))) for _ in range(rnd.randint(1, 4))]
        suffixes = [(i, j, t[j:]) for i, t in enumerate(texts) for j in range(len(t))]
        got = iter(repeats.matching_lengths([np.frombuffer(t, np.uint8) for t in texts]))
        for i, text in enumerate(texts):
            for j in range(len(text)):
                others = (s for a, b, s in suffixes if (a, b) != (i, j))
                assert next(got) == max((next((k for k, (x, y) in enumerate(zip(text[j:], s)) if x != y),
                                              min(len(text) - j, len(s))) for s in others), default=0)
            next(got)


@pytest.mark.parametrize("crowded,piece", [(repeats.CROWDED, repeats.PIECE), (60, 7)])
def test_removal_matches_counting_every_string(texts, monkeypatch, crowded, piece):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "PIECE", piece)
    rnd = random.Random(6)

    def text(n):
        return "".join(rnd.choice("abé") for _ in range(n))

    passages = [text(30) for _ in range(4)]
    rows = [(i, text(rnd.randint(0, 40)) + rnd.choice(passages) * rnd.randint(0, 4) + text(rnd.randint(0, 9)))
            for i in range(50)] + [(50, None), (51, ""), (52, "x" * 5000), (53, passages[0])]
    data = {i: (t or "").encode() for i, t in rows}
    counts = Counter(t[i:i + 20] for t in data.values() for i in range(len(t) - 19))
    for row in repeats.remove_repeats(texts(rows), 20, 6).collect():
        whole = data[row.doc_id]
        gone = {j for i in range(len(whole) - 19) if counts[whole[i:i + 20]] > 1 for j in range(i, i + 20)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(whole) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(whole), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)


def test_long_runs_of_one_character(texts):
    run = " " * (1 << 20)
    rows = [(i, f"{chr(65 + i)}{run}{chr(97 + i)}") for i in range(26)]
    got = repeats.remove_repeats(texts(rows)).collect()
    assert all(r.n_removed == len(run) and r.kept.decode() == rows[r.doc_id][1][::len(run) + 1] for r in got) and len(got) == 26


def test_no_documents(texts):
    assert repeats.remove_repeats(texts([])).count() == 0
