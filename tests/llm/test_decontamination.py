"""Benchmark hits against a search of every window."""

import random
import re

from laborlens.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(docs, items):
    windows = {}
    for item, text in items:
        found = words(text)
        n = min(10, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[i:i + n]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        found, hit, hit_items = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    hit_items |= names
        out[doc] = (len(found), len(hit), len(hit_items), ",".join(sorted(hit_items)), bool(hit))
    return out


def test_matches_an_exhaustive_search(spark, texts):
    rnd = random.Random(3)

    def text(n):
        return " ".join(rnd.choice(["a", "B", "cÉ", "d1"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([0, 4, 5, 7, 9, 10, 11, 25, 7])] + [(20, None)]
    docs = [(i, text(rnd.randint(0, 40))) for i in range(40)] + [(40, None), (41, f"x, {items[7][1]}; y"), (42, "...")]
    for some in (items, items[5:8], items[:1], []):
        benchmark = spark.createDataFrame(some, "item_id long, text string")
        got = {r[0]: tuple(r)[1:] for r in contamination(texts(docs), benchmark).collect()}
        assert got == search(docs, some)
