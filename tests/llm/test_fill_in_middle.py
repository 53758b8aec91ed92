"""Rearranged texts compared with cuts in a full list of units."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from laborlens.llm.fill_in_middle import UnitIndex, fill_in_middle, restored

ODD = [None, "", "a", "é", " ", "<", "two words", "a<P>b", "<S", "x <M> y", "$1 \\ $2", "line\nbreak\r\n" * 3, "日本語 text 𝄞𝄞 z",
       "Z[`{@" * 300, "word " * 5_000, "é" * 3_000, "x" * 4_000, "aé" * 2_047 + "b", "<S><" * 2, "ab\x00c" * 5]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_cuts_and_restored_texts(texts):
    rows = [(i, ODD[i % len(ODD)]) for i in range(-20, 380)]
    docs = texts(rows + rows[-1:])
    made = fill_in_middle(docs)
    got = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(expected(*row) for row in rows + rows[-1:])
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    source = dict(rows)
    assert all(r.back == (source[r.doc_id] or "") for r in got)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_border_is_found():
    text = "Some wörds, 1 2 and\n" * 60 + "end"
    index, at, chars = UnitIndex(text.encode()), 0, 0
    for i, unit in enumerate(re.findall("[A-Za-z]+|[^A-Za-z]", text)):
        assert index.begin(i) == (at, chars)
        at, chars = at + len(unit.encode()), chars + len(unit)
    assert index.begin(i + 1) == (at, chars) == (len(text.encode()), len(text))
