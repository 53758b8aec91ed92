"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from laborlens.llm import near_duplicates
from laborlens.llm.hashing import shingle_hashes
from laborlens.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compare_all(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("crowded", [near_duplicates.CROWDED, 1])
def test_matches_a_comparison_of_all_pairs(texts, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    rnd = random.Random(7)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two")]
    passage = [f"p{i}" for i in range(60)]
    for length in (6, 12, 33, 70, 150, 400):
        base = [f"w{rnd.randint(0, 9999)}" for _ in range(length)]
        for _ in range(18):  # chains of edits, so that only neighbours are similar
            for _ in range(max(1, length // 60)):
                base[rnd.randrange(len(base))] = f"w{rnd.randint(0, 9999)}"
            rows.append((len(rows), " ".join(base)))
        rows += [(len(rows) + i, " ".join(passage + [f"u{rnd.randint(0, 9999)}" for _ in range(length // 2)]))
                 for i in range(6)]
    rows += [(2000 + i, rows[10][1].upper()) for i in range(5)]
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_groups(texts(rows)).collect()} == compare_all(rows)


def test_long_words_that_differ_everywhere():
    word = "a"
    for _ in range(11):  # each half is the other one with a and b exchanged
        word += word.translate({97: "b", 98: "a"})
    assert shingle_hashes(word, 5) != shingle_hashes(word.translate({97: "b", 98: "a"}), 5)


def test_texts_that_are_not_compared_stay_where_they_are(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLOTS", 1 << 17)  # some ids share a mark
    ids = [-5, 0, 1, 7, 32768, 40_000, 1 << 40]
    rows = [(i, f"text {i}") for i in {*range(-2000, 60_000, 3), *ids}]
    found = near_duplicates._wanted(texts(rows), spark.createDataFrame([(i,) for i in ids * 2], "doc_id long"))
    assert sorted(tuple(r) for r in found.collect()) == [(i, f"text {i}") for i in ids]
    # The marks leave out the others before the join that shuffles texts.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert 0 <= plan.find("SortMergeJoin") < plan.find("BroadcastHashJoin")


def test_no_documents(texts):
    assert near_duplicate_groups(texts([])).count() == 0
