"""Inclusion proofs compared with trees hashed one node at a time."""

from hashlib import sha256

import numpy as np
import pytest

from laborlens.llm import merkle


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root, and for each leaf its siblings up to the root."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [joined(nodes[i] for i in run) for run in runs]
    return nodes[0], proofs


def digest(row):
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def test_addresses_keep_small_subtrees_together():
    where = merkle.addresses(4)
    assert sorted(np.concatenate(where)) == list(range(40))
    assert list(where[0]) == [0] and list(where[1]) == [1, 2, 3]
    assert list(where[2][:3]) == [4, 8, 12] and list(where[3][:3]) == [5, 6, 7]  # each node beside its children


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2, "b": 1}, {"a": 250, None: 3, "ü": 1, "b": 244, "": 9}])
def test_proofs_of_all_documents(spark, sizes):
    rows = [(i * 7 % 1000, source, None if i % 5 else "en", i, None if i == 3 else f"text\n{i % 9}é")
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += rows[:1]  # a repeated row
    docs = spark.createDataFrame([(*r, r[4] and r[4].replace("\n", " ") if r[0] % 2 else r[4], "x") for r in rows],
                                 "doc_id long, source string, lang string, n_chars int, text string, received string, at string")
    got = sorted(tuple(r) for r in merkle.proof_digests(docs).collect())

    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[0], digest(r)) for r in rows if r[1] == s) for s in groups}
    trees = {s: tree([leaf for _, leaf in leaves[s]]) for s in groups}
    root, above = tree([trees[s][0] for s in groups])
    intact = {digest(r) for r in rows if r[0] % 2 == 0 or r[4] is None}
    want = sorted((doc, leaf, trees[s][0], root, joined(proof + above[i]), leaf in intact)
                  for i, s in enumerate(groups) for (doc, leaf), proof in zip(leaves[s], trees[s][1]))
    assert [(*r[:5], r[6]) for r in got] == want
    assert all((r[5] == root) == r[6] for r in got)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string, received string")
    assert merkle.proof_digests(docs).collect() == []
