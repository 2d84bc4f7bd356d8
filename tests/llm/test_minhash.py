from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pricebars.llm import minhash
from pricebars.llm.minhash import near_duplicates, without_near_duplicates
from pricebars.llm.tables import components


def plain_components(pairs, ids):
    at = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(at[a], at[b])
            changed |= at[a] != low or at[b] != low
            at[a] = at[b] = low
    return at


def plain_families(texts, size):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a & b and 100 * len(a & b) >= 80 * len(a | b)]
    return [len(s) for s in sets], plain_components(pairs, range(len(texts)))


@pytest.fixture()
def corpus(prose):
    rng = random.Random(5)
    texts = [prose(60) for _ in range(30)] + [None, "", " \n", "one", "ONE", "one two", "One  two", "x" * 5000]
    for base in texts[:4]:
        for _ in range(25):
            w = base.split()
            for _ in range(rng.randint(0, 9)):
                w[rng.randrange(len(w))] = prose(1)
            texts.append(" ".join(w))
    long = prose(5000)
    texts += [long, long + " end", long[:len(long) // 2]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_equals_plain_comparison(spark, documents, corpus, size, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 10)
    docs = documents(corpus).withColumn("component", F.lit(1)).withColumn("kept", F.lit(1))
    got = near_duplicates(docs, shingle=size).orderBy("doc_id").collect()
    sizes, at = plain_families(corpus, size)
    assert [r.n_shingles for r in got] == sizes
    assert [r.component_id for r in got] == [at[i] for i in range(len(corpus))]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_tables(spark, documents):
    assert near_duplicates(documents([])).collect() == []
    assert near_duplicates(documents([None, ""])).where("kept").count() == 2
    without_id = documents(["a b c"] * 2).withColumn("doc_id", F.lit(None).cast("long"))
    assert [tuple(r) for r in near_duplicates(without_id).collect()] == [(None, 1, None, True)] * 2


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(300, 300)]
    pairs += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    rng.shuffle(pairs)
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = plain_components(pairs, {x for p in pairs for x in p})
    assert got == {i: c for i, c in want.items() if i != 300}


def test_rows_that_share_an_id(spark, prose):
    a, b, c, d = (prose(30) for _ in range(4))
    docs = spark.createDataFrame([(1, a, "x"), (1, a, "x"), (2, a, "x"), (2, b, "x"), (3, c, "x"), (3, d, "x"), (4, d, "x"),
                                  (5, None, "x"), (6, None, "x")], "doc_id long, text string, source string")
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    want = [(1, a), (2, b), (3, c), (3, d), (5, None), (6, None)]
    assert sorted(map(repr, got.select("doc_id", "text").toLocalIterator())) == sorted(
        repr(r) for r in spark.createDataFrame(want, "doc_id long, text string").collect())
