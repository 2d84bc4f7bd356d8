from __future__ import annotations

from collections import defaultdict

import pytest

from pricebars.llm.mixing import mix_sources


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out by weight, then share the excess again until nothing is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, full, left = {}, set(), float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in full]
        for s in open_:
            target[s] = left * weight[s] / sum(weight[x] for x in open_)
        over = [s for s in open_ if target[s] > 3 * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            full.add(s)


def test_mix_meets_targets(spark, documents, prose):
    rows = [(prose(1 + i * 7 % 40), "en", s) for s, n in (("b", 400), ("a", 150), ("é", 15), (None, 60), ("c", 30))
            for i in range(n)]
    rows += [(None, "en", "a"), ("", "en", "zero"), ("  \t", None, "zero")]
    docs = documents(rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len((rows[r.doc_id][0] or "").split())
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 45
        assert all(r.source_size == sizes[s] for r in got if r.source == s)
    again = mix_sources(docs.repartition(7).withColumn("target", docs.doc_id)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_small_tables(spark, documents):
    assert mix_sources(documents([])).collect() == []
    assert mix_sources(documents([None])).first().taken == 0
    twice = documents(["a b c"]).union(documents(["a b c"]))
    assert [(r.size, r.taken) for r in mix_sources(twice).collect()] == [(6, 6)]
