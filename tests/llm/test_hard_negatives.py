"""Hard negatives against plain inner products; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pricebars.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, x string, rank int"


def plain(rows, is_anchor, positives=5, negatives=5):
    rows = [(i, label, [math.floor(float(np.float32(v)) * 256) for v in vector]) for i, label, vector in rows
            if label is not None and vector is not None and all(v is not None and math.isfinite(v) for v in vector)]
    found = []
    for i, label, anchor in rows:
        if not is_anchor(i):
            continue
        best = sorted((-sum(a * b for a, b in zip(anchor, x)), j, other == label) for j, other, x in rows if j != i)
        for p, positive, _ in [b for b in best if b[2]][:positives]:
            near = [b for b in best if not b[2] and 80 * -p <= 100 * -b[0] <= 100 * -p][:negatives]
            found += [(i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 7])
def test_against_plain_products(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 11))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 3] + rng.normal(size=11) * 0.3).round(1).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 2, rows[20][2]) for i in range(30)]  # ties
    rows += [(2000, None, [1.0] * 11), (2010, 1, None), (2020, 1, [math.nan] * 11), (2030, 1, [None] * 11),
             (2040, 1, [math.inf] * 11), (2050, 2, [0.0] * 11), (2060, 3, [40.0, -9000.5] + [0.0] * 9), (2070, 9, centres[0].tolist())]
    df = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(5)
    got = hn.hard_negatives(df, df.vec_id % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_scores_of_any_size():
    rng = np.random.default_rng(1)
    for most in (1, 2, 300, 2**25):
        x, anchors = rng.integers(-most, most, (50, 16)), rng.integers(-most, most, (9, 16))
        assert (hn.scores(hn.bit_planes(x), hn.subset_sums(anchors)) == x @ anchors.T).all()


def test_empty_and_unequal_lengths(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(df, df.vec_id % 2 == 0).collect() == []
    rows = [(0, 1, [1.0, 1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [2.0]), (3, 2, []), (4, 1, [0.5] * 12)]
    df = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    assert sorted(map(tuple, hn.hard_negatives(df, df.vec_id == 0).collect())) == [
        (0, 1, 1, 2, 131072, 131072)]
