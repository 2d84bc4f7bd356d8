from __future__ import annotations

import numpy as np
import pytest

from pricebars.llm.cover_tree import close_vectors


@pytest.fixture()
def vectors():
    """Made-up vectors: scattered ones, tight groups of different width, and odd rows."""
    rng = np.random.default_rng(4)
    scattered = rng.standard_normal((900, 16))
    groups = [c + rng.standard_normal((n, 16)) * w for c, n, w in zip(rng.standard_normal((6, 16)), (400, 90, 5, 2, 30, 300),
                                                                     (.1, .2, .01, 0, .25, .15))]
    rows = np.concatenate([scattered, *groups]).tolist()
    rng.shuffle(rows)
    return rows + [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3, [2.0] * 3]


@pytest.mark.parametrize("block", [4096, 150])
def test_equals_all_pairs(spark, vectors, block):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").selectExpr("*", "1 as n", "2 as block")
    got = close_vectors(df, block=block).orderBy("vec_id").collect()
    n = len(vectors) - 8
    x = np.array(vectors[:n])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    at = np.arange(n)
    while True:
        new = np.array([at[near[i]].min() for i in range(n)])
        if (new == at).all():
            break
        at = new
    assert [r.n_links for r in got] == [*(near.sum(1) - 1), 0, 0, 0, 0, 0, 0, 1, 1]
    assert [r.component_id for r in got] == [*at, *range(n, n + 7), n + 6]


def test_empty_table(spark):
    assert close_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []
