from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricebars.llm import repeats
from pricebars.llm.repeats import without_repeats


def plain_cut(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        yield len(t), bytes(b for i, b in enumerate(t) if i not in gone), sum(i - 1 not in gone for i in gone)


@pytest.mark.parametrize("most", [8000, 40])
def test_equals_plain_search(spark, documents, prose, most, monkeypatch):
    monkeypatch.setattr(repeats, "TASK_ANCHORS", most)
    passage, line = prose(60), prose(33)
    texts = [f"{prose(20)} {passage} {prose(10)}", passage, passage[:199], passage[1:201], passage[:200], None, "", "short",
             f"{line} {prose(40)} {line}", "é" * 300, "ab" * 500, prose(300), prose(300)]
    texts += [texts[-1]] * 3 + [f"{prose(9)} {line} {prose(9)}" for _ in range(60)]
    docs = documents(texts).withColumn("anchor", F.lit(1)).withColumn("_hash_", F.lit(2)).repartition(4)
    got = without_repeats(docs).orderBy("doc_id").collect()
    assert [(r.cut.n_bytes, bytes(r.cut.kept), len(r.cut.removed)) for r in got] == list(plain_cut(texts, 200))


def test_repeated_ids_and_empty_table(spark, documents, prose):
    text = prose(80)
    got = without_repeats(documents([text]).union(documents([text]))).collect()
    assert [bytes(r.cut.kept) for r in got] == [b"", b""]
    assert without_repeats(documents([])).collect() == []
