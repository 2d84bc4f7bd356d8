from __future__ import annotations

import hashlib
import re

import pytest

from pricebars.llm.decontaminate import benchmark_hits, find_benchmark_items


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items):
    """Compare every window of every item at every place."""
    for text in texts:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= {str(item)} - {"None"}
        yield (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


@pytest.fixture()
def case(prose):
    long, other = prose(30), prose(14)
    items = [(1, long), (2, other), (10, "Tiny item"), (11, long), (3, ""), (4, None), (None, "no id here"), (5, "é,é é")]
    texts = [f"{prose(5)} {long.upper()} {prose(5)}", " ".join(long.split()[3:13]), " ".join(long.split()[3:12]),
             f"{other} {other}", "a tiny-ITEM, tiny item", "", None, prose(50), "no id here", "é é é é", "tiny",
             "x " * 3000 + long, " ".join(long.split()[:9]) + " " + other]
    return texts, items


def test_equals_plain_search(spark, documents, case, tmp_path):
    texts, items = case
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = benchmark_hits(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(expected(texts, items))


def test_item_sets_add_up_and_columns_stay(spark, documents, case):
    texts, items = case
    docs = documents(texts).selectExpr("*", "doc_id as found", "lang as items")
    bench = spark.createDataFrame(items, "item_id long, text string")
    one = find_benchmark_items(docs, bench).collect()
    assert sorted(map(repr, find_benchmark_items(docs, bench, set_chars=1).collect())) == sorted(map(repr, one))
    assert one[0]["items"] == "en"


def test_empty_tables(spark, documents, prose):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(documents([prose(20)]), none).first()["found"]["items"] == []
    assert find_benchmark_items(documents([]), none).collect() == []
    for items in (none, spark.createDataFrame([(1, None), (2, None)], none.schema)):
        assert find_benchmark_items(documents([prose(20)]), items).first()["found"]["n_words"] == 20
