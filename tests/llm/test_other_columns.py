"""Operators keep every other column, whatever its name, and work on corpora that lack labels or words."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricebars.llm.language import codewords
from pricebars.llm.line_dedup import without_repeated_lines
from pricebars.llm.minhash import without_near_duplicates
from pricebars.llm.mixing import mixed_documents
from pricebars.llm.repeats import without_repeats

CLASHING = ["_row", "_dropped", "_key", "_spans", "_id", "_hash", "_gone", "_copy", "_source", "_copies", "_others", "a.b", "size"]


@pytest.mark.parametrize("operator", [without_near_duplicates, without_repeats, without_repeated_lines, mixed_documents])
def test_clashing_columns_stay(spark, documents, prose, operator):
    docs = documents([prose(40) for _ in range(6)] + ["one line\ntwo lines of it"] * 2)
    for i, c in enumerate(CLASHING):
        docs = docs.withColumn(c, F.col("doc_id") * 100 + i)
    found = operator(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = found.collect()
    assert rows and all(r[c] == 100 * r.doc_id + i for r in rows for i, c in enumerate(CLASHING))


def test_sources_without_words_come_once(documents, prose):
    rows = [(prose(30), "en", "a") for _ in range(5)] + [("", "en", "b"), (None, "en", "b"), (" ", "en", None)]
    taken = [r.doc_id for r in mixed_documents(documents(rows)).collect()]
    assert sorted(i for i in taken if i > 4) in ([5, 6, 7], [])


@pytest.mark.parametrize("n", range(13))
def test_codewords_for_any_number_of_languages(n):
    code = codewords(n)
    assert len(code) == n and len({tuple(c) for c in code}) == n


def test_pipeline_without_labels_keeps_documents(spark, documents, prose, tmp_path):
    docs = documents([prose(40) for _ in range(20)])
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 20
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), str(tmp_path)).count() == 0
