from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, documents, prose, tmp_path):
    # Made-up corpus: "vile" marks toxic texts.
    item, base = prose(30), prose(100)
    texts = [f"{prose(20)} vile {prose(20)}" for _ in range(60)] + [prose(40) for _ in range(150)]
    texts += [base, base + " more", f"{prose(9)} {item} {prose(9)}", None, ""]
    rows = [(t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in range(210)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{i}"))
        assert i == 4 or docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(60, 215))
    assert kept[0] == clean
    assert kept[1] == clean - {211}
    assert kept[2] == clean - {211, 212}
    assert kept[3] <= kept[2] and len(kept[3]) > 100 and kept[4] == kept[3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
