from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.llm.language import LanguageModel, codewords, document_languages, learn_languages
from pricebars.llm.toxicity import RecurrentNetwork, ToxicityModel, toxic_documents, toxicity_score


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = RecurrentNetwork(hidden=3)
    net.p = {n: v.astype(float) + 0.1 for n, v in net.p.items()}
    x, real, y = rng.standard_normal((5, 4, 2)), rng.random((5, 4)) < 0.8, np.array([0, 1, 1, 0.0])
    real[0] = True

    def loss():
        p = 1 / (1 + np.exp(-net.forward(x, real)))
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
    keep = []
    slope = 1 / (1 + np.exp(-net.forward(x, real, keep))) - y
    for name, g in net.backward(keep, slope).items():
        flat, v = g.ravel(), net.p[name].reshape(-1)
        for i in range(0, len(v), max(1, len(v) // 5)):
            old = v[i]
            v[i] = old + 1e-2
            up = loss()
            v[i] = old - 1e-2
            assert (up - loss()) / 2e-2 == pytest.approx(flat[i], abs=2e-3), name
            v[i] = old


def test_toxic_accuracy_on_held_out_documents(spark, data_dir):
    rows = (toxic_documents(spark, f"{data_dir}/sf0.1")
            .join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect())
    caught = [r.predicted for r in rows if r.toxic == 1]
    spared = [1 - r.predicted for r in rows if r.toxic == 0]
    print(len(caught), np.mean(caught), np.mean(spared))
    assert np.mean(caught) > 0.7 and np.mean(spared) > 0.99  # a fifth of these labels have no basis in the text


def test_toxic_odd_texts(spark, documents, prose):
    model = ToxicityModel([f"{prose(30)} vile {prose(30)}" for _ in range(60)] + [prose(60) for _ in range(120)],
                          [1] * 60 + [0] * 120)
    docs = documents([None, "", " ", prose(4000) + " vile " + prose(4000), prose(8000), "VILE"]).withColumn("score", F.lit(1))
    s = [r[0] for r in docs.select(toxicity_score(spark, model, F.col("text"))).collect()]
    assert s[0] == s[1] == s[2] < 0.5 and s[3] > 0.5 and s[4] < 0.5 and s[5] > 0.5
    unlearned = ToxicityModel([], [])
    assert len({r[0] for r in docs.select(toxicity_score(spark, unlearned, F.col("text"))).collect()}) == 1


def test_codewords_differ():
    for n in (2, 4, 5, 9, 40):
        code = codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= code.shape[1] / 4


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    rows = document_languages(spark, f"{data_dir}/sf0.1").join(docs, "doc_id").where("held_out").collect()
    right = np.mean([r.lang_pred == r.lang for r in rows])
    print(right)
    assert right > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_odd_texts(spark, documents):
    # Invented training texts in two languages.
    docs = documents([("the cat and the dog", "en", "a"), ("der hund und die katze", "de", "a"), (None, "en", "a"), ("x", None, "a")])
    model = learn_languages(docs)
    import pyarrow as pa
    names, scores = model.predict(pa.array([None, "", "123 -", "the", "und", "é", "日本", "a" * 100_000]))
    assert names[:5] == ["und", "und", "und", "en", "de"] and "und" not in names[5:] and (scores[:3] == 0).all()
    assert LanguageModel({}).predict(pa.array(["text", None]))[0] == ["und", "und"]
    assert learn_languages(docs.where("false")).languages == []
    assert set(learn_languages(docs.where("lang = 'en'")).predict(pa.array(["text"]))[0]) == {"en"}
