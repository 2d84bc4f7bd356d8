"""Encoding and decoding against the tokenizers library; the odd texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebars.llm.byte_pairs import LONG, BytePairs, text_of_ids, token_ids, word_pattern
from pricebars.llm.piece_index import HashIndex, PieceIndex
from pricebars.llm.token_files import tokenizer_file

PARTS = [*"ab'stre. ,\n\t 12é× 　ß“”中文😀\x1c\x85²", "  ", "\n\n", "'ll", "<|endoftext|>", "word", " The", "࢏", "ñ", "\r\n",
         "<|endo"]
LONG_TEXTS = ["a" * 5000, "é" * LONG, "x'" * 500, " " * 1000 + "x", "".join(random.Random(2).choices("abcdeé", k=30_000))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_file())


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(tokenizer_file(), word_pattern())


def odd_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("most", [10, 4_000_000])
def test_ids_equal_those_of_the_library(tokenizer, pairs, most):
    texts = [*odd_texts(5000), *LONG_TEXTS, "", "again " * 200_000, "the last"]
    index, got = PieceIndex(pairs.encode_pieces, tuple(pairs.apart), most), []
    for ids, n in index.encoded(pa.array(texts)):
        got += np.split(ids, np.cumsum(n)[:-1])
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [g.tolist() for g in got] == [w.ids for w in want]


def test_columns(spark, documents, tokenizer):
    texts = [*odd_texts(200), None, "", LONG_TEXTS[2]]
    docs = documents(texts).withColumn("ids", F.lit(1))
    rows = (docs.withColumn("found", token_ids(spark, tokenizer_file(), F.col("text")))
            .withColumn("again", text_of_ids(spark, tokenizer_file(), F.col("found"))).orderBy("doc_id").collect())
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.found, "<u4").tolist() == ids and row.ids == 1
        assert row.again == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")
    assert docs.limit(0).withColumn("found", token_ids(spark, tokenizer_file(), F.col("text"))).collect() == []


def test_ids_in_any_order_decode_as_in_the_library(spark, tokenizer):
    rng = np.random.default_rng(5)
    ids = [rng.integers(0, 50257, n) for n in (0, 1, 3, 50, 400)]
    rows = spark.createDataFrame([(i, bytearray(x.astype("<u4").tobytes())) for i, x in enumerate(ids)], "i int, ids binary")
    got = rows.select("i", text_of_ids(spark, tokenizer_file(), F.col("ids")).alias("t")).orderBy("i").collect()
    assert [r.t for r in got] == [tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in ids]


def test_hash_index_grows():
    index, rng = HashIndex(2), np.random.default_rng(1)
    keys = np.unique(rng.integers(1, 2**63, 5000).astype(np.uint64))
    for part in np.array_split(np.arange(len(keys)), 7):
        index.add(keys[part], part)
    assert (index.find(keys) == np.arange(len(keys))).all() and (index.find(keys + np.uint64(1)) < 0).all()


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        BytePairs(tokenizer_file("word_bpe_49k.json"), "x")
