from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricebars.llm.pieces import PieceEncoder
from pricebars.llm.simple8b import BLOCK, pack, unpack
from pricebars.llm.token_files import read_token_ids, tokenizer_file, write_token_ids
from pricebars.session import new_work_dir

ODD = ["", " ", "a", " a", "a  b", "a \n b\n\n c ", "tab\t x \t", "it's 12,5 %  ok", "é ü 　x", "a\x1c b",
       "x <|endoftext|> y", "\n", "  \n  lead", "emoji 😀 done", "a\r\nb", None]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_file())


def test_pieces_encode_as_whole_texts(tokenizer):
    got = list(PieceEncoder(tokenizer_file()).encode(ODD))
    assert [x.tolist() for x in got] == [tokenizer.encode(t, add_special_tokens=False).ids if t else [] for t in ODD]


def test_pack_round_trip():
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 2**int(b), 90, dtype=np.uint64) for b in (1, 3, 9, 16, 33, 60, 64, 64, 2, 1)])
    starts = np.array([0, 1, 50, 400, 401, 899])
    words, first, aside = pack(values, starts)
    assert (unpack(words, aside) == values).all()
    kept = np.append(0, np.cumsum((words >> np.uint64(60)) == 0))
    for a, b, i, j in zip(starts, np.append(starts[1:], 900), first, np.append(first[1:], len(words))):
        assert (unpack(words[i:j], aside[kept[i]:kept[j]]) == values[a:b]).all()
    assert len(unpack(*pack(np.zeros(0), np.zeros(0, int))[::2])) == 0


def test_files_hold_every_document_in_order(spark, documents, prose, tokenizer):
    texts = [*ODD, *(prose(n) for n in (5, 3 * BLOCK, 40))]
    docs = documents(texts).repartition(5)
    path = new_work_dir(spark, "test-ids")
    write_token_ids(docs.withColumn("shard", docs.doc_id), path, tokenizer_file())
    rows = read_token_ids(spark, path).orderBy("doc_id").collect()
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*(tokenizer.encode(text, add_special_tokens=False).ids if text else []), 0]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_ids_of_odd_texts(spark, documents, tokenizer):
    # Made-up texts of white space, contractions and special tokens in any order.
    rng = random.Random(4)
    texts = ["".join(rng.choices([*"ab' .,\n\t1é　“😀", "  ", "'ll", "<|endoftext|>", " The"], k=rng.randint(0, 20))) for _ in range(3000)]
    path = new_work_dir(spark, "test-ids")
    write_token_ids(documents(texts), path, tokenizer_file())
    got = [r.ids_crc32 for r in read_token_ids(spark, path).orderBy("doc_id").collect()]
    assert got == [zlib.crc32(np.array([*e.ids, 0], "<u4").tobytes()) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_empty_table(spark, documents):
    path = new_work_dir(spark, "test-ids")
    write_token_ids(documents([]), path, tokenizer_file())
    assert read_token_ids(spark, path).collect() == []
