from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricebars.llm import line_dedup
from pricebars.llm.line_dedup import without_repeated_lines
from pricebars.llm.words import spaced_hashes


def plain_dedup(texts):
    earlier = []
    for text in texts:
        gone, kept = [], []
        for i, line in enumerate((text or "").split("\n")):
            words = set(line.encode().lower().split())
            if words:
                if any(100 * len(words & w) >= 80 * len(words | w) for w in earlier):
                    gone.append(i)
                else:
                    kept.append(line)
                earlier.append(words)
        yield gone


@pytest.mark.parametrize("most", [10_000, 12])
def test_equals_plain_comparison(spark, documents, prose, most, monkeypatch):
    monkeypatch.setattr(line_dedup, "TASK_ROWS", most)
    rng = random.Random(2)
    lines = [prose(rng.randint(1, 25)) for _ in range(40)]
    texts = [None, "", "\n\n", "the the the the the the"]
    for _ in range(60):
        part = []
        for _ in range(rng.randint(1, 6)):
            w = rng.choice(lines).split()
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = prose(1)
            part.append(" ".join(w).title() if rng.random() < .2 else " ".join(w))
        texts.append("\n".join(part))
    docs = documents(texts).withColumn("word", F.lit(1)).withColumn("row", F.lit(2)).repartition(3)
    got = without_repeated_lines(docs).orderBy("doc_id").collect()
    want = list(plain_dedup(texts))
    assert [r.lines.removed for r in got] == want
    for r, text, gone in zip(got, texts, want):
        rest = [x for i, x in enumerate((text or "").split("\n")) if i not in gone]
        assert text is None or (r.lines.kept or "").rstrip("\n") == "\n".join(rest).rstrip("\n")


def test_odd_tables(spark, documents):
    assert without_repeated_lines(documents([])).collect() == []
    row = documents(["one two three four five\none two three four five"])
    assert [r.lines.removed for r in without_repeated_lines(row.union(row)).collect()] == [[1], [1]]


def test_short_lines(spark, documents):
    texts = ["Yes\n\nread more here\none two three four", "yes\n\nmore here read\nread more\none two three four five"]
    assert [r.lines.removed for r in without_repeated_lines(documents(texts)).orderBy("doc_id").collect()] == [[], [0, 2, 4]]


def test_lines_move_between_tasks_in_packed_rows():
    # Made-up lines: 3,000 different ones that all share a word.
    text = "\n".join(f"shared a{i} b{i} c{i} d{i}" for i in range(3000))
    batch = pa.RecordBatch.from_pydict({"id": [1], "hash": [2], "text": [text]})

    class Sent:
        def __init__(self, value):
            self.value = value

    frequencies, one_block = Sent(np.zeros(1 << 20, np.int64)), Sent(np.ones(1 << 20, np.int64))
    lines = list(line_dedup._describe_lines(frequencies, 80, 1)([batch]))
    assert [b.num_rows for b in lines] == [1] and lines[0]["n"].to_pylist() == [3000]
    dealt = list(line_dedup._deal_entries(one_block, 4, 80)(lines))
    assert sum(b.num_rows for b in dealt) == 4
    entries = [line_dedup._unpack(b["entries"], line_dedup._ENTRY)[0] for b in dealt]
    assert sum(len(e) for e in entries) == 6000  # two of five words each


def test_every_line_with_one_other_word_goes(spark, documents):
    # Made-up lines in pairs, each pair of its own words.
    pairs = [[f"w{i}n{j}" for j in range(20)] for i in range(300)]
    text = "\n".join(" ".join(line) for words in pairs for line in (words, [*words[:-1], words[0] + "x"]))
    assert without_repeated_lines(documents([text])).first().lines.removed == list(range(1, 600, 2))


def test_words_are_hashed_eight_bytes_at_a_time():
    # Made-up bytes: many short words, some long ones, and texts that meet inside a word.
    rng = random.Random(5)
    for _ in range(300):
        texts = [bytes(rng.choices(b"aAzZ@[`{\x00\x08\x0e\x1f\x20\t\n\r\xc3\xa9", [rng.choice((1, 9))] * 10 + [1] * 8, k=rng.randint(0, 60)))
                 for _ in range(rng.randint(1, 5))]
        offsets = np.cumsum([0, *map(len, texts)])
        h, first = spaced_hashes(np.frombuffer(b"".join(texts), np.uint8), offsets)
        words = [re.findall(rb"[^\x20\x09-\x0D]+", t.lower()) for t in texts]
        assert first.tolist() == np.cumsum([0, *map(len, words)]).tolist()
        every = [w for t in words for w in t]
        assert len(set(zip(every, h.tolist()))) == len(set(every)) == len(set(h.tolist()))
