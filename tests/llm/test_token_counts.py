from __future__ import annotations

import random
import re
import time

import random

from tokenizers import Tokenizer

from pricebars.llm.pieces import PieceEncoder
from pricebars.llm.token_counts import NUMBERS, TokenTree, edited_token_counts, mask_personal_data
from pricebars.llm.token_files import tokenizer_file


def test_tree_follows_random_edits(prose):
    tokenizer, encoder, rng = Tokenizer.from_str(tokenizer_file()), PieceEncoder(tokenizer_file()), random.Random(3)
    for text in ["", " ", "a", "  two  spaces ", prose(1), prose(40), prose(300) + "\n\n" + prose(9)]:
        tree = TokenTree(encoder, text)
        for _ in range(40):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 30]))
            new = rng.choice(["", " ", "x", "  ", "\n", " new words ", "é", prose(3)])
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.tokens == len(tokenizer.encode(text, add_special_tokens=False).ids), (text, start, end, new)


def test_counts_equal_whole_texts(spark, documents, prose):
    tokenizer = Tokenizer.from_str(tokenizer_file())
    # Addresses and numbers are made up.
    texts = [None, "", "mail a.b@example.org now", f"{prose(200)} 10.1.22.3 {prose(900)} 4000 1234 5678 9010", "x@example.org", prose(20)]
    docs = documents(texts).withColumnRenamed("lang", "before")
    for r, text in zip(edited_token_counts(docs, tokenizer_file()).orderBy("doc_id").collect(), texts):
        text, edits = text or "", list(mask_personal_data(text or ""))
        after = text
        for a, b, new in reversed(edits):
            after = after[:a] + new + after[b:]
        n = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in (text, after)]
        assert (r.tokens.before, r.tokens.after, r.tokens.n_edits) == (*n, len(edits))
        assert r.tokens.encoded < 200
    assert edited_token_counts(documents([]), tokenizer_file()).collect() == []


def test_masks_equal_one_pattern_and_stay_quick():
    # Made-up addresses and numbers.
    pattern = re.compile(r"[\w.+-]+@[\w-]+\.[\w.]+|" + NUMBERS.pattern)
    rng = random.Random(6)
    parts = ["@", "@", ".", "a", "b.c", "+", "-", " ", "1234", "1234 5678 9012 3456", "10.0.0.1", "0123456789abcdef" * 2, "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert list(mask_personal_data(text)) == [(*m.span(), "[removed]") for m in pattern.finditer(text)], text
    start = time.time()
    assert len(list(mask_personal_data("x" * 1_000_000 + " me@here.org " + "@" * 10_000 + "a@" * 100_000))) == 1
    assert time.time() - start < 20
