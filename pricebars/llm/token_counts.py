"""Token counts that follow edits.

Each text keeps a segment tree over its pieces, with tokens and characters summed below
every node. An edit encodes only the pieces it touches, with the piece before them as
context, and corrects the sums above them; the rest of the text isn't read again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.pieces import PieceEncoder, piece_text, shared_encoder, split_pieces
from pricebars.llm.token_files import tokenizer_file

#: Personal data that training texts shouldn't hold, besides mail addresses: network addresses,
#: long numbers such as those of cards, and long hexadecimal secrets.
NUMBERS = re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b|\b(?:\d[ -]?){12,18}\d\b|\b[0-9a-f]{32,}\b")

Edit = tuple[int, int, str]


class TokenTree:
    """The token count of a text, by pieces."""

    def __init__(self, encoder: PieceEncoder, text: str, pieces: list[str] | None = None):
        self.encoder = encoder
        self.pieces = pieces or split_pieces(text)
        if pieces is None:
            encoder.learn([self.pieces])
        self.size = 1 << (len(self.pieces) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        leaves = self.sums[self.size:self.size + len(self.pieces)]
        leaves[:, 0] = np.fromiter(map(len, map(encoder.known.__getitem__, self.pieces)), np.int64) // 4
        leaves[:, 1] = np.fromiter(map(len, self.pieces), np.int64) + 1
        leaves[0, 1] -= 2  # the first piece has a mark and no space
        level = self.size
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(1)
            level //= 2
        self.text = dict[int, str]()  # of leaves that edits have replaced
        self.encoded = 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 0])

    def _leaf(self, character: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if character >= start + self.sums[node, 1]:
                start += int(self.sums[node, 1])
                node += 1
        return node - self.size, start

    def _read(self, leaf: int) -> str:
        return self.text.get(leaf, piece_text(self.pieces[leaf]) if leaf < len(self.pieces) else "")

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start`` to ``end`` of the text as it is now."""
        total = int(self.sums[1, 1])
        first, at = self._leaf(max(0, min(start, total - 1)))
        while first and (at >= start or not self.sums[self.size + first, 1]):
            first -= 1
            at -= int(self.sums[self.size + first, 1])
        last, _ = self._leaf(max(0, min(max(start, end - 1), total - 1)))
        old = "".join(map(self._read, range(first, last + 1)))
        text = old[:start - at] + new + old[end - at:]
        self.encoded += len(text)
        self.text |= dict.fromkeys(range(first + 1, last + 1), "") | {first: text}
        nodes = np.arange(first, last + 1) + self.size
        self.sums[nodes] = 0
        self.sums[nodes[0]] = len(next(iter(self.encoder.encode([text])))), len(text)
        while nodes[0] > 1:
            nodes = np.unique(nodes // 2)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]


_NAME_END, _HOST = re.compile(r"[\w.+-]*"), re.compile(r"@[\w-]+\.[\w.]+")


def _mail_address(text: str, at: int) -> tuple[int, int] | None:
    """The first mail address from ``at`` on. Hosts are found first, and names are read backwards
    from there, so that a long word without an address is read once."""
    after = at
    while host := _HOST.search(text, after):
        first = max(at, text.rfind("@", at, host.start()) + 1)
        name = _NAME_END.match(text[first:host.start()][::-1]).end()
        if name:
            return host.start() - name, host.end()
        after = host.start() + 1
    return None


def mask_personal_data(text: str) -> Iterable[Edit]:
    """Replace personal data by a placeholder."""
    at, mail, number = 0, _mail_address(text, 0), NUMBERS.search(text)
    while mail or number:
        if mail and (not number or mail[0] <= number.start()):
            start, at = mail
        else:
            start, at = number.span()
        yield start, at, "[removed]"
        if mail and mail[0] < at:
            mail = _mail_address(text, at)
        if number and number.start() < at:
            number = NUMBERS.search(text, at)


def edited_token_counts(docs: DataFrame, tokenizer_json: str, edits: Callable[[str], Iterable[Edit]] = mask_personal_data,
                        name: str = "tokens") -> DataFrame:
    """Add column ``name`` to ``docs`` (``text``): a struct of the tokens ``before`` and
    ``after`` the edits that ``edits`` finds in a text, their number ``n_edits``, and the
    characters ``encoded`` again for them.

    Edits are ``(start, end, new text)``, in order and apart from each other. Null and empty
    texts have no tokens. Other columns are kept.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(texts: pa.Array) -> pa.Array:
        encoder, found = shared_encoder(tokenizer.value), []
        whole = texts.to_pylist()
        for i in range(0, len(whole), 256):
            split = [split_pieces(t or "") for t in whole[i:i + 256]]
            encoder.learn(split)
            trees = [TokenTree(encoder, t or "", p) for t, p in zip(whole[i:i + 256], split)]
            for text, tree in zip(whole[i:i + 256], trees):
                before, changes = tree.tokens, list(edits(text)) if text else []
                for start, end, new in reversed(changes):
                    tree.replace(start, end, new)
                found.append((before, tree.tokens, len(changes), tree.encoded))
        columns = zip(*found) if found else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["before", "after", "n_edits", "encoded"])

    counted = F.arrow_udf(count, "before long, after long, n_edits long, encoded long")
    return docs.withColumn(name, counted(F.col("text").cast("string")))


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document before and after personal data is masked."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return edited_token_counts(docs, tokenizer_file()).select("doc_id", "tokens.*")
