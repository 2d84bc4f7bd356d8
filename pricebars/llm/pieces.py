"""Token ids of texts by cached pieces.

A byte-level tokenizer splits a text before it merges, and always splits before a
space that a visible character follows. The pieces between those points can therefore
be encoded one by one: common ones are remembered, new ones go to the tokenizer.
"""

from __future__ import annotations

import os
import re
import threading
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_GAP = re.compile(r" (?=\S)")
_WHITE = re.compile(r"\s")

#: How byte-level vocabularies spell bytes that aren't printable characters of their own.
SPELLED = dict(zip([b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)], range(256, 512)))


def split_pieces(text: str) -> list[str]:
    """The pieces of a text. Their first characters tell how they join: a piece after
    the first has lost its leading space, and the first one is marked by a line feed,
    with which no other piece begins."""
    pieces = text.split(" ")
    if "" in pieces or any(p[0].isspace() for p in pieces[1:]):
        pieces = _GAP.split(text)
    pieces[0] = "\n" + pieces[0]
    return pieces


def piece_text(piece: str) -> str:
    """The stretch of the text that a piece stands for."""
    return piece[1:] if piece[:1] == "\n" else " " + piece


class PieceEncoder:
    """Encodes texts with a tokenizer, remembering up to ``most`` pieces."""

    def __init__(self, tokenizer_json: str, most: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.most = most
        self.known: dict[str, bytes] = {}
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.marks = {m: np.array(self.tokenizer.encode(m, add_special_tokens=False).ids, np.uint32).tobytes() for m in ".,"}

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Encode the pieces that aren't known yet."""
        known = self.known
        if len(known) > self.most:
            known.clear()
        new = self._words({p for pieces in texts for p in pieces if p not in known})
        alone = [p for p in new if _WHITE.search(p) or not p]
        plain = [p for p in new if p and not _WHITE.search(p)] if len(self.line_feed) == 1 else []
        if not plain:
            alone = new
        # A line feed between plain pieces is a token of its own and costs less than a call for each.
        groups = [plain[i:i + 100] for i in range(0, len(plain), 100)]
        joined = self.tokenizer.encode_batch_fast(["\n".join(" " + p for p in g) for g in groups],
                                                  add_special_tokens=False)
        for group, encoded in zip(groups, joined):
            ids = np.array(encoded.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.line_feed[0]).tolist()
            if len(cuts) != len(group) - 1:
                alone += group
                continue
            data = ids.tobytes()
            for piece, a, b in zip(group, [-1, *cuts], [*cuts, len(ids)]):
                known[piece] = data[4 * a + 4:4 * b]
        for piece, encoded in zip(alone, self.tokenizer.encode_batch_fast([piece_text(p) for p in alone],
                                                                          add_special_tokens=False)):
            known[piece] = np.array(encoded.ids, np.uint32).tobytes()

    def _words(self, new: set[str]) -> list[str]:
        """Encode pieces that are one word, or one with a stop or comma after it; the tokenizer
        merges such parts each for itself. Returns the other pieces."""
        known, merge, rest = self.known, self.tokenizer.model.tokenize, []
        for piece in new:
            mark = self.marks.get(piece[-1:], b"")
            word = piece[:-1] if mark else piece
            if not word.isalpha():
                rest.append(piece)
                continue
            ids = known.get(word)
            if ids is None:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(SPELLED)
                ids = known[word] = np.array([t.id for t in merge("\u0120" + spelled)], np.uint32).tobytes()
            if mark:
                known[piece] = ids + mark
        return rest

    def encode(self, texts: list[str | None], group: int = 256) -> Iterable[np.ndarray]:
        """Each text's ids, in order; null has none."""
        for i in range(0, len(texts), group):
            split = [split_pieces(t) if t else [] for t in texts[i:i + group]]
            self.learn(split)
            for pieces in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32)


#: After so many seconds without a new task a worker forgets its pieces: it serves other jobs too.
IDLE_SECONDS = 8
_encoders: dict[int, PieceEncoder] = {}
_forgetting: list[threading.Timer] = []


def _forget() -> None:
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def shared_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs one after the other, so that its
    pieces stay known."""
    while _forgetting:
        _forgetting.pop().cancel()
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json)
    timer = threading.Timer(IDLE_SECONDS, _forget)
    timer.daemon = True
    timer.start()
    _forgetting.append(timer)
    return _encoders[key]
