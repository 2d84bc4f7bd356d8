"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line's words are ordered by rarity over the whole corpus. Two lines that are similar
enough must share one of their first, rarest words, so only those are joined on. Bounds on
length, on the places of the shared word and on how many words differ (from a bitmap of each
line) rule out most pairs; the words of the others are then fetched and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.tables import keeps_columns, possibly_in, running_total
from pricebars.llm.words import mix, slices, spaced_hashes
from pricebars.session import materialize

#: A word that more lines are joined on has its lines split in blocks, which are compared two by two.
TASK_ROWS = 20_000
#: How many pairs of lines a task looks at together: few enough for a processor's cache.
PAIRS = 1 << 15
#: How many lines a worker deals out together.
TOGETHER = 100_000
#: Bytes of text that a worker looks at together: few enough for a processor's cache.
SLICE = 1 << 17
_SLOT_BITS = 20
_FLAG_BITS = 24
_BLOCK = 1 << 12  # entries of a table that are merged together
_LINE_BITS = 31  # of a code, below the number of the text
#: Lines and what is joined on move between tasks as packed arrays: one row for many of them.
_LINE = np.dtype([("code", "i8"), ("mark", "u8"), ("bits_0", "u8"), ("bits_1", "u8"), ("n", "i4")])
_ENTRY = np.dtype([("word", "u4"), ("code", "i8"), ("bits_0", "u8"), ("bits_1", "u8"), ("n", "i4"), ("at", "i4"), ("open", "?")])


def _pack(rows: np.ndarray) -> bytes:
    """Column after column, which compresses better."""
    return b"".join(rows[c].tobytes() for c in rows.dtype.names)


def _unpack(pieces: pa.ChunkedArray | pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The rows of all pieces, and how many each piece has."""
    pieces = pieces.to_pylist()
    sizes = np.array([len(p) // kind.itemsize for p in pieces], np.int64)
    rows, first = np.empty(sizes.sum(), kind), 0
    for piece, n in zip(pieces, sizes.tolist()):
        at = 0
        for c in kind.names:
            rows[c][first:first + n] = np.frombuffer(piece, kind[c], n, at)
            at += n * kind[c].itemsize
        first += n
    return rows, sizes


def _unpack_words(pieces: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(pieces.to_pylist()), np.uint64)


def _slot(h: np.ndarray, bits: int = _SLOT_BITS) -> np.ndarray:
    return (h >> np.uint64(64 - bits)).astype(np.int64)


def _merged(df: DataFrame, fill, size: int, kind: type, merge: np.ufunc) -> np.ndarray:
    """A table of fixed size that each task fills from its batches, merged over all tasks block by block."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = fill(batches).reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([blocks[b].tobytes() for b in used], pa.binary())],
                                         ["block", "part"])

    def merged(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BLOCK, kind)
        for batch in batches:
            for part in batch["part"]:
                merge(total, np.frombuffer(part.as_buffer(), kind), out=total)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "part"])

    columns = "block int, part binary"
    found = df.mapInArrow(parts, columns).groupBy("block").applyInArrow(merged, columns).toArrow()
    table = np.zeros((size // _BLOCK, _BLOCK), kind)
    for block, part in zip(found["block"].to_pylist(), found["part"].to_pylist()):
        table[block] = np.frombuffer(part, kind)
    return table.ravel()


def _slot_counts(df: DataFrame, hashes) -> np.ndarray:
    """How often the values that ``hashes`` yields for a batch occur, in a table of fixed size that
    hashed values share."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for h in hashes(batch):
                np.add.at(total, _slot(h), 1)
        return total
    return _merged(df, count, 1 << _SLOT_BITS, np.int64, np.add)


def _flags(df: DataFrame, hashes) -> np.ndarray:
    """Bits for the values that ``hashes`` yields for a batch. See ``_flagged``."""
    def flag(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros(1 << _FLAG_BITS, bool)
        for batch in batches:
            for h in hashes(batch):
                seen[_slot(h, _FLAG_BITS)] = True
        return np.packbits(seen, bitorder="little")
    return _merged(df, flag, 1 << _FLAG_BITS - 3, np.uint8, np.bitwise_or)


def _flagged(flags: np.ndarray, h: np.ndarray) -> np.ndarray:
    """True for all values that have a bit, and for few others."""
    slot = _slot(h, _FLAG_BITS)
    return (flags[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """How common words are in all texts (see ``_steps``), in a table of fixed size that hashed words
    share. Any order of words gives the same result; this one makes the join small."""
    return _steps(_slot_counts(docs.select("text"), lambda batch: (spaced_hashes(raw, offsets)[0] for _, _, raw, offsets in slices(batch["text"], SLICE))))


def _steps(counts: np.ndarray) -> np.ndarray:
    """Counts to an eighth, as small numbers in the same order."""
    return (counts.astype(np.float32).view(np.uint32) >> np.uint32(20)).astype(np.uint16)


def _lines(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all lines of a slice, and each text's first line."""
    cuts = np.unique(np.concatenate((offsets, np.flatnonzero(raw == 10) + 1)))
    return cuts, np.searchsorted(cuts, offsets)


def _rarest_first(line: np.ndarray, common: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The words ``h`` of each line, by how common they are, then by hash."""
    if len(line) and line[-1] < 1 << 20:
        # One number for all three is quicker to sort. It has only a part of the hash, which rarely matters.
        key = line.astype(np.uint64) << np.uint64(44) | common.astype(np.uint64) << np.uint64(33) | h >> np.uint64(31)
        order = np.argsort(key)
        key, ordered = key[order], h[order]
        if not ((key[1:] == key[:-1]) & (ordered[1:] != ordered[:-1])).any():
            return ordered
    return h[np.lexsort((h, common, line))]


def _rare_first(raw: np.ndarray, cuts: np.ndarray, common: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines of at least ``shortest`` different words, how many each has, and all their
    words, rarest first."""
    h, first = spaced_hashes(raw, cuts)
    line = np.repeat(np.arange(len(first) - 1), np.diff(first))
    h = _rarest_first(line, common[_slot(h)], h)
    new = np.append(True, (h[1:] != h[:-1]) | (line[1:] != line[:-1]))[:len(h)]
    h, line = h[new], line[new]
    size = np.bincount(line, minlength=len(first) - 1)
    enough = size >= shortest
    return np.flatnonzero(enough), size[enough], h if shortest <= 1 else h[enough[line]]


def _joined_on(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest words a line of ``n`` is joined on."""
    return n.astype(np.int64) - (n.astype(np.int64) * percent + 99) // 100 + 1


def _describe_lines(common, percent: int, shortest: int):
    """Per text: its lines with marks of their sets of words, and the words to join on."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, raw, offsets in slices(batch["text"], SLICE):
                cuts, first_line = _lines(raw, offsets)
                line, size, h = _rare_first(raw, cuts, common.value, shortest)
                if not len(line):
                    continue
                text = np.searchsorted(first_line, line, side="right") - 1
                begin = np.cumsum(size) - size
                prefix = _joined_on(size, percent)
                at = np.append(0, np.cumsum(prefix))
                words = h[np.repeat(begin - at[:-1], prefix) + np.arange(at[-1])]
                rows = np.empty(len(line), _LINE)
                rows["code"], rows["n"], rows["mark"] = line - first_line[text], size, np.add.reduceat(mix(h), begin)
                odd, bit = (h >> np.uint64(6) & np.uint64(1)).astype(bool), np.uint64(1) << (h & np.uint64(63))
                upper = bit * odd
                rows["bits_0"], rows["bits_1"] = np.bitwise_xor.reduceat(bit ^ upper, begin), np.bitwise_xor.reduceat(upper, begin)
                # A row for each text, and several for one of very many lines.
                cut = np.unique(np.concatenate((np.flatnonzero(np.diff(text)) + 1, np.arange(0, len(line), TOGETHER), [len(line)])))
                for k in range(0, len(cut) - 1, 1000):
                    ends = list(zip(cut[k:k + 1000].tolist(), cut[k + 1:k + 1001].tolist()))
                    take = pa.array([int(text[a]) + first for a, _ in ends])
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(take), batch["hash"].take(take), pa.array([b - a for a, b in ends], pa.int64()),
                         pa.array([_pack(rows[a:b]) for a, b in ends], pa.binary()),
                         pa.array([words[at[a]:at[b]].tobytes() for a, b in ends], pa.binary())],
                        ["id", "hash", "n", "lines", "words"])
    return describe


def _first_of_each_set(rows: np.ndarray, words: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first line of each set of words, the words to join these on, and the codes of the other lines."""
    order = np.lexsort((rows["code"], rows["bits_0"], rows["mark"]))
    mark, bits, code = (rows[c][order] for c in ("mark", "bits_0", "code"))
    new = np.append(True, (mark[1:] != mark[:-1]) | (bits[1:] != bits[:-1]))[:len(order)]
    first = np.flatnonzero(new)
    copies = code[code != code[first][np.cumsum(new) - 1]]
    return *_take(rows, words, order[first], percent), copies


def _take(rows: np.ndarray, words: np.ndarray, take: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    n = _joined_on(rows["n"], percent)
    begin, some = (np.cumsum(n) - n)[take], n[take]
    return rows[take], words[np.repeat(begin - np.cumsum(some) + some, some) + np.arange(some.sum())]


def _runs(sorted_keys: np.ndarray) -> list[tuple[int, int]]:
    cut = np.flatnonzero(np.diff(sorted_keys)) + 1
    return list(zip([0, *cut.tolist()], [*cut.tolist(), len(sorted_keys)])) if len(sorted_keys) else []


_SETS = "part long, lines binary, words binary, copies binary"


def _set_rows(parts: list, lines: list, words: list, copies: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), *[pa.array(x, pa.binary()) for x in (lines, words, copies)]],
                                      ["part", "lines", "words", "copies"])


def _different_lines(described: DataFrame, percent: int) -> DataFrame:
    """The first line of each set of words, packed, and the codes of all ``copies``. ``described`` has
    the numbers of the texts as ``doc``."""
    parts = max(1, (described.agg(F.sum("n")).first()[0] or 0) // TOGETHER * 4)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = _unpack(batch["lines"], _LINE)
            rows["code"] += np.repeat(batch["doc"].to_numpy().astype(np.int64) << _LINE_BITS, sizes)
            rows, words, copies = _first_of_each_set(rows, _unpack_words(batch["words"]), percent)
            part = (rows["mark"] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            rows, words = _take(rows, words, order, percent)
            at, runs = np.append(0, np.cumsum(_joined_on(rows["n"], percent))), _runs(part[order])
            yield _set_rows([int(part[order[a]]) for a, _ in runs], [_pack(rows[a:b]) for a, b in runs],
                            [words[at[a]:at[b]].tobytes() for a, b in runs], [b""] * len(runs))
            if len(copies):
                yield _set_rows([int(copies[0] % parts)], [b""], [b""], [copies.tobytes()])

    def first(table: pa.Table) -> pa.Table:
        rows, words, copies = _first_of_each_set(_unpack(table["lines"], _LINE)[0], _unpack_words(table["words"]), percent)
        known = b"".join(table["copies"].to_pylist())
        return pa.Table.from_batches([_set_rows([0], [_pack(rows)], [words.tobytes()], [known + copies.tobytes()])])

    return materialize(described.select("doc", "lines", "words").mapInArrow(deal, _SETS).groupBy("part").applyInArrow(first, _SETS), "different-lines")


def _codes(df: DataFrame, column: str) -> DataFrame:
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch[column]:
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(packed.as_buffer(), np.int64))], ["code"])
    return df.select(column).mapInArrow(codes, "code long")


def _deal_entries(in_blocks, tasks: int, percent: int, is_open=None, open_words=None):
    """Lines by the words that they are joined on, for the tasks that compare them."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                piece = batch.slice(k, 1)
                rows, word = _unpack(piece["lines"], _LINE)[0], _unpack_words(piece["words"])
                n = _joined_on(rows["n"], percent)
                line, at = np.repeat(np.arange(len(rows)), n), np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)
                blocks = in_blocks.value[_slot(word)]
                if open_words is not None:
                    some = _flagged(open_words.value, word)
                    line, at, word, blocks = line[some], at[some], word[some], blocks[some]
                own = (mix(rows["code"].astype(np.uint64))[line] % blocks.astype(np.uint64)).astype(np.int64)
                take = np.repeat(np.arange(len(word)), blocks)
                other = np.arange(len(take)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                pair = np.minimum(own[take], other) << 32 | np.maximum(own[take], other)
                key = mix(word[take] + mix(pair.astype(np.uint64)))
                task = ((key >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                take, task = take[order], task[order]
                found = np.empty(len(take), _ENTRY)
                found["word"], found["at"] = (key[order] & np.uint64(0xFFFFFFFF)), at[take]
                for c in ("code", "n", "bits_0", "bits_1"):
                    found[c] = rows[c][line[take]]
                found["open"] = True if is_open is None else _flagged(is_open.value, mix(found["code"].astype(np.uint64)))
                runs = _runs(task)
                yield pa.RecordBatch.from_arrays([pa.array([int(task[a]) for a, _ in runs], pa.int64()),
                                                  pa.array([_pack(found[a:b]) for a, b in runs], pa.binary())], ["task", "entries"])
    return deal


def _candidates(table: pa.Table, percent: int, nearest: bool) -> pa.Table:
    """Pairs of lines that share a word and may be similar, by their bounds.

    With ``nearest``, only the earlier line with the fewest differences for each line, and
    whether it has ``more``. Otherwise all earlier lines of lines that are still ``open``.
    """
    rows = _unpack(table["entries"], _ENTRY)[0]
    rows = rows[np.lexsort((rows["n"], rows["word"]))]
    word, code, n, at = (rows[c].astype(np.int64) for c in ("word", "code", "n", "at"))
    bits, is_open = (rows["bits_0"].copy(), rows["bits_1"].copy()), rows["open"].copy()
    group = np.cumsum(np.append(0, word[1:] != word[:-1])) << 32
    pairs = np.searchsorted(group + n, group + 100 * n // percent, side="right") - np.arange(len(n)) - 1
    total = np.append(0, np.cumsum(pairs))
    rest, share, all_open = n - at, percent * n, is_open.all()
    found, first = [np.zeros((4, 0), np.int64)], 0
    while first < len(n):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIRS, side="right")) - 1)
        a = np.repeat(np.arange(first, last), pairs[first:last])
        b = a + 1 + np.arange(len(a)) - (total[a] - total[first])
        first = last
        # So many words that both have are enough: 100 * most >= percent * (n[a] + n[b] - most).
        most = np.minimum(rest[a], rest[b]) + np.minimum(at[a], at[b])
        near = np.flatnonzero((100 + percent) * most >= share[a] + share[b])
        a, b = a[near], b[near]
        if not all_open:
            near = np.where(code[a] > code[b], is_open[a], is_open[b])
            a, b = a[near], b[near]
        differ = sum(np.bitwise_count(x[a] ^ x[b]).astype(np.int64) for x in bits)
        most = (n[a] + n[b] - differ) // 2
        near = (100 + percent) * most >= share[a] + share[b]
        a, b, differ = code[a[near]], code[b[near]], differ[near]
        rows = np.stack([np.maximum(a, b), np.minimum(a, b), differ, np.zeros_like(a)])
        found.append(_best(rows) if nearest else rows)
    rows = np.concatenate(found, 1)
    rows = _best(rows) if nearest else np.unique(rows, axis=1)
    return pa.table({"later": rows[0], "earlier": rows[1], "more": rows[3] > 0})


def _best(rows: np.ndarray) -> np.ndarray:
    """The nearest earlier line of each later one, and whether there was another."""
    rows = rows[:, np.lexsort((rows[1], rows[2], rows[0]))]
    begin = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])[:rows.shape[1]])
    if not len(begin):
        return rows
    best = rows[:, begin]
    several = np.maximum.reduceat(rows[1], begin) != np.minimum.reduceat(rows[1], begin)
    best[3] = np.maximum.reduceat(rows[3], begin) | several
    return best


def _similar(percent: int):
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        sizes = [np.array([len(x) // 8 for x in side.to_pylist()], np.int64) for side in (a, b)]
        pair = np.concatenate([np.repeat(np.arange(len(n)), n) for n in sizes])
        key = np.concatenate((_unpack_words(a), _unpack_words(b))) + mix(pair.astype(np.uint64))
        order = np.argsort(key)
        key = key[order]
        both = np.bincount(pair[order[1:]][key[1:] == key[:-1]], minlength=len(a))
        return pa.array(100 * both >= percent * (sizes[0] + sizes[1] - both))
    return F.arrow_udf(similar, "boolean")


def _by_text(codes: DataFrame, numbers: DataFrame) -> DataFrame:
    """The ``lines`` that ``codes`` (column ``code``) stand for, by the id and hash of their text."""
    by_text = codes.groupBy(F.shiftright("code", _LINE_BITS).alias("_doc")).agg(F.collect_set("code").alias("lines"))
    return by_text.join(numbers, F.col("_doc") == F.col("doc")).select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), "lines")


def _confirmed(texts: DataFrame, numbers: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The later lines of those pairs whose sets of words are similar enough."""
    codes = pairs.select(F.explode(F.array("later", "earlier")).alias("code"))
    wanted = materialize(_by_text(codes, numbers), "candidate-lines")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(1 << _SLOT_BITS, np.int8)
        for batch in batches:
            for first, last, raw, offsets in slices(batch["text"], SLICE):
                cuts, first_line = _lines(raw, offsets)
                lines = batch["lines"].slice(first, last - first)
                code = lines.flatten().to_numpy()
                line = np.repeat(first_line[:-1], lines.value_lengths().to_numpy()) + (code & (1 << _LINE_BITS) - 1)
                ends = np.append(0, np.cumsum(cuts[line + 1] - cuts[line]))
                some = np.concatenate([raw[a:b] for a, b in zip(cuts[line].tolist(), cuts[line + 1].tolist())])
                _, size, h = _rare_first(some, ends, flat, 1)  # all of them have words
                at = np.append(0, np.cumsum(size)).tolist()
                words = [h[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array(words, pa.binary())], ["code", "words"])

    asked = possibly_in(wanted.select("_hash"))
    # A hashed join, here and below, as the other one would sort the texts.
    sets = materialize(texts.where(asked(F.col("hash"))).join(wanted.hint("shuffle_hash"), same).select("text", "lines")
                       .mapInArrow(fetch, "code long, words binary").dropDuplicates(["code"]), "candidate-words")
    later = sets.select(F.col("code").alias("later"), F.col("words").alias("_a"))
    earlier = sets.select(F.col("code").alias("earlier"), F.col("words").alias("_b"))
    return (pairs.join(later, "later").join(earlier, "earlier").where(_similar(percent)(F.col("_a"), F.col("_b")))
            .select("later").distinct())


def _later_lines(texts: DataFrame, numbers: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Codes of the lines that resemble a line with a smaller code.

    Each line is first compared with its nearest candidates only, which settles the members of
    large groups; lines that this leaves open are compared with all their candidates.
    """
    send = lines.sparkSession.sparkContext.broadcast
    counts = _slot_counts(lines.select("words"), lambda batch: [_unpack_words(batch["words"])])
    in_blocks, tasks = send(-(-counts // TASK_ROWS)), max(1, int(counts.sum()) // (10 * TASK_ROWS))

    def candidates(nearest: bool, *only) -> DataFrame:
        dealt = lines.select("lines", "words").mapInArrow(_deal_entries(in_blocks, tasks, percent, *only), "task long, entries binary")
        return dealt.groupBy("task").applyInArrow(lambda t: _candidates(t, percent, nearest), "later long, earlier long, more boolean")

    near = materialize(candidates(True).groupBy("later", "earlier").agg(F.max("more").alias("more")), "near-lines")
    later = materialize(_confirmed(texts, numbers, near.select("later", "earlier"), percent), "later-lines")
    several = near.groupBy("later").agg((F.max("more") | (F.count(F.lit(1)) > 1)).alias("more")).where("more").select("later")
    unsettled = materialize(several.join(later, "later", "left_anti"), "open-lines")
    if unsettled.isEmpty():
        return later
    is_open = send(_flags(unsettled, lambda batch: [mix(batch["later"].to_numpy().astype(np.uint64))]))

    def words_of_open(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        rows = _unpack(batch["lines"], _LINE)[0]
        some = _flagged(is_open.value, mix(rows["code"].astype(np.uint64)))
        yield _take(rows, _unpack_words(batch["words"]), np.flatnonzero(some), percent)[1]

    open_words = send(_flags(lines.select("lines", "words"), words_of_open))
    # Written here, as Spark would else join a pair as often as it was found, once for each word that both have.
    rest = materialize(candidates(False, is_open, open_words).select("later", "earlier").distinct(), "other-lines")
    rest = rest.join(unsettled, "later", "left_semi").join(near, ["later", "earlier"], "left_anti")
    return later.union(_confirmed(texts, numbers, rest, percent))


@keeps_columns("doc_id", "text")
def without_repeated_lines(docs: DataFrame, percent: int = 80, shortest: int = 1, name: str = "lines") -> DataFrame:
    """Add column ``name`` to ``docs`` (``doc_id, text``): a struct of the text ``kept`` and the
    numbers of the lines ``removed``, from 0.

    A line goes if its set of words shares at least ``percent`` of the union with that of an
    earlier line: one further up in its text, or in a text with a smaller ``doc_id`` (null
    first, then by a hash of the text; exact copies of a row have one place and stay or go
    together). Words stand between ASCII white space, A-Z in lower case. Lines without words
    stay, as do those of fewer than ``shortest`` different ones. A null text stays null. Other
    columns are kept.
    """
    common = docs.sparkSession.sparkContext.broadcast(word_frequencies(docs))
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    described = materialize(texts.mapInArrow(_describe_lines(common, percent, shortest),
                                             "id long, hash long, n long, lines binary, words binary"), "lines")
    # Codes follow the order of places: the number of the text, then of the line.
    places = described.select("id", "hash").distinct().withColumn("one", F.lit(1).cast("long"))
    numbers = materialize(running_total(places, [F.col("id"), F.col("hash")], "one", "doc").select("id", "hash", "doc"), "text-numbers")
    number = numbers.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), "doc")
    lines = _different_lines(described.join(number.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))), percent)
    gone = _later_lines(texts, numbers, lines, percent).withColumnRenamed("later", "code").union(_codes(lines, "copies"))
    in_text = F.transform("lines", lambda code: code.bitwiseAND(F.lit((1 << _LINE_BITS) - 1)))
    by_text = materialize(_by_text(gone, numbers).select("_id", "_hash", in_text.alias("_gone")), "removed-lines")
    keyed = docs.withColumn("_key", F.xxhash64(text))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_hash"))
    hit = possibly_in(by_text.select("_hash"))(F.col("_key"))
    joined = (keyed.where(hit).join(by_text.hint("shuffle_hash"), same, "left").drop("_id", "_hash")
              .unionByName(keyed.where(~hit).withColumn("_gone", F.lit(None).cast("array<long>"))))
    cut = F.arrow_udf(_cut_lines, "kept string, removed array<long>")
    return joined.withColumn(name, cut(text, F.col("_gone"))).drop("_key", "_gone")


def _cut_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, lines in zip(texts.to_pylist(), gone.to_pylist()):
        drop = set(lines or ())
        kept.append("".join(part for i, part in enumerate(_with_ends(text)) if i not in drop) if drop else text)
        removed.append(sorted(drop))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.list_(pa.int64()))], ["kept", "removed"])


def _with_ends(text: str) -> list[str]:
    parts = text.split("\n")
    return [p + "\n" for p in parts[:-1]] + parts[-1:]


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines removed because an earlier line resembles them, and the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", F.size("lines.removed").cast("long").alias("n_removed"),
                                               "lines.removed", F.sha2("lines.kept", 256).alias("kept_sha256"))
