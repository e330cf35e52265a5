"""Pack the token ids of documents into training sequences with little padding.

Each document is encoded, ends with the id ``end`` and is cut into pieces of at most one
sequence.  The pieces are dealt at random into groups of about ``PIECES``, and each group
is packed by itself: the longest piece first, each into the first sequence with room for
it.  A tournament tree of the free places finds that sequence in logarithmic time.  What
the emptiest sequences of a group hold then fills the gaps of the others, cut to measure,
and the rest of the last one becomes sequences whose lengths are powers of two, which
need no padding.  Only gaps of fewer than ``GAP`` places stay, so that no document
leaves a few ids alone in a sequence of others.

A group has a bounded number of pieces of bounded length, whatever the corpus holds, and
depends on the pieces alone, so a lost task is repeated with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civitas.llm.codec import ROWS, tokenizer_file, word_tokenizer
from civitas.llm.texts import text_bytes, word_hashes, word_spans

PIECES = 4096
GAP = 16
REMEMBERED = 2_000_000
#: Words that the tokenizer gets at once, and a word that stands between them.
TOGETHER = 30
MARK = "\x01"
#: Punctuation that most tokenizers part from letters.
STOPS = ".,;:!?"
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = 1
KINDS[list(STOPS.encode())] = 2


class WordIds:
    """The ids of every distinct word seen so far, found by the word's 64-bit hash.

    If the tokenizer parts stops from letters, they count as words of their own, so that
    a word has to be encoded only once whatever stands behind it.
    """

    def __init__(self, path: str):
        self.encode = word_tokenizer(path)
        self.mark = np.frombuffer(self.encode([MARK])[0], "<u4")
        word, *stops = self.encode(["ab", *STOPS])
        self.parted = self.encode([f"ab{stop}ab" for stop in STOPS]) == [word + stop + word for stop in stops]
        self.forget()

    def forget(self) -> None:
        self.known, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.starts = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has.

        Words go to the tokenizer by the line, which costs far less than one by one.  If the
        ids don't show where each word of the lines ends, each is encoded by itself.
        """
        lines = [f" {MARK} ".join([*words[i : i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)]
        if len(self.mark) == 1 and sum(line.count(MARK) for line in lines) == len(words):
            ids = np.frombuffer(b"".join(self.encode(lines)), "<u4")
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(words):
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        found = self.encode(words)
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found])

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, sizes = self.encoded([w.decode() for w in words])
        slots = len(self.starts) - 1 + np.arange(len(words))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, ids)
        known, slots = np.append(self.known, hashes), np.append(self.slots, slots)
        order = np.argsort(known, kind="stable")
        self.known, self.slots = known[order], slots[order]

    def of(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end``, and where each text ends."""
        data, offsets = text_bytes(column)
        starts, ends = word_spans(data, offsets)
        if self.parted:
            kind = KINDS[data]
            cuts = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
            cuts = cuts[~np.isin(cuts, offsets)]
            starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        hashes, first, word = np.unique(word_hashes(data, starts, ends, lower=False), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            self.learn(hashes[new], [data[a:b].tobytes() for a, b in zip(starts[first[new]], ends[first[new]])])
        slot = self.slots[np.searchsorted(self.known, hashes)][word]
        low, sizes = self.starts[slot], self.starts[slot + 1] - self.starts[slot]
        before = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(low - before[:-1], sizes) + np.arange(before[-1])]
        behind = before[np.searchsorted(starts, offsets[1:])]
        return np.insert(ids, behind, end).astype("<u4"), behind + np.arange(1, len(behind) + 1)


def _cut(path: str, length: int, end: int):
    """Encode texts and cut their ids into pieces of at most ``length``."""

    def rows(batches):
        words = WordIds(path)
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                ids, ends = words.of(part.column("text"), end)
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // length)
                doc = np.repeat(np.arange(len(part)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                bounds = np.append((ends - sizes)[doc] + start, len(ids))
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(start), binary.cast(pa.binary()), pa.array(sizes[doc])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens"])

    return rows


def first_fit(sizes: list[int], room: int) -> list[list[int]]:
    """The places in ``sizes`` that go together, each into the first bin with enough
    of its ``room`` left.  The tree's leaves are the bins, every node above knows the
    most that is free below."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free, bins = [room] * (2 * leaves), []
    for i, size in enumerate(sizes):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(i)
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def packed(sizes: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start in it, length) that hold all pieces; ``sizes`` descend."""
    bins = [[(i, 0, sizes[i]) for i in found] for found in first_fit(sizes, room)]
    filled = [sum(size for *_, size in found) for found in bins]
    by_room = sorted(range(len(bins)), key=lambda b: (filled[b], -b))
    done = [bins[b] for b in by_room if room - filled[b] < GAP]
    gaps = [b for b in by_room if room - filled[b] >= GAP]
    while gaps:
        rest, left = bins[gaps[0]], filled[gaps[0]]
        gaps = gaps[1:]

        def taken(size: int) -> list[tuple[int, int, int]]:
            found = []
            while size:
                piece, start, length = rest.pop()
                part = min(size, length)
                found.append((piece, start, part))
                if part < length:
                    rest.append((piece, start + part, length - part))
                size -= part
            return found

        while left and gaps:
            part = min(left, room - filled[gaps[-1]])
            bins[gaps[-1]] += taken(part)
            filled[gaps[-1]] += part
            left -= part
            if room - filled[gaps[-1]] < GAP:
                done.append(bins[gaps.pop()])
        while left:
            part = 1 << (left.bit_length() - 1)
            done.append(taken(part))
            left -= part
    return done


def _packed_group(length: int):
    def rows(key, table):
        columns = {c: table.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")}
        doc, start, ids, tokens = columns.values()
        order = sorted(range(len(ids)), key=lambda i: (-len(ids[i]), doc[i] is None, doc[i] or 0, start[i], ids[i]))
        out = []
        for number, sequence in enumerate(packed([len(ids[i]) // 4 for i in order], length)):
            offset = 0
            for piece, low, size in sequence:
                i = order[piece]
                part = ids[i][4 * low : 4 * (low + size)]
                out.append((doc[i], start[i] + low, size, part, tokens[i], (key[0].as_py() << 32) + number, offset))
                offset += size
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), SCHEMA.types)], SCHEMA)

    return rows


SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ]
)


def pack(documents: DataFrame, length: int = 4096, end: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``length`` ids.

    Returns doc_id, start (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens (the document's ids, ``end`` included),
    sequence_id and offset (the sequence's ids before the piece).  A sequence is full but
    for fewer than ``GAP`` places, or its length is a power of two.

    Every row of ``documents`` is packed once, also those that repeat an id or have none.
    A null or empty text is the id ``end`` alone; an empty table gives no pieces; columns
    other than doc_id and text are not looked at.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()
    groups = 1 + (rows + size // length) // PIECES
    pieces = docs.mapInArrow(
        _cut(tokenizer_file(tokenizer), length, end), "doc_id long, start long, ids binary, doc_tokens long"
    )
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(
        _packed_group(length),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
