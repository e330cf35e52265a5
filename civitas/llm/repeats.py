"""Remove passages that already stand earlier in the corpus.

A byte goes when a string of ``match`` bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.

The method is a distributed merge sort of suffixes that knows common prefixes:

1. Of the ``match - SEED + 1`` seeds (strings of ``SEED`` bytes) in a window of
   ``match`` bytes, the one with the smallest hash is the window's anchor.  Equal
   windows have their anchor at the same place, so only suffixes that start at an
   anchor need sorting, about one in 35 bytes.
2. An anchor whose seed is unique in the corpus cannot belong to a repeat. A count
   per seed hash leaves the rest.
3. Each task sorts the suffixes at its remaining anchors and sends them as
   front-coded runs: the length shared with the suffix before, and the rest.
4. The receiving task merges runs with a loser tree that compares two suffixes
   only behind the prefix they are known to share.  Neighbours' common prefixes,
   with the bytes left of the anchor, tell which windows are equal; all but the
   earliest of equal windows are repeats.

Of equal suffixes in a run only the earliest is sent.  Seeds that occur more than
``hot`` times send whole windows instead of anchors, so that the different
surroundings of one very common passage spread over all tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from civitas.llm.texts import keyed_texts, mixed, text_bytes

SEED = 32
SLICE = 1 << 16
RUN = 100_000
_HASH_BITS = np.uint64(0xFFFFFFFFFF000000)
_PLACE_BITS = np.uint64(0xFFFFFF)


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    h, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < SEED:
        h = h[:-size] * np.uint64(factor) + h[size:]
        factor, size = factor * factor % 2**64, 2 * size
    return mixed(h)


def anchors(data: np.ndarray, offsets: np.ndarray, match: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Seed hash, text number, first window, number of windows and anchor, all
    places counted from the text's start, for each anchor of the texts."""
    width = match - SEED + 1
    for low in range(0, len(data) - match + 1, SLICE):
        high = min(low + SLICE, len(data) - match + 1)
        hashes = _seed_hashes(data[low : high + match - 1])
        least = (hashes & _HASH_BITS) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < width:
            least = np.minimum(least[: high - low], least[width - size :][: high - low])
        place = (least & _PLACE_BITS).astype(np.int64)
        doc = np.searchsorted(offsets, [low, high - 1], side="right") - 1
        inner = offsets[doc[0] : doc[1] + 2]
        whole = np.ones(high - low, bool)
        cuts = np.zeros(high - low, bool)
        cuts[0] = True
        cuts[1:] = place[1:] != place[:-1]
        for end in inner[1:]:
            whole[max(0, end - match + 1 - low) : max(0, end - low)] = False
            if low < end < high:
                cuts[end - low] = True
        whole_after = np.append(whole[1:], False)
        first = np.flatnonzero(cuts & whole)
        last = np.flatnonzero(whole & (np.append(cuts[1:], True) | ~whole_after))
        owner = np.searchsorted(offsets, first + low, side="right") - 1
        start = first + low - offsets[owner]
        yield hashes[place[first]].view(np.int64), owner, start, last - first + 1, place[first] + low - offsets[owner]


def _anchor_rows(match: int):
    def rows(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for seed, owner, start, windows, anchor in anchors(data, offsets, match):
                place = (start << 14) | (windows << 7) | (anchor - start)
                yield pa.RecordBatch.from_arrays([pa.array(seed), pa.array(ids[owner]), pa.array(place)], ["seed", "doc_id", "place"])

    return rows


_RUNS = "bucket int, shared binary, tail_size binary, tails binary, left_size binary, lefts binary, spans binary, doc_id long, start long, windows int"


def _run_rows(match: int, buckets: int):
    """Sort the suffixes at the marked anchors of a task's documents into
    front-coded runs, a row for each run and bucket.  Suffixes that have an
    earlier equal in their run are repeats already, and leave as joined spans."""

    def flush(items):
        items.sort()
        out, repeats, before = defaultdict(list), [], None
        for item in items:
            bucket, suffix, left, doc, anchor, windows = item
            if before and before[1] == suffix and before[2] == left and before[5] == windows:
                repeats.append((doc, anchor - len(left), windows))
            else:
                out[bucket].append(item)
                before = item
        for bucket, run in out.items():
            suffixes = [x[1] for x in run]
            shared = [0, *(_common(a, b, 0) for a, b in zip(suffixes, suffixes[1:]))]
            tails = [s[n:] for s, n in zip(suffixes, shared)]
            yield (
                bucket, bytes(shared), bytes(map(len, tails)), _packed(tails),
                bytes(len(x[2]) for x in run), _packed([x[2] for x in run]),
                np.array([x[3:] for x in run], np.int64).tobytes(), None, None, None,
            )
        for doc, start, windows in joined_spans(repeats):
            yield zlib.crc32(b"%d" % doc) % buckets, None, None, None, None, None, None, doc, start, windows

    def suffixes(batch):
        for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places").to_pylist()):
            text = text.as_buffer().to_pybytes()
            for place in places:
                start, windows, ahead = abs(place) >> 14, abs(place) >> 7 & 127, abs(place) & 127
                if place < 0:
                    for at in range(start, start + windows):
                        suffix = text[at : at + match]
                        yield zlib.crc32(suffix) % buckets, suffix, b"", doc, at, 1
                else:
                    anchor = start + ahead
                    suffix = text[anchor : start + windows - 1 + match]
                    yield zlib.crc32(suffix[:SEED]) % buckets, suffix, text[start:anchor], doc, anchor, windows

    def rows(batches):
        schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in _RUNS.split(", "))])
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        items = []
        for batch in batches:
            for item in suffixes(batch):
                items.append(item)
                if len(items) >= RUN:
                    yield table(flush(items))
                    items = []
        if items:
            yield table(flush(items))

    return rows


def joined_spans(spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Document, first window and number of windows of each span, with those that follow
    on one another in a document joined: a long repeat is one span, however many places
    of it were found."""
    last = None
    for doc, start, windows in sorted(spans):
        if last and last[0] == doc and last[1] + last[2] == start:
            last = doc, last[1], last[2] + windows
        else:
            if last:
                yield last
            last = doc, start, windows
    if last:
        yield last


def _packed(parts: list[bytes]) -> bytes:
    return pa.compress(b"".join(parts), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, sizes: bytes) -> bytes:
    return pa.decompress(packed, decompressed_size=sum(sizes), codec="zstd", asbytes=True)


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of a and b, of which ``known`` bytes are known."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (differ.bit_length() + 7 >> 3)


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted front-coded runs.

    Each run is a list of shared lengths and a list of the rests.  Yields run,
    place in the run, and the length shared with the suffix yielded before.
    A node of the loser tree keeps the run that lost there; ``known`` has the
    prefix each head shares with the suffix yielded last, or with the one that
    beat it, so that a comparison starts behind it.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [tails[0] for _, tails in runs] + [None] * (size - len(runs))
    known, at = [0] * size, [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if y is None or x is not None and known[a] > known[b]:
            return a, b
        if x is None or known[b] > known[a]:
            return b, a
        n = _common(x, y, known[a])
        if x[n : n + 1] <= y[n : n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield best, at[best], known[best]
        at[best] += 1
        shared, tails = runs[best]
        if at[best] < len(tails):
            known[best] = shared[at[best]]
            heads[best] = heads[best][: known[best]] + tails[at[best]]
        else:
            heads[best] = None
        node = best + size >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def repeated_windows(shared, left, doc, anchor, most, windows, match) -> tuple[np.ndarray, ...]:
    """Of sorted suffixes, the windows that have an earlier equal.

    ``left`` holds the bytes before each anchor, the nearest first; ``most`` how
    many of them the first window takes.  Windows with ``a`` bytes left of their
    anchors are equal when their suffixes share ``match - a`` bytes and the ``a``
    bytes before are the same.  Returns document, first window and their number.
    """
    order = np.lexsort((anchor, doc))
    repeats = np.zeros((len(doc), match - SEED + 3), bool)
    before = np.zeros(len(doc), np.uint64)
    for a in range(int(most.max()) + 1):
        if a:
            before = mixed(before * np.uint64(257) + left[:, a - 1] + np.uint64(1))
        chosen = order[((most - windows < a) & (a <= most))[order]]
        same = np.cumsum(shared < match - a).astype(np.uint64)
        _, first = np.unique(np.uint64(3) * mixed(same[chosen]) + before[chosen], return_index=True)
        repeats[chosen, a + 1] = True
        repeats[chosen[first], a + 1] = False
    edges = np.diff(repeats.astype(np.int8), axis=1)
    row, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1]
    return doc[row], anchor[row] - high + 1, high - low


def _merge_rows(match: int):
    def rows(batches):
        runs, columns = defaultdict(list), ["doc_id", "start", "windows"]
        result = lambda *x: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in x], columns)
        for batch in batches:
            sent = batch.column("shared").is_null()
            yield result(*(batch.filter(sent).column(c) for c in columns))
            for row in batch.filter(pc.invert(sent)).to_pylist():
                runs[row["bucket"]].append(row)
        width, held = match - SEED + 1, []

        def found():
            shared, left, spans, sizes = map(np.concatenate, zip(*held))
            yield result(*repeated_windows(shared, left, spans[:, 0], spans[:, 1], sizes, spans[:, 2], match))

        for bucket in list(runs):
            rows = runs.pop(bucket)
            spans = [np.frombuffer(r["spans"], np.int64).reshape(-1, 3) for r in rows]
            firsts = np.cumsum([0, *map(len, spans)])
            order = np.array(list(merged([(list(r["shared"]), _cut(_unpacked(r["tails"], r["tail_size"]), r["tail_size"])) for r in rows])))
            chosen = firsts[order[:, 0]] + order[:, 1]
            sizes = np.frombuffer(b"".join(r["left_size"] for r in rows), np.uint8).astype(np.int64)
            bytes_left = np.frombuffer(b"".join(_unpacked(r["lefts"], r["left_size"]) for r in rows), np.uint8)
            left = np.zeros((len(sizes), width), np.uint8)
            ends = np.cumsum(sizes)
            near = np.arange(width)
            inside = near < sizes[:, None]
            left[inside] = bytes_left[(ends[:, None] - 1 - near)[inside]]
            held.append((order[:, 2], left[chosen], np.concatenate(spans)[chosen], sizes[chosen]))
            if sum(len(x[0]) for x in held) >= RUN:
                yield from found()
                held.clear()
        if held:
            yield from found()

    return rows


def _cut(joined: bytes, sizes: bytes) -> list[bytes]:
    ends = np.cumsum(np.frombuffer(sizes, np.uint8)).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def _kept_rows(match: int):
    def rows(batches):
        for batch in batches:
            out = []
            for doc, text, repeats in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("repeats").to_pylist()):
                text, kept, spans, removed, at = text.as_buffer().to_pybytes(), [], 0, 0, 0
                end = None
                for repeat in sorted((r["start"], r["start"] + r["windows"] + match - 1) for r in repeats or ()):
                    if end is None or repeat[0] > end:
                        spans += 1
                        kept.append(text[at : repeat[0]])
                    removed += repeat[1] - max(repeat[0], end or 0) if end is None or repeat[1] > end else 0
                    end = at = max(end or 0, repeat[1])
                kept.append(text[at:])
                out.append((doc, len(text), removed, spans, b"".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows


def remove_repeats(documents: DataFrame, match: int = 100, hot: int = 20_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): the bytes that stay of each text.

    ``n_spans`` counts the maximal removed runs.  ``kept`` is binary, for a run may
    end inside a character.  A null text counts as empty and keeps nothing; a text
    shorter than ``match`` stays whole.  Of repeated texts the smallest id's stays.
    ``keyed_texts`` says what happens to rows without an id and to repeated ids.
    ``match`` is a number of bytes from 64 to 127.
    """
    docs = keyed_texts(documents)
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.mapInArrow(_anchor_rows(match), "seed long, doc_id long, place long")
    shared = found.groupBy("seed").count().where("count > 1")
    # A minus sign marks the places whose windows are sent one by one.
    places = found.join(shared, "seed").select(
        "doc_id", F.when(F.col("count") > hot, -F.col("place")).otherwise(F.col("place")).alias("place")
    )
    marked = docs.join(places.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "doc_id")
    runs = marked.mapInArrow(_run_rows(match, buckets), _RUNS).repartition("bucket")
    repeats = runs.mapInArrow(_merge_rows(match), "doc_id long, start long, windows long")
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _kept_rows(match), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
