"""Tables of documents, and the bytes and words of their texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_ODD = np.uint64(0xD6E8FEB86659FD93)
_LONG_WORD = 64


def keyed_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with one row per id, a null text read as empty.

    Rows without an id are left out: nothing could be said about them.  Where
    several texts share an id, the smallest one stands for it; that costs a
    shuffle of the texts, and only tables with repeated ids pay for it.
    """
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).where("doc_id is not null")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return docs.groupBy("doc_id").agg(F.min("text").alias("text"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts and the last ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes without white space, within its text."""
    black = np.zeros(len(data) + 2, bool)
    black[1:-1] = ~WHITE[data]
    starts, ends = black[1:-1] & ~black[:-2], black[1:-1] & ~black[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] |= black[edges + 1]
    ends[edges - 1] |= black[edges]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every span of ``data``, by default with A-Z read as a-z."""
    letters = np.arange(256, dtype=np.uint8)
    letters[65:91] += 32 * lower
    data = np.append(letters[data], np.zeros(8, np.uint8))
    hashes = (ends - starts).astype(np.uint64)
    left = np.flatnonzero(ends - starts <= _LONG_WORD)
    at = starts[left]
    while len(left):
        eight = data[at[:, None] + np.arange(8)]
        eight[np.arange(8) >= (ends[left] - at)[:, None]] = 0
        hashes[left] = mixed(hashes[left] * np.uint64(31) + eight.view(np.uint64)[:, 0])
        more = at + 8 < ends[left]
        left, at = left[more], at[more] + 8
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes
