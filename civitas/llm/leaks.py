"""Find documents that hold passages of a benchmark, word for word or paraphrased.

The words of the benchmark are weighted by how few documents have them.  A randomised
singular value decomposition of all weighted passages, the benchmark's and the corpus's,
gives a small space in which passages with related words lie
close.  Every passage of every document is placed in it and compared with all items;
the longest common subsequence of words, and the item's answer if it has one, confirm
what lies close.

The benchmark is read in blocks of ``BLOCK`` items, so what travels to the tasks is
bounded.  For each block the documents are read once and written as numbers of the block's
words, which every later step reads.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civitas.session import cut_lineage

BLOCK = 5000
PASSAGE = 32
STRIDE = 8
DIMENSIONS = 48
CLOSE = 0.5
_MARKS = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""


def words_of(text: str | None) -> list[bytes]:
    """A text's words without ASCII punctuation, A-Z read as a-z."""
    return (text or "").encode().lower().translate(None, _MARKS).split()


def common_words(item: list, passage: list) -> int:
    """The length of the longest common subsequence, a bit for each word of the item."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    rows = full
    for word in passage:
        hit = rows & places.get(word, 0)
        rows = (rows + hit | rows - hit) & full
    return len(item) - rows.bit_count()


def coded(words: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """The words' places in the vocabulary; others get the one behind its last."""
    return np.fromiter(map(vocabulary.get, words, repeat(len(vocabulary))), np.int32, len(words))


def _coded_rows(vocabulary: dict[bytes, int]):
    def rows(batches):
        for batch in batches:
            codes = [coded(words_of(text), vocabulary).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.binary())], ["doc_id", "codes"])

    return rows


def _codes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(codes, np.int32) for codes in batch.column("codes").to_pylist()]


def _frequency_rows(n_words: int):
    """How many of a task's documents have each word, and behind them how many there are."""

    def rows(batches):
        counts = np.zeros(n_words + 1, np.int64)
        for batch in batches:
            for codes in _codes(batch):
                counts[np.unique(codes[codes < n_words])] += 1
                counts[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    return rows


class Passages:
    """Weighted word counts of passages, over the words of a benchmark.  Other words share
    the last place, which weighs nothing."""

    def __init__(self, weights: np.ndarray):
        self.other, self.weights = len(weights), np.append(weights, 0).astype(np.float32)

    def cut(self, codes: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Where passages start, and a row of codes for each."""
        starts = np.arange(0, max(1, len(codes) - PASSAGE + stride), stride)
        padded = np.append(codes, np.full(PASSAGE + stride, self.other))
        return starts, padded[starts[:, None] + np.arange(PASSAGE)]

    def mass(self, rows: np.ndarray) -> np.ndarray:
        return (self.weights[rows] ** 2).sum(axis=1)

    def times(self, rows: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The passages' unit vectors times a matrix with a row for each word."""
        scale = self.weights[rows] / np.sqrt(self.mass(rows) + 1e-9)[:, None]
        return np.einsum("pw,pwk->pk", scale, right[rows])

    def turned(self, rows: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The transposed passages times a matrix with a row for each passage."""
        scale = (self.weights[rows] / np.sqrt(self.mass(rows) + 1e-9)[:, None]).ravel()
        order = np.argsort(rows, axis=None, kind="stable")
        order = order[scale[order] > 0]
        words, first = np.unique(rows.ravel()[order], return_index=True)
        out = np.zeros((len(self.weights), left.shape[1]))
        if len(words):
            out[words] = np.add.reduceat(scale[order, None] * left[order // rows.shape[1]], first, axis=0)
        return out


def _product_rows(passages: Passages, right: np.ndarray):
    """Each task's part of A'A times ``right``, for its passages A: a row for each word."""

    def rows(batches):
        out = np.zeros(right.shape)
        for batch in batches:
            padded = [np.append(codes, np.full(-len(codes) % PASSAGE, passages.other, np.int32)) for codes in _codes(batch)]
            cuts = np.concatenate([np.empty(0, np.int32), *padded]).reshape(-1, PASSAGE)
            for low in range(0, len(cuts), 1 << 11):
                cut = cuts[low : low + (1 << 11)]
                out += passages.turned(cut, passages.times(cut, right))
        words = np.flatnonzero(out.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(words), *map(pa.array, out[words].T.copy())], ["word", *_axes(right)])

    return rows


def _axes(space: np.ndarray) -> list[str]:
    return [f"x{k}" for k in range(space.shape[1])]


def latent_space(docs: DataFrame, passages: Passages, items: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the passages of all ``docs`` and of the
    benchmark's, which weigh as much together: a row for each word.  Two rounds of
    subspace iteration from a random start; as many sums return as the vocabulary has
    words, times the dimensions."""
    random = np.random.default_rng(11)
    space = random.normal(size=(len(passages.weights), min(DIMENSIONS, len(items))))
    axes = _axes(space)
    for _ in range(2):
        space = np.linalg.qr(space)[0].astype(np.float32)
        found = docs.mapInArrow(_product_rows(passages, space), f"word long, {', '.join(f'{x} double' for x in axes)}")
        found = found.groupBy("word").agg(*[F.sum(x).alias(x) for x in axes]).toPandas()
        own = passages.turned(items, passages.times(items, space))
        corpus = np.zeros(space.shape)
        corpus[found["word"]] = found[axes]
        space = own / (np.linalg.norm(own) + 1e-9) + corpus / (np.linalg.norm(corpus) + 1e-9)
    return np.linalg.qr(space)[0].astype(np.float32)


def _leak_rows(passages: Passages, space: np.ndarray, items: list[tuple], share: float, answered: float):
    """``items`` are (item_id, codes of its words, codes of its answer)."""
    words = [codes.tolist() for _, codes, _ in items]
    answers = [codes.tolist() for _, _, codes in items]
    distinct = [set(item) for item in words]
    needed = [min(share, answered) if answer else share for answer in answers]
    cuts = [passages.cut(codes, STRIDE)[1] for _, codes, _ in items]
    owner = np.repeat(np.arange(len(items)), [len(c) for c in cuts])
    rows = np.concatenate(cuts)
    mass = passages.mass(rows)
    whole = np.array([mass[owner == i].max() for i in range(len(items))])
    rows, owner = rows[mass >= whole[owner] / 2], owner[mass >= whole[owner] / 2]
    placed = passages.times(rows, space)
    placed /= np.linalg.norm(placed, axis=1, keepdims=True) + 1e-9
    least = whole.min() / 2

    def leaks(doc: np.ndarray) -> dict[int, float]:
        found: dict[int, float] = {}
        weight = np.concatenate([[0], np.cumsum(passages.weights[doc].astype(np.float64) ** 2)])
        starts = np.arange(0, max(1, len(doc) - PASSAGE + STRIDE), STRIDE)
        # A passage that is close to an item has much of the weight of its words.
        starts = starts[weight[np.minimum(starts + PASSAGE, len(doc))] - weight[starts] >= least]
        padded = np.append(doc, np.full(PASSAGE + STRIDE, passages.other))
        for low in range(0, len(starts), 1024):
            at = starts[low : low + 1024]
            near = passages.times(padded[at[:, None] + np.arange(PASSAGE)], space)
            near /= np.linalg.norm(near, axis=1, keepdims=True) + 1e-9
            close = dict.fromkeys(zip(*(x.tolist() for x in _close(near, placed, owner))))
            said, places = (doc.tolist(), at.tolist()) if close else ([], [])
            for p, i in close:
                item = words[i]
                around = said[max(0, places[p] - len(item)) : places[p] + PASSAGE + len(item)]
                # A word that isn't there can't be in common.
                if (len(item) - len(distinct[i].difference(around))) / len(item) < needed[i]:
                    continue
                common = common_words(item, around) / len(item)
                if common >= share or common >= answered and _holds(around, answers[i]):
                    found[i] = max(common, found.get(i, 0))
        return found

    def rows_of(batches):
        for batch in batches:
            out = [
                (doc, items[i][0], common)
                for doc, codes in zip(batch.column("doc_id").to_pylist(), _codes(batch))
                for i, common in leaks(codes).items()
            ]
            columns = zip(*out) if out else [[]] * 3
            kinds = [pa.int64(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "common"])

    return rows_of


def _close(near: np.ndarray, placed: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    passage, item = np.nonzero(near @ placed.T >= CLOSE)
    return passage, owner[item]


def _holds(words: list, part: list) -> bool:
    return bool(part) and any(words[i : i + len(part)] == part for i in range(len(words) - len(part) + 1))


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.8, answered: float = 0.5) -> DataFrame:
    """(doc_id, item_id, common) of the documents that hold an item of the benchmark.

    ``common`` is the share of the item's words that stand in a passage in their order:
    at least ``share``, or at least ``answered`` if the passage also has the text of the
    benchmark's column ``answer``.  ``item_id`` is returned as text.  Items without words
    and null texts are in no result; every row of ``documents`` stands for itself.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text", answer.alias("answer")).distinct()
    blocks = -(-items.count() // BLOCK)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    found = [_block_leaks(docs, items.where(block == i).collect(), share, answered) for i in range(blocks)]
    found = [f for f in found if f is not None]
    empty = documents.sparkSession.createDataFrame([], "doc_id long, item_id string, common double")
    return reduce(DataFrame.union, found) if found else empty


def _block_leaks(docs: DataFrame, rows: list, share: float, answered: float) -> DataFrame | None:
    items = [(r.item_id, words_of(r.text), words_of(r.answer)) for r in rows if words_of(r.text)]
    if not items:
        return None
    asked = {w for _, words, _ in items for w in words}
    # Words that only answers have come last: they are looked for, but weigh nothing.
    vocabulary = sorted(asked) + sorted({w for _, _, answer in items for w in answer} - asked)
    vocabulary = {w: i for i, w in enumerate(vocabulary)}
    docs = cut_lineage(docs.mapInArrow(_coded_rows(vocabulary), "doc_id long, codes binary"))
    counts = docs.select("codes").mapInArrow(_frequency_rows(len(vocabulary)), "word long, n long").groupBy("word").agg(F.sum("n"))
    counts = np.array([n for _, n in sorted(map(tuple, counts.collect()))] or [0] * (len(vocabulary) + 1))
    # Squared, so that the many common words of a passage don't outweigh its few rare ones.
    weights = np.log((counts[-1] + 2) / (counts[:-1] + 1)) ** 2
    weights[len(asked) :] = 0
    passages = Passages(weights)
    items = [(item, coded(words, vocabulary), coded(answer, vocabulary)) for item, words, answer in items]
    space = latent_space(docs.select("codes"), passages, np.concatenate([passages.cut(c, STRIDE)[1] for _, c, _ in items]))
    return docs.mapInArrow(_leak_rows(passages, space, items, share, answered), "doc_id long, item_id string, common double")
