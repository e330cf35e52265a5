"""Score texts by a language model over words and subwords.

A text is a sequence of words and an end.  A word's probability has two parts:

* what the corpus says of the whole word: its discounted share of all tokens;
* a share set aside for spelling words out.  Every segmentation of the word into
  pieces of an existing subword vocabulary counts, weighted by its pieces'
  probabilities; a forward recursion in log space sums them up.

The vocabulary's scores are ranks, so the pieces start with Zipf's law over them.
A round of expectation and maximisation over the words that the corpus has once,
which are the most like unseen ones, then fits them to the corpus.

Documents are dealt into chunks.  A chunk's words travel with their counts to one
row a word, and only words that other chunks share are answered: the rest is known
where it came from.  No list of all words ever meets in one task.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from civitas.session import cut_lineage

START = "▁"
END = b"\n"
ROUNDS = 1
WORDS = 20_000
_LOG_10 = math.log(10)


def piece_scores(path: str | None) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces: Zipf's law over its ranks.  The
    empty piece stands for any byte of a character that the vocabulary lacks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ranks = {"": float(model.get_piece_size())}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and START not in piece[1:]:
            ranks[piece] = -model.get_score(i)
    total = sum(1 / (r + 3) for r in ranks.values()) + 255 / (ranks[""] + 3)
    return {p: -math.log((r + 3) * total) for p, r in ranks.items()}


def _rolled(h: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (h + points + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (h >> np.uint64(29))


class Lattice:
    """All segmentations of words into weighted pieces, for many words at once.

    The words lie one behind the other, each with a start mark before and one place
    behind; an arc leads from the place where a piece starts to the one behind it.
    """

    def __init__(self, scores: dict[str, float]):
        self.pieces = [p for p in scores if p]
        hashes = np.zeros(len(self.pieces), np.uint64)
        for i, piece in enumerate(self.pieces):
            h = np.zeros(1, np.uint64)
            for point in piece:
                h = _rolled(h, np.array([ord(point)], np.uint64))
            hashes[i] = h[0]
        order = np.argsort(hashes)
        self.pieces = [self.pieces[i] for i in order]
        self.hashes = hashes[order]
        self.scores = np.array([scores[p] for p in self.pieces])
        self.byte = scores[""]
        self.longest = max(map(len, self.pieces))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def arcs(self, words: list[bytes]):
        """The last place of each word, and groups of arcs by the depth of their ends:
        starts, ends, pieces (-1: bytes) and scores.  No two arcs of a group share an end."""
        texts = [START + w.decode() for w in words]
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4").astype(np.uint64)
        last = np.cumsum([len(t) + 1 for t in texts]) - 1
        behind = np.repeat(last, np.diff(last, prepend=-1))
        depth = np.arange(len(points)) - np.repeat(np.append(0, last[:-1] + 1), np.diff(last, prepend=-1))
        found, h = [], np.zeros(len(points), np.uint64)
        for length in range(1, self.longest + 1):
            h = _rolled(h[: len(points) - length + 1], points[length - 1 :])
            start = np.flatnonzero(self.maybe[h >> np.uint64(42)] & (behind[: len(h)] >= np.arange(length, len(h) + length)))
            piece = np.minimum(np.searchsorted(self.hashes, h[start]), len(self.hashes) - 1)
            same = self.hashes[piece] == h[start]
            start, piece = start[same], piece[same]
            found.append((start, start + length, piece, self.scores[piece]))
            if length == 1:
                other = np.ones(len(points), bool)
                other[start], other[last] = False, False
                start = np.flatnonzero(other)
                size = 1 + sum((points[start] >= np.uint64(x)).astype(int) for x in (0x80, 0x800, 0x10000))
                found.append((start, start + 1, np.full(len(start), -1), self.byte * size))
        start, end, piece, score = map(np.concatenate, zip(*found))
        key = depth[end] * (self.longest + 1) + end - start
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        return last, len(points), list(zip(*(np.split(x[order], cuts) for x in (start, end, piece, score))))

    def forward(self, last: np.ndarray, size: int, groups: list) -> np.ndarray:
        """The log probability of reaching each place, summed over all ways."""
        reached = np.full(size, -np.inf)
        reached[np.append(0, last[:-1] + 1)] = 0
        for start, end, _, score in groups:
            reached[end] = np.logaddexp(reached[end], reached[start] + score)
        return reached

    def likelihoods(self, words: list[bytes]) -> np.ndarray:
        """The log probability of each word, over all its segmentations."""
        found = [np.empty(0)]
        for low in range(0, len(words), WORDS):
            last, size, groups = self.arcs(words[low : low + WORDS])
            found.append(self.forward(last, size, groups)[last])
        return np.concatenate(found)

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words."""
        counts = np.zeros(len(self.pieces) + 1)
        for low in range(0, len(words), WORDS):
            last, size, groups = self.arcs(words[low : low + WORDS])
            reached, share = self.forward(last, size, groups), np.zeros(size)
            share[last] = 1
            for start, end, piece, score in reversed(groups):
                part = share[end] * np.exp(reached[start] + score - reached[end])
                share[start] += part
                counts += np.bincount(piece + 1, part, len(counts))
        return counts[1:]


def _words(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _chunk_words(table: pa.Table) -> pa.Table:
    """The words of a chunk with their counts in its learning documents."""
    counts: Counter = Counter()
    for held_out, text in zip(table["held_out"].to_pylist(), table["text"].to_pylist()):
        if held_out:
            counts.update(dict.fromkeys(_words(text), 0))
        else:
            counts.update(_words(text))
    chunk = table["chunk"][0].as_py() if len(table) else 0
    return pa.table(
        {"chunk": pa.array([chunk] * len(counts), pa.int32()), "word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())}
    )


def _expected_rows(scores: dict[str, float]):
    def rows(batches):
        lattice = Lattice(scores)
        counts = sum((lattice.expected(b.column("word").to_pylist()) for b in batches), np.zeros(len(lattice.pieces)))
        yield pa.RecordBatch.from_arrays([pa.array(lattice.pieces), pa.array(counts)], ["piece", "n"])

    return rows


def fit_pieces(rare: DataFrame, scores: dict[str, float], rounds: int) -> dict[str, float]:
    """Fit the pieces' probabilities to the words of ``rare``.  As many rows come to
    the driver as the vocabulary has pieces."""
    for _ in range(rounds):
        found = rare.mapInArrow(_expected_rows(scores), "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        counts = {r.piece: r.n for r in found.collect()}
        # The vocabulary's own probabilities count as much as a thousand pieces seen.
        counts = {p: counts.get(p, 0.0) + 1000 * math.exp(s) for p, s in scores.items()}
        total = sum(counts.values())
        scores = {p: math.log(n / total) for p, n in counts.items()}
    return scores


def _spelled(lattice: Lattice, words: list[bytes]) -> np.ndarray:
    """The words' log probabilities when spelled out, which the end never is."""
    return np.where([w == END for w in words], -np.inf, lattice.likelihoods(words))


def _spelled_rows(scores: dict[str, float]):
    def rows(batches):
        lattice = Lattice(scores)
        for batch in batches:
            spelled = _spelled(lattice, batch.column("word").to_pylist())
            yield batch.append_column("spelled", pa.array(spelled, pa.float64()))

    return rows


def _scored(scores: dict[str, float], total: int, distinct: int, discount: float):
    lattice = Lattice(scores)
    spare = discount * distinct / total if total else 1.0

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        split = [_words(t) for t in texts["text"].to_pylist()]
        counts: Counter = Counter()
        for held_out, words in zip(texts["held_out"].to_pylist(), split):
            counts.update(dict.fromkeys(words, 0) if held_out else words)
        shared = dict(zip(answers["word"].to_pylist(), zip(answers["total"].to_pylist(), answers["spelled"].to_pylist())))
        own = [w for w in counts if w not in shared]
        known = [*shared.values(), *zip(map(counts.__getitem__, own), _spelled(lattice, own))]
        place = {w: i for i, w in enumerate([*shared, *own])}
        n, spelled = np.array(known, float).reshape(-1, 2).T
        with np.errstate(divide="ignore"):
            model = np.logaddexp(np.log(np.maximum(n - discount, 0) / max(total, 1)), math.log(spare) + spelled)
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        found = []
        for words in split:
            at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            found.append((len(at), int((n[at] > 0).sum()), total, base[at].sum(), model[at].sum() / _LOG_10))
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        columns = [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 5, kinds)]
        return pa.table([texts["doc_id"], texts["held_out"], *columns], ["doc_id", "held_out", *names])

    return score


def score_texts(documents: DataFrame, held_out: Column, pieces: str | None = None) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The model learns from the rows where ``held_out`` isn't true.  ``score`` is its log10
    probability of the text, ``base_score`` that of single words with 0.1 added to each
    count.  ``n_tokens`` counts words and the end, ``n_known`` those that the learning
    rows have, which hold ``train_tokens``.  A null text is an empty one: only an end.
    Every row stands for itself, whatever its id.  ``pieces`` is a sentencepiece model.
    """
    spark = documents.sparkSession
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).cast("int").alias("chunk"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text"),
    )
    words = docs.groupBy("chunk").applyInArrow(_chunk_words, "chunk int, word binary, n long")
    words = words.groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("chunk", "n")).alias("found"))
    words = cut_lineage(words)
    times = lambda n: F.count(F.when(F.col("total") == n, 1))
    total, distinct, once, twice = words.agg(F.sum("total"), F.count(F.when(F.col("total") > 0, 1)), times(1), times(2)).first()
    rare = words.where((F.col("total") == 1) & (F.col("word") != F.lit(END))).select("word")
    scores = fit_pieces(rare, piece_scores(pieces), ROUNDS if once else 0)
    discount = max(once / (once + 2 * twice), 0.1) if once else 0.5

    shared = words.where("size(found) > 1").mapInArrow(
        _spelled_rows(scores), "word binary, total long, found array<struct<chunk:int,n:long>>, spelled double"
    )
    answers = shared.select(F.explode("found.chunk").alias("chunk"), "word", "total", "spelled")
    return docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scored(scores, total or 0, distinct, discount),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
