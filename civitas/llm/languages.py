"""Tell the language of texts with a recurrent network that reads bytes.

Two gated recurrent layers read a text in either direction.  From both states the
network labels every byte with a language, and the mean of a text's labels is its
prediction.  It is trained in numpy by backpropagation through time, on windows of
labelled texts: at most ``PER_LANGUAGE`` documents of each language, however large the
corpus is.  Texts are read whole, in windows that run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civitas.llm.texts import text_bytes

STATES = 8
WINDOW = 64
PER_LANGUAGE = 300
STEPS = 400
BATCH = 256
RATE = 0.01
BLOCK = 2048
PAD = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, written over its fresh argument."""
    np.negative(x, out=x)
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += np.float32(1)
    return np.reciprocal(x, out=x)


def _read(codes: np.ndarray, table: np.ndarray, weights: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The states of one layer (time by state by text) after each row of ``codes``
    (time by text).  Texts come last, so that numpy works along long rows."""
    n = STATES
    table, weights = np.ascontiguousarray(table.T), np.ascontiguousarray(weights.T)
    state = np.zeros((n, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *state.shape), np.float32)
    for t, code in enumerate(codes.astype(np.intp)):
        given, kept = table.take(code, axis=1, mode="clip"), weights @ state
        gates = _sigmoid(given[: 2 * n] + kept[: 2 * n])
        update, reset = gates[:n], gates[n:]
        # tanh(x) by the faster sigmoid(2x)
        fresh = _sigmoid((given[2 * n :] + reset * kept[2 * n :]) * np.float32(2))
        fresh *= np.float32(2)
        fresh -= np.float32(1)
        if trace is not None:
            trace.append([x.T for x in (state, update, reset, fresh, kept[2 * n :])])
        state = fresh + update * (state - fresh)
        states[t] = state
    return states


def _read_back(codes, weights, trace, slope) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's table and weights from those of its states."""
    n = STATES
    given = np.empty((*codes.shape, 3 * n), np.float32)
    weight_slope, carried = np.zeros_like(weights), np.zeros_like(slope[0])
    for t in range(len(codes) - 1, -1, -1):
        before, update, reset, fresh, kept = trace[t]
        carried = carried + slope[t]
        to_fresh = carried * (1 - update) * (1 - fresh**2)
        to_gates = np.hstack([carried * (before - fresh) * update * (1 - update), to_fresh * kept * reset * (1 - reset)])
        given[t] = np.hstack([to_gates, to_fresh])
        to_kept = np.hstack([to_gates, to_fresh * reset])
        weight_slope += before.T @ to_kept
        carried = carried * update + to_kept @ weights.T
    table_slope, order = np.zeros((PAD + 1, 3 * n), np.float32), np.argsort(codes, axis=None, kind="stable")
    seen, firsts = np.unique(codes.ravel()[order], return_index=True)
    table_slope[seen] = np.add.reduceat(given.reshape(-1, 3 * n)[order], firsts)
    return table_slope, weight_slope


def _labels(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The share of each language (time by language by text)."""
    scores = np.ascontiguousarray(weights.T) @ states
    scores += bias[:, None]
    np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts as rows of byte codes, A-Z read as a-z and padded at the
    end, and the number of windows of each text."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[owner] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    codes = np.append(data, np.uint8(0))[np.minimum(at, len(data))].astype(np.int16)
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[at >= offsets[owner + 1][:, None]] = PAD
    return codes, counts


def train(labelled: DataFrame) -> dict:
    """Train on the columns ``text`` and ``lang``; rows with a null are left out.

    The rows are those with the smallest hashes of their text, about ``PER_LANGUAGE`` different texts of
    each language, however often one is repeated.  Returns the languages and the network's weights."""
    rows = labelled.where("text <> '' and lang is not null").select("text", "lang")
    texts = F.approx_count_distinct(F.xxhash64("text")).alias("texts")
    counts = {r.lang: max(1, r.texts) for r in rows.groupBy("lang").agg(texts).collect()}
    names = sorted(counts)
    model = {"names": names}
    if len(names) < 2:
        return model
    share = F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, PER_LANGUAGE / counts[n]))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    sample = rows.where(drawn).distinct().orderBy(F.xxhash64("text")).limit(2 * PER_LANGUAGE * len(names)).collect()
    data, offsets = text_bytes(pa.array([r.text for r in sample], pa.string()))
    codes, counts = windows(data, offsets)
    truth = np.repeat([names.index(r.lang) for r in sample], counts)
    random = np.random.default_rng(7)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    n = STATES
    net = [draw(PAD + 1, 3 * n), draw(n, 3 * n), draw(PAD + 1, 3 * n), draw(n, 3 * n), draw(2 * n, len(names)), draw(len(names))]
    mean, square = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    groups = [np.flatnonzero(truth == i) for i in range(len(names)) if (truth == i).any()]
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([random.choice(g, BATCH // len(groups) + 1) for g in groups])
        x, y = codes[chosen].T, truth[chosen]
        ahead, back = [], []
        states = np.concatenate([_read(x, net[0], net[1], ahead), _read(x[::-1], net[2], net[3], back)[::-1]], axis=1)
        slope = np.ascontiguousarray(_labels(states, net[4], net[5]).transpose(0, 2, 1))
        slope[:, np.arange(len(y)), y] -= 1
        slope *= (x != PAD)[:, :, None] / max(1, (x != PAD).sum())
        inner = slope @ net[4].T
        slopes = [
            *_read_back(x, net[1], ahead, inner[:, :, :n]),
            *_read_back(x[::-1], net[3], back, inner[::-1, :, n:]),
            (states @ slope).sum(axis=0),
            slope.sum(axis=(0, 1)),
        ]
        for w, m, s, g in zip(net, mean, square, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model | {"net": net}


def predict(model: dict, column: pa.Array) -> tuple[list[str | None], np.ndarray]:
    """The language of each text of a column, and its share of the labels."""
    names = model["names"]
    if len(names) < 2:
        return names * len(column) or [None] * len(column), np.full(len(column), float(len(names)))
    data, offsets = text_bytes(column)
    ahead, ahead_weights, back, back_weights, out, bias = model["net"]
    totals = np.zeros((len(column), len(names)))
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 22))) - 1)
        codes, counts = windows(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        owner = np.repeat(np.arange(first, last), counts)
        for low in range(0, len(codes), BLOCK):
            x = np.ascontiguousarray(codes[low : low + BLOCK].T)
            states = np.concatenate([_read(x, ahead, ahead_weights), _read(x[::-1], back, back_weights)[::-1]], axis=1)
            labels = _labels(states, out, bias)
            labels *= (x != PAD)[:, None]
            np.add.at(totals, owner[low : low + BLOCK], labels.sum(axis=0).T)
        first = last
    totals /= np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
    return [names[i] for i in totals.argmax(axis=1)], totals.max(axis=1).clip(0, 1)


def identify(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``documents`` with the columns ``lang_pred`` and ``score``.

    Learns from ``labelled``, or from the rows of ``documents`` that have a ``lang``, which
    is no input of a prediction.  A null text or one without a letter is ``und`` with a
    score of 0, as is every text if nothing is labelled.  Columns of these two names are
    replaced; every row stands for itself.
    """
    model = train(documents if labelled is None else labelled)

    def languages(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores = predict(model, column)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(languages, "lang string, score double")(F.col("text"))
    docs = documents.drop("lang_pred", "score").withColumn("_found", found)
    known = F.col("text").rlike(r"\p{L}") & F.col("_found.lang").isNotNull()
    return docs.withColumns(
        {
            "lang_pred": F.when(known, F.col("_found.lang")).otherwise("und"),
            "score": F.when(known, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")
