"""Group documents that are near copies of each other.

Two documents are linked when their sets of word shingles overlap enough; groups
are the connected components of the links.

Candidates come from SuperMinHash signatures.  Every shingle draws a random order
of all signature slots and writes a rising value into one slot after the other, so
a slot is left to chance less often than with independent hashes, and a document
is done as soon as all its slots are filled: long texts after a step or two.
Documents that agree in all slots of a band are candidates.

Documents with the same set are one class, so exact copies never meet each other.
In a band's bucket only the smallest member is compared with all; members that this
leaves in another component are then compared with the rest of their bucket.  So a
large group of linked documents costs a number of comparisons in proportion to its
size, and no link between two components is lost.

Every link is confirmed on the full sets.  These are only fetched for pairs whose
sketches allow a link.  A sketch has a bit for each slot that an odd number of shingles
falls into.  Two sketches never differ in more bits than their sets differ in shingles,
so no link is lost here either.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from civitas.llm.texts import keyed_texts, mixed, text_bytes, word_hashes, word_spans
from civitas.operators.components import connected_components
from civitas.session import cut_lineage

BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
#: Texts are worked on in slices of about so many bytes, which bounds the memory of a task.
SLICE = 1 << 18
#: A sketch is so many words of 64 bits.
SKETCH = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words has
    its whole sequence as one shingle, a text without words none."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        rolled = mixed(rolled + _STEP) + hashes[i : i + len(rolled)]
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= words:
            sets.append(np.unique(rolled[low : high - words + 1]))
        else:
            whole = hashlib.blake2b(hashes[low:high].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, np.uint64) if high > low else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, a row of ``SLOTS`` numbers for each set."""
    signs = np.full((len(sets), SLOTS), np.uint64(2**64 - 1))
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slots = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(items), 1))
    rows = np.arange(len(items))
    for step in range(SLOTS):
        draw = mixed(items + np.uint64(int(_STEP) * (step + 1) % 2**64))
        other = step + (draw % np.uint64(SLOTS - step)).astype(np.int64)
        slot = slots[rows, other]
        slots[rows, other] = slots[rows, step]
        rank = np.uint64(step << 56) | (mixed(draw) >> np.uint64(8))
        np.minimum.at(signs.reshape(-1), owner * SLOTS + slot, rank)
        open_sets = signs.max(axis=1) == np.uint64(2**64 - 1)
        stay = open_sets[owner]
        items, owner, rows = items[stay], owner[stay], rows[stay]
        if not len(items):
            break
    return signs


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``SKETCH`` words for each set, with the parity of the items in each bit's slot."""
    found = np.zeros((len(sets), SKETCH), np.uint64)
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    word = owner * SKETCH + (items >> np.uint64(6)).astype(np.int64) % SKETCH
    np.bitwise_xor.at(found.reshape(-1), word, np.uint64(1) << (items & np.uint64(63)))
    return found


def _slices(batches):
    """The batches, cut after about every ``SLICE`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // SLICE)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            yield batch.slice(low, high - low)


def _signed_rows(words: int):
    def rows(batches):
        for batch in _slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            signs = signatures(sets)
            bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mixed(bands * _STEP + signs[:, i::ROWS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array(list(sketches(sets).view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    return rows


def _set_rows(words: int):
    def rows(batches):
        for batch in _slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "items"])

    return rows


def _linked_rows(percent: int):
    def rows(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("items_a").to_pylist(), batch.column("items_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return rows


def _may_link(percent: int) -> Column:
    """Whether the sketches and sizes of a and b allow enough overlap."""
    bits = [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH)]
    return (100 + percent) * sum(bits[1:], bits[0]) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = cut_lineage(docs.join(ids, "doc_id").mapInArrow(_set_rows(words), "id long, items binary"))
    a, b = (sets.select(F.col("id").alias(x), F.col("items").alias(f"items_{x}")) for x in "ab")
    longest = F.greatest(F.length("items_a"), F.length("items_b")) * percent
    both = pairs.join(a, "a").join(b, "b").where(100 * F.least(F.length("items_a"), F.length("items_b")) >= longest)
    return both.select("a", "b", "items_a", "items_b").mapInArrow(_linked_rows(percent), "a long, b long")


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Linked documents share at least ``percent`` of the shingles of ``words`` words
    that they have together.  ``component_id`` is the smallest id that can be
    reached over links; only that document has ``kept``.  A null text or one without
    words is linked with nothing.  ``keyed_texts`` says what happens to rows without
    an id and to repeated ids.
    """
    docs = keyed_texts(documents)
    signed = cut_lineage(
        docs.mapInArrow(_signed_rows(words), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")
    )
    same = signed.where("digest is not null").groupBy("digest")
    classes = cut_lineage(
        same.agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")))
    )
    known = {x: classes.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
    members = classes.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
    buckets = cut_lineage(buckets.where("n > 1"))
    crowded = cut_lineage(members.join(buckets.where("n > 2").select("band", "a"), "band").where("id > a"))
    pairs = buckets.where("n = 2").select("a", "b").union(crowded.select("a", F.col("id").alias("b"))).distinct()
    pairs = cut_lineage(pairs.join(known["a"], "a").join(known["b"], "b").where(_may_link(percent)).select("a", "b"))
    links = cut_lineage(_confirmed(pairs, docs, words, percent))
    components = connected_components(links)

    placed = crowded.join(components, "id", "left").withColumn("own", F.coalesce("component", "id")).drop("component")
    lead = components.toDF("a", "lead")
    placed = cut_lineage(placed.join(lead, "a", "left").withColumn("lead", F.coalesce("lead", "a")))
    apart = placed.where("own <> lead").select("band", F.col("id").alias("a"), F.col("own").alias("own_a"))
    others = placed.join(apart.select("band").distinct(), "band", "left_semi")
    others = others.select("band", F.col("id").alias("b"), F.col("own").alias("own_b"))
    apart, others = apart.join(known["a"], "a"), others.join(known["b"], "b")
    rest = apart.join(others, (apart.band == others.band) & (F.col("own_a") != F.col("own_b")) & _may_link(percent))
    rest = cut_lineage(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not rest.isEmpty():
        components = connected_components(links.union(_confirmed(rest, docs, words, percent)))

    named = classes.select("digest", "id").join(components, "id", "left")
    named = named.select("digest", F.coalesce("component", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
