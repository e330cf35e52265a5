"""Remove lines that repeat, with small changes, a line that stands earlier.

Each line is lower-cased and stripped of symbols that touch no digit: those that do, as
in 3.5 or -20, belong to the number.  In scripts without spaces between words each
character counts as a word.  Two lines are similar when few changes of words turn one
into the other; very short lines must be equal.  A changed word alters two
pairs of neighbouring words, so similar lines share most of their pairs.  When the pairs
of every line are put in one order, two similar lines also share one of their first
few: these are the keys by which lines meet.  Rare pairs come first, so that few unlike
lines meet.  Sketches of their words rule out most of those that do.  Edit similarity,
counted in words, decides on the others, and of each connected group the first occurrence
stays.

Equal lines are one node of the graph.  In a crowded block only the smallest node is
compared with all; those it isn't linked with, over others either, are then compared
with the rest of their block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from civitas.llm.texts import keyed_texts, mixed, text_bytes, word_hashes, word_spans
from civitas.operators.components import connected_components
from civitas.session import cut_lineage

#: Lines of fewer letters and digits are too short to tell a changed copy from chance.
LEAST_CHARS = 10
_SYMBOL = r"[^\p{L}\p{M}\p{N}\s\p{Z}]"
#: A run of symbols without a digit before or behind it.
_LONE_SYMBOLS = rf"{_SYMBOL}(?<![\p{{N}}{_SYMBOL}]{_SYMBOL}){_SYMBOL}*+(?!\p{{N}})"
#: Word pairs are counted in so many slots.
SLOTS = 1 << 20
#: Of equal lines, so many at most are written with their text.
COPIES = 64
#: Crowded blocks are compared in so many parts, one after the other, so that less is shuffled at a time.
PARTS = 4

_WHITE = r"[\s\p{Z}]"
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters with their signs.
_UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]\p{M}*"


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, plain, long, node, check): all lines but blank ones, with two
    hashes of ``plain``.  That is the words of a ``long`` line, and a short line as it is."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\s\p{Z}]"))
    lines = lines.withColumn("plain", F.regexp_replace(F.lower("line"), _LONE_SYMBOLS, ""))
    spaced = F.when(F.col("plain").rlike(_UNSPACED), F.regexp_replace("plain", _UNSPACED, " $0 ")).otherwise(F.col("plain"))
    lines = lines.withColumn("plain", spaced)
    lines = lines.withColumn("plain", F.trim(F.regexp_replace("plain", rf"{_WHITE}{{2,}}|[{_WHITE}&&[^ ]]", " ")))
    lines = lines.withColumn("long", F.length(F.regexp_replace("plain", r"[^\p{L}\p{N}]+", "")) >= LEAST_CHARS)
    as_it_is = F.regexp_replace("line", rf"^{_WHITE}+|{_WHITE}+$", "")
    lines = lines.select("doc_id", "line_no", F.when(F.col("long"), F.col("plain")).otherwise(as_it_is).alias("plain"), "long")
    return lines.select("*", F.xxhash64("plain").alias("node"), F.xxhash64("plain", F.lit(1)).alias("check"))


def _texts_once(lines: DataFrame) -> DataFrame:
    """The same lines, with ``plain`` only where it is needed: for long lines, and of equal
    ones for the first in each of ``COPIES`` parts of the documents.  A line with very many
    copies is thus spread over as many tasks."""
    part = Window.partitionBy("node", F.pmod(F.xxhash64("doc_id"), F.lit(COPIES))).orderBy("doc_id", "line_no")
    lines = lines.withColumn("plain", F.when(F.col("long"), F.col("plain")))
    return lines.withColumn("plain", F.when(F.row_number().over(part) == 1, F.col("plain")))


def _share(similarity: float) -> Column:
    """The part of a line's words that may change."""
    return 1 - F.lit(similarity).cast("decimal(9,6)")


def _word_pairs(plain: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with its next, and the place of its line; the last word stands alone."""
    data, offsets = text_bytes(plain)
    starts, ends = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=False)
    line = np.searchsorted(offsets, starts, side="right") - 1
    after = np.append(words[1:], np.uint64(0))[: len(words)]
    after[np.append(line[1:] != line[:-1], True)[: len(line)]] = 0
    return mixed(words * np.uint64(31) + after), line


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs & np.uint64(SLOTS - 1)).astype(np.int64)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(_slots(_word_pairs(batch.column("plain"))[0]), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])


def _ranks(lines: DataFrame) -> np.ndarray:
    """How common the word pairs of each slot are, from 0 to 127 on a logarithmic scale.

    The pairs of all lines are counted.  Any ranks give the same links; good ones let fewer
    unlike lines meet, so pairs may share a slot, and what returns doesn't grow with the table."""
    counts = lines.select("plain").mapInArrow(_pair_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.select("slot", F.least(F.lit(127), 1 + 2 * F.log2("n")).cast("byte").alias("rank"))).toArrow()
    ranks = np.zeros(SLOTS, np.uint8)
    ranks[counts["slot"].to_numpy()] = counts["rank"].to_numpy()
    return ranks


def _members(lines: DataFrame, similarity: float) -> DataFrame:
    """(node, key): the keys by which lines meet.

    If a share s of the words may change, up to 2 s n of a line's n pairs may be missing
    in a similar line.  The first pair in common is thus among the first 2 s n + 1 of both."""
    ranks, millionths = _ranks(lines), 1_000_000 - round(1_000_000 * similarity)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, line = _word_pairs(batch.column("plain"))
            ranked = ranks[_slots(pairs)].astype(np.uint64) << np.uint64(56) | pairs >> np.uint64(8)
            order = np.lexsort((ranked, line))
            ranked, line = ranked[order], line[order]
            n = np.bincount(line, minlength=len(batch))
            place = np.arange(len(line)) - (np.cumsum(n) - n)[line]
            chosen = place <= 2 * millionths * n[line] // 1_000_000
            chosen[1:] &= (ranked[1:] != ranked[:-1]) | (line[1:] != line[:-1])
            node = batch.column("node").to_numpy()[line[chosen]]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(ranked[chosen].view(np.int64))], ["node", "key"])

    return lines.select("node", "plain").mapInArrow(keys, "node long, key long")


def _sketched(lines: DataFrame) -> DataFrame:
    """(node, sketch): the number of words, and in which of 128 slots an odd number of them fall."""
    slots = F.transform(F.split("plain", " "), lambda word: F.xxhash64(word).bitwiseAND(127).cast("int"))

    def odd(first: int) -> Column:
        bit = lambda slot: F.when(slot.between(first, first + 63), F.call_function("shiftleft", F.lit(1).cast("long"), slot - first))
        return F.aggregate("slots", F.lit(0).cast("long"), lambda bits, slot: bits.bitwiseXOR(F.coalesce(bit(slot), F.lit(0).cast("long"))))

    sketch = F.struct(F.size("slots").alias("n"), odd(0).alias("odd"), odd(64).alias("odd2"))
    return lines.select("node", slots.alias("slots")).select("node", sketch.alias("sketch"))


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether the sketches ``a`` and ``b`` leave it open that their lines are similar.  A
    changed word changes the number of words by one at most, and two slots."""
    most = _share(similarity) * F.greatest(f"{a}.n", f"{b}.n")
    changed = [F.bit_count(F.col(f"{a}.{odd}").bitwiseXOR(F.col(f"{b}.{odd}"))) for odd in ("odd", "odd2")]
    return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= most) & (changed[0] + changed[1] <= 2 * most)


def _confirmed(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs of lines of which one takes few changes of words to become the other."""
    a, b = (lines.select(F.col("node").alias(x), F.col("coded").alias(f"coded_{x}")) for x in "ab")
    most = F.floor(_share(similarity) * F.greatest(F.length("coded_a"), F.length("coded_b"))).cast("int")
    both = pairs.join(a, "a").join(b, "b")
    return both.where(F.call_function("levenshtein", F.col("coded_a"), F.col("coded_b"), most) >= 0).select("a", "b")


def line_links(lines: DataFrame, similarity: float) -> DataFrame:
    """(id, component) of the lines that are similar to another, different line."""
    block = Window.partitionBy("key")
    met = _members(lines, similarity).withColumn("a", F.min("node").over(block)).where("node > a").distinct()
    # Two lines alone in their block are compared once, so its key isn't needed again.
    crowded = met.select(F.when(F.count("*").over(block) > 1, F.col("key")).alias("key"), "node", "a")
    crowded = cut_lineage(crowded)
    sketches = cut_lineage(_sketched(lines).dropDuplicates(["node"]))
    pairs = crowded.select("a", F.col("node").alias("b")).distinct()
    pairs = pairs.join(sketches.toDF("a", "of_a"), "a").join(sketches.toDF("b", "of_b"), "b")
    pairs = cut_lineage(pairs.where(_may_be_similar("of_a", "of_b", similarity)).select("a", "b"))
    links = cut_lineage(_confirmed(pairs, _coded(lines, pairs), similarity))
    components = connected_components(links)

    known = sketches.join(components.toDF("node", "own"), "node", "left").withColumn("own", F.coalesce("own", "node"))
    parts = [crowded.where(F.pmod("key", F.lit(PARTS)) == part) for part in range(PARTS)]
    rest = cut_lineage(reduce(DataFrame.union, [_left_apart(part, components, known, similarity) for part in parts]).distinct())
    if rest.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(_confirmed(rest, _coded(lines, rest), similarity)))


def _left_apart(crowded: DataFrame, components: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that may be similar, in blocks where one of them isn't linked with the smallest node."""
    placed = crowded.join(components.toDF("a", "lead"), "a", "left").select("key", "node", F.coalesce("lead", "a").alias("lead"))
    placed = cut_lineage(placed.join(known, "node").select("key", "node", "own", "lead", "sketch"))
    apart = placed.where("own <> lead").select("key", F.col("node").alias("x"), F.col("own").alias("own_x"), F.col("sketch").alias("of_x"))
    rest = apart.join(placed, "key").where((F.col("own_x") != F.col("own")) & _may_be_similar("of_x", "sketch", similarity))
    return cut_lineage(rest.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct())


def _coded(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, coded) of the lines in ``pairs``, with one character for each word: one
    of the 55,296 below the surrogates, chosen by the word's hash."""
    # Written first, so that its size is known: the lines stay where they are if it is small.
    wanted = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    found = lines.join(wanted, "node").groupBy("node").agg(F.min("plain").alias("plain"))
    digits = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(0xD800))), 4, "0")
    digits = F.array_join(F.transform(F.split("plain", " "), digits), "")
    return cut_lineage(found.select("node", F.decode(F.unhex(digits), "UTF-16BE").alias("coded")))


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): each text without its repeated lines.

    A line is a repeat when an earlier one, in a document with a smaller id or further
    up, is equal or linked with it.  Lines of fewer than ``LEAST_CHARS`` letters and digits
    must be equal in every character but white space around them.  Blank lines stay.  A null text counts as empty.  ``keyed_texts``
    says what happens to rows without an id and to repeated ids.
    """
    docs = keyed_texts(documents)
    found = cut_lineage(_texts_once(_lines(docs)))
    components = line_links(found.where("plain is not null"), similarity).toDF("node", "component")
    # A linked line's group is its component, any other's the two hashes of its text.
    grouped = found.join(components, "node", "left").select(
        "doc_id",
        "line_no",
        F.coalesce("component", "node").alias("node"),
        F.when(F.col("component").isNull(), F.col("check")).otherwise(0).alias("check"),
    )
    order = F.struct("doc_id", "line_no")
    first = grouped.groupBy("node", "check").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = grouped.join(first.drop("n"), ["node", "check"]).where(order != F.col("first"))
    repeats = cut_lineage(repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("repeats")))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x, i: ~F.array_contains("repeats", i))
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("repeats").isNull(), 0).otherwise(F.size("repeats"))
    return docs.join(repeats, "doc_id", "left").select(
        "doc_id", text.alias("text"), F.size(lines).cast("long").alias("n_lines"), removed.cast("long").alias("n_removed")
    )
