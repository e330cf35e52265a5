"""The prefix tree of conversations: which openings they share, and what sharing saves.

A conversation's key is the row of its turns' digests, so that conversations with a
common opening are neighbours in key order.  Splitters part that order into ranges.  Only
a node that some splitter passes through can have conversations in two ranges: these
nodes are the skeleton, which every task knows.  A task reads the sorted keys of its
range once, finishes all other nodes, and adds up what it saw of each skeleton node.
These sums are reduced by node, and the few nodes of the skeleton are then completed
from the leaves to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civitas.llm.ranges import splitters
from civitas.session import cut_lineage

#: Bytes of a turn in a key: a mark, the digest of role and text, and the text's length.
TURN = 21
#: Bytes behind the turns: a lower mark and the conversation's id.
TAIL = 9
#: Turns that a splitter keeps, and turns in a range at most (on average).
SPLITTER_TURNS = 16
RANGE_TURNS = 1_000_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
PART = NODE + ", skeleton long, parent_skeleton long, range long, ends binary"


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(key) of every conversation; see ``TURN`` and ``TAIL``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    step = F.concat(F.lit("01"), digest, F.lpad(F.hex(F.length(text).cast("long")), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", step.alias("step")).alias("said"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["said"].dataType))
        rows = rows.union(ids)
    said = F.sort_array(F.collect_list("said"))
    steps = F.array_join(F.transform(said, lambda x: x["step"]), "")
    ordered_id = F.lpad(F.hex(F.col("conv_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(steps.alias("steps"))
    return found.select(F.unhex(F.concat("steps", F.lit("00"), ordered_id)).alias("key"))


class _Node:
    def __init__(self, key: bytes, depth: int, skeleton: int | None):
        self.depth, self.skeleton = depth, skeleton
        self.chars = int.from_bytes(key[TURN * depth - 4 : TURN * depth], "big") if depth else 0
        self.convs = self.children = self.leaves = self.saved = 0
        self.least, self.found = None, []
        self.ends, self.digest = [], hashlib.sha256()

    def end(self, conv: int) -> None:
        """Count a conversation that ends here; they come in the order of their ids."""
        self.convs += 1
        self.least = conv if self.least is None else min(self.least, conv)
        text = b"%d" % conv if self.convs == 1 else b",%d" % conv
        if self.skeleton is None:
            self.digest.update(text)
        else:
            self.ends.append(text)


def _closed(node: _Node, parent: _Node | None, number: int):
    """The rows that are complete once all conversations below ``node`` are known."""
    if node.skeleton is None:
        for row in node.found:
            yield (*row[:2], node.least, *row[3:])
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.chars
    row = (node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved)
    if node.skeleton is not None:
        yield (*row, None, node.skeleton, None, number, b"".join(node.ends))
    elif parent.skeleton is None:
        parent.found.append((*row, node.digest.hexdigest(), None, None, None, None))
    else:
        yield (*row, node.digest.hexdigest(), None, parent.skeleton, None, None)
    if parent:
        parent.convs += node.convs
        parent.least = node.least if parent.least is None else min(parent.least, node.least)
        if node.skeleton is None:
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved


def _nodes_of_range(number: int, keys, skeleton: dict[bytes, int]):
    """The nodes of sorted keys: each node closes with the first key that leaves it."""
    path, before = [_Node(b"", 0, skeleton[b""])], b""
    for key in keys:
        depth, shared = (len(key) - TAIL) // TURN, 0
        most = min(depth, len(path) - 1)
        if key[: TURN * most] == before[: TURN * most]:
            shared = most
        while shared < most and key[TURN * shared : TURN * (shared + 1)] == before[TURN * shared : TURN * (shared + 1)]:
            shared += 1
        while len(path) > shared + 1:
            node = path.pop()
            yield from _closed(node, path[-1], number)
        for d in range(shared + 1, depth + 1):
            inner = path[-1].skeleton is not None
            path.append(_Node(key, d, skeleton.get(key[: TURN * d]) if inner else None))
        path[-1].end(int.from_bytes(key[-8:], "big") - 2**63)
        before = key
    while path:
        node = path.pop()
        yield from _closed(node, path[-1] if path else None, number)


def _batches(rows, names: list[str], types: list[pa.DataType], size: int = 10_000):
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def _columns(schema: str) -> tuple[list[str], list[pa.DataType]]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    pairs = [column.split() for column in schema.split(", ")]
    return [name for name, _ in pairs], [kinds[kind] for _, kind in pairs]


def _numbered(borders: list[bytes]):
    def rows(batches):
        for batch in batches:
            numbers = [bisect_right(borders, key) for key in batch.column("key").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), batch.column("key")], ["range", "key"])

    return rows


def _ranges(skeleton: dict[bytes, int]):
    def rows(batches):
        each = (pair for b in batches for pair in zip(b.column("range").to_pylist(), b.column("key").to_pylist()))
        found = (
            row
            for number, group in groupby(each, key=lambda pair: pair[0])
            for row in _nodes_of_range(number, (key for _, key in group), skeleton)
        )
        return _batches(found, *_columns(PART))

    return rows


def _reduced(batches):
    """One row for each skeleton node, from its parts in the order of ranges."""
    names = ["skeleton", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    each = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in names)))

    def sums():
        for skeleton, parts in groupby(each, key=lambda row: row[0]):
            digest, least, totals, comma = hashlib.sha256(), None, [0] * 4, b""
            for _, conv, *counts, ends in parts:
                least = conv if least is None else min(least, conv)
                totals = [a + b for a, b in zip(totals, counts)]
                if ends:
                    digest.update(comma + ends)
                    comma = b","
            yield skeleton, least, *totals, digest.hexdigest()

    return _batches(sums(), *_columns(REDUCED))


REDUCED = "skeleton long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _completed(sums: list, skeleton: list[bytes]) -> list[tuple]:
    """The skeleton's nodes, from what the ranges know of each and from those below."""
    number = {prefix: i for i, prefix in enumerate(skeleton)}
    known = {row.skeleton: row for row in sums}
    children, leaves, saved = ([0] * len(skeleton) for _ in range(3))
    rows = []
    for i in reversed(range(len(skeleton))):
        row, prefix = known[i], skeleton[i]
        parent = number[prefix[:-TURN]] if prefix else None
        children[i] += row.n_children
        leaves[i] = leaves[i] + row.n_leaves or 1
        saved[i] += row.saved_tokens + (row.n_convs - 1) * int.from_bytes(prefix[-4:], "big")
        if prefix:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
        above = known[parent].conv_id if prefix else None
        depth = len(prefix) // TURN
        rows.append((i, row.conv_id, depth, above, row.n_convs, children[i], leaves[i], saved[i], row.ends_sha256))
    return rows


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """Every distinct opening of the conversations: a node for each sequence of first turns.

    ``turns`` has conv_id, turn, role and text, in any order; ``conversations`` may add
    ids of conversations without a turn.  Returns for each node conv_id (the smallest that
    starts with it), depth (its turns; 0 for the root), parent_conv_id, n_convs, n_children,
    n_leaves (nodes without children in its subtree), saved_tokens (characters that need not
    be processed again if the subtree's openings are shared) and ends_sha256 (the digest of
    the ids of conversations that end here, ascending, with commas between).

    Turns without a number come first, and equal numbers are ordered by a digest of role and
    text.  A null role or text counts as empty.  Rows without a conv_id are left out, and
    repeated rows are repeated turns.  An empty table has no nodes.  A conversation is
    one row of ``TURN`` bytes a turn, never of its texts.  The skeleton grows by at most
    ``SPLITTER_TURNS`` nodes a range, and there is a range for ``RANGE_TURNS`` turns, or for
    each shuffle partition if those are more; ``ranges`` sets their number.
    """
    spark = turns.sparkSession
    keys = cut_lineage(conversation_keys(turns, conversations))
    size = F.octet_length("key")
    total = keys.agg(F.sum(size.cast("long"))).first()[0]
    if total is None:
        return spark.createDataFrame([], NODE)
    ranges = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TURN // RANGE_TURNS)
    borders = splitters(keys, F.substring("key", 1, SPLITTER_TURNS * TURN + TAIL), size, ranges)
    prefixes = {b""}
    for border in borders:
        prefixes.update(border[:end] for end in range(TURN, len(border) + 1, TURN))
    skeleton = sorted(prefixes)
    numbered = keys.mapInArrow(_numbered(borders), "range long, key binary")
    dealt = numbered.repartition(len(borders) + 1, "range").sortWithinPartitions("range", "key")
    parts = cut_lineage(dealt.mapInArrow(_ranges({p: i for i, p in enumerate(skeleton)}), PART))

    sums = parts.where("skeleton is not null").repartition("skeleton").sortWithinPartitions("skeleton", "range")
    inner = _completed(sums.mapInArrow(_reduced, REDUCED).collect(), skeleton)
    inner = spark.createDataFrame(inner, f"skeleton long, {NODE}")
    above = F.broadcast(inner.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above")))
    names = inner.columns[1:]
    outer = parts.where("skeleton is null").join(above, "parent_skeleton", "left")
    outer = outer.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return outer.select(names).union(inner.select(names))
