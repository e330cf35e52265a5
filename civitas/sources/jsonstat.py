"""One JSON-stat document, read in blocks.

The header (dimensions, codes, labels) is small; ``value`` and ``status`` may hold hundreds of
millions of entries.  Both are found in the text without being decoded, and are then decoded a
block at a time, so memory is that of the text and one block, and time grows with the text.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from civitas.functions.parsing import DECIMAL_TEXT

# Tasks receive this module's functions by value, so executors need not have
# the package installed to read documents.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters decoded at once, and cells returned at once.
BLOCK = 1 << 20
CELLS = 50_000
_SPACE = " \t\n\r"
_BLANK = re.compile(f"[{_SPACE}]*")
_STRING = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.DOTALL)
_STRUCTURE = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]', re.DOTALL)
_SCALAR = re.compile(rf"[^,\]}}{_SPACE}]+")
_DECIMAL = re.compile(DECIMAL_TEXT.replace(r"\z", r"\Z"), re.ASCII)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decoded(text: str):
    return json.loads(text, parse_constant=_no_constant)


def _end(text: str, start: int) -> int:
    """Where the JSON value that starts at ``start`` ends."""
    if text[start : start + 1] not in ("[", "{"):
        found = (_STRING if text[start : start + 1] == '"' else _SCALAR).match(text, start)
        if not found:
            raise ValueError("no value")
        return found.end()
    depth = 0
    for found in _STRUCTURE.finditer(text, start):
        depth += {"[": 1, "{": 1, "]": -1, "}": -1}.get(found[0], 0)
        if depth == 0:
            return found.end()
    raise ValueError("a list or object doesn't end")


def _members(text: str) -> dict[str, tuple[int, int]]:
    """Where the value of each member of the document's own object stands."""
    at, found = _BLANK.match(text).end(), {}
    if text[at : at + 1] != "{":
        raise ValueError("not an object")
    at = _BLANK.match(text, at + 1).end()
    while text[at : at + 1] == '"':
        name_end = _end(text, at)
        colon = _BLANK.match(text, name_end).end()
        start = _BLANK.match(text, colon + 1).end()
        found[_decoded(text[at:name_end])] = start, (end := _end(text, start))
        at = _BLANK.match(text, end).end()
        if text[at : at + 1] == ",":
            at = _BLANK.match(text, at + 1).end()
    return found


class Entries:
    """The entries of a list or object within ``text``, in blocks of decoded lists or objects."""

    def __init__(self, text: str, span: tuple[int, int] | None):
        self.text, (self.start, self.end) = text, span or (0, 0)
        self.kind = text[self.start] if span and text[self.start] in "[{" else None
        self.only = None
        blocks = 0
        for blocks, block in enumerate(self._decode(), 1):  # the whole text must be sound
            self.only = block
        if blocks > 1:
            self.only = None

    def __iter__(self) -> Iterator[list | dict]:
        return self._decode() if self.only is None else iter([self.only])

    def _decode(self) -> Iterator[list | dict]:
        if self.kind is None:
            return
        at, stop = self.start + 1, self.end - 1
        last = stop - 1
        while self.text[last] in _SPACE:
            last -= 1
        if self.text[last] == ",":
            raise ValueError("an entry is missing")
        size = BLOCK
        while at < stop:
            block, at = self._block(at, stop, size)
            yield block

    def _block(self, at: int, stop: int, size: int) -> tuple[list | dict, int]:
        """About ``size`` characters from ``at`` on.  A cut at a comma within a string or an inner
        list leaves no sound JSON, so then the commas before are tried, and then a longer block."""
        while True:
            cut = stop if at + size >= stop else self.text.rfind(",", at, at + size)
            for _ in range(50):
                if cut <= at:
                    break
                part = self.text[at:cut]
                try:
                    block = _decoded(self.kind + part + self.text[self.end - 1])
                except ValueError:
                    if cut == stop and at + size >= stop:
                        raise
                    cut = self.text.rfind(",", at, cut)
                    continue
                if not block and (cut < stop or at > self.start + 1):
                    raise ValueError("an entry is missing")
                return block, cut + 1
            size *= 4


def _text(x) -> str | None:
    if isinstance(x, bool):
        return "true" if x else "false"
    return None if x is None or isinstance(x, (list, dict)) else str(x)


def _number(x) -> float | None:
    if isinstance(x, str):
        x = x.strip(" ")
        return float(x) if _DECIMAL.search(x) else None
    return None if x is None or isinstance(x, (bool, list, dict)) else float(x)


def _numbers(entries: list) -> pa.Array:
    if any(type(x) not in (int, float, type(None)) for x in entries):
        entries = [_number(x) for x in entries]
    return pa.array([None if x is None else float(x) for x in entries], pa.float64())


def _texts(entries: list) -> pa.Array:
    return pa.array([_text(x) for x in entries], pa.string())


def _by_cell(entries: Entries, column) -> tuple[np.ndarray, pa.Array]:
    """The cells of an object's entries in order, and the entries as a ``column``; keys that are no cell number are passed over."""
    cells, found = [np.empty(0, np.int64)], [column([])]
    for block in entries:
        kept = {int(k): v for k, v in block.items() if k.isascii() and k.isdecimal() and len(k) < 19 and (k[0] != "0" or k == "0")}
        cells.append(np.fromiter(kept, np.int64, len(kept)))
        found.append(column(list(kept.values())))
    cells = np.concatenate(cells)
    order = np.argsort(cells, kind="stable")
    return cells[order], pa.concat_arrays(found).take(pa.array(order))


class Cube:
    """A document's header, or the ``error`` that makes it invalid."""

    def __init__(self, payload: str | None):
        self.error, self.header = "invalid_json", {}
        try:
            spans = _members(payload or "")
            self.value, self.status = (Entries(payload, spans.get(name)) for name in ("value", "status"))
            text, behind = [], 0
            for start, end in sorted(spans[name] for name in ("value", "status") if name in spans):
                text += [payload[behind:start], "null"]
                behind = end
            self.header = _decoded("".join([*text, payload[behind:]]))
        except (ValueError, RecursionError):
            return
        self.error = self._dimensions()

    def _dimensions(self) -> str | None:
        ids, sizes, dimensions = (self.header.get(name) for name in ("id", "size", "dimension"))
        if not (ids and isinstance(ids, list) and sizes and isinstance(sizes, list) and dimensions and isinstance(dimensions, dict)):
            return "no_dimensions"
        self.names = [_text(x) for x in ids]
        if any(name not in dimensions for name in self.names):
            return "no_dimensions"
        if len(ids) != len(sizes):
            return "id_size_mismatch"
        self.codes, self.labels = [], []
        for name in self.names:
            category = dimensions[name].get("category") if isinstance(dimensions[name], dict) else None
            index, labels = (category.get(k) if isinstance(category, dict) else None for k in ("index", "label"))
            if isinstance(index, dict) and all(type(p) is int for p in index.values()):
                index = sorted(index, key=lambda code: (index[code], code))
            if not isinstance(index, list):
                return "unsupported_index"
            codes = [_text(code) for code in index]
            labels = labels if isinstance(labels, dict) else {}
            self.codes.append(pa.array(codes, pa.string()))
            self.labels.append(pa.array([c if (said := _text(labels.get(c))) is None else said for c in codes], pa.string()))
        self.sizes = [s if type(s) is int else None for s in sizes]
        if any(size != len(codes) for size, codes in zip(self.sizes, self.codes)):
            return "size_mismatch"
        self.cells = math.prod(self.sizes)
        return None

    def places(self, name: str, cells: np.ndarray) -> np.ndarray | None:
        """Where the codes of ``cells`` stand in dimension ``name``; the last dimension moves fastest."""
        if name not in self.names:
            return None
        k = self.names.index(name)
        return cells // math.prod(self.sizes[k + 1 :]) % self.sizes[k]

    def stored(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """The cells that ``value`` has an entry for, in order, with their numbers."""
        if self.value.kind == "{":
            cells, numbers = _by_cell(self.value, _numbers)
            within = int(np.searchsorted(cells, min(self.cells, 2**62)))
            for low in range(0, within, CELLS):
                high = min(low + CELLS, within)
                yield cells[low:high], numbers[low:high]
        first = 0
        for block in self.value if self.value.kind == "[" else ():
            for low in range(0, min(len(block), self.cells - first), CELLS):
                part = block[low : min(low + CELLS, self.cells - first)]
                yield np.arange(first + low, first + low + len(part)), _numbers(part)
            first += len(block)

    def all_cells(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Every cell in order; those without an entry have no number."""
        known = 0

        def empty(end: int):
            for low in range(known, end, CELLS):
                cells = np.arange(low, min(low + CELLS, end))
                yield cells, pa.nulls(len(cells), pa.float64())

        for cells, numbers in self.stored():
            low = 0
            while low < len(cells):  # a stretch of cells that one block can hold
                if cells[low] - known >= CELLS:
                    yield from empty(int(cells[low]))
                    known = int(cells[low])
                high = int(np.searchsorted(cells, known + CELLS))
                stretch = np.arange(known, int(cells[high - 1]) + 1)
                places = np.full(len(stretch), -1)
                places[cells[low:high] - known] = np.arange(low, high)
                yield stretch, numbers.take(pa.array(places, mask=places < 0))
                known, low = int(stretch[-1]) + 1, high
        yield from empty(self.cells)

    def statuses(self):
        """A function from cells to their status texts."""
        if self.status.kind is None:
            return lambda cells: pa.nulls(len(cells), pa.string())
        if self.status.kind == "{":
            known, texts = _by_cell(self.status, _texts)
        else:
            texts = pa.concat_arrays([_texts([]), *(_texts(block) for block in self.status)])
            known = np.arange(len(texts))

        def of(cells: np.ndarray) -> pa.Array:
            places = np.searchsorted(known, cells)
            missing = places == len(known)
            missing[~missing] = known[places[~missing]] != cells[~missing]
            return texts.take(pa.array(places, mask=missing))

        return of
