"""JSON-stat 2.0 cubes as long tables.

A landed table holds one JSON-stat document per row (``doc_id``,
``payload``).  Tasks read their own documents in blocks (see ``jsonstat``) and return
cells in Arrow batches, so no document is too large for a row of cells or for a ``VARIANT``,
and none is sent through a shuffle.

Cell coordinates follow the JSON-stat row-major rule: dimensions in ``id``
order, last fastest, so the code position in dimension *k* is
``(cell div product(size[k+1:])) mod size[k]``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitas import schemas
from civitas.sources.jsonstat import Cube

# Tasks receive this module's functions by value, so executors need not have
# the package installed to read documents.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _per_document(docs: DataFrame, schema: StructType | str, columns_of: Callable[[Cube], Iterator[list]], *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and, for every block of columns that ``columns_of`` gives for a
    document, the rows of that block."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    own = ["doc_id", *keep]
    target = to_arrow_schema(schema)

    def rows(batches):
        for batch in batches:
            for i, payload in enumerate(batch.column("payload")):
                for columns in columns_of(Cube(payload.as_py())):
                    repeated = [batch.column(c).take(pa.array(np.full(len(columns[0]), i))) for c in own]
                    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in [*repeated, *columns]]
                    yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, target)], schema=target)

    return docs.select(*own, "payload").mapInArrow(rows, schema)


def cube_validate(docs: DataFrame) -> DataFrame:
    """Per document: ``valid`` and the first error that applies, in order
    ``invalid_json``, ``no_dimensions``, ``id_size_mismatch``,
    ``unsupported_index``, ``size_mismatch``."""
    found = lambda cube: [[[cube.error is None], pa.array([cube.error], pa.string())]]
    return _per_document(docs, "doc_id bigint, valid boolean, error string", found)


def _long(blocks: str, numbers_only: bool):
    dimensions = list(schemas.CUBE_DIMENSIONS)

    def columns(cube: Cube):
        if cube.error:
            return
        statuses = cube.statuses()
        for cells, numbers in getattr(cube, blocks)():
            if numbers_only and numbers.null_count:
                known = numbers.is_valid()
                cells, numbers = cells[known.to_numpy(zero_copy_only=False)], numbers.filter(known)
            out = [pa.array(cells)]
            for name in dimensions:
                places = cube.places(name, cells)
                if places is None:
                    out += [pa.nulls(len(cells), pa.string())] * 2
                else:
                    k, places = cube.names.index(name), pa.array(places)
                    out += [cube.codes[k].take(places), cube.labels[k].take(places)]
            yield [*out, numbers, statuses(cells)]

    return columns


def cube_to_long(docs: DataFrame) -> DataFrame:
    """Every cell of every valid document, null cells kept, with codes,
    labels (falling back to codes), value and status.  Dense lists and sparse
    maps of the same cube give the same rows; entries beyond the cube are
    ignored."""
    return _per_document(docs, schemas.CUBE_LONG, _long("all_cells", False))


def cube_observations(docs: DataFrame) -> DataFrame:
    """Cells that hold a numeric value.

    Only the stored entries of ``value`` are visited, so a sparse cube
    never expands to its dense size.
    """
    return _per_document(docs, schemas.CUBE_LONG, _long("stored", True))


def _catalogued(cube: Cube):
    if cube.error:
        return
    stated = [cube.header.get(name) for name in ("label", "source", "updated")]
    observations, first, last = 0, None, None
    for cells, numbers in cube.stored():
        cells = cells[numbers.is_valid().to_numpy(zero_copy_only=False)]
        observations += len(cells)
        places = cube.places("time", cells)
        if places is not None and len(places):
            found = cube.codes[cube.names.index("time")].take(pa.array(np.unique(places))).to_pylist()
            found += [x for x in (first, last) if x is not None]
            first, last = min(found), max(found)
    yield [pa.array([x], pa.string()) for x in stated] + [[cube.cells], [observations]] + [
        pa.array([x], pa.string()) for x in (first, last)
    ]


def cube_catalog(docs: DataFrame) -> DataFrame:
    """One row per valid document: its title, source and update date as it states them, its
    cells, how many hold a number, and the first and last period among those.

    The figures come from the stored entries alone.  A member that is
    absent or null is null, as are the periods of a cube without numbers or without ``time``.
    """
    schema = (
        "doc_id bigint, dataset_code string, retrieved_at timestamp, label string, source string, updated string, "
        "cells bigint, observations bigint, first_period string, last_period string"
    )
    return _per_document(docs, schema, _catalogued, "dataset_code", "retrieved_at")


def _labelled(cube: Cube):
    if cube.error:
        return
    for name, codes, labels in zip(cube.names, cube.codes, cube.labels):
        yield [pa.array([name] * len(codes), pa.string()), codes, np.arange(len(codes)), labels]


def cube_labels(docs: DataFrame) -> DataFrame:
    """Label of every category code of every dimension of valid documents
    (all dimensions named in ``id``), with its 0-based position."""
    return _per_document(docs, "doc_id bigint, dimension string, code string, position bigint, label string", _labelled)


def quarantine(docs: DataFrame) -> DataFrame:
    """Rejected documents with their error."""
    found = lambda cube: [[[cube.error]]] if cube.error else []
    return _per_document(docs, "doc_id bigint, error string", found)
