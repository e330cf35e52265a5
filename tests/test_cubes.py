import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civitas.plans import jobs
from civitas.sources import cubes, jsonstat

# A made-up two-by-two cube, stored sparse; the dense form must agree.
SPARSE = {
    "id": ["geo", "time"],
    "size": [2, 2],
    "dimension": {
        "geo": {"category": {"index": {"EU27_2020": 1, "IT": 0}, "label": {"IT": "Italy"}}},
        "time": {"category": {"index": ["2022", "2023"]}},
    },
    "value": {"0": 40.5, "2": 0, "3": 55.0, "9": 1.0},
    "status": {"3": "e"},
}


def _docs(spark, payloads):
    return spark.createDataFrame(list(enumerate(payloads)), "doc_id long, payload string")


def test_dense_and_sparse_agree(spark):
    dense = dict(SPARSE, value=[40.5, None, 0, 55.0])
    rows = cubes.cube_to_long(_docs(spark, [json.dumps(SPARSE), json.dumps(dense)])).drop("doc_id")
    a = sorted(tuple(r) for r in rows.where("cell >= 0").collect())
    assert a[0::2] == a[1::2]
    first = {r.cell: r for r in cubes.cube_to_long(_docs(spark, [json.dumps(SPARSE)])).collect()}
    assert (first[0].geo, first[0].geo_label, first[0].time, first[0].value) == ("IT", "Italy", "2022", 40.5)
    assert first[1].value is None
    assert (first[2].geo, first[2].geo_label, first[2].value) == ("EU27_2020", "EU27_2020", 0.0)
    assert first[3].status == "e" and len(first) == 4
    obs = cubes.cube_observations(_docs(spark, [json.dumps(SPARSE)]))
    assert sorted(r.cell for r in obs.collect()) == [0, 2, 3]


# Made-up malformed documents, one per validation error.
@pytest.mark.parametrize(
    "payload,error",
    [
        ("", "invalid_json"),
        ('{"id": ["a"', "invalid_json"),
        ("[1, 2]", "invalid_json"),
        ('{"id": [], "size": [], "dimension": {}}', "no_dimensions"),
        ('{"id": ["a"], "size": [1], "dimension": {"b": {}}}', "no_dimensions"),
        ('{"id": ["a"], "size": [1, 2], "dimension": {"a": {}}}', "id_size_mismatch"),
        ('{"id": ["a"], "size": [1], "dimension": {"a": {"category": {"index": "x"}}}}', "unsupported_index"),
        (json.dumps(dict(SPARSE, size=[3, 2])), "size_mismatch"),
        (json.dumps(SPARSE), None),
    ],
)
def test_validation_errors(spark, payload, error):
    row = cubes.cube_validate(_docs(spark, [payload])).first()
    assert row.error == error and row.valid == (error is None)


def test_labels_fall_back_to_codes(spark, sf001):
    labels = jobs.cube_labels(spark, sf001)
    assert labels.where(F.col("label").isNull()).count() == 0
    per_dim = labels.groupBy("doc_id", "dimension").agg(
        F.count("*").alias("n"), F.max("position").alias("p")
    )
    assert per_dim.where(F.col("n") != F.col("p") + 1).count() == 0


def test_context_indicators_rules(spark, sf001):
    ctx = jobs.context_indicators(spark, sf001)
    assert ctx.count() == jobs.cube_observations(spark, sf001).count()
    agg = ctx.where(F.col("territorial_code").rlike("^(EU|EA)")).select("territorial_level").distinct()
    assert [r.territorial_level for r in agg.collect()] == ["european_aggregate"]
    assert ctx.where(~F.col("indicator_id").startswith("indicator_")).count() == 0


def test_series_selection_steps(spark, sf001):
    series = jobs.select_series(spark, sf001).collect()
    codes = {r.indicator_code.upper() for r in series}
    assert codes == {"I_IGOVANYS"}
    pivot = jobs.series_pivot(spark, sf001)
    assert pivot.groupBy("period", "territorial_code").count().where("count > 1").count() == 0


def long_cube(value, size=(300, 400), **more):
    """A made-up cube of two dimensions with the given values."""
    codes = [[f"{'gt'[k]}{i}" for i in range(n)] for k, n in enumerate(size)]
    dimension = {name: {"category": {"index": c}} for name, c in zip(("geo", "time"), codes)}
    return json.dumps({"id": ["geo", "time"], "size": size, "dimension": dimension, "value": value, **more})


@pytest.mark.parametrize("block, cells", [(1 << 20, 50_000), (64, 7), (7, 3)])
def test_blocks_of_any_size_give_the_same_cells(monkeypatch, block, cells):
    monkeypatch.setattr(jsonstat, "BLOCK", block)
    monkeypatch.setattr(jsonstat, "CELLS", cells)
    values = [1, None, "2,5", " 3.5 ", ":", True, [1, [2, "]"]], {"a": ",}"}, -1e3, 'a"b\\', 0] * 3
    numbers = [1, None, None, 3.5, None, None, None, None, -1000, None, 0] * 3
    sparse = {str(i): v for i, v in reversed(list(enumerate(values)))} | {"07": 1, "-1": 1, "x": 1, "99": 5, "9" * 30: 5}
    status = ["e", None, "p,q"]
    for value in (values, sparse):
        for said in (status, {str(i): s for i, s in enumerate(status)}):
            cube = jsonstat.Cube(long_cube(value, (5, 8), status=said))
            assert cube.error is None
            places, found = zip(*((c.tolist(), n.to_pylist()) for c, n in cube.all_cells()))
            assert sum(places, []) == list(range(40)) and sum(found, []) == numbers + [None] * 7
            assert cube.statuses()(np.array([0, 1, 2, 39])).to_pylist() == ["e", None, "p,q", None]
            stored = {c: n for cs, ns in cube.stored() for c, n in zip(cs.tolist(), ns.to_pylist())}
            assert stored == dict(enumerate(numbers))


@pytest.mark.parametrize("block", [1 << 20, 5])
@pytest.mark.parametrize("value", ["[1,2,]", "[1,,2]", "[,1]", "[1 2]", "[1}", "[NaN]", '{"0":1,}', '{"0"}', "[1", '["a]', "", "[1]]"])
def test_malformed_values_make_a_document_invalid(monkeypatch, block, value):
    monkeypatch.setattr(jsonstat, "BLOCK", block)
    payload = long_cube(0, (1, 2)).replace('"value": 0', f'"value": {value}')
    assert jsonstat.Cube(payload).error == "invalid_json"


def test_large_dense_and_sparse_cubes_keep_all_cells(spark):
    size = 1500, 2000
    dense = long_cube([i % 10 for i in range(3_000_000)], size)
    sparse = long_cube({str(i): 1 for i in range(0, 3_000_000, 50)}, size)
    docs = _docs(spark, [dense, sparse])
    totals = cubes.cube_to_long(docs).groupBy("doc_id").agg(F.count("*"), F.count("value"), F.sum("value")).collect()
    assert {tuple(r) for r in totals} == {(0, 3_000_000, 3_000_000, 13_500_000.0), (1, 3_000_000, 60_000, 60_000.0)}
    last = cubes.cube_observations(docs).where("doc_id = 1").orderBy(F.desc("cell")).first()
    assert (last.cell, last.geo, last.time, last.time_label) == (2_999_950, "g1499", "t1950", "t1950")
