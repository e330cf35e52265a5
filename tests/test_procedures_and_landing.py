"""Procedures against regions, the registry and the law, landed files against their downloads, and the
catalog of cubes, each against a plain statement of its rules."""

import json
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from civitas.operators.procedures import exact_medians
from civitas.plans import jobs, refresh


def rows_of(landed, table, columns=None):
    return pq.read_table(f"{landed}/{table}.parquet", columns=columns).to_pylist()


def near(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 1e-9)


def median(values):
    known = [v for v in values if v is not None]
    return statistics.median(known) if known else None


def gap(a, b):
    return None if a is None or b is None else a - b


def test_medians_of_ties_and_nulls(spark):
    groups = {"a": [1, 1, 1, 5], "b": [2, 4], "c": [None], None: [3, None, 3, 9], "d": [-1, 0, 7, 7, 8, 8]}
    table = spark.createDataFrame([(k, v, 1.0) for k, vs in groups.items() for v in vs], "k string, v int, w double")
    found = {r.k: (r.median_v, r.median_w) for r in exact_medians(table, ["k"], ["v", "w"]).collect()}
    assert found == {k: (median(vs), 1.0) for k, vs in groups.items()}


def test_landed_files_reconciled_with_downloads(spark, landed):
    rows, attempts = defaultdict(set), defaultdict(list)
    for r in rows_of(landed, "registry_rows", ["drop_file", "row_no"]):
        rows[r["drop_file"]].add(r["row_no"])
    for r in rows_of(landed, "cube_docs", ["doc_id"]):
        rows[f"cubes/doc_{r['doc_id']}.json"].add(1)
    for r in rows_of(landed, "file_manifests"):
        attempts[r["path"]].append(r)
    outcomes = {(True, True): "complete", (True, False): "unrecorded", (False, True): "not_landed", (False, False): "failed"}
    expected = set()
    for path in {*rows, *attempts}:
        good = [r for r in attempts[path] if r["downloaded"]]
        versions = {r["sha256"] for r in good} - {None}
        expected.add((path, len(rows[path]), len(attempts[path]), len(good), len(versions), outcomes[bool(rows[path]), bool(good)]))
    found = jobs.landing_reconciliation(spark, landed).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_cube_catalog_agrees_with_the_cells(spark, landed):
    cells, numbers = defaultdict(int), defaultdict(list)
    for r in jobs.cube_to_long(spark, landed).select("doc_id", "time", "value").collect():
        cells[r.doc_id] += 1
        if r.value is not None:
            numbers[r.doc_id].append(r.time)
    valid = {r.doc_id for r in jobs.cube_validate(spark, landed).where("valid").collect()}
    expected = {}
    for r in rows_of(landed, "cube_docs"):
        if r["doc_id"] in valid:
            stated = json.loads(r["payload"])
            periods = numbers[r["doc_id"]]
            expected[r["doc_id"]] = (
                r["dataset_code"], *(stated.get(k) for k in ("label", "source", "updated")), cells[r["doc_id"]], len(periods),
                min(periods, default=None), max(periods, default=None),
            )
    found = jobs.cube_catalog(spark, landed).drop("retrieved_at").collect()
    assert len(found) == len(expected) and {r[0]: tuple(r)[1:] for r in found} == expected


def test_audit_reports_the_inventory_that_may_not_be_published(spark, odd, tmp_path):
    table = {r.table_name: r for r in jobs.full_refresh(spark, odd, str(tmp_path)).collect()}
    assert (table["source_inventory"].written, table["source_inventory"].row_count) == (False, None)
    assert refresh.read_optional(spark, f"{tmp_path}/source_inventory.parquet") is None
    assert table["data_quality_report"].row_count == 20
    report = spark.read.parquet(f"{tmp_path}/data_quality_report.parquet")
    assert report.where(F.col("check_name") == "valid_source_status").first().check_status == "fail"
