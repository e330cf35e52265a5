"""Streams over files the test lands itself, restarts included, and file
round trips of the sinks."""

import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitas import schemas
from civitas.operators import history, legal
from civitas.plans import jobs, refresh
from civitas.sources.landed import table_scan
from civitas.sources.workbook import sheet_rows
from civitas.streaming import jobs as streams


def _land(df, order_by, files, folder):
    """Land ``df`` as ``files`` Parquet files in ``order_by`` order, one
    sub-folder per file so that they can be released one at a time."""
    parts = df.repartitionByRange(files, order_by)
    staging = f"{folder}/_all"
    parts.write.parquet(staging)
    names = sorted(n for n in os.listdir(staging) if n.endswith(".parquet"))
    return staging, names


def _release(staging, names, landing):
    os.makedirs(landing, exist_ok=True)
    for n in names:
        os.link(os.path.join(staging, n), os.path.join(landing, n))


def test_provision_stream_survives_restart(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/provision_rows.parquet")
    staging, names = _land(rows, "retrieved_at", 4, str(tmp_path))
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _release(staging, names[:2], landing)
    streams.provision_stream_flags(spark, landing, rows.schema, out, ckpt, 1)
    _release(staging, names[2:], landing)
    # Restart from the saved progress; files already seen are not re-read.
    got = streams.provision_stream_flags(spark, landing, rows.schema, out, ckpt, 1)
    again = streams.provision_stream_flags(spark, landing, rows.schema, out, ckpt, 1)
    batch = legal.obligation_flags(rows)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.select(*got.columns).collect()))
    assert again.count() == got.count()


def test_registry_stream_upsert_equals_batch(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/registry_rows.parquet")
    catalog = spark.read.parquet(f"{odd}/source_catalog.parquet")
    staging, names = _land(rows, "retrieved_at", 5, str(tmp_path))
    landing = str(tmp_path / "in")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    # Late files first: arrival order must not matter.
    _release(staging, names[3:], landing)
    streams.registry_stream_upsert(spark, landing, rows.schema, catalog, state, ckpt, 1)
    _release(staging, names[:3], landing)
    got = streams.registry_stream_upsert(spark, landing, rows.schema, catalog, state, ckpt, 2)
    batch = jobs.current(spark, odd)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.select(*got.columns).collect()))


def test_regional_counts_stream_equals_batch(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/registry_rows.parquet")
    staging, names = _land(rows, "retrieved_at", 3, str(tmp_path))
    landing = str(tmp_path / "in")
    _release(staging, names, landing)
    got = streams.regional_counts_stream(
        spark, landing, rows.schema, jobs.read_landed(spark, sf001, "source_catalog"),
        jobs.regions(spark, sf001), str(tmp_path / "out"), str(tmp_path / "ckpt"), 1,
    )
    clean = jobs.authorities_with_extract(spark, sf001)
    located = clean.join(jobs.regions(spark, sf001).select("region_code"), "region_code")
    expected = located.groupBy(
        F.date_format("extracted_at", "yyyy-MM").alias("month"), "region_code"
    ).count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_cube_and_manifest_streams_equal_batch(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/cube_docs.parquet")
    staging, names = _land(docs, "retrieved_at", 3, str(tmp_path / "c"))
    _release(staging, names, str(tmp_path / "cin"))
    got = streams.cube_stream_ingest(spark, str(tmp_path / "cin"), docs.schema, str(tmp_path / "cout"),
                                     str(tmp_path / "cck"), 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, jobs.cube_observations(spark, odd).collect()))

    man = spark.read.parquet(f"{odd}/file_manifests.parquet")
    staging, names = _land(man, "manifest_id", 3, str(tmp_path / "m"))
    _release(staging, names, str(tmp_path / "min"))
    latest = streams.manifest_stream_latest(spark, str(tmp_path / "min"), man.schema, str(tmp_path / "mout"),
                                            str(tmp_path / "mck"), 1)
    inv = {r.source_id: r.last_successful_update for r in jobs.source_inventory(spark, odd).collect()}
    for r in latest.collect():
        if r.source_id in inv:
            assert r.last_successful_update == inv[r.source_id]
    paths = man.where("downloaded").groupBy("source_id").agg(F.countDistinct("path").alias("n"))
    assert {r.source_id: r.n for r in paths.collect()} == {r.source_id: r.successful_files for r in latest.collect()}


def test_csv_round_trip_keeps_blanks(spark, tmp_path):
    # Made-up rows with a blank, a padded value and a null.
    df = spark.createDataFrame([("a", ""), ("b", "  x "), ("c", None)], "k string, v string")
    refresh.write_sorted(df, str(tmp_path / "t.csv"), ["k"], fmt="csv")
    back = refresh.read_csv_table(spark, str(tmp_path / "t.csv"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [("a", ""), ("b", "  x "), ("c", None)]


def test_sorted_sink_orders_rows_and_overwrites(spark, odd, tmp_path):
    out = str(tmp_path / "acts")
    jobs.sorted_sink(spark, odd, out)
    back = jobs.sorted_sink(spark, odd, out)
    acts = spark.read.parquet(f"{odd}/act_rows.parquet")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, acts.collect()), key=str)
    keys = [(r.publication_date is None, r.publication_date, r.act_id is None, r.act_id) for r in back.collect()]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or "", k[2], k[3] or ""))


def test_table_scan_failures(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        table_scan(spark, str(tmp_path / "missing.parquet"), schemas.LEGAL_ACTS)
    with pytest.raises(ValueError):
        table_scan(spark, f"{sf001}/act_rows.txt", schemas.LEGAL_ACTS)
    assert jobs.table_scan(spark, sf001).count() == spark.read.parquet(f"{sf001}/act_rows.parquet").count()


def test_region_export_reads_back_every_row(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    jobs.authorities_region_export(spark, odd, out)
    counts = jobs.authorities_region_export(spark, odd, out)
    current = history.current_authorities(jobs.authorities_with_extract(spark, odd))
    expected = {r.region_code: r["count"] for r in current.groupBy("region_code").count().collect()}
    assert {r.region_code: r.authorities for r in counts.collect()} == expected


def test_refresh_jobs_gate_their_inputs(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.comparison_refresh(spark, str(tmp_path / "none.parquet"), jobs.regions(spark, sf001), str(tmp_path))
    with pytest.raises(refresh.InvalidStatusesError) as err:
        jobs.source_inventory_refresh(spark, sf001, str(tmp_path / "inv"))
    assert err.value.statuses == sorted(err.value.statuses)
    assert not os.path.exists(tmp_path / "inv" / "source_inventory.csv")
    table = jobs.full_refresh(spark, sf001, str(tmp_path / "all"))
    rows = {r.table_name: r for r in table.collect()}
    assert len(rows) == 9 and rows["source_inventory"].written is False
    assert rows["authorities"].row_count == spark.read.parquet(f"{sf001}/registry_rows.parquet").count()


def test_published_copies_agree_and_are_sorted(spark, odd, tmp_path):
    import glob

    out = str(tmp_path / "pub")
    written = jobs.registry_refresh(spark, odd, out)
    back = refresh.read_csv_table(spark, f"{out}/authorities.csv", written.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, written.collect()), key=str)
    order = schemas.SORT_KEYS["authorities"]
    keys = []
    for part in sorted(glob.glob(f"{out}/authorities.csv/part-*.csv")):
        rows = refresh.read_csv_table(spark, part, written.schema).select(*order).collect()
        keys.extend(tuple((v is None, v or "") for v in r) for r in rows)
    assert len(keys) == written.count()
    assert keys == sorted(keys)


def test_table_scan_reads_indented_arrays_and_keeps_blanks(spark, tmp_path):
    rows = [{"a": "1", "b": ""}, {"a": None, "b": " x "}]
    (tmp_path / "array.json").write_text(json.dumps(rows, indent=2))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, rows)))
    (tmp_path / "t.csv").write_text('a,b\n1,""\n, x \n')
    for name in ("array.json", "lines.json", "t.csv"):
        schema = StructType.fromDDL("a string, b string")
        assert [r.asDict() for r in table_scan(spark, str(tmp_path / name), schema).collect()] == rows, name


def test_workbook_cells_may_leave_out_where_they_stand(tmp_path):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    cell = lambda text, at="": f"<c {at} t='inlineStr'><is><t>{text}</t></is></c>"
    sheet = f"<row>{cell('a')}{cell('b')}</row><row r='4'>{cell('x')}{cell('y', 'r=\"D4\"')}{cell('z')}</row><row/>"
    with zipfile.ZipFile(tmp_path / "w.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f"<workbook xmlns='{main}' xmlns:r='{office}'><sheets><sheet r:id='s'/></sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", f"<Relationships xmlns='{package}'><Relationship Id='s' Target='s.xml'/></Relationships>")
        book.writestr("xl/s.xml", f"<worksheet xmlns='{main}'><sheetData>{sheet}</sheetData></worksheet>")
    assert list(sheet_rows((tmp_path / "w.xlsx").read_bytes())) == [(1, {0: "a", 1: "b"}), (4, {0: "x", 3: "y", 4: "z"}), (5, {})]


def test_unreadable_updates_fail_and_missing_ones_are_empty(spark, tmp_path):
    assert streams.current_from_updates(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "epoch=1").mkdir()
    (tmp_path / "epoch=1" / "part.parquet").write_bytes(b"made up for the test: no Parquet file")
    with pytest.raises(Exception):
        streams.current_from_updates(spark, str(tmp_path)).count()
