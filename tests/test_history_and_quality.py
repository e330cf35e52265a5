import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civitas.operators import history, linkage, quality
from civitas.plans import jobs


def test_merge_is_order_independent_and_idempotent(spark, sf001, tmp_path):
    from civitas.streaming.state import current_table, upsert_authorities

    clean = jobs.authorities_with_extract(spark, sf001)
    drops = sorted(r.drop_file for r in clean.select("drop_file").distinct().collect())
    state = str(tmp_path / "state")
    for i, d in enumerate(reversed(drops)):
        upsert_authorities(spark, clean.where(F.col("drop_file") == d), state, i)
    upsert_authorities(spark, clean, state, len(drops))
    merged = current_table(spark, state)
    batch = history.current_authorities(clean)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.collect()))


def test_chain_components_converge(spark):
    # Made-up chain a-b-c-d linked alternately by tax code and mail.
    rows = [("d", "1", None), ("c", "1", "x@p"), ("b", "2", "x@p"), ("a", "2", None), ("z", "9", None)]
    df = spark.createDataFrame(rows, "authority_code string, tax_code string, digital_address string")
    got = {r.authority_code: (r.group_id, r.group_size) for r in linkage.body_link_groups(df).collect()}
    assert got == {c: ("a", 4) for c in "abcd"}


def test_duplicate_key_law(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    row = quality.duplicate_keys_check(df, "t", ["k"]).first()
    assert (row.affected_rows, row.total_rows, row.check_status, row.severity) == (4, 5, "fail", "error")


def test_missing_value_thresholds(spark):
    one = spark.createDataFrame([(None,), ("a",), ("b",), ("c",), ("d",)], "c string")
    two = spark.createDataFrame([(None,), (None,), ("b",), ("c",), ("d",)], "c string")
    empty = one.limit(0)
    r1 = quality.table_checks(one, "t", missing=["c", "absent"]).collect()
    assert [(r.check_name, r.check_status) for r in r1] == [("missing_c", "pass"), ("missing_absent", "fail")]
    assert quality.table_checks(two, "t", missing=["c"]).first().check_status == "warn"
    e = quality.table_checks(empty, "t", missing=["c"]).first()
    assert e.check_status == "pass" and e.affected_share is None


def test_numeric_range_rules(spark):
    df = spark.createDataFrame([(v,) for v in ["0", "1", None, "NaN", "x", "-0.1", "1.1", " 30 giorni"]], "v string")
    r = quality.table_checks(df, "t", ranges=[quality.RangeRule("v", 0, 1)]).first()
    assert (r.affected_rows, r.check_status) == (2, "fail")
    d = spark.createDataFrame([(0.0,), (float("nan"),), (2.0,)], "v double")
    assert quality.table_checks(d, "t", ranges=[quality.RangeRule("v", 0, 1)]).first().affected_rows == 1


def test_allowed_values_count_nulls(spark, sf001):
    check = jobs.check_allowed_values(spark, sf001).first()
    statuses = [r["status"] for r in pq.read_table(f"{sf001}/source_catalog.parquet").to_pylist()]
    allowed = {"active", "partially_available", "manual_only", "temporarily_unavailable", "not_implemented", "excluded"}
    assert check.affected_rows == sum(s not in allowed for s in statuses)
    invalid = {r.status for r in jobs.invalid_statuses(spark, sf001).collect()}
    assert invalid == {s for s in statuses if s is not None and s not in allowed}


def test_quality_report_has_twenty_checks(spark, sf001):
    report = jobs.quality_report(spark, sf001).collect()
    assert len(report) == 20
    assert len({(r.check_name, r.dataset_name) for r in report}) == 20
    for r in report:
        assert r.severity == {"pass": "info", "warn": "warning", "fail": "error"}[r.check_status]
    failed = jobs.failed_checks(spark, sf001).collect()
    assert {(r.check_name, r.dataset_name) for r in failed} == {
        (r.check_name, r.dataset_name) for r in report if r.check_status != "pass"}


def test_dataset_exists_flags_absent_table(spark, sf001):
    rows = {r.dataset_name: r for r in jobs.check_dataset_exists(spark, sf001).collect()}
    assert rows["administrative_procedures"].check_status == "fail"
    assert rows["registry_rows"].total_rows == spark.read.parquet(f"{sf001}/registry_rows.parquet").count()


def test_manifest_freshness(spark, sf001):
    fresh = {r.path: r for r in jobs.file_freshness(spark, sf001).collect()}
    paths = {r["path"] for r in pq.read_table(f"{sf001}/file_manifests.parquet").to_pylist()}
    assert set(fresh) == paths
    assert all(r.fresh is False for r in fresh.values() if r.last_retrieved_at is None)


def test_late_drops_detects_overtaking(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Made-up drops: b is extracted after a but lands before it.
    rows = [("a", t, t + dt.timedelta(days=30)), ("b", t + dt.timedelta(days=5), t + dt.timedelta(days=6)),
            ("c", t + dt.timedelta(days=40), t + dt.timedelta(days=41))]
    df = spark.createDataFrame(rows, "drop_file string, extracted_at timestamp, retrieved_at timestamp")
    got = {r.drop_file: (r.overtaken_by, r.lag_days) for r in history.late_drops(df).collect()}
    assert got == {"a": (1, pytest.approx(30.0))}


def test_history_merge_in_parts_equals_one_pass(spark, sf001, tmp_path):
    from civitas.streaming import state

    clean = jobs.authorities_with_extract(spark, sf001)
    drops = sorted(r.drop_file for r in clean.select("drop_file").distinct().collect())
    late, early = drops[len(drops) // 2:], drops[: len(drops) // 2]
    obs = history.drop_observations(clean.where(F.col("drop_file").isin(late)))
    obs = history.merge_history(obs, clean.where(F.col("drop_file").isin(early)))
    obs = history.merge_history(obs, clean)
    parts = history.versions(obs)
    whole = history.registry_history(clean)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    root = str(tmp_path / "hist")
    first = jobs.registry_history(spark, sf001, root).count()
    again = jobs.registry_history(spark, sf001, root)
    assert again.count() == first == whole.count()
    assert state.committed_versions(spark, f"{root}/observations") == [0, 1]
