import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civitas.plans import jobs


def test_distinct_bodies_within_five_percent(spark, landed):
    auth = jobs.authorities(spark, landed)
    regions = [r.region_code for r in jobs.regions(spark, landed).collect()]
    exact = {
        r.region_code: r.n
        for r in auth.where(F.col("region_code").isin(regions) & F.col("authority_code").isNotNull())
        .groupBy("region_code").agg(F.countDistinct("authority_code").alias("n")).collect()
    }
    got = {r.region_code: r.distinct_bodies for r in jobs.approx_bodies_by_region(spark, landed).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n


def test_top_municipalities_bounds(spark, landed):
    codes = [r.municipality_code for r in jobs.authorities(spark, landed).collect() if r.municipality_code]
    counts, n = Counter(codes), len(codes)
    got = {r.municipality_code: r.est_rows for r in jobs.approx_top_municipalities(spark, landed).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n for c in got)
    assert all(abs(v - counts[c]) <= 0.005 * n for c, v in got.items())


def test_value_quantile_ranks(spark, landed):
    values = defaultdict(list)
    for r in jobs.context_indicators(spark, landed).collect():
        values[(r.indicator_code, r.unit_code)].append(r.value)
    for r in jobs.approx_value_quantiles(spark, landed).collect():
        vs = sorted(values[(r.indicator_code, r.unit_code)])
        n = len(vs)
        assert r.observations == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = vs.index(got), n - 1 - vs[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _cascade(rows):
    rows = [r for r in rows if r.source_id == "eurostat_egovernment"]
    pref = [r for r in rows if r.indicator_code.upper() == "I_IGOVANYS"]
    if pref:
        rows = pref
    elif rows:
        smallest = min(r.indicator_code for r in rows)
        rows = [r for r in rows if r.indicator_code == smallest]
    total = [r for r in rows if (r.breakdown_code or "").upper() in ("IND_TOTAL", "TOTAL")]
    rows = total or rows
    pct = [r for r in rows if (r.unit_code or "").upper().startswith("PC")]
    return pct or rows


def test_series_selection_matches_cascade(spark, landed):
    expected = {(r.doc_id, r.cell) for r in _cascade(jobs.context_indicators(spark, landed).collect())}
    got = {(r.doc_id, r.cell) for r in jobs.select_series(spark, landed).collect()}
    assert got == expected


def test_series_pivot_takes_smallest_keys(spark, landed):
    rows = [r for r in _cascade(jobs.context_indicators(spark, landed).collect())
            if r.value is not None and r.reference_period.lstrip("+-").isdigit()]
    best = {}
    for r in rows:
        key = (int(r.reference_period), r.territorial_code)
        order = (r.breakdown_code, r.unit_code, r.indicator_id, r.doc_id, r.cell)
        if key not in best or order < best[key][0]:
            best[key] = (order, r.value)
    got = {(r.period, r.territorial_code): r.value for r in jobs.series_pivot(spark, landed).collect()}
    assert got == {k: v for k, (_, v) in best.items()}


def test_file_manifest_hashes_every_file(spark, sf001):
    rows = {os.path.basename(r.path): r for r in jobs.file_manifest(spark, sf001).collect()}
    for name in ("region_names.parquet", "source_catalog.parquet"):
        data = open(os.path.join(sf001, name), "rb").read()
        assert rows[name].sha256 == hashlib.sha256(data).hexdigest()
        assert rows[name].content_length == len(data)


@pytest.mark.parametrize("name", ["registry_indicators", "all_indicators"])
def test_indicator_ids_are_stable_across_partitioning(spark, sf001, name):
    a = {tuple(r) for r in getattr(jobs, name)(spark, sf001).select("indicator_id", "value").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in getattr(jobs, name)(spark, sf001).select("indicator_id", "value").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
