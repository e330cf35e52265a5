"""Registry and catalog reports against plain counts over the cleaned rows."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from civitas.functions.parsing import parse_iso_instant
from civitas.plans import jobs
from civitas.sources.landed import read_landed

LAST = "\U0010ffff"  # sorts a null behind all labels


@pytest.fixture(scope="module")
def clean(spark, landed):
    return jobs.clean_registry(spark, landed).collect()


@pytest.fixture(scope="module")
def names(landed):
    return {r["region_code"]: r["region_name"] for r in pq.read_table(f"{landed}/region_names.parquet").to_pylist()}


def tuples(table):
    return [tuple(r) for r in table.collect()]


def same_rows(table, expected):
    found = tuples(table)
    assert Counter(found) == Counter(expected)


def test_most_frequent_types(spark, landed, clean):
    counts = Counter(r.authority_type or "Tipologia non disponibile" for r in clean)
    ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:15]
    same_rows(jobs.top_types(spark, landed), [(i, *x) for i, x in enumerate(ranked, 1)])
    counts = Counter((r.territorial_level, r.authority_type) for r in clean)
    ranked = sorted(counts.items(), key=lambda x: (-x[1], *(v or LAST for v in x[0])))[:30]
    same_rows(jobs.top_level_types(spark, landed), [(i, *key, n) for i, (key, n) in enumerate(ranked, 1)])


def test_missing_shares(spark, landed, clean):
    fields = ("website", "digital_address", "municipality_code")
    found = dict(tuples(jobs.missingness_profile(spark, landed)))
    assert found == pytest.approx({f: sum(r[f] is None for r in clean) / len(clean) for f in fields})


def test_coverage_and_region_names(spark, landed, clean, names):
    located = [r for r in clean if r.region_code in names]
    same_rows(jobs.territorial_coverage(spark, landed), [(len(clean), len(located), len(located) / len(clean))])
    same_rows(
        jobs.region_lookup(spark, landed),
        [(r.drop_file, r.row_no, r.authority_code, r.region_code, names[r.region_code]) for r in located],
    )


def test_drops_large_and_located_enough(spark, landed, clean, names):
    drops = defaultdict(list)
    for r in clean:
        drops[r.drop_file].append(r.region_code in names)
    expected = []
    for drop, located in drops.items():
        n, share = sum(located), sum(located) / len(located)
        flag = "insufficient_observations" if n < 30 else "limited_coverage" if share < 0.8 else "sufficient"
        expected.append((drop, n, share, flag))
    same_rows(jobs.sufficiency_flag(spark, landed), expected)


def test_shares_by_type_and_municipality(spark, landed, clean):
    kinds, places = defaultdict(list), defaultdict(list)
    for r in clean:
        kinds[r.authority_type].append(r)
        places[r.municipality_code].append(r)
    known = lambda rows, field: sum(r[field] is not None for r in rows)
    expected = []
    for kind, rows in kinds.items():
        n, of = known(rows, "digital_address"), known(rows, "website")
        expected.append((kind, n, of, n / of if of else None))
    same_rows(jobs.safe_share(spark, landed), expected)
    same_rows(
        jobs.municipal_comparisons(spark, landed),
        [
            (code, code[:2], len(rows), known(rows, "website") / len(rows), known(rows, "digital_address") / len(rows))
            for code, rows in places.items() if code is not None
        ],
    )


def test_repeated_codes_are_all_marked(spark, landed, clean):
    counts = Counter(r.authority_code for r in clean)
    same_rows(
        jobs.duplicate_mask(spark, landed),
        {(r.drop_file, r.row_no, r.authority_code, counts[r.authority_code] > 1) for r in clean},
    )


def test_catalog_reports(spark, landed):
    catalog = pq.read_table(f"{landed}/source_catalog.parquet").to_pylist()
    counts = Counter((r["source_category"], r["status"]) for r in catalog)
    same_rows(jobs.source_summary(spark, landed), [(*key, n) for key, n in counts.items()])
    pending = [r for r in catalog if r["source_category"] == "legislation" and r["automated_download"] is False]
    same_rows(jobs.pending_sources(spark, landed), [(r["source_id"], r["source_name"], r["status"]) for r in pending])


def test_rows_carry_the_last_download_of_their_drop(spark, landed, clean):
    url = {r["source_id"]: r["official_url"] for r in pq.read_table(f"{landed}/source_catalog.parquet").to_pylist()}
    manifests = read_landed(spark, landed, "file_manifests").where("downloaded")
    times = defaultdict(list)
    for path, at in tuples(manifests.select("path", parse_iso_instant("retrieved_at"))):
        times[path] += [at] if at else []
    same_rows(
        jobs.stamp_provenance(spark, landed),
        {(r.drop_file, r.row_no, "ipa_registry", url["ipa_registry"], max(times[r.drop_file], default=None)) for r in clean},
    )


def test_reports_over_regional_comparisons(spark, landed):
    rows = jobs.regional_comparisons(spark, landed).collect()
    same_rows(
        jobs.coverage_summary(spark, landed),
        {(r.territorial_name, r.observation_count, r.coverage_rate, r.quality_flag) for r in rows},
    )
    shown = ("indicator_name", "territorial_code", "territorial_name", "value", "observation_count", "quality_flag")
    first = sorted(rows, key=lambda r: (r.indicator_name, r.territorial_code, r.reference_period))[:20]
    assert tuples(jobs.preview(spark, landed)) == [tuple(r[c] for c in shown) for r in first]
    shares = [r for r in rows if r.indicator_name == "Quota di enti IPA con indirizzo digitale" and r.value is not None]
    ranked = sorted(shares, key=lambda r: (-r.value * 100, r.territorial_code))
    same_rows(
        jobs.regional_ranking(spark, landed),
        [(i, r.territorial_code, r.territorial_name, r.value * 100, r.observation_count, r.quality_flag) for i, r in enumerate(ranked, 1)],
    )


def test_each_drop_is_checked_by_itself(spark, landed, clean):
    drops, expected = defaultdict(list), []
    for r in clean:
        drops[r.drop_file].append(r)
    for drop, rows in drops.items():
        def check(dataset, name, n, bad, severity, allowed):
            passed = n / len(rows) <= allowed
            status = ("pass", "info") if passed else (bad, severity)
            expected.append((drop, dataset, name, status[0], n, len(rows), n / len(rows), status[1]))

        for field in ("authority_code", "authority_type", "municipality_code", "website", "digital_address", "source_url"):
            check("authorities", f"missing_{field}", sum(r[field] is None for r in rows), "warn", "warning", 0.2)
        for dataset, key in (("authorities", "authority_id"), ("registry_rows", "row_no")):
            counts = Counter(r[key] for r in rows)
            check(dataset, "duplicate_keys", sum(n for n in counts.values() if n > 1), "fail", "error", 0)
    same_rows(jobs.registry_quality_by_drop(spark, landed), expected)
