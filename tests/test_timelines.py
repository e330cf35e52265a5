"""Jobs over dated versions, releases and repeated sentences, against plain statements of
their rules."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from civitas.operators import history, legal, revisions, timeline
from civitas.plans import jobs


def rows_of(landed, table):
    return pq.read_table(f"{landed}/{table}.parquet").to_pylist()


def near(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 1e-9)


def month_ends(first, last):
    """(month, first instant of the next one) from the month of ``first`` to that of ``last``."""
    at = dt.datetime(first.year, first.month, 1)
    while at <= last:
        after = dt.datetime(at.year + at.month // 12, at.month % 12 + 1, 1)
        yield f"{at.year:04d}-{at.month:02d}", after
        at = after


def test_regional_trend_counts_versions_at_each_month_end(spark, landed):
    versions = [r.asDict() for r in jobs.registry_history(spark, landed).collect()]
    names = {r["region_code"]: r["region_name"] for r in rows_of(landed, "region_names")}
    starts = [v["valid_from"] for v in versions]
    expected, before = {}, {}
    for month, after in month_ends(min(starts), max(starts)):
        for code in names:
            held = [
                v for v in versions
                if (v["municipality_code"] or "")[:2] == code and v["valid_from"] < after
                and (v["valid_to"] is None or v["valid_to"] >= after)
            ]
            share = sum(v["digital_address"] is not None for v in held) / len(held) if held else None
            old, old_share = before.get(code, (None, None))
            moved = None if share is None or old_share is None else share - old_share
            expected[month, code] = (names[code], len(held), share, None if old is None else len(held) - old, moved)
            before[code] = len(held), share
    found = jobs.regional_trend(spark, landed).collect()
    assert {(r.month, r.region_code) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        name, bodies, share, change, moved = expected[r.month, r.region_code]
        assert (r.region_name, r.authorities, r.authorities_change) == (name, bodies, change)
        assert near(r.digital_address_share, share) and near(r.share_change, moved)


def test_legal_change_history_matches_a_count_per_year(spark, landed):
    parsed = jobs.read_landed(spark, landed, "provision_rows").select(
        "act_id", "provision_id", *[F.to_date(timeline.parse_dayfirst_date(c)).alias(c) for c in ("valid_from", "valid_to")]
    )
    acts = defaultdict(set)
    for r in parsed.collect():
        if r.valid_from and not (r.valid_to and r.valid_to < r.valid_from):
            acts[r.act_id].add((r.provision_id, r.valid_from, r.valid_to))
    expected = set()
    for act, held in acts.items():
        years = [d.year for _, a, b in held for d in (a, b) if d]
        for year in range(min(a.year for _, a, _ in held), max(years) + 1):
            end = dt.date(year, 12, 31)
            started, ended = sum(a.year == year for _, a, _ in held), sum(b is not None and b.year == year for *_, b in held)
            expected.add((act, year, started, ended, sum(a <= end and (b is None or b > end) for _, a, b in held)))
    found = jobs.legal_change_history(spark, landed).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def stated_revisions(cells, documents):
    """Per data point, its documents in order of landing, each with its first cell."""
    points = defaultdict(dict)
    for c in sorted(cells, key=lambda c: c["cell"]):
        code, landed_at = documents[c["doc_id"]]
        points[code, c["indicator_id"]].setdefault((landed_at, c["doc_id"]), c)
    out = {}
    for point, said in points.items():
        order = sorted(said)
        values = [said[k]["value"] for k in order]
        changes = sum(a != b for a, b in zip(values, values[1:]))
        last = said[order[-1]]
        out[point] = (last["reference_period"], last["status"], values[-1], order[-1][1], order[-1][0], values[0], len(values), changes)
    return out


def merged_points(table):
    return {
        (r.dataset_code, r.indicator_id): (
            r.reference_period, r.status, r.value, r.doc_id, r.retrieved_at, r.first_value, r.releases, r.revisions
        )
        for r in table.collect()
    }


def test_indicator_revisions_do_not_depend_on_the_order_of_landing(spark, landed, tmp_path):
    docs = jobs.read_landed(spark, landed, "cube_docs").withColumn("dataset_code", F.when(F.col("doc_id") % 3 > 0, "dataset_code"))
    context = jobs.context(spark, landed).cache()
    documents = {r.doc_id: (r.dataset_code, r.retrieved_at) for r in docs.collect()}
    expected = stated_revisions([r.asDict() for r in context.collect()], documents)
    releases = revisions.releases(context, docs)
    draw = random.Random(1)
    ids = draw.sample(sorted(documents), len(documents))
    for part in (ids[::2], ids[1::2], ids[:3]):
        found = revisions.merge_releases(spark, releases.where(F.col("doc_id").isin(part)), str(tmp_path / "state"))
    assert found.count() == len(expected) and merged_points(found) == expected
    assert merged_points(jobs.indicator_revisions(spark, landed)).keys() == {
        (code, point) for code, point in stated_revisions([r.asDict() for r in context.collect()], {
            r.doc_id: (r.dataset_code, r.retrieved_at) for r in jobs.read_landed(spark, landed, "cube_docs").collect()})
    }


def test_a_late_release_is_compared_with_both_neighbours(spark, tmp_path):
    def release(doc, value):
        landed_at = dt.datetime(2024, 1, doc)
        return ("d", "p", doc, landed_at, "i", "b", "u", "IT", "2023", value, None)

    steps = [([1, 3], [5.0, 5.0], 0), ([2], [7.0], 2), ([2, 3], [9.0, 9.0], 2), ([4], [5.0], 2)]
    for docs, values, changes in steps:
        new = spark.createDataFrame([release(d, v) for d, v in zip(docs, values)], revisions.LOG_SCHEMA)
        row = revisions.merge_releases(spark, new, str(tmp_path / "late")).first()
        assert (row.revisions, row.total_change) == (changes, 0.0)


FLAGGED = {  # written out from the phrases that the flags stand for
    "è tenuto a versare": ["mandatory_action"],
    "il versamento entro il termine di 30 giorni": ["deadline"],
    "entro trenta giorni": [],
    "previa  autorizzazione, con cadenza mensile": ["authorization", "frequency"],
    "previa comunicazione e rinnovo": ["communication", "renewal"],
    "gli allegabili e silenzio assenso": ["silence_assent"],
    "allegati e sanzione": ["attachment", "sanction"],
    "sanzioni": [],
}


def test_repeated_obligations_of_made_up_provisions(spark):
    rows, expected = [], {}
    for i, (sentence, kinds) in enumerate(FLAGGED.items()):
        # Made-up provisions: the sentence stands in two acts, in other case and spacing, and once more in one of them.
        rows += [
            (f"p{i}a", "act-1", f"Art. 1.2 {i}. {sentence.upper()}."),
            (f"p{i}b", "act-2", f"\n{sentence.replace(' ', '  ')}.  Altro {i}"),
            (f"p{i}c", "act-2", sentence), (f"p{i}c", "act-2", sentence),
        ]
        if kinds:
            expected[" ".join(sentence.split())] = (2, 3, sorted(kinds))
    rows += [("q1", "act-1", "rinnovo una volta"), ("q2", "act-1", "rinnovo una volta"), ("q3", "act-3", None), ("q4", "act-3", " . ")]
    found = legal.repeated_obligations(spark.createDataFrame(rows, "provision_id string, act_id string, provision_text string"))
    assert {r.sentence: (r.acts, r.provisions, r.kinds) for r in found.collect()} == expected


def test_a_drop_that_lands_in_parts_equals_one_landing(spark):
    columns = ["authority_name_standardized", "authority_type", "municipality_code", "website", "digital_address"]
    at = dt.datetime(2024, 1, 1)
    rows = [("f", "c1", n, at, f"NAME {n}", "t", "010101", None, None) for n in (1, 2, 3)]
    schema = "drop_file string, authority_code string, row_no long, extracted_at timestamp, " + ", ".join(f"{c} string" for c in columns)
    parts = [spark.createDataFrame([r], schema) for r in rows]
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        log = history.drop_observations(parts[order[0]])
        for i in order[1:]:
            log = history.merge_history(log, parts[i])
        assert [r.authority_name_standardized for r in history.versions(log).collect()] == ["NAME 3"]


@pytest.mark.parametrize("seed", range(3))
def test_late_drops_match_all_pairs(spark, seed):
    draw = random.Random(seed)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(microseconds=draw.choice([1, 10**6, 10**11]) * draw.randrange(60))
    drops = {f"f{i}": (at(), at()) for i in range(60)}
    found = history.late_drops(spark.createDataFrame([(f, *t) for f, t in drops.items()], "drop_file string, extracted_at timestamp, retrieved_at timestamp"))
    expected = {f: sum(x > e and y < r for x, y in drops.values()) for f, (e, r) in drops.items()}
    assert {r.drop_file: r.overtaken_by for r in found.collect()} == {f: n for f, n in expected.items() if n}


def test_merging_the_same_drops_again_quarantines_nothing_more(spark, odd, tmp_path):
    sizes = []
    for _ in range(3):
        current = jobs.registry_upsert(spark, odd, str(tmp_path))
        sizes.append((current.count(), spark.read.parquet(f"{tmp_path}/quarantine").count()))
    assert sizes[0][1] > 0 and sizes == sizes[:1] * 3
