from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civitas import functions as C
from civitas.operators import registry as reg
from civitas.operators import territory as ter
from civitas.plans import jobs


def _raw(landed):
    return pq.read_table(f"{landed}/registry_rows.parquet").to_pylist()


def _url(landed):
    rows = pq.read_table(f"{landed}/source_catalog.parquet").to_pylist()
    return next(r["official_url"] for r in rows if r["source_id"] == "ipa_registry")


def test_clean_registry_keeps_every_row_and_has_no_shuffle(spark, sf001):
    df = jobs.clean_registry(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/registry_rows.parquet").count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan


def test_rows_without_code_are_those_that_cleaning_leaves_without_one(spark, landed):
    raw = spark.read.parquet(f"{landed}/registry_rows.parquet")
    blank = raw.limit(3).withColumn("codice_ipa", F.lit(" \u00a0 "))
    raw, catalog = raw.union(blank), spark.read.parquet(f"{landed}/source_catalog.parquet")
    clean = lambda rows: reg.clean_registry_columns(rows, catalog).where("authority_code is null")
    found, expected = reg.rows_without_code(raw), clean(raw)
    assert found.count() == expected.count() >= 3
    assert Counter(map(tuple, clean(found).collect())) == Counter(map(tuple, expected.collect()))


def test_regional_comparisons_empty_input_gives_no_rows(spark, sf001):
    empty = jobs.clean_registry(spark, sf001).limit(0)
    assert ter.regional_comparisons(empty, jobs.regions(spark, sf001)).count() == 0
    assert ter.reference_period(empty).first().reference_period == ""


def test_missing_raw_column_fails(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/registry_rows.parquet").drop("tipologia")
    with pytest.raises(reg.MissingColumnsError):
        reg.clean_registry(raw, spark.read.parquet(f"{sf001}/source_catalog.parquet"))


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize(
    "raw,expected",
    [("ﬁne", "fine"), ("a\t  b", "a b"), ("   ", None), ("\t", None), (None, None), ("Città ", "Città")],
)
def test_normalize_text(spark, raw, expected):
    assert _one(spark, C.normalize_text, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("Sant'Anna - S.p.A.", "SANT'ANNA S P A"), ("--", ""), (None, None), ("comune  di  roma", "COMUNE DI ROMA")],
)
def test_standardize_name(spark, raw, expected):
    assert _one(spark, C.standardize_name, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("58091.0", "058091"), ("1234567", "1234567"), ("-12", "-00012"), (".0", "000000"),
     ("n/d", "000n/d"), (" 120457 ", "120457"), ("", None), ("+7", "+00007")],
)
def test_normalize_code_width_6(spark, raw, expected):
    assert _one(spark, lambda c: C.normalize_code(c, 6), raw) == expected


def test_stable_id_laws(spark):
    df = spark.createDataFrame([("c_a001", "COMUNE DI ESEMPIO"), (None, None)], "a string, b string")
    ids = [r.i for r in df.select(C.stable_id("authority", "a", "b").alias("i")).collect()]
    assert ids == ["authority_4058a02331ec31121761", "authority_c485fa76daa7c123bbaf"]


@pytest.mark.parametrize(
    "t,n,expected",
    [("Comune della Provincia", None, "comunale"), ("Azienda Provinciale", None, "provinciale"),
     ("Unione dei Comuni", None, "altro"), (None, None, "non_classificato"),
     (None, "Città Metropolitana di X", "citta_metropolitana"), ("Ministero", "", "nazionale")],
)
def test_territorial_level(spark, t, n, expected):
    df = spark.createDataFrame([(t, n)], "t string, n string")
    assert df.select(C.territorial_level("t", "n").alias("o")).first().o == expected


def test_digital_address_rules(spark):
    # Made-up mail slots for the test.
    rows = [
        ("a@x.test", None, None, None, "b@pec.test", "Pec"),
        ("a@x.test", "Altro", "  ", "Pec", "c@x.test", "altro"),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "m1 string, t1 string, m2 string, t2 string, m3 string, t3 string")
    expr = C.digital_address(
        [F.col("m1"), F.col("m2"), F.col("m3"), F.lit(None), F.lit(None)],
        [F.col("t1"), F.col("t2"), F.col("t3"), F.lit(None), F.lit(None)],
    )
    assert [r.o for r in df.select(expr.alias("o")).collect()] == ["b@pec.test", "a@x.test", None]


@pytest.mark.parametrize(
    "n,cov,flag",
    [(29, 1.0, "insufficient_observations"), (30, 0.79, "limited_coverage"),
     (30, None, "limited_coverage"), (30, 0.80, "sufficient")],
)
def test_sufficiency_flag(spark, n, cov, flag):
    df = spark.createDataFrame([(n, cov)], "n long, c double")
    assert df.select(C.sufficiency_flag("n", "c").alias("o")).first().o == flag


def test_header_normalization():
    assert reg.header_mapping(["Città (sede)", "Codice_IPA"]) == [
        (1, "Città (sede)", "citta_sede", "citta_sede"),
        (2, "Codice_IPA", "codice_ipa", "authority_code"),
    ]


def test_region_codes_follow_municipality(spark, landed):
    df = jobs.territory_codes(spark, landed)
    bad = df.where(
        F.col("municipality_code").isNotNull()
        & ~(F.col("region_code") == F.substring("municipality_code", 1, 2))
    )
    assert bad.count() == 0
    assert df.where(F.col("region_valid") & ~F.col("region_code").rlike("^(0[1-9]|1[0-9]|20)$")).count() == 0
