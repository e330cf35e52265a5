import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civitas import functions as C
from civitas.functions.parsing import locale_number_valid
from civitas.operators import legal, procedures
from civitas.plans import jobs

UTC = dt.timezone.utc


def test_flag_examples(spark):
    texts = ["È tenuto a pagare entro 30 giorni", "sanzioni", "entro trenta giorni", None,
             "previa  autorizzazione", "silenzio-assenso", "allegato", "Chi è tenuta a presentare"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "provision_id string, provision_text string")
    got = {r.provision_id: r for r in legal.obligation_flags(df).collect()}
    assert got["0"].candidate_mandatory_action and got["0"].candidate_deadline
    assert not any(got[i].candidate_for_review for i in ("1", "2", "3"))
    assert got["4"].candidate_authorization and got["5"].candidate_silence_assent
    assert got["6"].candidate_attachment and got["7"].candidate_mandatory_action


def test_missing_provision_text_fails(spark):
    df = spark.createDataFrame([("p1",)], "provision_id string")
    with pytest.raises(ValueError):
        legal.flag_provisions(df)


@pytest.mark.parametrize(
    "raw,value,valid",
    [("€ 1.234,56", 1234.56, True), ("1.234", 1.234, True), ("12,5%", 12.5, True),
     ("gratuito", None, False), ("€", None, False), ("1234.5", 1234.5, True), ("-3", -3.0, True)],
)
def test_locale_number(spark, raw, value, valid):
    df = spark.createDataFrame([(raw,)], "v string")
    r = df.select(C.parse_locale_number("v").alias("x"), locale_number_valid("v").alias("ok")).first()
    assert r.x == value and r.ok == valid


def test_locale_number_strict_fails(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(C.parse_locale_number("v", strict=True)).collect()


@pytest.mark.parametrize(
    "raw,expected",
    [("03/04/2024", dt.datetime(2024, 4, 3, tzinfo=UTC)), ("12/25/2024", dt.datetime(2024, 12, 25, tzinfo=UTC)),
     ("31/02/2024", None), ("2024-03-04", dt.datetime(2024, 3, 4, tzinfo=UTC)),
     ("2023-04-12 10:15:00", dt.datetime(2023, 4, 12, 10, 15, tzinfo=UTC)),
     ("04.03.19", dt.datetime(2019, 3, 4, tzinfo=UTC)), ("n/d", None), (None, None)],
)
def test_dayfirst_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(C.parse_dayfirst_date("v").alias("t")).first().t
    assert (got.replace(tzinfo=UTC) if got else None) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("2024-05-01T10:00:00+01:00", dt.datetime(2024, 5, 1, 9, tzinfo=UTC)),
     ("2024-05-01 10:00:00", dt.datetime(2024, 5, 1, 10, tzinfo=UTC)),
     ("2024-05-01T10:00:00Z", dt.datetime(2024, 5, 1, 10, tzinfo=UTC)),
     ("2024-05-01T10:00:00.5-02:00", dt.datetime(2024, 5, 1, 12, 0, 0, 500000, tzinfo=UTC)),
     ("2024-05-01", None), ("", None), (None, None)],
)
def test_iso_instants_are_utc(spark, raw, expected):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        df = spark.createDataFrame([(raw,)], "v string")
        got = df.select(F.unix_micros(C.parse_iso_instant("v")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert got == want


def test_procedures_clean_is_one_row_per_id(spark, landed):
    out = jobs.procedure_clean(spark, landed)
    ids = spark.read.parquet(f"{landed}/procedure_rows.parquet").select("procedure_id").distinct().count()
    assert out.count() == ids == out.select("procedure_id").distinct().count()
    assert out.where(F.col("statutory_deadline_days") < 0).count() == 0


def test_yes_no_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["S", "si", "Sì", "true", "N", "no", "false", "forse", None]], "v string")
    assert [r.o for r in df.select(C.parse_flag("v").alias("o")).collect()] == [
        True, True, True, True, False, False, False, None, None]


def test_conform_schema_even_when_empty(spark, sf001):
    empty = procedures.conform_procedures(spark, None)
    assert empty.count() == 0 and len(empty.columns) == 22
    partial = spark.read.parquet(f"{sf001}/procedure_rows.parquet").drop("fee_eur").withColumn("x", F.lit(1))
    out = procedures.conform_procedures(spark, partial)
    assert out.columns == jobs.conform_schema(spark, sf001).columns
    assert out.where(F.col("fee_eur").isNotNull()).count() == 0
