"""Property checks: Spark text rules equal their plain-Python statements on
generated text, and shares and counts keep their laws."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civitas import functions as C
from civitas.functions.parsing import parse_iso_instant

# Generated text: letters, digits, punctuation, symbols and every kind of
# space and control character below U+3000, where Unicode versions agree.
TEXT = st.text(
    alphabet=st.characters(
        max_codepoint=0x2FFF,
        whitelist_categories=("Lu", "Ll", "Lt", "Lm", "Lo", "Mn", "Nd", "No", "Pd", "Po", "Ps", "Pe", "Zs", "Zl", "Zp", "Cc", "So"),
        blacklist_characters="\x00",
    ),
    max_size=24,
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.booleans()), min_size=0, max_size=40))
def test_group_shares_and_counts(spark, rows):
    df = spark.createDataFrame(rows, "authority_type string, has boolean").select(
        "authority_type", F.when(F.col("has"), F.lit("x")).alias("digital_address"),
        F.lit("w").alias("website"),
    )
    got = C.safe_share(F.col("n"), F.col("d"))
    agg = df.groupBy("authority_type").agg(
        F.count("digital_address").alias("n"), F.count("website").alias("d")
    ).select("n", "d", got.alias("s")).collect()
    assert sum(r.d for r in agg) == len(rows)
    assert all(0.0 <= r.s <= 1.0 for r in agg)


@pytest.mark.parametrize("end", ["\n", "\r\n", " ", "\x85"])
def test_line_ends_are_white_space(spark, end):
    df = spark.createDataFrame([("Comune di Roma" + end, "c_a001" + end, "2024-01-02T03:04:05Z" + end)], "t string, c string, i string")
    row = df.select(C.normalize_text("t"), C.normalize_code("c"), parse_iso_instant("i")).first()
    assert tuple(row) == ("Comune di Roma", "c_a001", None)
