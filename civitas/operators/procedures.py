"""Administrative procedures: fixed schema and typed cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civitas import schemas
from civitas.functions import (
    normalize_code,
    normalize_text,
    parse_flag,
    parse_iso_instant,
    parse_locale_number,
    safe_share,
    standardize_name,
    sufficiency_flag,
)
from civitas.functions.flags import OBLIGATION_PATTERNS

FLAG_COLUMNS = (
    "silence_assent",
    "digital_submission",
    "end_to_end_digital",
    "physical_presence_required",
)


def conform_procedures(spark: SparkSession, procedures: DataFrame | None) -> DataFrame:
    """The 22 procedure columns in contract order, all text: present columns
    copied, absent ones null, others dropped; no input gives zero rows."""
    if procedures is None:
        return spark.createDataFrame([], schemas.PROCEDURES)
    return schemas.conform(procedures, schemas.PROCEDURES)


def clean_procedures(procedures: DataFrame, *more: Column) -> DataFrame:
    """Typed procedures, one row per ``procedure_id``, with the columns ``more`` if asked for.

    Names standardised, type lower-cased, authority code normalised, fee read
    as an Italian-formatted amount, deadline as a whole number of days, yes/no
    fields as booleans, retrieval time as a UTC instant.  Repeated rows are
    identical, so the typed rows are deduplicated after the narrow projection.
    """
    days = normalize_text("statutory_deadline_days")
    typed = procedures.select(
        "procedure_id",
        standardize_name("procedure_name_original").alias("procedure_name_standardized"),
        F.lower(normalize_text("procedure_type")).alias("procedure_type"),
        normalize_code("authority_code").alias("authority_code"),
        parse_locale_number("fee_eur").alias("fee_eur"),
        F.when(days.rlike(r"^[0-9]+\z"), days.try_cast("int")).alias("statutory_deadline_days"),
        *[parse_flag(c).alias(c) for c in FLAG_COLUMNS],
        parse_iso_instant("retrieved_at").alias("retrieved_at"),
        *more,
    )
    return typed.dropDuplicates(["procedure_id"])


def exact_medians(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The median of each of the ``values`` per key, nulls left out, as ``median_<value>``.

    Rows are counted per distinct value, and running totals of these counts tell which
    values stand in the middle, so that no group's values are ever gathered.
    """
    long = rows.unpivot([*keys], [F.col(v).cast("double").alias(v) for v in values], "measure", "value")
    counts = long.where("value is not null").groupBy(*keys, "measure", "value").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    counts = counts.withColumns({"until": F.sum("n").over(group.orderBy("value")), "all": F.sum("n").over(group)})
    # The middle of an odd number of values is one value; of an even number, two.
    holds = lambda place: (F.col("until") >= place) & (F.col("until") - F.col("n") < place)
    low, high = F.expr("(all + 1) div 2"), F.expr("all div 2 + 1")
    middle = lambda v, place: F.max(F.when((F.col("measure") == v) & holds(place), F.col("value")))
    return counts.groupBy(*keys).agg(*[((middle(v, low) + middle(v, high)) / 2).alias(f"median_{v}") for v in values])


def _with(rows: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the ``figures`` of their keys, null being a key like others."""
    figures = figures.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return rows.join(figures, same, "left").drop(*[f"_{key}" for key in keys])


def regional_procedures(procedures: DataFrame, regions: DataFrame) -> DataFrame:
    """Per listed region and type of procedure: how many there are, their median deadline and
    fee, how far these are from the type's medians everywhere, and the share that can be done online.

    A missing deadline, fee or answer never counts as zero.  Procedures without a type
    are a type of their own.  The flag tells whether the figures can bear a comparison.
    """
    region = F.substring(normalize_code("territorial_code", 2), 1, 2).alias("region_code")
    clean = clean_procedures(procedures, region, F.col("source_id"))
    listed = F.broadcast(regions.select("region_code", "region_name"))
    rows = clean.join(listed, "region_code", "left")
    located = rows.where("region_name is not null")
    values = ["statutory_deadline_days", "fee_eur"]
    place, kind = ["region_code", "procedure_type"], ["procedure_type"]

    groups = located.groupBy("region_code", "region_name", "procedure_type").agg(
        F.count("*").alias("observation_count"),
        F.count_if("end_to_end_digital").alias("online"),
        F.count("end_to_end_digital").alias("answers"),
        F.count_distinct("source_id").alias("source_count"),
    )
    types = rows.groupBy("procedure_type").agg(safe_share(F.count("region_name"), F.count("*")).alias("coverage_rate"))
    own = exact_medians(located, place, values)
    everywhere = exact_medians(rows, kind, values).toDF(*kind, "days_everywhere", "fee_everywhere")
    found = _with(_with(_with(groups, types, kind), own, place), everywhere, kind)
    days, fee = F.col("median_statutory_deadline_days"), F.col("median_fee_eur")
    return found.select(
        "region_code", "region_name", "procedure_type", "observation_count",
        days.alias("median_deadline_days"), (days - F.col("days_everywhere")).alias("deadline_gap_days"),
        fee.alias("median_fee_eur"), (fee - F.col("fee_everywhere")).alias("fee_gap_eur"),
        safe_share("online", "answers").alias("end_to_end_share"), "coverage_rate", "source_count",
        sufficiency_flag("observation_count", "coverage_rate").alias("quality_flag"),
    )


def article_number(text: Column) -> Column:
    """``Art. 3-bis`` and ``3 - BIS`` as ``3-bis``; null if there is no digit."""
    number = F.nullif(F.regexp_extract(text, "(?s)[0-9].*", 0), F.lit(""))
    return F.lower(F.replace(normalize_text(number), F.lit(" "), F.lit("")))


def link_procedures(
    procedures: DataFrame, current: DataFrame, acts: DataFrame, provisions: DataFrame, deadline=OBLIGATION_PATTERNS["deadline"]
) -> DataFrame:
    """Each procedure with the body that runs it and the provisions that it rests on.

    ``current`` is the registry with one row per authority code.  The legal basis names
    an act by its first word and an article behind it.  ``issues`` says what couldn't be
    resolved, and where the law sets a deadline that the procedure doesn't list.
    Provisions are counted per article before they are joined.
    """
    basis = normalize_text("legal_basis")
    act, behind = F.substring_index(basis, " ", 1), F.regexp_replace(basis, r"^[^ ]+ ?", "")
    rows = clean_procedures(procedures, act.alias("act_id"), article_number(behind).alias("article")).select(
        "procedure_id", "authority_code", "act_id", "article", "statutory_deadline_days"
    )
    known = current.select("authority_code", "authority_id", "region_code")
    texts = provisions.select(
        "act_id", article_number(F.col("article")).alias("article"), "provision_id",
        F.coalesce(F.col("provision_text").rlike("(?iU)" + deadline), F.lit(False)).alias("deadline"),
    )
    law = texts.where("article is not null").groupBy("act_id", "article").agg(
        F.count_distinct("provision_id").alias("provisions"), F.max("deadline").alias("deadline_in_law")
    )
    listed = acts.select("act_id").distinct().withColumn("listed", F.lit(True))
    linked = rows.join(known, "authority_code", "left").join(law, ["act_id", "article"], "left").join(listed, "act_id", "left")
    linked = linked.fillna({"provisions": 0, "deadline_in_law": False, "listed": False})
    issues = {
        "deadline_not_listed": "deadline_in_law and statutory_deadline_days is null",
        "unknown_act": "act_id is not null and not listed",
        "unknown_article": "listed and provisions = 0",
        "unknown_authority": "authority_id is null",
    }
    found = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(issue)) for issue, rule in issues.items()]))
    return linked.select(
        "procedure_id", "authority_code", "authority_id", "region_code", "act_id", "article", "provisions",
        "deadline_in_law", "statutory_deadline_days", found.alias("issues"),
    )


# Reference SQL (DuckDB, landed tables as views) for the fixed schema.
PROCEDURES_FIXED_SCHEMA_SQL = "SELECT " + ", ".join(schemas.PROCEDURE_COLUMNS) + " FROM procedure_rows"
