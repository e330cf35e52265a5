"""Regional and municipal comparisons of the authorities table.

Each aggregate is one scan with a map-side partial aggregation; table-wide
totals come from a window over the already-aggregated rows (a handful per
region code), never from a second pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civitas.functions import safe_share, sufficiency_flag, utc_day
from civitas.functions.classify import MIN_COVERAGE, MIN_OBSERVATIONS

REGIONAL_LEVEL = "regionale"
REGIONAL_MEASURES = (
    # (indicator name, aggregate column, unit)
    ("Numero di enti IPA con sede nella regione", "rows", "enti"),
    ("Quota di enti IPA con sito istituzionale", "website_share", "quota"),
    ("Quota di enti IPA con indirizzo digitale", "digital_address_share", "quota"),
)


def reference_period_of(max_retrieved_at: Column, max_source_updated_at: Column) -> Column:
    """Day of the latest retrieval in UTC, else the first ten characters of
    the largest source update text, else ``''``."""
    return F.coalesce(
        utc_day(max_retrieved_at),
        F.substring(max_source_updated_at, 1, 10),
        F.lit(""),
    )


def reference_period(authorities: DataFrame) -> DataFrame:
    """One row: the registry's reference date (``''`` for an empty table)."""
    return authorities.agg(
        reference_period_of(F.max("retrieved_at"), F.max("source_updated_at")).alias(
            "reference_period"
        )
    )


def _valid_lookup(regions: DataFrame) -> DataFrame:
    return regions.select("region_code", "region_name", F.lit(True).alias("_valid"))


def territorial_coverage(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows, rows in a listed region, and their share (one row)."""
    tagged = authorities.select("region_code").join(
        F.broadcast(_valid_lookup(regions)), "region_code", "left"
    )
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("_valid").alias("valid_rows"),
    ).select(
        "total_rows", "valid_rows", safe_share("valid_rows", "total_rows").alias("coverage_rate")
    )


def registry_meta(authorities: DataFrame) -> Column:
    """Scalar subquery with the table-wide ``reference_period`` and
    ``source_url``.  String maxima would force a sort-based aggregate, so they
    are computed once here, over two pruned columns, not in the grouped pass."""
    return authorities.agg(
        F.struct(
            reference_period_of(F.max("retrieved_at"), F.max("source_updated_at")).alias(
                "reference_period"
            ),
            F.max("source_url").alias("source_url"),
        )
    ).scalar()


def region_aggregates(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region code (valid or not): row count, website and digital-address
    counts (a hash aggregate over the facts), then the region name from the
    broadcast lookup and table-wide totals and coverage from a window over
    this small aggregate (one row per distinct two-character region code)."""
    per_region = authorities.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("website").alias("with_website"),
        F.count("digital_address").alias("with_digital_address"),
    )
    named = per_region.join(F.broadcast(_valid_lookup(regions)), "region_code", "left")
    everything = Window.partitionBy()
    return named.select(
        "*",
        F.sum("rows").over(everything).alias("_total_rows"),
        F.sum(F.when(F.col("_valid"), F.col("rows"))).over(everything).alias("_valid_rows"),
    ).withColumn(
        "coverage_rate", safe_share(F.coalesce("_valid_rows", F.lit(0)), "_total_rows")
    )


def regional_comparisons(
    authorities: DataFrame,
    regions: DataFrame,
    source_id: str = "ipa_registry",
    min_observations: int = MIN_OBSERVATIONS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Per listed region with rows, three comparison rows: count of bodies,
    share with a website, share with a digital address.

    ``coverage_rate`` is one table-wide number (rows in a listed region over
    all rows) repeated on every region, and the quality flag combines it with
    the region's own count.  Empty input gives no rows.
    """
    agg = region_aggregates(authorities, regions).where(F.col("_valid"))
    meta = registry_meta(authorities)
    measures = F.array(
        *[
            F.struct(
                F.lit(name).alias("indicator_name"),
                (
                    F.col("rows").cast("double")
                    if column == "rows"
                    else safe_share(
                        "with_website" if column == "website_share" else "with_digital_address",
                        "rows",
                    )
                ).alias("value"),
                F.lit(unit).alias("unit"),
            )
            for name, column, unit in REGIONAL_MEASURES
        ]
    )
    return agg.select(
        "*", F.explode(measures).alias("m")
    ).select(
        F.col("m.indicator_name").alias("indicator_name"),
        F.lit(REGIONAL_LEVEL).alias("territorial_level"),
        F.col("region_code").alias("territorial_code"),
        F.col("region_name").alias("territorial_name"),
        meta["reference_period"].alias("reference_period"),
        F.col("m.value").alias("value"),
        F.col("m.unit").alias("unit"),
        F.col("rows").cast("bigint").alias("observation_count"),
        "coverage_rate",
        F.lit(1).cast("bigint").alias("source_count"),
        sufficiency_flag("rows", "coverage_rate", min_observations, min_coverage).alias(
            "quality_flag"
        ),
        F.lit(source_id).alias("source_id"),
        meta["source_url"].alias("source_url"),
    )


def drop_sufficiency(
    authorities: DataFrame,
    regions: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Per registry drop: rows in a listed region, their share of the drop's
    rows, and whether that supports regional statistics."""
    tagged = authorities.select("drop_file", "region_code").join(
        F.broadcast(_valid_lookup(regions)), "region_code", "left"
    )
    return (
        tagged.groupBy("drop_file")
        .agg(F.count("_valid").alias("observation_count"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "drop_file",
            "observation_count",
            safe_share("observation_count", "_rows").alias("coverage_rate"),
        )
        .withColumn(
            "quality_flag",
            sufficiency_flag("observation_count", "coverage_rate", min_observations, min_coverage),
        )
    )


def digital_share_by_type(authorities: DataFrame) -> DataFrame:
    """Per body type (null its own group): rows with a digital address over
    rows with a website; null when no row has a website."""
    return (
        authorities.groupBy("authority_type")
        .agg(
            F.count("digital_address").alias("numerator"),
            F.count("website").alias("denominator"),
        )
        .withColumn("share", safe_share("numerator", "denominator"))
    )


def municipal_comparisons(authorities: DataFrame) -> DataFrame:
    """Per municipality code: rows and website / digital-address shares.

    A single code may hold a tenth of all rows; the partial aggregation
    collapses it map-side, so the shuffle carries one row per code per task.
    """
    return (
        authorities.where(F.col("municipality_code").isNotNull())
        .groupBy("municipality_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("website").alias("_web"),
            F.count("digital_address").alias("_dig"),
        )
        .select(
            "municipality_code",
            F.substring("municipality_code", 1, 2).alias("region_code"),
            "rows",
            safe_share("_web", "rows").alias("website_share"),
            safe_share("_dig", "rows").alias("digital_address_share"),
        )
    )
