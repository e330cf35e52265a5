"""Long indicator rows: national registry measures and cube context series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civitas import schemas
from civitas.functions import normalize_text, safe_share, stable_id
from civitas.operators.territory import registry_meta

REGISTRY_SOURCE_ID = "ipa_registry"
CUBE_SOURCE_ID = "eurostat_egovernment"
TOTAL_GROUP = "Totale"
UNKNOWN_TYPE = "Tipologia non disponibile"

# National registry measures: (indicator code, name prefix, unit).
REGISTRY_MEASURES = (
    ("authority_count", "Numero di enti IPA", "enti"),
    ("website_available_share", "Quota di enti con sito istituzionale", "quota"),
    ("digital_address_available_share", "Quota di enti con indirizzo digitale", "quota"),
)
REGISTRY_DIMENSION = "administrative_registry_coverage"
CONTEXT_DIMENSION = "digital_public_services_context"
REGISTRY_METHODOLOGY = (
    "Counts every cleaned registry row of the period; shares are rows with a "
    "non-empty website or digital address over all rows of the group."
)
CONTEXT_METHODOLOGY = (
    "One row per numeric cell of the statistical cube, codes and labels as "
    "published; no aggregation or imputation."
)
# Series selection preferences for the context chart.
PREFERRED_INDICATOR = "I_IGOVANYS"
TOTAL_BREAKDOWNS = ("IND_TOTAL", "TOTAL")
PERCENT_UNIT_PREFIX = "PC"


def _group_counts(name: Column, rows: Column, web: Column, dig: Column) -> Column:
    return F.struct(
        name.alias("group"), rows.alias("rows"), web.alias("with_website"),
        dig.alias("with_digital_address"),
    )


def registry_indicators(authorities: DataFrame) -> DataFrame:
    """National count, website share and digital-address share of public
    bodies for the total and for each body type (null type shown as
    ``Tipologia non disponibile``), three long rows per group.

    One hash aggregate by type; the total comes from the per-type rows, so
    the facts are read once.  Empty input gives no rows.
    """
    named = F.coalesce("authority_type", F.lit(UNKNOWN_TYPE))
    per_type = authorities.groupBy(named.alias("authority_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("website").alias("with_website"),
        F.count("digital_address").alias("with_digital_address"),
    )
    # The total is the sum of the per-type rows, taken from a window over
    # this small aggregate (one row per body type), and emitted once.
    everything = Window.partitionBy()
    first = F.row_number().over(Window.orderBy(F.asc_nulls_first("authority_type"))) == 1
    counted = per_type.select(
        "*",
        F.sum("rows").over(everything).alias("_t_rows"),
        F.sum("with_website").over(everything).alias("_t_web"),
        F.sum("with_digital_address").over(everything).alias("_t_dig"),
        first.alias("_first"),
    )
    groups = counted.select(
        F.inline(
            F.array_compact(
                F.array(
                    F.when(
                        F.col("_first"),
                        _group_counts(F.lit(TOTAL_GROUP), F.col("_t_rows"), F.col("_t_web"), F.col("_t_dig")),
                    ),
                    _group_counts(
                        F.col("authority_type"), F.col("rows"),
                        F.col("with_website"), F.col("with_digital_address"),
                    ),
                )
            )
        )
    )
    meta = registry_meta(authorities)
    period = meta["reference_period"]
    values = {
        "authority_count": F.col("rows").cast("double"),
        "website_available_share": safe_share("with_website", "rows"),
        "digital_address_available_share": safe_share("with_digital_address", "rows"),
    }
    measures = F.array(
        *[
            F.struct(
                F.lit(code).alias("code"),
                F.concat(F.lit(prefix + " - "), F.col("group")).alias("name"),
                values[code].alias("value"),
                F.lit(unit).alias("unit"),
            )
            for code, prefix, unit in REGISTRY_MEASURES
        ]
    )
    long = groups.select("group", "rows", F.explode(measures).alias("m"))
    return long.select(
        stable_id(
            "indicator", F.lit(REGISTRY_SOURCE_ID), F.col("m.code"), F.col("group"), period,
        ).alias("indicator_id"),
        F.col("m.name").alias("indicator_name"),
        F.lit(REGISTRY_DIMENSION).alias("dimension"),
        F.lit("nazionale").alias("territorial_level"),
        F.lit("IT").alias("territorial_code"),
        F.lit("Italia").alias("territorial_name"),
        period.alias("reference_period"),
        F.col("m.value").alias("value"),
        F.col("m.unit").alias("unit"),
        F.col("rows").cast("bigint").alias("observation_count"),
        F.lit(REGISTRY_SOURCE_ID).alias("source_id"),
        meta["source_url"].alias("source_url"),
        F.lit(REGISTRY_METHODOLOGY).alias("methodology"),
        F.col("m.code").alias("indicator_code"),
        F.lit("authority_type").alias("breakdown_name"),
        F.col("group").alias("breakdown_value"),
        F.lit(None).cast("string").alias("breakdown_code"),
        F.lit(None).cast("string").alias("unit_code"),
        F.lit(None).cast("string").alias("status"),
    )


def _n_or(value: Column, fallback: Column) -> Column:
    return F.coalesce(normalize_text(value), fallback)


def context_indicators(observations: DataFrame, source_url: Column) -> DataFrame:
    """One context indicator row per numeric cube observation (no
    aggregation); labels fall back to codes, ``doc_id`` and ``cell`` kept."""
    ind = _n_or(F.col("indic_is"), F.lit("unknown_indicator"))
    brk = _n_or(F.col("ind_type"), F.lit(""))
    unit = _n_or(F.col("unit"), F.lit(""))
    geo = _n_or(F.col("geo"), F.lit(""))
    time = _n_or(F.col("time"), F.lit(""))
    staged = observations.select(
        "doc_id", "cell", "value", "status",
        ind.alias("indicator_code"),
        brk.alias("breakdown_code"),
        unit.alias("unit_code"),
        geo.alias("territorial_code"),
        time.alias("reference_period"),
        normalize_text("indic_is_label").alias("_ind_label"),
        normalize_text("ind_type_label").alias("_brk_label"),
        normalize_text("unit_label").alias("_unit_label"),
        normalize_text("geo_label").alias("_geo_label"),
    )
    code = F.col("territorial_code")
    return staged.select(
        "doc_id",
        "cell",
        stable_id(
            "indicator", F.lit(CUBE_SOURCE_ID), "indicator_code", "breakdown_code",
            "unit_code", "territorial_code", "reference_period",
        ).alias("indicator_id"),
        F.coalesce("_ind_label", "indicator_code").alias("indicator_name"),
        F.lit(CONTEXT_DIMENSION).alias("dimension"),
        F.when(code.startswith("EU") | code.startswith("EA"), F.lit("european_aggregate"))
        .otherwise(F.lit("country"))
        .alias("territorial_level"),
        "territorial_code",
        F.coalesce("_geo_label", "territorial_code").alias("territorial_name"),
        "reference_period",
        F.col("value").cast("double").alias("value"),
        F.coalesce("_unit_label", "unit_code").alias("unit"),
        F.lit(1).cast("bigint").alias("observation_count"),
        F.lit(CUBE_SOURCE_ID).alias("source_id"),
        source_url.alias("source_url"),
        F.lit(CONTEXT_METHODOLOGY).alias("methodology"),
        "indicator_code",
        F.lit("ind_type").alias("breakdown_name"),
        F.coalesce("_brk_label", "breakdown_code").alias("breakdown_value"),
        "breakdown_code",
        "unit_code",
        "status",
    )


def all_indicators(registry: DataFrame, context: DataFrame | None) -> DataFrame:
    """Union by name of registry and context indicators, always the 19
    indicator columns, duplicates kept."""
    out = schemas.conform(registry, schemas.INDICATORS)
    if context is not None:
        out = out.unionByName(schemas.conform(context, schemas.INDICATORS))
    return out


def select_series(context: DataFrame) -> DataFrame:
    """One comparable context series, narrowed step by step, each step only
    when some remaining row satisfies it: the preferred indicator (else the
    smallest indicator code), a total breakdown, a percentage unit.

    All three "if any" decisions come from one aggregate per indicator code
    (a few rows), evaluated once as a scalar subquery; the rows are then
    filtered in a single pass.
    """
    rows = context.where(F.col("source_id") == CUBE_SOURCE_ID)
    code = F.col("indicator_code")
    preferred = F.upper(code) == PREFERRED_INDICATOR
    total = F.coalesce(F.upper("breakdown_code").isin(*TOTAL_BREAKDOWNS), F.lit(False))
    percent = F.coalesce(F.upper("unit_code").startswith(PERCENT_UNIT_PREFIX), F.lit(False))
    per_code = rows.groupBy("indicator_code").agg(
        F.count_if(total).alias("n_total"),
        F.count_if(total & percent).alias("n_total_percent"),
        F.count_if(percent).alias("n_percent"),
    )
    everything = Window.partitionBy()
    per_code = per_code.select(
        "*",
        F.max(preferred.cast("int")).over(everything).alias("has_preferred"),
        F.min(code).over(everything).alias("smallest"),
    )
    chosen = F.when(F.col("has_preferred") == 1, preferred).otherwise(code == F.col("smallest"))
    decision = per_code.where(chosen).agg(
        F.struct(
            F.max("has_preferred").alias("has_preferred"),
            F.max("smallest").alias("smallest"),
            (F.sum("n_total") > 0).alias("use_total"),
            F.sum("n_total_percent").alias("n_total_percent"),
            F.sum("n_percent").alias("n_percent"),
        )
    ).scalar()
    use_percent = F.when(
        decision["use_total"], decision["n_total_percent"] > 0
    ).otherwise(decision["n_percent"] > 0)
    in_series = F.when(decision["has_preferred"] == 1, preferred).otherwise(
        code == decision["smallest"]
    )
    keep = in_series & (~decision["use_total"] | total) & (~use_percent | percent)
    return rows.where(F.coalesce(keep, F.lit(False))).select(
        "doc_id", "cell", "indicator_id", "indicator_code", "breakdown_code", "unit_code",
        "territorial_code", "reference_period", "value",
    )


def series_pivot(series: DataFrame) -> DataFrame:
    """Year-by-territory values of a series in long form: one value per
    (year, territory), from the row with the smallest breakdown, unit,
    indicator id, document and cell."""
    years = series.where(
        F.col("reference_period").rlike(r"^[+-]?\d+\z") & F.col("value").isNotNull()
    ).withColumn("period", F.col("reference_period").try_cast("int")).where(
        F.col("period").isNotNull()
    )
    order = F.struct("breakdown_code", "unit_code", "indicator_id", "doc_id", "cell")
    return years.groupBy("period", "territorial_code").agg(
        F.min_by("value", order).alias("value")
    )


def value_quantiles(context: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per indicator and unit: exact observation count and approximate
    median and 90th percentile (relative rank error about 1/accuracy)."""
    return context.groupBy("indicator_code", "unit_code").agg(
        F.count("value").alias("observations"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "indicator_code", "unit_code", "observations",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
    )
