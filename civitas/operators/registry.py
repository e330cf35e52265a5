"""Registry cleaning: raw workbook rows to the authorities schema.

Everything here is a narrow projection (no shuffle), so it pipelines with the
scan and with whatever aggregation follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civitas import schemas
from civitas.functions import digital_address, normalize_header, normalize_text, stable_id
from civitas.functions.classify import level_of_text, level_text
from civitas.functions.text import standardize_text, strip_code, zero_fill

REGISTRY_SOURCE_ID = "ipa_registry"
MUNICIPALITY_WIDTH = 6


class MissingColumnsError(ValueError):
    """A table lacks columns its contract requires."""

    def __init__(self, dataset: str, missing: list[str]):
        super().__init__(f"{dataset}: missing required columns {missing}")
        self.dataset = dataset
        self.missing = missing


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required columns absent from ``df``, in contract order (no job runs)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str], dataset: str) -> DataFrame:
    """Gate: raise ``MissingColumnsError`` when a required column is absent."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(dataset, missing)
    return df


def header_mapping(columns: list[str]) -> list[tuple[int, str, str, str]]:
    """(position, header, normalized, renamed) for each landed header."""
    out = []
    for i, header in enumerate(columns, start=1):
        norm = normalize_header(header)
        out.append((i, header, norm, schemas.REGISTRY_RENAMES.get(norm, norm)))
    return out


def normalize_registry_headers(df: DataFrame) -> DataFrame:
    """Snake-case every header (so ``Codice_IPA`` becomes ``codice_ipa``)."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def catalog_url(catalog: DataFrame, source_id: str) -> Column:
    """The catalog ``official_url`` of one source as a scalar subquery: it is
    evaluated once, not joined to every row."""
    return (
        catalog.where(F.col("source_id") == source_id)
        .agg(F.max("official_url"))
        .scalar()
    )


def _opt(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def clean_registry_columns(
    raw: DataFrame,
    catalog: DataFrame,
    source_id: str = REGISTRY_SOURCE_ID,
    municipality_width: int = MUNICIPALITY_WIDTH,
) -> DataFrame:
    """The authorities columns plus ``extracted_at`` (when landed), one output
    row per input row.  Fails when one of the five required raw columns is
    absent.

    The cleaning is staged as successive projections: each text field is
    normalised once, and later stages read the normalised columns.  Catalyst
    keeps the stages apart (a costly expression used more than once is not
    inlined), so the Unicode regexes run once per field and row.  All stages
    run in the scan's tasks, with no shuffle; the first one (it holds the ICU
    call) is evaluated without code generation.
    """
    df = normalize_registry_headers(raw)
    require_columns(df, schemas.RAW_REGISTRY_REQUIRED, "registry_rows")
    slots = range(1, schemas.MAIL_SLOTS + 1)
    texts = df.select(
        _opt(df, "drop_file").alias("drop_file"),
        _opt(df, "row_no").cast("bigint").alias("row_no"),
        normalize_text("codice_ipa").alias("_code_text"),
        normalize_text("denominazione_ente").alias("authority_name_original"),
        normalize_text("tipologia").alias("authority_type"),
        F.col("tipologia").alias("authority_type_original"),
        _opt(df, "codice_fiscale_ente").alias("tax_code"),
        normalize_text("codice_comune_istat").alias("_municipality_text"),
        normalize_text("sito_istituzionale").alias("website"),
        *[normalize_text(_opt(df, f"mail{i}")).alias(f"_mail{i}") for i in slots],
        *[normalize_text(_opt(df, f"tipo_mail{i}")).alias(f"_kind{i}") for i in slots],
        _opt(df, "data_aggiornamento").alias("source_updated_at"),
        _opt(df, "retrieved_at").cast("timestamp").alias("retrieved_at"),
        _opt(df, "extracted_at").cast("timestamp").alias("extracted_at"),
    )
    derived = texts.select(
        "*",
        strip_code("_code_text").alias("authority_code"),
        standardize_text("authority_name_original").alias("authority_name_standardized"),
        level_text("authority_type", "authority_name_original").alias("_level_text"),
        strip_code("_municipality_text").alias("_municipality_stripped"),
        digital_address(
            [F.col(f"_mail{i}") for i in slots], [F.col(f"_kind{i}") for i in slots], normalized=True
        ).alias("digital_address"),
    )
    coded = derived.select(
        "*",
        zero_fill("_municipality_stripped", municipality_width).alias("municipality_code"),
        level_of_text("_level_text").alias("territorial_level"),
    )
    return coded.select(
        "drop_file",
        "row_no",
        stable_id(
            "authority", "authority_code", "authority_name_standardized"
        ).alias("authority_id"),
        "authority_code",
        "authority_name_original",
        "authority_name_standardized",
        "authority_type",
        "authority_type_original",
        "tax_code",
        "territorial_level",
        F.substring("municipality_code", 1, 2).alias("region_code"),
        F.substring("municipality_code", 1, 3).alias("province_code"),
        "municipality_code",
        "website",
        "digital_address",
        "source_updated_at",
        F.lit(source_id).alias("source_id"),
        catalog_url(catalog, source_id).alias("source_url"),
        "retrieved_at",
        "extracted_at",
    )


def rows_without_code(raw: DataFrame) -> DataFrame:
    """The raw rows that have no authority code once they are cleaned."""
    df = normalize_registry_headers(raw)
    return df.where(normalize_text("codice_ipa").isNull())


def clean_registry(
    raw: DataFrame, catalog: DataFrame, source_id: str = REGISTRY_SOURCE_ID
) -> DataFrame:
    """Clean and identify every raw registry row into the authorities schema.

    No row is dropped, merged or deduplicated: repeated deliveries stay
    repeated.  Codes keep their leading zeros, the municipality code is
    zero-filled to six characters and gives the province (first three
    characters) and region (first two).
    """
    return clean_registry_columns(raw, catalog, source_id).select(
        *[f.name for f in schemas.AUTHORITIES.fields]
    )


def region_lookup(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows located in a listed region, with the region's name attached."""
    lookup = regions.select("region_code", "region_name")
    return authorities.join(F.broadcast(lookup), "region_code", "inner")
