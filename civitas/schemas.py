"""Published table contracts: column names, types and keys."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


S, D, L, B, T = StringType(), DoubleType(), LongType(), BooleanType(), TimestampType()

# Raw registry columns the cleaning needs, and the rename from the landed
# (snake-cased) workbook headers to the authorities vocabulary.
RAW_REGISTRY_REQUIRED = [
    "codice_ipa",
    "denominazione_ente",
    "tipologia",
    "codice_comune_istat",
    "sito_istituzionale",
]
REGISTRY_RENAMES = {
    "codice_ipa": "authority_code",
    "denominazione_ente": "authority_name_original",
    "tipologia": "authority_type_original",
    "codice_comune_istat": "municipality_code",
    "sito_istituzionale": "website",
    "codice_fiscale_ente": "tax_code",
    "codice_categoria": "category_code",
    "codice_natura": "legal_nature_code",
    "codice_ateco": "ateco_code",
    "ente_in_liquidazione": "in_liquidation",
    "codice_istat": "istat_authority_code",
    "acronimo": "acronym",
    "codice_catastale_comune": "cadastral_code",
    "cap": "postal_code",
    "indirizzo": "address",
    "data_aggiornamento": "source_updated_at",
    "codice_miur": "miur_code",
}
MAIL_SLOTS = 5

AUTHORITY_REQUIRED = [
    "authority_id",
    "authority_code",
    "authority_name_original",
    "authority_name_standardized",
    "authority_type",
    "territorial_level",
    "region_code",
    "province_code",
    "municipality_code",
    "website",
    "digital_address",
    "source_id",
    "source_url",
    "retrieved_at",
]
AUTHORITIES = _struct(
    [
        ("drop_file", S), ("row_no", L), ("authority_id", S), ("authority_code", S),
        ("authority_name_original", S), ("authority_name_standardized", S),
        ("authority_type", S), ("authority_type_original", S), ("tax_code", S),
        ("territorial_level", S), ("region_code", S), ("province_code", S),
        ("municipality_code", S), ("website", S), ("digital_address", S),
        ("source_updated_at", S), ("source_id", S), ("source_url", S),
        ("retrieved_at", T),
    ]
)
CURRENT_AUTHORITIES = _struct(
    [(f.name, f.dataType) for f in AUTHORITIES.fields]
    + [("first_seen_at", T), ("drop_count", L)]
)

PROCEDURE_COLUMNS = [
    "procedure_id", "procedure_name_original", "procedure_name_standardized",
    "procedure_type", "life_event", "economic_sector", "competent_authority",
    "authority_code", "territorial_level", "territorial_code", "legal_basis",
    "submission_channel", "statutory_deadline_days", "deadline_day_type",
    "silence_assent", "fee_eur", "digital_submission", "end_to_end_digital",
    "physical_presence_required", "source_id", "source_url", "retrieved_at",
]
PROCEDURES = _struct([(c, S) for c in PROCEDURE_COLUMNS])

ACT_COLUMNS = [
    "act_id", "source_id", "act_type", "act_number", "act_year", "title",
    "issuing_authority", "publication_date", "effective_date", "repeal_date",
    "status", "territorial_scope", "official_identifier", "source_url",
    "retrieved_at", "content_hash",
]
LEGAL_ACTS = _struct([(c, T if c == "retrieved_at" else S) for c in ACT_COLUMNS])

PROVISION_COLUMNS = [
    "provision_id", "act_id", "article", "paragraph", "letter", "heading",
    "provision_text", "valid_from", "valid_to", "source_url", "retrieved_at",
]
LEGAL_PROVISIONS = _struct([(c, T if c == "retrieved_at" else S) for c in PROVISION_COLUMNS])

CUBE_DIMENSIONS = ["indic_is", "ind_type", "unit", "geo", "time"]
CUBE_LONG = _struct(
    [("doc_id", L), ("cell", L)]
    + [x for d in CUBE_DIMENSIONS for x in ((d, S), (d + "_label", S))]
    + [("value", D), ("status", S)]
)

INDICATOR_REQUIRED = [
    "indicator_id", "indicator_name", "dimension", "territorial_level",
    "territorial_code", "territorial_name", "reference_period", "value", "unit",
    "observation_count", "source_id", "source_url", "methodology",
]
INDICATORS = _struct(
    [
        ("indicator_id", S), ("indicator_name", S), ("dimension", S),
        ("territorial_level", S), ("territorial_code", S), ("territorial_name", S),
        ("reference_period", S), ("value", D), ("unit", S), ("observation_count", L),
        ("source_id", S), ("source_url", S), ("methodology", S),
        ("indicator_code", S), ("breakdown_name", S), ("breakdown_value", S),
        ("breakdown_code", S), ("unit_code", S), ("status", S),
    ]
)

COMPARISON_REQUIRED = [
    "indicator_name", "territorial_level", "territorial_code", "territorial_name",
    "reference_period", "value", "unit", "observation_count", "coverage_rate",
    "source_count", "quality_flag",
]
COMPARISONS = _struct(
    [
        ("indicator_name", S), ("territorial_level", S), ("territorial_code", S),
        ("territorial_name", S), ("reference_period", S), ("value", D), ("unit", S),
        ("observation_count", L), ("coverage_rate", D), ("source_count", L),
        ("quality_flag", S), ("source_id", S), ("source_url", S),
    ]
)

INVENTORY_COLUMNS = [
    "source_id", "source_name", "institution", "source_category",
    "geographical_coverage", "time_coverage_start", "time_coverage_end",
    "update_frequency", "access_method", "file_format", "official_url",
    "automated_download", "authentication_required", "license",
    "last_successful_update", "status", "coverage_notes", "limitations",
]
ALLOWED_SOURCE_STATUSES = (
    "active",
    "partially_available",
    "manual_only",
    "temporarily_unavailable",
    "not_implemented",
    "excluded",
)

QUALITY_REPORT = _struct(
    [
        ("check_name", S), ("dataset_name", S), ("check_status", S),
        ("affected_rows", L), ("total_rows", L), ("affected_share", D),
        ("severity", S), ("description", S), ("generated_at", S),
    ]
)

# Key columns checked for duplicates per published table.
TABLE_KEYS = {
    "authorities": ["authority_id"],
    "bureaucracy_indicators": ["indicator_id"],
    "territorial_comparisons": ["indicator_name", "territorial_code", "reference_period"],
    "source_inventory": ["source_id"],
}
# Write order of published tables.
SORT_KEYS = {
    "authorities": ["territorial_level", "authority_type", "authority_name_standardized"],
    "administrative_procedures": ["procedure_id"],
    "legal_acts": ["publication_date", "act_id"],
    "legal_provisions": ["act_id", "article", "paragraph", "letter"],
    "eurostat_egovernment_long": ["indic_is", "ind_type", "unit", "geo", "time"],
    "bureaucracy_indicators": [
        "dimension", "indicator_code", "territorial_code", "reference_period", "breakdown_code",
    ],
    "territorial_comparisons": ["indicator_name", "territorial_code", "reference_period"],
    "source_inventory": ["source_category", "source_id"],
    "data_quality_report": ["severity", "dataset_name", "check_name"],
}


def conform(df, schema: StructType):
    """Select ``schema``'s columns in order, casting present ones and filling
    absent ones with typed nulls; other columns are dropped."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
