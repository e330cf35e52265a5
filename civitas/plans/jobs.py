"""Jobs over a landing folder.

Each function takes a ``SparkSession`` and the folder that holds the landed
Parquet tables (``registry_rows``, ``act_rows``, ``provision_rows``,
``cube_docs``, ``file_manifests``, ``procedure_rows``, ``source_catalog``,
``region_names``) and returns a lazy ``DataFrame`` over the whole tables.
Jobs that publish tables write under ``out_dir``, by default a fresh folder
of the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas import schemas
from civitas.functions import (
    normalize_code,
    normalize_text,
    parse_dayfirst_date,
    stable_id,
    standardize_name,
    territorial_level as level_of,
)
from civitas.functions.parsing import locale_number_valid, parse_locale_number
from civitas.operators import catalog as cat
from civitas.operators import history as hist
from civitas.operators import indicators as ind
from civitas.operators import legal, linkage, quality, reports
from civitas.operators import registry as reg
from civitas.operators import revisions, timeline
from civitas.operators import territory as ter
from civitas.operators.procedures import clean_procedures, conform_procedures, regional_procedures
from civitas.plans import refresh
from civitas.session import cut_lineage, work_dir
from civitas.sources import cubes
from civitas.sources.landed import landed_path, read_landed, table_scan as scan_table

LANDED_TABLES = (
    "registry_rows",
    "act_rows",
    "provision_rows",
    "cube_docs",
    "file_manifests",
    "procedure_rows",
    "source_catalog",
    "region_names",
)
# Column contracts of the landed tables.
LANDED_CONTRACTS = {
    "registry_rows": schemas.RAW_REGISTRY_REQUIRED,
    "act_rows": schemas.ACT_COLUMNS,
    "provision_rows": schemas.PROVISION_COLUMNS,
    "procedure_rows": schemas.PROCEDURE_COLUMNS,
    "source_catalog": schemas.INVENTORY_COLUMNS,
}
# Landed tables and their keys for the duplicate-key check.
LANDED_KEYS = {
    "registry_rows": ["drop_file", "row_no"],
    "act_rows": ["act_id"],
    "provision_rows": ["provision_id"],
    "procedure_rows": ["procedure_id"],
    "cube_docs": ["doc_id"],
}


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, name)


def _optional(spark: SparkSession, landed_dir: str, table: str) -> DataFrame | None:
    try:
        df = read_landed(spark, landed_dir, table)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


# ---------------------------------------------------------------- inputs


def authorities(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Cleaned authorities of every landed registry row."""
    return reg.clean_registry(
        read_landed(spark, landed_dir, "registry_rows"),
        read_landed(spark, landed_dir, "source_catalog"),
    )


def authorities_with_extract(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Cleaned authorities plus the drop's extract time."""
    return reg.clean_registry_columns(
        read_landed(spark, landed_dir, "registry_rows"),
        read_landed(spark, landed_dir, "source_catalog"),
    )


def regions(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "region_names")


def observations(spark: SparkSession, landed_dir: str) -> DataFrame:
    return cubes.cube_observations(read_landed(spark, landed_dir, "cube_docs"))


def context(spark: SparkSession, landed_dir: str) -> DataFrame:
    catalog = read_landed(spark, landed_dir, "source_catalog")
    return ind.context_indicators(
        observations(spark, landed_dir), reg.catalog_url(catalog, ind.CUBE_SOURCE_ID)
    )


def current(spark: SparkSession, landed_dir: str) -> DataFrame:
    return hist.current_authorities(authorities_with_extract(spark, landed_dir))


# ---------------------------------------------------------------- registry


def clean_registry(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every raw registry row cleaned and identified, none dropped or merged."""
    return authorities(spark, landed_dir)


def normalize_headers(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each landed registry header, its snake-case form and its name in the
    authorities vocabulary (reads the schema only)."""
    cols = read_landed(spark, landed_dir, "registry_rows").columns
    return spark.createDataFrame(
        reg.header_mapping(cols), "position bigint, header string, normalized string, renamed string"
    )


def _distinct_raw(spark: SparkSession, landed_dir: str, column: str) -> DataFrame:
    rows = read_landed(spark, landed_dir, "registry_rows")
    return rows.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()


def normalize_text_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct body names and their canonical text form."""
    return _distinct_raw(spark, landed_dir, "denominazione_ente").select(
        "raw", normalize_text("raw").alias("normalized")
    )


def standardize_name_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct body names and their upper-case matching form."""
    return _distinct_raw(spark, landed_dir, "denominazione_ente").select(
        "raw", standardize_name("raw").alias("standardized")
    )


def normalize_code_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct raw municipality codes and their six-character form."""
    return _distinct_raw(spark, landed_dir, "codice_comune_istat").select(
        "raw", normalize_code("raw", reg.MUNICIPALITY_WIDTH).alias("code")
    )


def territory_codes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct raw municipality codes with municipality, province and
    region codes and whether the region is listed."""
    raw = _distinct_raw(spark, landed_dir, "codice_comune_istat")
    codes = raw.select("raw", normalize_code("raw", reg.MUNICIPALITY_WIDTH).alias("municipality_code"))
    codes = codes.select(
        "raw", "municipality_code",
        F.substring("municipality_code", 1, 3).alias("province_code"),
        F.substring("municipality_code", 1, 2).alias("region_code"),
    )
    lookup = regions(spark, landed_dir).select("region_code", F.lit(True).alias("_valid"))
    return codes.join(F.broadcast(lookup), "region_code", "left").select(
        "raw", "municipality_code", "province_code", "region_code",
        F.coalesce("_valid", F.lit(False)).alias("region_valid"),
    )


def territorial_level(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct (type, name) pairs and their administrative level."""
    rows = read_landed(spark, landed_dir, "registry_rows")
    pairs = rows.select("tipologia", "denominazione_ente").distinct()
    return pairs.select(
        "tipologia", "denominazione_ente",
        level_of("tipologia", "denominazione_ente").alias("territorial_level"),
    )


def digital_address(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Certified digital address of each registry row."""
    return authorities(spark, landed_dir).select("drop_file", "row_no", "digital_address").distinct()


def stable_id_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct (code, standardised name) pairs and their authority id."""
    pairs = authorities(spark, landed_dir).select(
        "authority_code", "authority_name_standardized"
    ).distinct()
    return pairs.select(
        "authority_code", "authority_name_standardized",
        stable_id("authority", "authority_code", "authority_name_standardized").alias("authority_id"),
    )


def stamp_provenance(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Source id, source URL and manifest landing time of each registry row."""
    return cat.stamp_provenance(
        read_landed(spark, landed_dir, "registry_rows"),
        read_landed(spark, landed_dir, "file_manifests"),
        read_landed(spark, landed_dir, "source_catalog"),
    )


def region_lookup(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Registry rows in a listed region, with the region's name."""
    return reg.region_lookup(authorities(spark, landed_dir), regions(spark, landed_dir)).select(
        "drop_file", "row_no", "authority_code", "region_code", "region_name"
    )


def registry_validate(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of rule-breaking registry rows with all their reasons,
    written under ``out_dir``."""
    out = _out(spark, "registry_validate", out_dir)
    bad = reports.registry_validate(authorities(spark, landed_dir), regions(spark, landed_dir))
    bad.write.mode("overwrite").parquet(f"{out}/registry_quarantine.parquet")
    return spark.read.parquet(f"{out}/registry_quarantine.parquet")


def duplicate_mask(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Whether each row's authority code occurs in more than one row."""
    return reports.duplicate_mask(authorities(spark, landed_dir))


def registry_refresh(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the cleaned authorities as Parquet and CSV."""
    return refresh.registry_refresh(
        spark,
        read_landed(spark, landed_dir, "registry_rows"),
        read_landed(spark, landed_dir, "source_catalog"),
        _out(spark, "registry_refresh", out_dir),
    )


def registry_upsert(spark: SparkSession, landed_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every landed drop into the current authorities table under
    ``state_dir`` (one row per authority code, newest extract winning);
    rows without a code go to the quarantine.  Running it again on the same
    drops leaves the table unchanged."""
    from civitas.streaming.state import committed_versions, upsert_authorities

    state = _out(spark, "registry_upsert", state_dir)
    batch = max(committed_versions(spark, f"{state}/current"), default=-1) + 1
    return upsert_authorities(spark, authorities_with_extract(spark, landed_dir), state, batch)


def registry_history(spark: SparkSession, landed_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the landed drops into the history kept under ``state_dir`` and
    return the dated versions.  The state holds one observation per drop and
    code, so merging a late drop splits or closes versions exactly; merging
    the same drops again changes nothing."""
    from civitas.streaming import state

    root = _out(spark, "registry_history", state_dir)
    observations_dir = f"{root}/observations"
    known = state.committed_versions(spark, observations_dir)
    previous = state.read_latest(spark, observations_dir)
    clean = authorities_with_extract(spark, landed_dir)
    merged = (
        hist.drop_observations(clean)
        if previous is None
        else hist.merge_history(previous, clean)
    )
    version = (known[-1] + 1) if known else 0
    state.overwrite_version(merged, observations_dir, version)
    history_path = f"{root}/history/v={version:012d}"
    refresh.write_sorted(
        hist.versions(spark.read.parquet(state.version_path(observations_dir, version))),
        history_path, ["authority_code", "valid_from"],
    )
    return spark.read.parquet(history_path)


def registry_drift(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per drop: bodies added, changed and unchanged against earlier drops."""
    return hist.registry_drift(authorities_with_extract(spark, landed_dir))


def late_drop_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Drops that landed after a later-extracted drop, and by how much."""
    return hist.late_drops(read_landed(spark, landed_dir, "registry_rows"))


def regional_trend(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Month by month, each region's bodies and their digital-address share."""
    return timeline.regional_trend(registry_history(spark, landed_dir), regions(spark, landed_dir))


def body_link_groups(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Authority codes linked by a shared tax code or digital address."""
    return linkage.body_link_groups(authorities(spark, landed_dir))


def authorities_region_export(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current authorities exported as one folder per region code."""
    return refresh.export_by_region(
        spark, current(spark, landed_dir), _out(spark, "authorities_region_export", out_dir)
    )


# ------------------------------------------------------ regional measures


def reference_period(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The registry's reference day."""
    return ter.reference_period(authorities(spark, landed_dir))


def territorial_coverage(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Share of registry rows located in a listed region."""
    return ter.territorial_coverage(authorities(spark, landed_dir), regions(spark, landed_dir))


def regional_comparisons(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per listed region: bodies, website share, digital-address share, with
    table-wide coverage and a sample-size flag."""
    return ter.regional_comparisons(authorities(spark, landed_dir), regions(spark, landed_dir))


def regional_comparisons_current(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The regional comparison over the current registry (one row per body)."""
    return ter.regional_comparisons(current(spark, landed_dir), regions(spark, landed_dir))


def comparison_refresh(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish authorities, then territorial comparisons read from them."""
    out = _out(spark, "comparison_refresh", out_dir)
    registry_refresh(spark, landed_dir, out)
    return refresh.comparison_refresh(spark, f"{out}/authorities.parquet", regions(spark, landed_dir), out)


def sufficiency_flag(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per drop: located rows, coverage and whether they support regional
    statistics."""
    return ter.drop_sufficiency(authorities(spark, landed_dir), regions(spark, landed_dir))


def safe_share(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per body type: digital addresses over websites, null when undefined."""
    return ter.digital_share_by_type(authorities(spark, landed_dir))


def municipal_comparisons(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per municipality: rows and website / digital-address shares."""
    return ter.municipal_comparisons(authorities(spark, landed_dir))


def approx_bodies_by_region(spark: SparkSession, landed_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bodies per listed region (HyperLogLog++, one
    pass, relative standard deviation ``rsd``)."""
    located = reg.region_lookup(
        authorities(spark, landed_dir).where(F.col("authority_code").isNotNull()),
        regions(spark, landed_dir),
    )
    return located.groupBy("region_code").agg(
        F.approx_count_distinct("authority_code", rsd).cast("double").alias("distinct_bodies")
    )


def approx_top_municipalities(
    spark: SparkSession, landed_dir: str, share: float = 0.0075
) -> DataFrame:
    """Municipality codes holding at least ``share`` of the located rows.

    One pass: counts per code are combined map-side (a code holding a tenth
    of all rows collapses to one partial count per task), and the total comes
    from a sum over the per-code counts.  Counts are exact, so every code
    at or above 1% is reported and none below 0.5% with the default share.
    """
    counts = (
        authorities(spark, landed_dir)
        .where(F.col("municipality_code").isNotNull())
        .groupBy("municipality_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * share).select(
        "municipality_code", F.col("_n").cast("double").alias("est_rows")
    )


def top_types(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The fifteen most frequent body types."""
    return reports.top_types(authorities(spark, landed_dir))


def top_level_types(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The thirty largest (level, type) groups."""
    return reports.top_level_types(authorities(spark, landed_dir))


def regional_ranking(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Regions ranked by digital-address percentage."""
    return reports.regional_ranking(regional_comparisons(spark, landed_dir))


def preview(spark: SparkSession, landed_dir: str) -> DataFrame:
    """First twenty comparison rows in publication order."""
    return reports.preview(regional_comparisons(spark, landed_dir))


def missingness_profile(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Missing shares of website, digital address and municipality code."""
    return reports.missingness_profile(authorities(spark, landed_dir))


def coverage_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One line per region: name, bodies, coverage, quality flag."""
    return reports.coverage_summary(regional_comparisons(spark, landed_dir))


# ------------------------------------------------------------ indicators


def registry_indicators(spark: SparkSession, landed_dir: str) -> DataFrame:
    """National registry indicators, total and per body type."""
    return ind.registry_indicators(authorities(spark, landed_dir))


def context_indicators(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One context indicator row per numeric cube observation."""
    return context(spark, landed_dir)


def all_indicators(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Registry and context indicators in one 19-column table."""
    return ind.all_indicators(
        ind.registry_indicators(authorities(spark, landed_dir)),
        context(spark, landed_dir).drop("doc_id", "cell"),
    )


def indicator_refresh(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish authorities and cube observations, then the indicators."""
    out = _out(spark, "indicator_refresh", out_dir)
    registry_refresh(spark, landed_dir, out)
    docs = _optional(spark, landed_dir, "cube_docs")
    obs = refresh.cube_ingest(spark, docs, out)
    return refresh.indicator_refresh(
        spark, f"{out}/authorities.parquet", obs, read_landed(spark, landed_dir, "source_catalog"), out
    )


def indicator_revisions(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed cubes into the kept table of current context values."""
    releases = revisions.releases(context(spark, landed_dir), read_landed(spark, landed_dir, "cube_docs"))
    return revisions.merge_releases(spark, releases, _out(spark, "indicator_revisions", out_dir))


def select_series(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The comparable context series to chart."""
    return ind.select_series(context(spark, landed_dir))


def series_pivot(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Year-by-territory values of the selected series (long form)."""
    return ind.series_pivot(ind.select_series(context(spark, landed_dir)))


def approx_value_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per indicator and unit."""
    return ind.value_quantiles(context(spark, landed_dir))


# ------------------------------------------------------------------ cubes


def cube_validate(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Validity and first error of every cube document."""
    return cubes.cube_validate(read_landed(spark, landed_dir, "cube_docs"))


def cube_to_long(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every cell of every valid cube, null cells kept."""
    return cubes.cube_to_long(read_landed(spark, landed_dir, "cube_docs"))


def cube_observations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Cube cells holding a numeric value."""
    return observations(spark, landed_dir)


def cube_labels(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Label of every category code of every dimension."""
    return cubes.cube_labels(read_landed(spark, landed_dir, "cube_docs"))


def cube_catalog(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Title, source, update date and fill of every valid cube document."""
    return cubes.cube_catalog(read_landed(spark, landed_dir, "cube_docs"))


def cube_ingest(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land cube documents as the long observations table, with quarantine."""
    return refresh.cube_ingest(
        spark, _optional(spark, landed_dir, "cube_docs"), _out(spark, "cube_ingest", out_dir)
    )


# ------------------------------------------------------------------ legal


def obligation_flags(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Obligation flags of each distinct provision."""
    return legal.obligation_flags(read_landed(spark, landed_dir, "provision_rows"))


def flag_totals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """True count of every flag over all provision rows."""
    return legal.flag_totals(read_landed(spark, landed_dir, "provision_rows"))


def provision_flags_by_act(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per act: provisions, flagged provisions and their share."""
    return legal.provision_flags_by_act(
        read_landed(spark, landed_dir, "provision_rows"), read_landed(spark, landed_dir, "act_rows")
    )


def legal_refresh(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish legal acts and flagged provisions."""
    return refresh.legal_refresh(
        spark,
        _optional(spark, landed_dir, "act_rows"),
        _optional(spark, landed_dir, "provision_rows"),
        _out(spark, "legal_refresh", out_dir),
    )


def sorted_sink(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the acts sorted by publication date and id, nulls last,
    overwriting the target, and read them back."""
    out = _out(spark, "sorted_sink", out_dir)
    refresh.write_sorted(read_landed(spark, landed_dir, "act_rows"), f"{out}/legal_acts.parquet",
                         schemas.SORT_KEYS["legal_acts"])
    return spark.read.parquet(f"{out}/legal_acts.parquet")


def table_scan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The acts read back with their declared schema."""
    return scan_table(spark, landed_path(landed_dir, "act_rows"), schemas.LEGAL_ACTS)


# ------------------------------------------------------------- procedures


def procedure_regional_comparisons(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Deadlines, fees and online completion per region and type of procedure."""
    return regional_procedures(read_landed(spark, landed_dir, "procedure_rows"), regions(spark, landed_dir))


def procedure_linkage(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the procedures linked to the current registry and to the law."""
    procedures, acts, provisions = (read_landed(spark, landed_dir, t) for t in ("procedure_rows", "act_rows", "provision_rows"))
    out = _out(spark, "procedure_linkage", out_dir)
    return refresh.link_procedures(spark, procedures, current(spark, landed_dir), acts, provisions, out)


def conform_schema(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Procedures in their fixed 22-column text schema."""
    return conform_procedures(spark, _optional(spark, landed_dir, "procedure_rows"))


def repeated_obligations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Obligations repeated word for word in several acts."""
    return legal.repeated_obligations(read_landed(spark, landed_dir, "provision_rows"))


def legal_change_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per act and year: provisions started, ended and in force."""
    return timeline.legal_change_history(read_landed(spark, landed_dir, "provision_rows"))


def procedure_clean(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed, deduplicated procedures."""
    return clean_procedures(read_landed(spark, landed_dir, "procedure_rows"))


def parse_locale_number_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct fee texts read as numbers, with a validity flag."""
    fees = read_landed(spark, landed_dir, "procedure_rows").select(F.col("fee_eur").alias("raw"))
    fees = fees.where(F.col("raw").isNotNull()).distinct()
    return fees.select(
        "raw", parse_locale_number("raw").alias("value"), locale_number_valid("raw").alias("valid")
    )


def parse_dayfirst_date_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct registry update dates read as UTC timestamps."""
    return _distinct_raw(spark, landed_dir, "data_aggiornamento").select(
        "raw", parse_dayfirst_date("raw").alias("parsed")
    )


# --------------------------------------------------- catalog and manifests


def manifest_scan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Manifest rows with UTC landing and check times."""
    return cat.manifest_scan(read_landed(spark, landed_dir, "file_manifests"))


def source_inventory(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The catalog with each source's last successful update."""
    return cat.source_inventory(
        read_landed(spark, landed_dir, "source_catalog"), read_landed(spark, landed_dir, "file_manifests")
    )


def invalid_statuses(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Catalog statuses outside the allowed list."""
    return cat.invalid_statuses(read_landed(spark, landed_dir, "source_catalog"))


def source_inventory_refresh(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the source inventory, refusing invalid statuses."""
    return refresh.source_inventory_refresh(
        spark,
        read_landed(spark, landed_dir, "source_catalog"),
        read_landed(spark, landed_dir, "file_manifests"),
        _out(spark, "source_inventory_refresh", out_dir),
    )


def pending_sources(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Legislation sources without automated download."""
    return cat.pending_sources(read_landed(spark, landed_dir, "source_catalog"))


def source_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Sources per category and status."""
    return cat.source_summary(read_landed(spark, landed_dir, "source_catalog"))


def landing_reconciliation(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Downloads set against the data that landed, by path."""
    tables = (read_landed(spark, landed_dir, t) for t in ("file_manifests", "registry_rows", "cube_docs"))
    return cat.landing_reconciliation(*tables)


def file_freshness(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Whether each landed path has a recent enough good copy."""
    return cat.file_freshness(read_landed(spark, landed_dir, "file_manifests"))


def file_manifest(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Provenance rows (SHA-256, size, modification time) of every file in
    the landing folder."""
    return cat.file_manifest(spark, landed_dir)


# ---------------------------------------------------------------- quality


def require_columns(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Presence of every contract column of each landed table (schemas only)."""
    rows = []
    for table, required in LANDED_CONTRACTS.items():
        cols = read_landed(spark, landed_dir, table).columns
        rows.extend(quality.required_columns_listing(cols, table, required))
    return spark.createDataFrame(
        rows, "dataset_name string, column_name string, position bigint, present boolean"
    )


def check_required_columns(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One report row per landed table on its contract columns."""
    parts = [
        quality.required_columns_check(spark, read_landed(spark, landed_dir, t).columns, t, req)
        for t, req in LANDED_CONTRACTS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_duplicate_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows sharing their key with another row, per landed table."""
    parts = [
        quality.duplicate_keys_check(read_landed(spark, landed_dir, t), t, keys)
        for t, keys in LANDED_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_missing_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Missing shares of key authority fields, warning above one in five."""
    return quality.table_checks(
        authorities(spark, landed_dir),
        "authorities",
        missing=["authority_code", "authority_type", "municipality_code", "website",
                 "digital_address", "source_url"],
    )


def check_numeric_range(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Out-of-bounds numbers: procedure deadlines (0-365 days), cube values
    (at least 0) and manifest content lengths (at least 0)."""
    return (
        quality.table_checks(
            read_landed(spark, landed_dir, "procedure_rows"), "procedure_rows",
            ranges=[quality.RangeRule("statutory_deadline_days", 0, 365)],
        )
        .unionByName(
            quality.table_checks(
                observations(spark, landed_dir), "cube_observations",
                ranges=[quality.RangeRule("value", minimum=0)],
            )
        )
        .unionByName(
            quality.table_checks(
                read_landed(spark, landed_dir, "file_manifests"), "file_manifests",
                ranges=[quality.RangeRule("content_length", minimum=0)],
            )
        )
    )


def check_allowed_values(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Catalogued sources whose status is missing or not allowed."""
    return quality.table_checks(
        read_landed(spark, landed_dir, "source_catalog"),
        "source_inventory",
        allowed=[quality.AllowedRule("status", schemas.ALLOWED_SOURCE_STATUSES, "valid_source_status")],
    )


def check_dataset_exists(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Existence and row count of every expected landed dataset."""
    expected = list(LANDED_TABLES) + ["administrative_procedures"]
    return quality.dataset_exists_check(
        spark, {name: _optional(spark, landed_dir, name) for name in expected}
    )


def quality_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The standard 20-check audit of the four published tables, computed
    from the landed inputs.  The authorities are cleaned once and
    checkpointed to the shared folder; indicators and comparisons are derived
    from that copy."""
    auth = cut_lineage(authorities(spark, landed_dir))
    return quality.quality_report(
        spark,
        source_inventory(spark, landed_dir),
        auth,
        ind.all_indicators(ind.registry_indicators(auth), context(spark, landed_dir).drop("doc_id", "cell")),
        ter.regional_comparisons(auth, regions(spark, landed_dir)),
    )


def failed_checks(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Quality report rows that are not passing."""
    return quality.failed_checks(quality_report(spark, landed_dir))


def registry_quality_by_drop(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Missing-value and duplicate checks of each registry drop."""
    return quality.quality_by_drop(authorities(spark, landed_dir), read_landed(spark, landed_dir, "registry_rows"))


def quality_audit(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the four audited tables, then audit the written tables and
    write the report.  The inventory is published here without the status
    gate, because reporting invalid statuses is the audit's job."""
    out = _out(spark, "quality_audit", out_dir)
    registry_refresh(spark, landed_dir, out)
    auth = f"{out}/authorities.parquet"
    catalog = read_landed(spark, landed_dir, "source_catalog")
    refresh.indicator_refresh(spark, auth, observations(spark, landed_dir), catalog, out)
    refresh.comparison_refresh(spark, auth, regions(spark, landed_dir), out)
    inventory = refresh.audited_inventory(spark, source_inventory(spark, landed_dir), out)
    return refresh.quality_audit(spark, out, out, inventory)


def full_refresh(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every published table and report what was written."""
    tables = {t: _optional(spark, landed_dir, t) for t in LANDED_TABLES}
    return refresh.full_refresh(
        spark,
        tables["registry_rows"], tables["act_rows"], tables["provision_rows"], tables["cube_docs"],
        tables["file_manifests"], tables["procedure_rows"],
        read_landed(spark, landed_dir, "source_catalog"),
        regions(spark, landed_dir),
        _out(spark, "full_refresh", out_dir),
    )
