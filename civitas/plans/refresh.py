"""Publishing jobs: landed inputs to the published tables.

Each job validates its inputs before writing anything, writes its tables
sorted (Parquet, plus CSV where the table is published as text) and returns
the written table read back, so later steps reuse the files instead of
recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas import schemas
from civitas.operators import catalog as cat
from civitas.operators import indicators as ind, legal, quality, territory
from civitas.operators import procedures as procs
from civitas.operators.procedures import conform_procedures
from civitas.operators.registry import (
    MissingColumnsError,
    catalog_url,
    clean_registry,
    require_columns,
)
from civitas.sources import cubes

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Timestamps keep their microseconds and their UTC offset.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class InvalidStatusesError(ValueError):
    """The source inventory holds statuses outside the allowed list."""

    def __init__(self, statuses: list[str]):
        super().__init__(f"invalid source statuses: {statuses}")
        self.statuses = statuses


def sort_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending, nulls last, on the sort columns that exist (others are
    skipped).  A global sort: range-partitioned, so files come out in order."""
    present = [c for c in columns if c in df.columns]
    return df.orderBy(*[F.asc_nulls_last(c) for c in present]) if present else df


def write_sorted(
    df: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet"
) -> None:
    """Overwrite ``path`` with ``df`` sorted by ``columns`` (nulls last).
    CSV keeps blanks blank and padding as is; Parquet is the exact copy."""
    writer = sort_for_write(df, columns).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def write_sorted_copies(df: DataFrame, base: str, columns: Sequence[str]) -> DataFrame:
    """Write ``df`` sorted as ``<base>.parquet`` and ``<base>.csv`` from one
    sort, and return the Parquet copy read back.

    The sorted rows are persisted between the two writes (memory, spilling to
    disk), so the table is computed and range-sorted once; a lost partition
    is recomputed from lineage with the same range bounds.
    """
    ordered = sort_for_write(df, columns).persist()
    try:
        ordered.write.mode("overwrite").parquet(f"{base}.parquet")
        ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{base}.csv")
    finally:
        ordered.unpersist()
    return df.sparkSession.read.parquet(f"{base}.parquet")


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by ``write_sorted(..., fmt='csv')``: quoted
    empty strings stay empty, unquoted empty fields are null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", "")
        # The parser reports an unquoted empty field as the null token; a
        # token that never occurs keeps quoted "" (blank text) apart from it.
        .option("nullValue", "\u0000")
        .csv(path)
    )


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """A written Parquet table, or ``None`` when it does not exist."""
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def registry_refresh(
    spark: SparkSession, registry_rows: DataFrame, catalog: DataFrame, out_dir: str
) -> DataFrame:
    """Clean every landed registry row into ``authorities`` and write it as
    Parquet and CSV, sorted by level, type and standardised name.

    Fails before writing when a required raw column is absent or the output
    misses a required authority column.  Returns the written Parquet table.
    """
    authorities = clean_registry(registry_rows, catalog)
    require_columns(authorities, schemas.AUTHORITY_REQUIRED, "authorities")
    return write_sorted_copies(
        authorities, f"{out_dir}/authorities", schemas.SORT_KEYS["authorities"]
    )


def comparison_refresh(
    spark: SparkSession, authorities_path: str, regions: DataFrame, out_dir: str
) -> DataFrame:
    """Territorial comparisons from the written authorities table, written as
    Parquet and CSV sorted by measure, region and period."""
    authorities = read_optional(spark, authorities_path)
    if authorities is None:
        raise FileNotFoundError(authorities_path)
    require_columns(
        authorities, ["region_code", "website", "digital_address", "retrieved_at"], "authorities"
    )
    comparisons = territory.regional_comparisons(authorities, regions)
    require_columns(comparisons, schemas.COMPARISON_REQUIRED, "territorial_comparisons")
    return write_sorted_copies(
        comparisons, f"{out_dir}/territorial_comparisons", schemas.SORT_KEYS["territorial_comparisons"]
    )


def legal_refresh(
    spark: SparkSession, acts: DataFrame | None, provisions: DataFrame | None, out_dir: str
) -> DataFrame:
    """``legal_acts`` as landed and ``legal_provisions`` with obligation
    flags, both keeping their schema with zero rows.  Fails when provisions
    lack ``provision_text``.  Returns the written provisions (identity and
    flag columns)."""
    if provisions is None:
        provisions = spark.createDataFrame([], schemas.LEGAL_PROVISIONS)
    flagged = legal.flag_provisions(provisions)
    if acts is None:
        acts = spark.createDataFrame([], schemas.LEGAL_ACTS)
    acts = schemas.conform(acts, schemas.LEGAL_ACTS)
    write_sorted(acts, f"{out_dir}/legal_acts.parquet", schemas.SORT_KEYS["legal_acts"])
    write_sorted(flagged, f"{out_dir}/legal_provisions.parquet", schemas.SORT_KEYS["legal_provisions"])
    written = spark.read.parquet(f"{out_dir}/legal_provisions.parquet")
    keep = ["provision_id", "act_id", "article", "paragraph", "letter"]
    flags = [c for c in written.columns if c.startswith("candidate_")]
    return written.select(*keep, *flags)


def procedures_refresh(spark: SparkSession, procedures: DataFrame | None, out_dir: str) -> DataFrame:
    """``administrative_procedures`` in its fixed 22-column text schema."""
    table = conform_procedures(spark, procedures)
    write_sorted(table, f"{out_dir}/administrative_procedures.parquet",
                 schemas.SORT_KEYS["administrative_procedures"])
    return spark.read.parquet(f"{out_dir}/administrative_procedures.parquet")


def cube_ingest(spark: SparkSession, cube_docs: DataFrame | None, out_dir: str) -> DataFrame:
    """Land cube documents as the long observations table.

    Malformed documents go to ``cube_quarantine`` with their error; the
    observations are written sorted by indicator, breakdown, unit, territory
    and period.  A missing input writes an empty table with the schema.
    """
    if cube_docs is None:
        observations = spark.createDataFrame([], schemas.CUBE_LONG)
        quarantined = spark.createDataFrame([], "doc_id bigint, error string")
    else:
        observations = cubes.cube_observations(cube_docs)
        quarantined = cubes.quarantine(cube_docs)
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/cube_quarantine.parquet")
    write_sorted(observations, f"{out_dir}/eurostat_egovernment_long.parquet",
                 schemas.SORT_KEYS["eurostat_egovernment_long"])
    return spark.read.parquet(f"{out_dir}/eurostat_egovernment_long.parquet")


def indicator_refresh(
    spark: SparkSession,
    authorities_path: str,
    observations: DataFrame | None,
    catalog: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Registry indicators plus cube context indicators, always 19 columns,
    written as Parquet and CSV.  Fails without authorities; continues with
    registry rows alone when there is no usable cube data."""
    authorities = read_optional(spark, authorities_path)
    if authorities is None:
        raise FileNotFoundError(authorities_path)
    registry = ind.registry_indicators(authorities)
    context = None
    if observations is not None:
        context = ind.context_indicators(observations, catalog_url(catalog, ind.CUBE_SOURCE_ID))
    table = ind.all_indicators(registry, context)
    require_columns(table, schemas.INDICATOR_REQUIRED, "bureaucracy_indicators")
    return write_sorted_copies(
        table, f"{out_dir}/bureaucracy_indicators", schemas.SORT_KEYS["bureaucracy_indicators"]
    )


def source_inventory_refresh(
    spark: SparkSession, catalog: DataFrame, manifests: DataFrame, out_dir: str
) -> DataFrame:
    """Publish the source inventory as CSV sorted by category and id.

    Refuses, writing nothing, when an inventory column is missing or a
    status is outside the allowed list (the sorted invalid statuses are in
    the error).  Only the distinct invalid statuses reach the driver.
    """
    inventory = cat.source_inventory(catalog, manifests)
    require_columns(catalog, [c for c in schemas.INVENTORY_COLUMNS if c != "last_successful_update"], "source_catalog")
    require_columns(inventory, schemas.INVENTORY_COLUMNS, "source_inventory")
    bad = sorted(r.status for r in cat.invalid_statuses(inventory).collect())
    if bad:
        raise InvalidStatusesError(bad)
    return write_sorted_copies(
        inventory, f"{out_dir}/source_inventory", schemas.SORT_KEYS["source_inventory"]
    )


def audited_inventory(spark: SparkSession, inventory: DataFrame, out_dir: str) -> str:
    """Write the source inventory as it is for the audit, apart from the published one: statuses
    that bar it from being published are for the audit to report."""
    path = f"{out_dir}/audited_source_inventory.parquet"
    write_sorted(inventory, path, schemas.SORT_KEYS["source_inventory"])
    return path


def quality_audit(spark: SparkSession, published_dir: str, out_dir: str, inventory_path: str) -> DataFrame:
    """Audit the published tables and the inventory written for it (read only) and write the
    report as CSV sorted by severity, dataset and check.  Completes when checks fail
    or a table is absent."""
    tables = {
        name: read_optional(spark, f"{published_dir}/{name}.parquet")
        for name in ("authorities", "bureaucracy_indicators", "territorial_comparisons")
    }
    tables["source_inventory"] = read_optional(spark, inventory_path)
    report = quality.quality_report(
        spark,
        tables["source_inventory"],
        tables["authorities"],
        tables["bureaucracy_indicators"],
        tables["territorial_comparisons"],
    )
    return write_sorted_copies(
        report, f"{out_dir}/data_quality_report", schemas.SORT_KEYS["data_quality_report"]
    )


def full_refresh(
    spark: SparkSession,
    registry_rows: DataFrame | None,
    acts: DataFrame | None,
    provisions: DataFrame | None,
    cube_docs: DataFrame | None,
    manifests: DataFrame | None,
    procedures: DataFrame | None,
    catalog: DataFrame,
    regions: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Rebuild all nine published tables and report what was written.

    The registry is required.  A failed cube step writes an empty long
    table; a refused inventory leaves the other tables written.  The
    authorities table is written once and every later step reads it back.
    The audit runs last.
    """
    if registry_rows is None:
        raise FileNotFoundError("registry_rows")
    counts: dict[str, int | None] = {}
    authorities = registry_refresh(spark, registry_rows, catalog, out_dir)
    counts["authorities"] = authorities.count()
    provisions_out = legal_refresh(spark, acts, provisions, out_dir)
    counts["legal_acts"] = spark.read.parquet(f"{out_dir}/legal_acts.parquet").count()
    counts["legal_provisions"] = provisions_out.count()
    counts["administrative_procedures"] = procedures_refresh(spark, procedures, out_dir).count()
    observations = cube_ingest(spark, cube_docs, out_dir)
    counts["eurostat_egovernment_long"] = observations.count()
    auth_path = f"{out_dir}/authorities.parquet"
    counts["bureaucracy_indicators"] = indicator_refresh(
        spark, auth_path, observations, catalog, out_dir
    ).count()
    counts["territorial_comparisons"] = comparison_refresh(spark, auth_path, regions, out_dir).count()
    if manifests is None:
        manifests = spark.createDataFrame(
            [], "source_id string, path string, retrieved_at string, checked_at string, downloaded boolean, manifest_id bigint"
        )
    try:
        counts["source_inventory"] = source_inventory_refresh(spark, catalog, manifests, out_dir).count()
    except (InvalidStatusesError, MissingColumnsError):
        counts["source_inventory"] = None
    inventory = audited_inventory(spark, cat.source_inventory(catalog, manifests), out_dir)
    counts["data_quality_report"] = quality_audit(spark, out_dir, out_dir, inventory).count()
    rows = [(name, n is not None, n) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, written boolean, row_count bigint")


def link_procedures(
    spark: SparkSession, procedures: DataFrame, current: DataFrame, acts: DataFrame, provisions: DataFrame, out_dir: str
) -> DataFrame:
    """Write the linked procedures, and those with issues once more as a quarantine."""
    path = f"{out_dir}/linked_procedures.parquet"
    write_sorted(procs.link_procedures(procedures, current, acts, provisions), path, ["procedure_id"])
    linked = spark.read.parquet(path)
    linked.where(F.size("issues") > 0).write.mode("overwrite").parquet(f"{out_dir}/procedure_quarantine.parquet")
    return linked


def export_by_region(spark: SparkSession, current: DataFrame, out_dir: str) -> DataFrame:
    """Write the current authorities as one folder per region code (null
    codes in a folder of their own), replacing any earlier export, and return
    the rows written per region code."""
    path = f"{out_dir}/authorities_by_region"
    # No repartition by region: a region holding a large share of bodies
    # would land in one task.  Each task writes its own rows per folder.
    current.sortWithinPartitions("region_code").write.mode("overwrite").partitionBy(
        "region_code"
    ).parquet(path)
    # The declared schema keeps region codes such as '01' as text.
    back = spark.read.schema(current.schema).parquet(path)
    return back.groupBy("region_code").agg(F.count(F.lit(1)).alias("authorities"))
