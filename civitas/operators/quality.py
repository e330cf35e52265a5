"""Data-quality checks that report and never change data.

Every check yields rows of the quality report schema: ``check_status`` is
``pass``, ``warn`` or ``fail`` with severity ``info``, ``warning`` or
``error``, and ``affected_share`` is affected over total (null for an empty
table).  Checks over one dataset are fused into a single aggregation, so the
whole suite reads each table once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import NumericType, StringType

from civitas import schemas
from civitas.functions import safe_share
from civitas.functions.parsing import DECIMAL_TEXT

MISSING_WARN_SHARE = 0.20


def _severity(status: Column) -> Column:
    return (
        F.when(status == "pass", F.lit("info"))
        .when(status == "warn", F.lit("warning"))
        .when(status == "fail", F.lit("error"))
    )


def _generated_at() -> Column:
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")


def _entry(check: str, dataset: str, status: Column, affected: Column, total: Column, text: str) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(dataset).alias("dataset_name"),
        status.alias("check_status"),
        affected.cast("bigint").alias("affected_rows"),
        total.cast("bigint").alias("total_rows"),
        F.lit(text).alias("description"),
    )


def _finish(rows: DataFrame) -> DataFrame:
    return rows.select(
        "check_name",
        "dataset_name",
        "check_status",
        "affected_rows",
        "total_rows",
        safe_share("affected_rows", "total_rows").alias("affected_share"),
        _severity(F.col("check_status")).alias("severity"),
        "description",
        _generated_at().alias("generated_at"),
    )


def literal_checks(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Report rows known without reading data: (check, dataset, status,
    affected, total, description)."""
    schema = "check_name string, dataset_name string, check_status string, affected_rows bigint, total_rows bigint, description string"
    return _finish(spark.createDataFrame(list(rows), schema))


def required_columns_check(
    spark: SparkSession, columns: Sequence[str], dataset: str, required: Sequence[str]
) -> DataFrame:
    """Missing contract columns as one report row; counts are columns, not
    rows.  Reads no data."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    text = "Missing columns: " + ", ".join(missing) if missing else "All required columns present."
    return literal_checks(
        spark,
        [("required_columns", dataset, "fail" if missing else "pass", len(missing), len(required), text)],
    )


def required_columns_listing(columns: Sequence[str], dataset: str, required: Sequence[str]) -> list[tuple]:
    """(dataset, column, 1-based contract position, present) per required column."""
    present = set(columns)
    return [(dataset, c, i, c in present) for i, c in enumerate(required, start=1)]


def duplicate_keys_check(df: DataFrame, dataset: str, keys: Sequence[str]) -> DataFrame:
    """Rows in a key group of two or more (all members), nulls equal.

    One partial aggregation by key; a key holding a large share of rows is
    reduced map-side before the shuffle.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        return literal_checks(
            df.sparkSession,
            [("duplicate_keys", dataset, "fail", 1, 1, "Key columns absent: " + ", ".join(keys))],
        )
    sizes = df.groupBy(*present).agg(F.count(F.lit(1)).alias("_n"))
    totals = sizes.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_affected"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"),
    )
    status = F.when(F.col("_affected") > 0, F.lit("fail")).otherwise(F.lit("pass"))
    entry = _entry(
        "duplicate_keys", dataset, status, F.col("_affected"), F.col("_total"),
        "Rows sharing key (" + ", ".join(present) + ") with another row.",
    )
    return _finish(totals.select(F.inline(F.array(entry))))


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, NumericType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _as_number(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, NumericType):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    if isinstance(dtype, StringType):
        t = F.trim(c)
        return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.lit(None).cast("double")


@dataclass(frozen=True)
class RangeRule:
    column: str
    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class AllowedRule:
    column: str
    allowed: tuple[str, ...]
    check_name: str


def table_checks(
    df: DataFrame,
    dataset: str,
    missing: Sequence[str] = (),
    ranges: Sequence[RangeRule] = (),
    allowed: Sequence[AllowedRule] = (),
    warn_share: float = MISSING_WARN_SHARE,
) -> DataFrame:
    """Missing-value, numeric-range and allowed-value checks of one dataset
    in a single aggregation.

    * ``missing_<col>``: null (or NaN) values; ``warn`` above ``warn_share``.
    * ``range_<col>``: plain-decimal values outside inclusive bounds; null
      and non-numeric text pass.
    * allowed values: null or unlisted values (exact text) fail.
    Absent columns fail as 1 of 1 (allowed-value checks are skipped).
    """
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    plan = []
    for i, col in enumerate(missing):
        if col in present:
            aggs.append(F.count_if(_is_missing(df, col)).alias(f"_m{i}"))
        plan.append(("missing", i, col))
    for i, rule in enumerate(ranges):
        if rule.column in present:
            v = _as_number(df, rule.column)
            bad = F.lit(False)
            if rule.minimum is not None:
                bad = bad | (v < rule.minimum)
            if rule.maximum is not None:
                bad = bad | (v > rule.maximum)
            aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"_r{i}"))
        plan.append(("range", i, rule))
    for i, rule in enumerate(allowed):
        if rule.column in present:
            ok = F.coalesce(F.col(rule.column).isin(*rule.allowed), F.lit(False))
            aggs.append(F.count_if(~ok).alias(f"_a{i}"))
            plan.append(("allowed", i, rule))
    rows = F.col("_rows")
    entries = []
    for kind, i, spec in plan:
        if kind == "missing":
            if spec not in present:
                entries.append(_entry(f"missing_{spec}", dataset, F.lit("fail"), F.lit(1), F.lit(1), f"Column absent: {spec}."))
                continue
            affected = F.col(f"_m{i}")
            share = safe_share(affected, rows)
            status = F.when(share > warn_share, F.lit("warn")).otherwise(F.lit("pass"))
            entries.append(_entry(f"missing_{spec}", dataset, status, affected, rows,
                                  f"Missing share compared with {warn_share:.0%}."))
        elif kind == "range":
            name = f"range_{spec.column}"
            if spec.column not in present:
                entries.append(_entry(name, dataset, F.lit("fail"), F.lit(1), F.lit(1), f"Column absent: {spec.column}."))
                continue
            affected = F.col(f"_r{i}")
            status = F.when(affected > 0, F.lit("fail")).otherwise(F.lit("pass"))
            entries.append(_entry(name, dataset, status, affected, rows,
                                  f"Bounds checked: min={spec.minimum}, max={spec.maximum}."))
        else:
            affected = F.col(f"_a{i}")
            status = F.when(affected > 0, F.lit("fail")).otherwise(F.lit("pass"))
            entries.append(_entry(spec.check_name, dataset, status, affected, rows,
                                  "Values outside: " + ", ".join(spec.allowed) + "."))
    if not entries:
        return literal_checks(df.sparkSession, [])
    return _finish(df.agg(*aggs).select(F.inline(F.array(*entries))))


def dataset_exists_check(spark: SparkSession, datasets: Mapping[str, DataFrame | None]) -> DataFrame:
    """``file_exists`` per expected dataset: pass with its row count, or
    fail as 1 of 1 when absent (``None``)."""
    parts = []
    absent = []
    for name, df in datasets.items():
        if df is None:
            absent.append(("file_exists", name, "fail", 1, 1, "Dataset not found."))
        else:
            entry = _entry("file_exists", name, F.lit("pass"), F.lit(0), F.col("_n"), "Dataset found.")
            parts.append(_finish(df.agg(F.count(F.lit(1)).alias("_n")).select(F.inline(F.array(entry)))))
    out = literal_checks(spark, absent)
    for p in parts:
        out = out.unionByName(p)
    return out


def dataset_checks(
    df: DataFrame,
    dataset: str,
    required: Sequence[str],
    keys: Sequence[str],
    missing: Sequence[str] = (),
    ranges: Sequence[RangeRule] = (),
    allowed: Sequence[AllowedRule] = (),
    warn_share: float = MISSING_WARN_SHARE,
) -> DataFrame:
    """Every standard check of one present dataset in a single pass:
    ``file_exists``, ``required_columns``, ``duplicate_keys`` and the
    missing-value, range and allowed-value checks.

    Rows are grouped by the key (nulls equal) with per-row check counts
    aggregated map-side; a second, tiny aggregate over the groups yields the
    row total, the rows in duplicate-key groups and every check count.
    """
    present = set(df.columns)
    key_cols = [k for k in keys if k in present]
    counts = {}
    for i, col in enumerate(missing):
        if col in present:
            counts[f"_m{i}"] = _is_missing(df, col)
    for i, rule in enumerate(ranges):
        if rule.column in present:
            v = _as_number(df, rule.column)
            bad = F.lit(False)
            if rule.minimum is not None:
                bad = bad | (v < rule.minimum)
            if rule.maximum is not None:
                bad = bad | (v > rule.maximum)
            counts[f"_r{i}"] = F.coalesce(bad, F.lit(False))
    for i, rule in enumerate(allowed):
        if rule.column in present:
            counts[f"_a{i}"] = ~F.coalesce(F.col(rule.column).isin(*rule.allowed), F.lit(False))
    per_row = [F.count(F.lit(1)).alias("_n")] + [F.count_if(c).alias(n) for n, c in counts.items()]
    grouped = df.groupBy(*key_cols).agg(*per_row) if key_cols else df.agg(*per_row)
    totals = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_dups"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts],
    )
    rows = F.col("_rows")
    missing_cols = [c for c in required if c not in present]
    entries = [
        _entry("file_exists", dataset, F.lit("pass"), F.lit(0), rows, "Dataset found."),
        _entry(
            "required_columns", dataset, F.lit("fail" if missing_cols else "pass"),
            F.lit(len(missing_cols)), F.lit(len(required)),
            ("Missing columns: " + ", ".join(missing_cols)) if missing_cols else "All required columns present.",
        ),
    ]
    if key_cols:
        entries.append(_entry(
            "duplicate_keys", dataset,
            F.when(F.col("_dups") > 0, F.lit("fail")).otherwise(F.lit("pass")),
            F.col("_dups"), rows, "Rows sharing key (" + ", ".join(key_cols) + ") with another row.",
        ))
    else:
        entries.append(_entry("duplicate_keys", dataset, F.lit("fail"), F.lit(1), F.lit(1),
                              "Key columns absent: " + ", ".join(keys)))
    for i, col in enumerate(missing):
        if col not in present:
            entries.append(_entry(f"missing_{col}", dataset, F.lit("fail"), F.lit(1), F.lit(1), f"Column absent: {col}."))
            continue
        share = safe_share(F.col(f"_m{i}"), rows)
        status = F.when(share > warn_share, F.lit("warn")).otherwise(F.lit("pass"))
        entries.append(_entry(f"missing_{col}", dataset, status, F.col(f"_m{i}"), rows,
                              f"Missing share compared with {warn_share:.0%}."))
    for i, rule in enumerate(ranges):
        name = f"range_{rule.column}"
        if rule.column not in present:
            entries.append(_entry(name, dataset, F.lit("fail"), F.lit(1), F.lit(1), f"Column absent: {rule.column}."))
            continue
        affected = F.col(f"_r{i}")
        entries.append(_entry(name, dataset, F.when(affected > 0, F.lit("fail")).otherwise(F.lit("pass")),
                              affected, rows, f"Bounds checked: min={rule.minimum}, max={rule.maximum}."))
    for i, rule in enumerate(allowed):
        if rule.column in present:
            affected = F.col(f"_a{i}")
            entries.append(_entry(rule.check_name, dataset,
                                  F.when(affected > 0, F.lit("fail")).otherwise(F.lit("pass")),
                                  affected, rows, "Values outside: " + ", ".join(rule.allowed) + "."))
    return _finish(totals.select(F.inline(F.array(*entries))))


# The standard suite: dataset -> (required columns, keys, extra checks).
STANDARD_SUITE = {
    "source_inventory": (schemas.INVENTORY_COLUMNS, {
        "allowed": [AllowedRule("status", schemas.ALLOWED_SOURCE_STATUSES, "valid_source_status")],
    }),
    "authorities": (schemas.AUTHORITY_REQUIRED, {
        "missing": ["source_url", "municipality_code", "website"],
    }),
    "bureaucracy_indicators": (schemas.INDICATOR_REQUIRED, {
        "missing": ["value"],
        "ranges": [RangeRule("observation_count", minimum=0)],
    }),
    "territorial_comparisons": (schemas.COMPARISON_REQUIRED, {
        "ranges": [RangeRule("coverage_rate", 0, 1), RangeRule("observation_count", minimum=0)],
    }),
}


def quality_report(
    spark: SparkSession,
    source_inventory: DataFrame | None,
    authorities: DataFrame | None,
    indicators: DataFrame | None,
    comparisons: DataFrame | None,
) -> DataFrame:
    """The standard audit of the four published tables (20 rows when all are
    present): existence, contract columns and duplicate keys for each, plus
    source statuses, missing authority fields, missing indicator values and
    the ranges of observation counts and coverage.  An absent dataset gets
    only its ``file_exists`` row; a failing check never stops the others.
    Each present dataset is read once."""
    tables = {
        "source_inventory": source_inventory,
        "authorities": authorities,
        "bureaucracy_indicators": indicators,
        "territorial_comparisons": comparisons,
    }
    absent = [("file_exists", n, "fail", 1, 1, "Dataset not found.") for n, df in tables.items() if df is None]
    out = literal_checks(spark, absent)
    for name, df in tables.items():
        if df is None:
            continue
        required, rules = STANDARD_SUITE[name]
        out = out.unionByName(dataset_checks(df, name, required, schemas.TABLE_KEYS[name], **rules))
    return out


def failed_checks(report: DataFrame) -> DataFrame:
    """Report rows that need attention: every status other than ``pass``
    (warnings included; a null status is kept too)."""
    return report.where(~F.col("check_status").eqNullSafe(F.lit("pass")))


DROP_FIELDS = ("authority_code", "authority_type", "municipality_code", "website", "digital_address", "source_url")


def _repeated(rows: DataFrame, key: str, *fields: str) -> DataFrame:
    """Per drop: its rows, those that share their ``key`` with another one, and nulls in ``fields``."""
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in fields]
    keys = rows.groupBy("drop_file", key).agg(F.count("*").alias("n"), *nulls)
    shared = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias(f"repeated_{key}")
    return keys.groupBy("drop_file").agg(F.sum("n").alias("total_rows"), shared, *[F.sum(c).alias(c) for c in fields])


def quality_by_drop(authorities: DataFrame, registry_rows: DataFrame, most_missing: float = 0.2) -> DataFrame:
    """Missing-value and duplicate checks of each registry drop by itself, to hold back a bad one
    before it is merged.

    ``authorities`` are the cleaned ``registry_rows``.  Rows are first counted per drop and key, so
    neither a large drop nor a code repeated many times gathers in one task, and the
    cleaned rows are read once.
    """
    counts = _repeated(authorities, "authority_id", *DROP_FIELDS)
    counts = counts.join(_repeated(registry_rows, "row_no").drop("total_rows"), "drop_file")
    checks = [("authorities", f"missing_{c}", F.col(c), "warn") for c in DROP_FIELDS] + [
        ("authorities", "duplicate_keys", F.col("repeated_authority_id"), "fail"),
        ("registry_rows", "duplicate_keys", F.col("repeated_row_no"), "fail"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(dataset).alias("dataset_name"), F.lit(name).alias("check_name"), n.alias("affected_rows"), F.lit(bad).alias("bad"))
            for dataset, name, n, bad in checks
        ]
    )
    found = counts.select("drop_file", "total_rows", F.inline(rows))
    share = safe_share("affected_rows", "total_rows")
    passed = F.when(F.col("bad") == "warn", share <= most_missing).otherwise(F.col("affected_rows") == 0)
    return found.select(
        "drop_file", "dataset_name", "check_name", F.when(passed, "pass").otherwise(F.col("bad")).alias("check_status"),
        "affected_rows", "total_rows", share.alias("affected_share"),
        F.when(passed, "info").when(F.col("bad") == "warn", "warning").otherwise("error").alias("severity"),
    )
