"""Registry drops over time: current table, version history, drift, lateness.

Ordering within one authority code is always explicit (extract time, then
landing time, then drop file, then row number), so results never depend on
the order in which drops arrive or on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civitas import schemas

CONTENT_COLUMNS = [
    "authority_name_standardized",
    "authority_type",
    "municipality_code",
    "website",
    "digital_address",
]
_DAY_MICROS = 86_400_000_000


def split_unkeyed(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with an authority code, quarantined rows without one)."""
    keyed = F.col("authority_code").isNotNull()
    return clean.where(keyed), clean.where(~keyed)


def _pick_latest(rows: DataFrame, extra_aggs: list[Column]) -> DataFrame:
    """Per authority code, the row with the greatest (extracted_at,
    retrieved_at, drop_file, row_no).  The choice is an aggregate, so a code
    holding a large share of rows is reduced map-side before the shuffle."""
    payload = [f.name for f in schemas.AUTHORITIES.fields if f.name != "authority_code"]
    order = F.struct("extracted_at", "retrieved_at", "drop_file", "row_no")
    best = F.max_by(F.struct(*payload, "extracted_at"), order).alias("_best")
    return rows.groupBy("authority_code").agg(best, *extra_aggs)


def current_authorities(clean: DataFrame) -> DataFrame:
    """One current row per authority code (case-sensitive): the newest
    extract wins, ties to the later landing, then the larger drop file and
    row.  Adds ``first_seen_at`` (earliest extract) and ``drop_count``
    (distinct drops listing the code).  Rows without a code are excluded;
    see ``split_unkeyed`` for the quarantine."""
    keyed, _ = split_unkeyed(clean)
    picked = _pick_latest(
        keyed,
        [
            F.min("extracted_at").alias("first_seen_at"),
            F.count_distinct("drop_file").alias("drop_count"),
        ],
    )
    return _current_columns(picked)


def _current_columns(picked: DataFrame, keep_extracted: bool = False) -> DataFrame:
    cols = []
    for f in schemas.CURRENT_AUTHORITIES.fields:
        if f.name == "authority_code":
            cols.append(F.col("authority_code"))
        elif f.name in ("first_seen_at", "drop_count"):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col("_best")[f.name].alias(f.name))
    if keep_extracted:
        cols.append(F.col("_best.extracted_at").alias("extracted_at"))
    return picked.select(*cols)


def merge_current(
    current: DataFrame, ledger: DataFrame, batch_clean: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert one batch of cleaned rows into a current table.

    ``current`` holds the current rows plus their ``extracted_at``;
    ``ledger`` is the distinct (authority_code, drop_file) pairs seen so far,
    from which ``drop_count`` is derived.  The merge is a pure function of its
    inputs: replaying a batch, or merging batches in any order, gives the same
    table as ``current_authorities`` over all rows.
    Returns the new (current, ledger).
    """
    keyed, _ = split_unkeyed(batch_clean)
    incoming = _pick_latest(keyed, [F.min("extracted_at").alias("first_seen_at")]).select(
        "authority_code", "_best", "first_seen_at"
    )
    payload = [f.name for f in schemas.AUTHORITIES.fields if f.name != "authority_code"]
    existing = current.select(
        "authority_code",
        F.struct(*payload, "extracted_at").alias("_best"),
        "first_seen_at",
    )
    both = existing.unionByName(incoming)
    order = F.struct(
        F.col("_best.extracted_at"), F.col("_best.retrieved_at"),
        F.col("_best.drop_file"), F.col("_best.row_no"),
    )
    merged = both.groupBy("authority_code").agg(
        F.max_by("_best", order).alias("_best"), F.min("first_seen_at").alias("first_seen_at")
    )
    new_ledger = ledger.unionByName(keyed.select("authority_code", "drop_file")).distinct()
    counts = new_ledger.groupBy("authority_code").agg(F.count(F.lit(1)).alias("drop_count"))
    out = merged.join(counts, "authority_code", "left")
    new_current = _current_columns(out, keep_extracted=True)
    return new_current, new_ledger


def drop_observations(clean: DataFrame) -> DataFrame:
    """Per (drop_file, authority_code): the row with the largest row_no, with
    its extract time and version content.  Each code then has at most one row
    per drop, so per-code windows are bounded by the number of drops."""
    keyed, _ = split_unkeyed(clean)
    return _last_rows(keyed.select("drop_file", "authority_code", "row_no", "extracted_at", *CONTENT_COLUMNS))


def _last_rows(observations: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("row_no", "extracted_at", *CONTENT_COLUMNS), "row_no").alias("_last")
    return observations.groupBy("drop_file", "authority_code").agg(last).select("drop_file", "authority_code", "_last.*")


def _same_content(prefix: str) -> Column:
    cond = F.lit(True)
    for c in CONTENT_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def _with_previous(observations: DataFrame) -> DataFrame:
    w = Window.partitionBy("authority_code").orderBy("extracted_at", "drop_file")
    prev = [F.lag(c).over(w).alias("_prev_" + c) for c in CONTENT_COLUMNS]
    first = (F.row_number().over(w) == 1).alias("_first")
    return observations.select("*", first, *prev)


def registry_history(clean: DataFrame) -> DataFrame:
    """Dated versions of each body: a version starts at a code's first drop
    and wherever its content differs from the previous drop's.  Versions of a
    code never overlap; the last one is current."""
    return versions(drop_observations(clean))


def merge_history(observations: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Add new drops to the per-drop observations behind the history.  The
    history is then ``versions(observations)``; keeping observations rather
    than versions lets a late drop split a version exactly.  A drop may land in
    parts and in any order: its largest row of a code counts."""
    return _last_rows(observations.unionByName(drop_observations(new_clean)))


def versions(observations: DataFrame) -> DataFrame:
    """Versions from per-drop observations (see ``registry_history``)."""
    obs = _with_previous(observations)
    starts = obs.where(F.col("_first") | ~_same_content("_prev_"))
    w = Window.partitionBy("authority_code").orderBy("extracted_at", "drop_file")
    return starts.select(
        "authority_code",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(w).alias("valid_to"),
        *CONTENT_COLUMNS,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "authority_code", "valid_from", "valid_to", "is_current", *CONTENT_COLUMNS
    )


def registry_drift(clean: DataFrame) -> DataFrame:
    """Per drop: bodies it lists (one per code), how many are new, changed
    or unchanged relative to each code's previous drop."""
    obs = _with_previous(drop_observations(clean))
    status = (
        F.when(F.col("_first"), F.lit("added"))
        .when(~_same_content("_prev_"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    tagged = obs.select("drop_file", "extracted_at", status.alias("_s"))
    return tagged.groupBy("drop_file").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_s") == "added").alias("added"),
        F.count_if(F.col("_s") == "changed").alias("changed"),
        F.count_if(F.col("_s") == "unchanged").alias("unchanged"),
    )


def late_drops(registry_rows: DataFrame) -> DataFrame:
    """Drops that landed after a drop extracted later than them.

    Another drop overtakes a drop if it was extracted later and landed earlier.  Two
    extract times differ first in one of their bits: among drops that agree in all
    higher bits, those with a one there are later than those with a zero.  So for each bit
    a running count in the order of landing tells how many later drops had landed
    before, and no two drops are ever compared.
    """
    drops = registry_rows.groupBy("drop_file").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.min("retrieved_at").alias("retrieved_at"),
    )
    landed = F.unix_micros("retrieved_at")
    bits = drops.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(62))))
    bits = bits.withColumn("higher", F.expr("shiftright(unix_micros(extracted_at), bit)"))
    one = F.pmod("higher", F.lit(2))
    landed_before = (
        Window.partitionBy("bit", F.expr("shiftright(higher, 1)")).orderBy(landed).rangeBetween(Window.unboundedPreceding, -1)
    )
    counted = bits.withColumns({"one": one, "later": F.sum(one).over(landed_before)})
    lag = (landed - F.unix_micros("extracted_at")) / F.lit(float(_DAY_MICROS))
    overtaken = counted.where("one = 0").groupBy("drop_file", "extracted_at", "retrieved_at").agg(
        F.coalesce(F.sum("later"), F.lit(0)).alias("overtaken_by")
    )
    return overtaken.where("overtaken_by > 0").select(
        "drop_file", "extracted_at", "retrieved_at", lag.alias("lag_days"), "overtaken_by"
    )


# Reference SQL (DuckDB, landed tables as views): every overtaking pair,
# counted per overtaken drop.
LATE_DROPS_SQL = """
WITH drops AS (
  SELECT drop_file, MIN(extracted_at) AS e, MIN(retrieved_at) AS r
  FROM registry_rows GROUP BY drop_file
)
SELECT a.drop_file, a.e AS extracted_at, a.r AS retrieved_at,
       (epoch_us(a.r) - epoch_us(a.e)) / 86400000000.0 AS lag_days,
       CAST(COUNT(*) AS BIGINT) AS overtaken_by
FROM drops a JOIN drops b ON b.e > a.e AND b.r < a.r
GROUP BY a.drop_file, a.e, a.r
"""
