"""Versioned table state for idempotent upserts.

A state folder holds one sub-folder per committed version (``v=<n>``).
Version *n* is a pure function of the newest committed version below *n* and
of batch *n*, so replaying a batch after a failure rewrites the same version
with the same content, and a restart resumes from the newest committed one.
Spark's commit protocol makes each version appear atomically (``_SUCCESS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from civitas import schemas
from civitas.operators import history as hist
from civitas.session import cut_lineage

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/{VERSION_PREFIX}{version:012d}"


def latest_before(spark: SparkSession, table_dir: str, version: int) -> int | None:
    earlier = [v for v in committed_versions(spark, table_dir) if v < version]
    return earlier[-1] if earlier else None


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(table_dir, versions[-1]))


_CURRENT_STATE = StructType(
    list(schemas.CURRENT_AUTHORITIES.fields) + [StructField("extracted_at", schemas.T, True)]
)
_LEDGER = "authority_code string, drop_file string"


def upsert_authorities(
    spark: SparkSession, batch_clean: DataFrame, state_dir: str, batch_id: int
) -> DataFrame:
    """Merge one batch of cleaned registry rows into the current authorities
    table kept under ``state_dir`` and return the new current table.

    Rows without an authority code go to ``quarantine/batch=<id>``, unless an earlier batch
    has brought them there.  Late
    drops never replace a newer version (the merge keeps the greatest extract
    time per code), exact repeats and replays change nothing.
    """
    current_dir, ledger_dir = f"{state_dir}/current", f"{state_dir}/ledger"
    prev = latest_before(spark, current_dir, batch_id)
    if prev is None:
        current = spark.createDataFrame([], _CURRENT_STATE)
        ledger = spark.createDataFrame([], _LEDGER)
    else:
        current = spark.read.schema(_CURRENT_STATE).parquet(version_path(current_dir, prev))
        ledger = spark.read.schema(_LEDGER).parquet(version_path(ledger_dir, prev))
    # The batch feeds the quarantine, the ledger and the merge: clean it once.
    batch_clean = cut_lineage(batch_clean)
    _, unkeyed = hist.split_unkeyed(batch_clean)
    fs, quarantine, _ = _fs(spark, f"{state_dir}/quarantine")
    if fs.exists(quarantine):
        earlier = spark.read.parquet(f"{state_dir}/quarantine").where(F.col("batch") < batch_id)
        unkeyed = unkeyed.join(earlier.select("drop_file", "row_no").distinct(), ["drop_file", "row_no"], "left_anti")
    unkeyed.write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id:012d}")
    new_current, new_ledger = hist.merge_current(current, ledger, batch_clean)
    new_ledger.write.mode("overwrite").parquet(version_path(ledger_dir, batch_id))
    new_current.write.mode("overwrite").parquet(version_path(current_dir, batch_id))
    written = spark.read.schema(_CURRENT_STATE).parquet(version_path(current_dir, batch_id))
    return written.drop("extracted_at")


def current_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest committed current authorities table of a state folder."""
    latest = read_latest(spark, f"{state_dir}/current", _CURRENT_STATE)
    if latest is None:
        return spark.createDataFrame([], schemas.CURRENT_AUTHORITIES)
    return latest.drop("extracted_at")


def overwrite_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write ``df`` as version ``version`` (idempotent for a replayed batch)."""
    df.write.mode("overwrite").parquet(version_path(table_dir, version))

