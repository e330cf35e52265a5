"""Structured Streaming versions of the registry, legal, cube and manifest
jobs.

Each job reads a folder of landed files as a stream (file source, so files
that arrive later are picked up by the next trigger), keeps its progress in
a checkpoint folder, and writes results that are exactly-once under
restarts: Spark's file sink, stateful aggregations (state store) whose
updates are written per epoch, or ``foreachBatch`` writes keyed by the epoch
id (a replayed epoch overwrites its own output).

``run`` drives a query with an ``availableNow`` trigger: it processes what
has landed, in batches of at most ``max_files_per_trigger`` files, and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from civitas import schemas
from civitas.functions.flags import flag_names
from civitas.functions.parsing import parse_iso_instant, utc_month
from civitas.operators import legal
from civitas.operators.registry import clean_registry_columns, rows_without_code
from civitas.sources import cubes
from civitas.streaming import state


def read_stream(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its
    failure if it stopped with one."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def _for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    run(
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def registry_stream_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    catalog: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply registry rows as they land to the current authorities table.

    A stateful streaming aggregation keyed by authority code keeps, in the
    state store, each code's newest row (greatest extract time, then landing
    time, drop file and row), its first extract time and the set of drops
    listing it.  In update mode every micro-batch emits only the codes it
    touched, written as that epoch's folder of updates (a replayed epoch
    rewrites its own folder); the current table is the latest update of each
    code.  Work per batch grows with the batch, not with the table.  Rows
    without a code go to a quarantine through the exactly-once file sink.
    The result equals the batch upsert over all rows, whatever the batch
    split, arrival order or restarts.
    """
    stream = read_stream(spark, source_dir, schema, max_files_per_trigger)
    clean = clean_registry_columns(stream, catalog)
    payload = [f.name for f in schemas.AUTHORITIES.fields if f.name != "authority_code"]
    current = (
        clean.where(F.col("authority_code").isNotNull())
        .groupBy("authority_code")
        .agg(
            F.max_by(
                F.struct(*payload),
                F.struct("extracted_at", "retrieved_at", "drop_file", "row_no"),
            ).alias("_best"),
            F.min("extracted_at").alias("first_seen_at"),
            F.collect_set("drop_file").alias("_drops"),
        )
    )
    rows = current.select(
        *[
            F.col("authority_code") if f.name == "authority_code"
            else F.col("first_seen_at") if f.name == "first_seen_at"
            else F.size("_drops").cast("bigint").alias("drop_count") if f.name == "drop_count"
            else F.col("_best")[f.name].alias(f.name)
            for f in schemas.CURRENT_AUTHORITIES.fields
        ]
    )
    updates_dir = f"{state_dir}/updates"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/epoch={epoch_id:012d}")

    run(
        rows.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_dir}/current")
        .trigger(availableNow=True)
        .start()
    )
    # Few rows lack a code: they are found first, so that not every row is cleaned again.
    unkeyed = clean_registry_columns(rows_without_code(stream), catalog)
    run(
        unkeyed.where(F.col("authority_code").isNull())
        .writeStream.format("parquet")
        .option("path", f"{state_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return current_from_updates(spark, updates_dir)


def _written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table that the epochs so far wrote to ``path``, None if none did."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def current_from_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest emitted row of every authority code."""
    names = [f.name for f in schemas.CURRENT_AUTHORITIES.fields]
    updates = _written(spark, updates_dir)
    if updates is None:
        return spark.createDataFrame([], schemas.CURRENT_AUTHORITIES)
    latest = updates.groupBy("authority_code").agg(
        F.max_by(F.struct(*[n for n in names if n != "authority_code"]), F.col("epoch")).alias("_r")
    )
    return latest.select(
        *[F.col("authority_code") if n == "authority_code" else F.col(f"_r.{n}").alias(n) for n in names]
    )


def provision_stream_flags(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One flag row per provision id as provisions land.

    Flags are computed per row, then deduplicated on ``provision_id`` by the
    streaming state store (repeated rows of an id are identical copies, so
    the first row seen is the row), and appended through the file sink, which
    commits each epoch exactly once.
    """
    stream = read_stream(spark, source_dir, schema, max_files_per_trigger)
    flagged = legal.flag_provisions(stream.select("provision_id", "provision_text"))
    rows = flagged.select("provision_id", *flag_names()).dropDuplicates(["provision_id"])
    run(
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(out_dir)


def regional_counts_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    catalog: DataFrame,
    regions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly (extract month, UTC) row counts per listed region, kept by a
    stateful streaming aggregation.  No watermark: late drops count in their
    extract month whenever they land.  The complete counts are rewritten as
    one version per epoch, so a replayed epoch rewrites the same version."""
    stream = read_stream(spark, source_dir, schema, max_files_per_trigger)
    clean = clean_registry_columns(stream, catalog)
    located = clean.join(F.broadcast(regions.select("region_code")), "region_code")
    counts = located.groupBy(utc_month("extracted_at").alias("month"), "region_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    table_dir = f"{out_dir}/regional_counts"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        state.overwrite_version(batch, table_dir, epoch_id)

    run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    latest = state.read_latest(spark, table_dir, "month string, region_code string, rows bigint")
    if latest is None:
        return spark.createDataFrame([], "month string, region_code string, rows bigint")
    return latest


def cube_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Long observations of cube documents as they land, with malformed
    documents quarantined.  Each epoch writes its own folder of both tables,
    so a replayed epoch replaces exactly what it wrote before."""
    stream = read_stream(spark, source_dir, schema, max_files_per_trigger)

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        docs = batch.select("doc_id", "payload")
        cubes.cube_observations(docs).write.mode("overwrite").parquet(
            f"{out_dir}/observations/epoch={epoch_id:012d}"
        )
        cubes.quarantine(docs).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/epoch={epoch_id:012d}"
        )

    _for_each_batch(stream, ingest, checkpoint_dir)
    written = _written(spark, f"{out_dir}/observations", schemas.CUBE_LONG)
    if written is None:
        return spark.createDataFrame([], schemas.CUBE_LONG)
    return written.select(*[f.name for f in schemas.CUBE_LONG.fields])


def manifest_stream_latest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each source's last successful update and number of successfully
    downloaded paths, kept current as manifest rows land (older rows may
    arrive after newer ones).  The state store keeps one row per (source,
    path); each epoch writes only the paths it touched, and the per-source
    figures are aggregated from the latest row of each path."""
    stream = read_stream(spark, source_dir, schema, max_files_per_trigger)
    per_path = (
        stream.where(F.col("downloaded"))
        .select("source_id", "path", parse_iso_instant("retrieved_at").alias("retrieved_at"))
        .groupBy("source_id", "path")
        .agg(F.max("retrieved_at").alias("retrieved_at"))
    )
    updates_dir = f"{out_dir}/manifest_updates"
    out_schema = "source_id string, last_successful_update timestamp, successful_files bigint"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/epoch={epoch_id:012d}")

    run(
        per_path.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    updates = _written(spark, updates_dir)
    if updates is None:
        return spark.createDataFrame([], out_schema)
    latest_per_path = updates.groupBy("source_id", "path").agg(
        F.max_by("retrieved_at", "epoch").alias("retrieved_at")
    )
    latest = latest_per_path.groupBy("source_id").agg(
        F.max("retrieved_at").alias("last_successful_update"),
        F.count(F.lit(1)).alias("successful_files"),
    )
    return latest
