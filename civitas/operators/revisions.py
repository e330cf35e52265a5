"""Revisions of published figures: what each release of a cube says about a data point.

The kept state is a log with one row for each data point and document, and a table of current
values made from it.  A late document thereby takes its place between its
neighbours, whichever values they were compared with before, and documents that
the log already holds are passed over, so that merging them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civitas.streaming.state import committed_versions, read_latest, version_path

POINT = ["dataset_code", "indicator_id"]
CODES = ["indicator_code", "breakdown_code", "unit_code", "territorial_code", "reference_period"]
LOG_SCHEMA = (
    "dataset_code string, indicator_id string, doc_id bigint, retrieved_at timestamp, "
    "indicator_code string, breakdown_code string, unit_code string, territorial_code string, "
    "reference_period string, value double, status string"
)


def releases(context: DataFrame, documents: DataFrame) -> DataFrame:
    """One row for each data point and document.  ``context`` are the context indicators
    of the ``documents``; where one names a point twice, its first cell counts."""
    said = F.struct(*CODES, "value", "status")
    first = context.groupBy("doc_id", "indicator_id").agg(F.min_by(said, "cell").alias("said"))
    landed = documents.select("doc_id", "dataset_code", "retrieved_at")
    return first.join(landed, "doc_id").select(*POINT, "doc_id", "retrieved_at", "said.*")


def current_values(log: DataFrame) -> DataFrame:
    """Per data point: the newest value, the first one, and how often releases changed it.

    Releases are compared in the order of landing time and document.
    """
    order = Window.partitionBy(*POINT).orderBy("retrieved_at", "doc_id")
    changed = F.coalesce(F.col("value") != F.lag("value").over(order), F.lit(False))
    place = F.struct("retrieved_at", "doc_id")
    newest = F.struct(*CODES, "value", "status", "doc_id", "retrieved_at")
    found = log.withColumn("changed", changed).groupBy(*POINT).agg(
        F.max_by(newest, place).alias("newest"),
        F.min_by("value", place).alias("first_value"),
        F.count("*").alias("releases"),
        F.count_if("changed").alias("revisions"),
    )
    change = (F.col("newest.value") - F.col("first_value")).alias("total_change")
    return found.select(*POINT, "newest.*", "first_value", "releases", "revisions", change)


def _same_point(a: DataFrame, b: DataFrame):
    return a["dataset_code"].eqNullSafe(b["dataset_code"]) & (a["indicator_id"] == b["indicator_id"])


def merge_releases(spark: SparkSession, new: DataFrame, state_dir: str) -> DataFrame:
    """Merge ``releases`` of documents into the state kept under ``state_dir`` and return
    the current values.

    Only documents that the log lacks are added, in a folder of their own, and only their
    data points are worked out again.  The current table names the last
    merge it holds; what a merge that broke off has added to the log is written anew.
    """
    log_dir, current_dir = f"{state_dir}/log", f"{state_dir}/current"
    done = committed_versions(spark, current_dir)
    version = done[-1] + 1 if done else 0
    known = [version_path(log_dir, v) for v in done]
    log = spark.read.schema(LOG_SCHEMA).parquet(*known) if known else spark.createDataFrame([], LOG_SCHEMA)
    added = new.join(log.select("doc_id").distinct(), "doc_id", "left_anti").select(log.columns)
    added.write.mode("overwrite").parquet(version_path(log_dir, version))
    added = spark.read.schema(LOG_SCHEMA).parquet(version_path(log_dir, version))

    touched = added.select(*POINT).distinct()
    history = log.join(touched, _same_point(log, touched), "left_semi").union(added)
    values = current_values(history)
    current = read_latest(spark, current_dir)
    if current is not None:
        values = current.join(touched, _same_point(current, touched), "left_anti").unionByName(values)
    values.write.mode("overwrite").parquet(version_path(current_dir, version))
    return spark.read.parquet(version_path(current_dir, version))
