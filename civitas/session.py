"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (a local test session), a fresh temporary
    folder is created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a Spark Connect session: the setting is the only source
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="civitas-ckpt-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        if context is not None:
            context.setCheckpointDir(root)
        else:
            spark.conf.set("spark.checkpoint.dir", root)
    elif context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/civitas/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of an action as soon as the action ends.
    Otherwise they stay until the driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a compressed table to the shared checkpoint folder and read
    it back, so a lost executor never forces recomputation of the plan above it.
    What was shuffled for it is deleted, since nothing reads that again."""
    path = work_dir(df.sparkSession, "cut")
    with shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
