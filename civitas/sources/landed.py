"""Reading landed tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

FORMATS = ("csv", "parquet", "json")


def landed_path(landed_dir: str, table: str) -> str:
    return f"{landed_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, landed_dir: str, table: str) -> DataFrame:
    """One landed Parquet table of a landing folder."""
    return spark.read.parquet(landed_path(landed_dir, table))


def table_format(path: str) -> str:
    """Format from the file extension, any case; unknown extensions fail."""
    stem = path.rstrip("/")
    ext = os.path.splitext(stem)[1].lower().lstrip(".")
    if ext not in FORMATS:
        raise ValueError(f"unsupported table format {ext!r} for {path}")
    return ext


def _is_array(spark: SparkSession, path: str) -> bool:
    """Whether a JSON file is one array, which may span many lines, and not JSON Lines."""
    lines = spark.read.text(path).select(F.substring(F.ltrim("value"), 1, 1).alias("start"))
    first = lines.where("start <> ''").first()
    return first is not None and first.start == "["


def table_scan(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None
) -> DataFrame:
    """Read a landed table with a declared schema.

    The format comes from the extension (``csv``, ``parquet``, ``json`` in any
    case) unless given.  A missing path raises ``FileNotFoundError``; an
    unknown extension raises ``ValueError``.  CSV keeps blanks and padding
    as landed; JSON may be one array or JSON Lines.
    """
    fmt = fmt or table_format(path)
    reader = spark.read.schema(schema)
    try:
        if fmt == "parquet":
            df = reader.parquet(path)
        elif fmt == "csv":
            df = reader.csv(
                path,
                header=True,
                escape='"',
                multiLine=True,
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
                emptyValue="",
                nullValue="\0",  # only missing fields are null, not quoted blanks
            )
        else:
            df = reader.json(path, multiLine=_is_array(spark, path))
        df.schema  # resolve the relation now, so a missing path fails here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(path) from err
        raise
    return df


# Reference SQL (DuckDB, landed tables as views): the acts exactly as landed.
ACTS_AS_LANDED_SQL = "SELECT * FROM act_rows"
