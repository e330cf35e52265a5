"""Registry drops in several formats as one table of text.

A drop's format is told from its name: ``.xlsx`` workbooks, ``.csv`` files with a header,
and ``.json`` files that hold one array of objects.  Each format has its own distributed
reader; the rows only meet as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civitas.sources.workbook import path_below, read_sheets

FORMATS = ("xlsx", "csv", "json")
CSV_AS_WRITTEN = {
    "header": "true", "multiLine": "true", "escape": '"', "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Quoted blanks stay empty text; a token that never occurs leaves only unquoted ones null.
    "emptyValue": "", "nullValue": "\u0000",
}


class UnknownFormatError(ValueError):
    """A folder of drops holds files of a format that can't be read."""


def _file_path() -> Column:
    """The path of the row's file, without the escapes of a URI."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_drops(spark: SparkSession, root: str, columns: Sequence[str], number: str = "row_no") -> DataFrame:
    """Every drop under ``root``: drop_file (the path below it), the whole-number column
    ``number`` and ``columns`` as text.

    Text stays as it is, spaces and leading zeros included.  Date cells of workbooks read
    ``YYYY-MM-DD HH:MM:SS``, truth values ``True`` and ``False``.  Empty text is null in workbooks,
    which have no other way to say null.  A file of another format, one that can't be
    parsed, or a CSV file with other columns fails the job.
    """
    files = spark.read.option("recursiveFileLookup", "true")
    names = files.format("binaryFile").load(root).select("path")
    strange = names.where(~F.col("path").rlike(rf"\.({'|'.join(FORMATS)})\z")).first()
    if strange:
        raise UnknownFormatError(f"not a workbook, CSV or JSON file: {strange.path}")

    schema = f"`{number}` bigint, " + ", ".join(f"`{c}` string" for c in columns)
    read = lambda kind: (
        spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{kind}").option("mode", "FAILFAST")
    )
    rows = [
        read_sheets(spark, root, [number, *columns]).withColumn(number, F.col(number).cast("bigint")).drop("sheet_row"),
        read("csv").options(**CSV_AS_WRITTEN).csv(root).select(_file_path().alias("path"), number, *columns),
        read("json").option("multiLine", "true").json(root).select(_file_path().alias("path"), number, *columns),
    ]
    together = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return together.select(path_below(root, F.col("path")).alias("drop_file"), number, *columns)
