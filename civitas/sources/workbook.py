"""Spreadsheet (XLSX) drops as one table of text cells.

Workbooks are read by the executors: ``binaryFile`` lists and loads the
files, and an Arrow-batched ``mapInPandas`` reads each workbook's first sheet row by
row (no spreadsheet library needed), so that only the packed file, its shared texts and a
block of rows are held at once.  Files are spread over tasks, so a folder of many drops is
read in parallel.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Tasks receive this module's functions by value, so executors need not have
# the package installed to parse workbooks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
#: Number formats that spreadsheets know by number and that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a format that are shown as they are, or only set a colour or a condition.
_NOT_FORMAT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)
ROWS = 5_000


class EmptyWorkbookError(ValueError):
    """A workbook without data rows, or a folder without workbooks."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Decode the OOXML ``_xHHHH_`` escapes of characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


_TEXT = f"{{{_NS['m']}}}t"
_VALUE = f"{{{_NS['m']}}}v"
_CELL = f"{{{_NS['m']}}}c"


def _text(node) -> str:
    return _unescape("".join([t.text or "" for t in node.iter(_TEXT)]))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("workbook has no first sheet")


def _parts(file, tag: str) -> Iterator[ElementTree.Element]:
    """The elements ``tag`` of an XML file one after another, each forgotten once it is read."""
    events = ElementTree.iterparse(file, events=("start", "end"))
    path = []
    tag = f"{{{_NS['m']}}}{tag}"
    for event, node in events:
        if event == "start":
            path.append(node)
            continue
        path.pop()
        if node.tag == tag:
            yield node
            if path:
                path[-1].clear()


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """The numbers of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ElementTree.fromstring(zf.read("xl/styles.xml"))
    own = {f.get("numFmtId"): _NOT_FORMAT.sub("", f.get("formatCode", "")) for f in styles.iterfind("m:numFmts/m:numFmt", _NS)}
    dates = {str(n) for n in _DATE_FORMATS}.difference(own)
    dates |= {number for number, shown in own.items() if re.search("[dmyhs]", shown, re.IGNORECASE)}
    return {str(i) for i, style in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)) if style.get("numFmtId") in dates}


def date_text(serial: str, since_1904: bool = False) -> str:
    """A date cell's number of days as ``YYYY-MM-DD HH:MM:SS``, to the second.  Spreadsheets
    count 29 February 1900, which never was."""
    seconds = round(float(serial) * 86_400)
    first = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 31 if seconds < 60 * 86_400 else 30)
    return str(first + dt.timedelta(seconds=seconds))


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) of the first sheet; empty
    cells are absent.  A row or cell that doesn't say where it stands follows
    the one before it.  Dates read ``YYYY-MM-DD HH:MM:SS``, truth values ``True`` and ``False``."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as file:
                shared = [_text(item) for item in _parts(file, "si")]
        dates = _date_styles(zf)
        settings = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")

        def text_of(cell) -> str | None:
            kind = cell.get("t")
            if kind == "inlineStr":
                return _text(cell)
            value = cell.findtext(_VALUE)
            if not value:
                return None
            if kind == "s":
                return shared[int(value)]
            if kind == "b":
                return "True" if value == "1" else "False"
            if kind in (None, "n") and cell.get("s") in dates:
                return date_text(value, since_1904)
            return _unescape(value) if kind == "str" else value

        row_no = 0
        with zf.open(_first_sheet_path(zf)) as file:
            for row in _parts(file, "row"):
                row_no = int(row.get("r", row_no + 1))
                cells: dict[int, str] = {}
                column = -1
                for cell in row.iterfind(_CELL):
                    ref = _CELL_REF.match(cell.get("r", ""))
                    column = _column_index(ref.group(1)) if ref else column + 1
                    text = text_of(cell)
                    if text:
                        cells[column] = text
                yield row_no, cells


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def path_below(root: str, path: Column) -> Column:
    """A file's path relative to the folder ``root``, however either names the file system."""
    folder = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    return F.substring(F.regexp_replace(path, _SCHEME, ""), F.lit(len(folder) + 1), F.length(path))


def read_sheets(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """The rows of every ``*.xlsx`` under ``root``: path, sheet_row and the cells below the
    headers ``columns`` as text, null where a cell is empty or a header absent.  A workbook without
    data rows fails."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    names = list(columns)

    def blocks(path: str, content: bytes) -> Iterator[pd.DataFrame]:
        rows = sheet_rows(content)
        _, header = next(rows, (0, {}))
        position = {text: i for i, text in header.items()}
        places = [position.get(name, -1) for name in names]
        found, block = False, []
        for row_no, cells in rows:
            found = True
            block.append((path, row_no, *[cells.get(i) for i in places]))
            if len(block) == ROWS:
                yield pd.DataFrame(block, columns=["path", "sheet_row", *names], dtype=object)
                block = []
        if not found:
            raise EmptyWorkbookError(f"workbook without data rows: {path}")
        if block:
            yield pd.DataFrame(block, columns=["path", "sheet_row", *names], dtype=object)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from blocks(path, bytes(content))

    schema = StructType(
        [StructField("path", StringType()), StructField("sheet_row", LongType())]
        + [StructField(name, StringType()) for name in names]
    )
    return files.select("path", "content").mapInPandas(parse, schema)


def read_workbooks(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Every ``*.xlsx`` under ``root`` as rows of text cells.

    ``drop_file`` is the file's path relative to ``root``; ``row_no`` is the
    sheet row (the header is row 1).  Cells are matched to ``columns`` by the
    header text; empty cells are null, other text is kept exactly.  An empty
    folder or a workbook without data rows fails.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    if listed.load(root).select("path").isEmpty():
        raise EmptyWorkbookError(f"no workbooks under {root}")
    rows = read_sheets(spark, root, columns)
    return rows.select(path_below(root, F.col("path")).alias("drop_file"), F.col("sheet_row").alias("row_no"), *columns)
