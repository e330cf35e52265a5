"""Workbooks with typed cells, and folders of drops in several formats."""

import json
import zipfile

import pytest

from civitas.sources.drops import UnknownFormatError, read_drops
from civitas.sources.workbook import date_text, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
FORMATS = ["General", "yyyy\\-mm\\-dd", '0.0" days"', "[Red]0.00", "[h]:mm", "#,##0_d"]


def workbook(path, rows, settings=""):
    """A made-up workbook whose cell styles 0 to 5 are ``FORMATS`` and 6 is the built-in date."""
    own = "".join(f"<numFmt numFmtId='{200 + i}' formatCode='{code}'/>" for i, code in enumerate(FORMATS))
    styles = "".join(f"<xf numFmtId='{200 + i}'/>" for i in range(len(FORMATS))) + "<xf numFmtId='14'/>"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f"<workbook xmlns='{MAIN}' xmlns:r='{OFFICE}'>{settings}<sheets><sheet r:id='s'/></sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", f"<Relationships xmlns='{PACKAGE}'><Relationship Id='s' Target='s.xml'/></Relationships>")
        book.writestr("xl/styles.xml", f"<styleSheet xmlns='{MAIN}'><numFmts>{own}</numFmts><cellStyleXfs><xf numFmtId='14'/></cellStyleXfs><cellXfs>{styles}</cellXfs></styleSheet>")
        book.writestr("xl/sharedStrings.xml", f"<sst xmlns='{MAIN}'><si><t>one</t></si><si><r><t>t</t></r><r><t>wo </t></r></si></sst>")
        sheet = "".join(f"<row>{''.join(cells)}</row>" for cells in rows)
        book.writestr("xl/s.xml", f"<worksheet xmlns='{MAIN}'><sheetData>{sheet}</sheetData></worksheet>")


def test_typed_cells_read_as_text(tmp_path):
    number = lambda style: f"<c s='{style}'><v>45000.5</v></c>"
    cells = [number(i) for i in range(7)] + ["<c t='b'><v>1</v></c>", "<c t='b'><v>0</v></c>", "<c t='s'><v>1</v></c>", "<c/>", "<c t='str'><v>00</v></c>"]
    workbook(tmp_path / "w.xlsx", [cells])
    day = "2023-03-15 12:00:00"
    texts = ["45000.5", day, "45000.5", "45000.5", day, "45000.5", day, "True", "False", "two ", None, "00"]
    [(row_no, found)] = sheet_rows((tmp_path / "w.xlsx").read_bytes())
    assert row_no == 1 and found == {i: text for i, text in enumerate(texts) if text is not None}
    workbook(tmp_path / "mac.xlsx", [[number(1)]], "<workbookPr date1904='1'/>")
    assert list(sheet_rows((tmp_path / "mac.xlsx").read_bytes())) == [(1, {0: "2027-03-16 12:00:00"})]


def test_dates_around_the_leap_day_that_never_was():
    assert [date_text(n)[:10] for n in ("1", "59", "61", "367")] == ["1900-01-01", "1900-02-28", "1900-03-01", "1901-01-01"]
    assert date_text("45000.999999") == "2023-03-16 00:00:00"


def text_cell(text):
    return f"<c t='inlineStr'><is><t xml:space='preserve'>{text}</t></is></c>"


def test_a_folder_of_mixed_drops_is_one_table(spark, tmp_path):
    folder = tmp_path / "in + out è"
    folder.mkdir()
    workbook(folder / "a b.xlsx", [map(text_cell, ["n", "x", "y"]), ["<c><v>7</v></c>", text_cell(""), text_cell(" 01 ")]])
    (folder / "b.csv").write_text('n,x,y\n1,"",\n2," a, ""b""\nc ","é"\n')
    (folder / "c%20+.json").write_text(json.dumps([{"n": 3, "x": "", "y": None}, {"y": " 007 ", "n": 4}], indent=2))
    found = read_drops(spark, str(tmp_path), ["x", "y"], number="n").collect()
    assert sorted(map(tuple, found)) == [
        ("in + out è/a b.xlsx", 7, None, " 01 "),
        ("in + out è/b.csv", 1, "", None), ("in + out è/b.csv", 2, ' a, "b"\nc ', "é"),
        ("in + out è/c%20+.json", 3, "", None), ("in + out è/c%20+.json", 4, None, " 007 "),
    ]


@pytest.mark.parametrize("name, content", [("a.xlsx", "no workbook"), ("a.json", '[{"n": 1,'), ("a.csv", 'n,z\n1,2\n'), ("a.xls", "old")])
def test_unreadable_drops_fail(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)  # made up for the test
    with pytest.raises(UnknownFormatError if name == "a.xls" else Exception):
        read_drops(spark, str(tmp_path), ["x"], number="n").collect()
