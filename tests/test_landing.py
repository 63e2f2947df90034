import datetime as dt
import io
import json
import zipfile

import pytest

from tabprobe.sources import landing

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal workbook: one sheet, shared strings and a date style (index 1)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>',
        )
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        si = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{si}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def landing_frame(spark, files):
    t = dt.datetime(2026, 1, 1)
    rows = [(i, p, t, len(c), c, 7) for i, (p, c) in enumerate(files, start=1)]
    return spark.createDataFrame(rows, landing.LANDING_SCHEMA)


def test_detect_and_ingest(spark):
    files = [
        ("u/a.csv", b"x,y\n1,2\n"),
        ("u/b.CSV", b"PK_ref,amount\nP1,3\n"),
        ("u/c.json", b"\t\n [{\"a\": 1}]"),
        ("u/d.log", b"[2026] start\n\nstop\n"),
        ("u/e.xls", b"\xd0\xcf\x11\xe0"),
        ("u/f.pdf", b"%PDF-1.4"),
        ("u/g.csv", b"a,b\n1,2,3\n"),
        ("u/h.json", b"{broken"),
        ("u/i.txt", b""),
        ("u/j.xlsx", workbook("", [])),
        ("u/k.zip", b"PK\x03\x04"),
    ]
    df = landing_frame(spark, files)
    fmt = {r.path: r.format for r in landing.detect_format(df).collect()}
    assert fmt["u/b.CSV"] == "csv" and fmt["u/c.json"] == "json" and fmt["u/d.log"] == "json" and fmt["u/k.zip"] == "xlsx"
    status = {r.path: r for r in landing.load(df).status.collect()}
    assert (status["u/a.csv"].reader, status["u/a.csv"].status, status["u/a.csv"].rows) == ("csv", "loaded", 1)
    assert status["u/b.CSV"].extension == "csv" and status["u/b.CSV"].columns == 2
    assert status["u/d.log"].reader == "lines" and status["u/d.log"].rows == 2
    assert (status["u/e.xls"].status, status["u/e.xls"].reader) == ("unsupported", None)
    assert status["u/f.pdf"].status == "rejected" and status["u/k.zip"].status == "rejected"
    assert (status["u/g.csv"].reader, status["u/g.csv"].rows) == ("lines", 2)
    assert status["u/h.json"].status == "failed" and status["u/i.txt"].status == "failed"
    assert (status["u/j.xlsx"].status, status["u/j.xlsx"].rows, status["u/j.xlsx"].columns) == ("loaded", 0, 0)
    ragged = landing.read_cells(df, "csv").where("file_id = 7").count()
    assert ragged == 0


def test_read_lines_takes_log_and_txt_whatever_the_content(spark):
    files = [("u/a.LOG", b"[x]\tone\r\n\nsecond\n"), ("u/b.txt", b"{not json"), ("u/c.csv", b"a\n1\n"), ("u/d.txt", b"")]
    got = sorted((r.file_id, r.row_no, r.value) for r in landing.read_lines(landing_frame(spark, files)).collect())
    assert got == [(1, 1, "[x]\tone"), (1, 2, "second"), (2, 1, "{not json")]


def test_landing_folder_through_binary_files(spark, scratch):
    import os

    base = os.path.join(scratch, "landing-folder")
    os.makedirs(os.path.join(base, "u42"))
    # made-up uploads for the test
    for name, data in (("a.csv", b"x,y\n1,2\n"), ("b.log", b"one\n\ntwo\n"), ("c.pdf", b"%PDF")):
        with open(os.path.join(base, "u42", name), "wb") as fh:
            fh.write(data)
    files = landing.landing_directory(spark, base)
    status = {r.path.rsplit("/", 1)[-1]: r for r in landing.load(files).status.collect()}
    assert (status["a.csv"].status, status["a.csv"].rows, status["a.csv"].owner_id) == ("loaded", 1, 42)
    assert (status["b.log"].reader, status["b.log"].rows) == ("lines", 2)
    assert status["c.pdf"].status == "rejected"
    stream = landing.landing_directory_stream(spark, base)
    assert stream.isStreaming and stream.columns == files.columns
