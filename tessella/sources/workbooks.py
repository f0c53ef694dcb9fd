"""Spreadsheet files and ZIP archives decoded into the cell table.

Files are read by Spark's ``binaryFile`` source and decoded on the executors
with ``mapInArrow``, one file at a time, so parallelism comes from the number
of files and no workbook ever passes through the driver. An archive is opened
on the executor and only members whose name contains a keyword are decoded.

The decoder reads the cached values of an Office Open XML workbook with the
standard library: shared and inline strings (leading spaces kept), booleans,
error values, cached formula results, numbers (integers kept apart from
floats by their written form) and dates (numbers carrying a date format).
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = ("file string, member string, sheet string, sheet_index int, row_index int, col_index int, "
               "kind string, num double, text string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ARROW_SCHEMA = pa.schema([("file", pa.string()), ("member", pa.string()), ("sheet", pa.string()),
                           ("sheet_index", pa.int32()), ("row_index", pa.int32()), ("col_index", pa.int32()),
                           ("kind", pa.string()), ("num", pa.float64()), ("text", pa.string())])
# Built-in number formats that display dates.
_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = dt.date(1899, 12, 30)
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = any(ch in code for ch in "dy")
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def decode_workbook(data: bytes, file: str, member: str | None):
    """Yield ``(file, member, sheet, sheet_index, row, col, kind, num, text)`` for every non-empty cell."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    dates = _date_styles(z)
    rels = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    for index, sheet in enumerate(book.iterfind("m:sheets/m:sheet", _NS), start=1):
        target = rels[sheet.get(_REL)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        root = ET.fromstring(z.read(path))
        for c in root.iterfind("m:sheetData/m:row/m:c", _NS):
            m = _REF.match(c.get("r", ""))
            if not m:
                continue
            col, row = _col_number(m.group(1)), int(m.group(2))
            t = c.get("t", "n")
            v = c.find("m:v", _NS)
            raw = v.text if v is not None else None
            if t == "inlineStr":
                node = c.find("m:is", _NS)
                if node is None:
                    continue
                yield (file, member, sheet.get("name"), index, row, col, "string", None, _text_of(node))
                continue
            if raw is None:
                continue
            if t == "s":
                yield (file, member, sheet.get("name"), index, row, col, "string", None, shared[int(raw)])
            elif t == "str":
                yield (file, member, sheet.get("name"), index, row, col, "string", None, raw)
            elif t == "b":
                yield (file, member, sheet.get("name"), index, row, col, "bool", None, "TRUE" if raw == "1" else "FALSE")
            elif t == "e":
                yield (file, member, sheet.get("name"), index, row, col, "error", None, raw)
            elif int(c.get("s", "0")) in dates:
                day = _EPOCH + dt.timedelta(days=int(float(raw)))
                yield (file, member, sheet.get("name"), index, row, col, "date", None, day.isoformat())
            elif any(ch in raw for ch in ".eE"):
                x = float(raw)
                yield (file, member, sheet.get("name"), index, row, col, "float", x, str(x))
            else:
                n = int(raw)
                yield (file, member, sheet.get("name"), index, row, col, "int", float(n), str(n))


def decode_file(data: bytes, name: str, keywords: list[str] | None):
    """Cells of one file: a workbook itself, or the matching workbook members of a ZIP archive."""
    z = zipfile.ZipFile(io.BytesIO(data))
    names = z.namelist()
    if "xl/workbook.xml" in names:
        yield from decode_workbook(data, name, None)
        return
    for member in names:
        low = member.lower()
        if not low.endswith((".xlsx", ".xlsm")):
            continue
        if keywords and not any(k.lower() in low for k in keywords):
            continue
        yield from decode_workbook(z.read(member), name, member)


def _decoder(keywords: list[str] | None, batch_rows: int = 50_000):
    def run(batches):
        buf = []
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                for cell in decode_file(content, posixpath.basename(path), keywords):
                    buf.append(cell)
                    if len(buf) >= batch_rows:
                        yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, r)) for r in buf],
                                                         schema=_ARROW_SCHEMA)
                        buf = []
        if buf:
            yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, r)) for r in buf], schema=_ARROW_SCHEMA)
    return run


def decode_files(files: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """The cell table of workbooks and ZIP archives given as rows (``path``, ``content``)."""
    return files.select("path", "content").mapInArrow(_decoder(keywords), CELL_SCHEMA)


def keyword_tag(path: str, tags: dict[str, str]) -> Column:
    """The tag of the first of the keywords, in the order of ``tags``, that ``path`` contains; case matters; NULL without one."""
    return F.coalesce(*(F.when(F.contains(F.col(path), F.lit(keyword)), F.lit(tag)) for keyword, tag in tags.items()))


def read_workbook_cells(spark: SparkSession, path: str, keywords: list[str] | None = None,
                        glob: str | None = None) -> DataFrame:
    """Decode every workbook (``.xlsx``) and ZIP archive under ``path`` into the cell table.

    ``keywords`` filters archive members by name (case-insensitive); plain
    workbook files are always decoded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return decode_files(reader.load(path), keywords)
