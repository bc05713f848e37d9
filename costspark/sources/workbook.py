"""Bill workbooks (.xlsx): a folder of files read as one cell table, and one file per bill written.

There is no spreadsheet library here, so a small reader and writer handle
plain cell values in the Office Open XML layout: shared and inline strings,
numbers, booleans, cached formula values and skipped cells.  Styles and
formulas are not evaluated.  Each file is read and written inside one task, row
by row, so a task never holds all cells of a sheet; a file that cannot be read
gives an error row instead of failing the job.

Files are written by the executors to the file system that the output folder
names, so the folder must lie in a store that all of them share.
"""

from __future__ import annotations

import io
import math
import re
import uuid
import zipfile
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a worksheet can hold, header included.
SHEET_ROW_LIMIT = 1_048_576
CHUNK_CELLS = 50_000  # cells of a file that a task holds at a time

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELL_SCHEMA = ("source_file string, row_no long, position int, header string, value string, error string")


def column_letters(index: int) -> str:
    """Spreadsheet column name of a 0-based index: 0 is A, 26 is AA."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def column_index(ref: str) -> int:
    """0-based column index of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


# Characters that XML forbids or changes, and an underscore that would begin an escape.
_FORBIDDEN = "\x00-\x08\x0b-\x1f\ufffe\uffff"
_TO_ESCAPE = re.compile(f"[{_FORBIDDEN}]|_(?=x[0-9A-Fa-f]{{4}}[_{_FORBIDDEN}])")


def _text(value: str) -> str:
    return escape(_TO_ESCAPE.sub(lambda m: f"_x{ord(m.group()):04X}_", value))


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        if isinstance(value, float) and not math.isfinite(value):
            return ""
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text(str(value))}</t></is></c>'


def write_xlsx(file, sheet: str, header: list[str], rows: Iterable) -> int:
    """Write a one-sheet workbook to an open binary file: the header row, then ``rows``, one at a time.

    Rows are lists of values; None is an empty cell.  Returns how many rows there were.
    """
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["pr"]}">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
            f'<sheet name="{escape(sheet, {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["pr"]}">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>'),
    }
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as out:
            out.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                       f'<worksheet xmlns="{_NS["m"]}"><sheetData>').encode())
            for r, values in enumerate(chain([header], rows), start=1):
                cells = "".join(_cell(f"{column_letters(c)}{r}", v) for c, v in enumerate(values))
                out.write(f'<row r="{r}">{cells}</row>'.encode())
            out.write(b"</sheetData></worksheet>")
    return r - 1


def xlsx_bytes(sheet: str, header: list[str], rows: Iterable) -> bytes:
    """A one-sheet workbook as :func:`write_xlsx` writes it."""
    buf = io.BytesIO()
    write_xlsx(buf, sheet, header, rows)
    return buf.getvalue()


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _cell_value(c, shared: list[str]) -> str | None:
    t = c.get("t")
    if t == "inlineStr":
        node = c.find("m:is", _NS)
        text = "".join(x.text or "" for x in node.iter(f"{{{_NS['m']}}}t")) if node is not None else ""
        return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), v.text) if t == "str" else v.text


def _elements(file, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of an XML file as they are read; each is let go before the next one."""
    parents = []
    for event, node in ET.iterparse(file, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            if parents:
                parents[-1].clear()


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of the first sheet as they are read: (row number, {position: text}).

    Only the texts that the workbook shares between cells are held throughout.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as file:
                shared = ["".join(x.text or "" for x in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(file, "si")]
        with z.open(path) as file:
            for i, row in enumerate(_elements(file, "row")):
                cells = {}
                for j, c in enumerate(row.findall("m:c", _NS)):
                    cells[column_index(c.get("r")) if c.get("r") else j] = _cell_value(c, shared)
                yield int(row.get("r") or i + 1), cells


def read_first_sheet(content: bytes) -> tuple[dict[int, str], list[tuple[int, dict[int, str]]]]:
    """Header cells and data rows of the first sheet: ({position: text}, [(row_no, {position: text})])."""
    rows = sheet_rows(content)
    header_no, header = next(rows, (0, {}))
    return header, [(n - header_no, cells) for n, cells in rows]


def _file_cells(path: str, content: bytes) -> Iterator[tuple]:
    rows = sheet_rows(content)
    header_no, header = next(rows, (0, {}))
    for number, cells in rows:
        for p in sorted(header):
            yield path, number - header_no, p, header[p], cells.get(p) or None, None


def _scan_files(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of each file, some thousands at a time."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                cells = _file_cells(path, content)
                some = list(islice(cells, CHUNK_CELLS))
                if len(some) == CHUNK_CELLS:
                    # No cell of a file counts before all of it has proved readable.
                    deque(cells, maxlen=0)
                    cells = _file_cells(path, content)
                    some = list(islice(cells, CHUNK_CELLS))
            except Exception as exc:
                cells, some = iter(()), [(path, None, None, None, None, f"{type(exc).__name__}: {exc}")]
            while some:
                yield pd.DataFrame(some, columns=["source_file", "row_no", "position", "header", "value", "error"])
                some = list(islice(cells, CHUNK_CELLS))


def read_workbooks(spark: SparkSession, folder: str, name_pattern: str = r"bq_(\d+)\.xlsx$") -> DataFrame:
    """Every ``.xlsx`` file of ``folder`` as cells: one row per data row and header column.

    ``bill_id`` is taken from the file name by ``name_pattern``; ``row_no``
    counts data rows from 1, ``position`` columns from 0.  Empty cells give a
    null value.  An unreadable file gives one row with ``error`` set.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    cells = files.select("path", "content").mapInPandas(_scan_files, CELL_SCHEMA)
    bill = F.regexp_extract(F.col("source_file"), name_pattern, 1)
    return cells.select(
        "source_file",
        F.when(F.col("error").isNull(), F.when(bill != "", bill.cast("long"))).alias("bill_id"),
        "row_no", "position", "header", "value", "error")


MANIFEST_SCHEMA = "bill_id long, path string, sheet string, rows long, error string"
MANIFEST_NAMES = ["bill_id", "path", "sheet", "rows", "error"]
MANIFEST_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path for the local file API."""
    return re.sub(r"^file:(//)?", "", path)


def write_workbooks(lines: DataFrame, folder: str, sheet: str, run_time: str,
                    bill_col: str = "bill_id", order_col: str = "line_no",
                    row_limit: int = SHEET_ROW_LIMIT) -> DataFrame:
    """One workbook per bill in ``folder``; returns the manifest of files.

    ``folder`` must be new.  Each file holds one sheet named ``sheet``: the input
    column names, then the bill's rows in ``order_col`` order with repeats kept.  A
    bill that cannot be written gets ``error`` set and ``rows`` 0; the other bills are
    still written.  Files are written under a temporary name and renamed, so a file
    with its final name is whole and a retried task keeps it.  The manifest is lazy:
    materialise it once.  One bill is one file, which one task writes row by row.  Bills
    with more rows than a sheet holds are stored as one Parquet table instead, at
    ``folder`` with ``-oversized`` after it, before any rows are grouped.
    """
    columns = lines.columns
    sizes = lines.groupBy(bill_col).agg(F.count(F.lit(1)).alias("_rows"))
    too_big = sizes.filter(F.col("_rows") >= row_limit)
    fits = lines.join(sizes.filter(F.col("_rows") < row_limit).select(bill_col), bill_col, "left_semi")
    oversized = f"{folder}-oversized"
    if too_big.head(1):
        lines.join(too_big, bill_col, "left_semi").select(columns).write.parquet(oversized)
    folder = local_path(folder)

    at = columns.index(bill_col)

    def plain(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return None
        return value.isoformat() if hasattr(value, "isoformat") else value

    def write_one(bill: int, rows: Iterator[list]) -> tuple:
        path = f"{folder}/bq_{bill}_{run_time}.xlsx"
        try:
            store, place = fs.FileSystem.from_uri(path)
            if store.get_file_info(place).type != fs.FileType.NotFound:
                return bill, path, sheet, sum(1 for _ in rows), None
            store.create_dir(place.rpartition("/")[0])
            partial = f"{place}.{uuid.uuid4().hex}.partial"
            with store.open_output_stream(partial) as fh:
                n = write_xlsx(fh, sheet, columns, rows)
            store.move(partial, place)
            return bill, path, sheet, n, None
        except Exception as exc:
            return bill, path, sheet, 0, f"{type(exc).__name__}: {exc}"

    def write_all(batches):
        """The rows come bill by bill, each in order."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for bill, own in groupby(rows, key=lambda row: row[at]):
            done = write_one(int(bill), ([plain(v) for v in row] for row in own))
            yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(done, MANIFEST_TYPES)], names=MANIFEST_NAMES)

    ordered = fits.select(columns).repartition(bill_col).sortWithinPartitions(bill_col, F.col(order_col).asc_nulls_last())
    written = ordered.mapInArrow(write_all, MANIFEST_SCHEMA)
    refused = too_big.select(F.col(bill_col).cast("long").alias("bill_id"), F.lit(None).cast("string").alias("path"),
                             F.lit(sheet).alias("sheet"), F.lit(0).cast("long").alias("rows"),
                             F.lit(f"bill has more rows than a sheet holds; its lines are in {oversized}").alias("error"))
    return written.unionByName(refused)
