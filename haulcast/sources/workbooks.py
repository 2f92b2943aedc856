"""Bulk ingest of per-site daily-log workbooks (.xlsx).

Spark lists the folder and hands each workbook's bytes to one task, where a
small parser reads the first sheet with ``zipfile`` and ``xml.etree``: shared
and inline strings, numbers, booleans, blank cells and date cells (serial
numbers under a date format, in the 1900 or 1904 system).  The site comes
from the file name, ``<site_id>.xlsx``.  A file that is not a readable
workbook, or whose header lacks a required column, fails the job with the
file's name.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import compress
from xml.etree import ElementTree

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import haulcast
from haulcast.schema import DAILY_LOG_SCHEMA
from haulcast.session import ship_package

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SHEET_COLUMNS = [f.name for f in DAILY_LOG_SCHEMA.fields if f.name != "site_id"]
INTEGER_COLUMNS = {"harvesters", "trips"}

# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}


class WorkbookError(ValueError):
    """A workbook could not be read as a daily log."""


@cache
def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]+", letters):
        raise ValueError(f"no column {letters!r}")
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or a time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = set()
    fmts = root.find(f"{MAIN_NS}numFmts")
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
            if any(ch in code for ch in "dyhms"):
                custom.add(int(f.get("numFmtId")))
    xfs = root.find(f"{MAIN_NS}cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or fid in custom:
                out.add(i)
    return out


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{MAIN_NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    sheet = wb.find(f"{MAIN_NS}sheets")[0]
    rid = sheet.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return (target.lstrip("/") if target.startswith("/") else f"xl/{target}"), date1904
    raise WorkbookError("first sheet not found")


def serial_to_date(serial: float, date1904: bool = False) -> dt.date:
    """A spreadsheet date serial as a date (the fraction, a time of day, is dropped)."""
    epoch = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    return epoch + dt.timedelta(days=int(serial // 1))


class Days(float):
    """The number of a cell that shows a date or a time: whole days and parts of a day."""


def sheet_rows(data: bytes) -> tuple[list[list[object]], bool]:
    """Cell values of the first sheet, row by row, and whether its dates count from 1904.

    Blank cells are ``None``; cells that show a date or a time are :class:`Days`.
    """
    zf = zipfile.ZipFile(io.BytesIO(data))
    sheet_path, date1904 = _first_sheet(zf)
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{MAIN_NS}si")]
    dates = _date_styles(zf)
    rows, cell_tag, value_tag = [], f"{MAIN_NS}c", f"{MAIN_NS}v"
    for row in ElementTree.fromstring(zf.read(sheet_path)).iter(f"{MAIN_NS}row"):
        cells: list[object] = []
        for pos, c in enumerate(row.iter(cell_tag)):
            ref, kind, v = c.get("r"), c.get("t", "n"), c.find(value_tag)
            idx = _column_index(ref.rstrip("0123456789")) if ref else pos
            text = v.text if v is not None else None
            if kind == "inlineStr":
                is_ = c.find(f"{MAIN_NS}is")
                value = _text(is_) if is_ is not None else None
            elif text is None:
                value = None
            elif kind == "n":
                value = (Days if int(c.get("s", "0")) in dates else float)(text)
            elif kind == "s":
                value = shared[int(text)]
            elif kind in ("str", "e"):
                value = text
            elif kind == "b":
                value = text == "1"
            elif kind == "d":
                value = dt.date.fromisoformat(text[:10])
            else:
                value = (Days if int(c.get("s", "0")) in dates else float)(text)
            if idx >= len(cells):
                cells += [None] * (idx + 1 - len(cells))
            cells[idx] = value
        rows.append(cells)
    return rows, date1904


def _as_day(v: object, date1904: bool) -> dt.date | None:
    if v is None or v == "":
        return None
    if isinstance(v, dt.date):
        return v
    if isinstance(v, float):
        return serial_to_date(v, date1904)
    return dt.date.fromisoformat(str(v).strip()[:10])


def _as_number(v: object) -> float | None:
    return None if v is None or (isinstance(v, str) and v.strip() == "") else float(v)


def _as_numbers(cells: list[object], integer: bool) -> np.ndarray:
    """A column of numbers, NaN where a cell is blank; only columns with texts such as blanks are read cell by cell."""
    try:
        numbers = np.array(cells, float)
    except ValueError:
        numbers = np.array([_as_number(v) for v in cells], float)
    return np.trunc(numbers) if integer else numbers


def _as_hour(v: object) -> float | None:
    """A weighing hour typed as a number or as a time of day."""
    return round(v * 24, 6) if isinstance(v, Days) else _as_number(v)


def parse_workbook(data: bytes, name: str, headers: dict[str, str] | None = None) -> pd.DataFrame:
    """The daily-log rows of one workbook; ``name`` is its file name, ``<site_id>.xlsx``.

    ``headers`` names the log column that each of the workbook's own headers stands for.
    """
    m = re.match(r"^(-?[0-9]+)\.xlsx$", name)
    if not m:
        raise WorkbookError(f"{name}: file name is not <site_id>.xlsx")
    try:
        rows, date1904 = sheet_rows(data)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, IndexError, TypeError, ValueError) as e:
        raise WorkbookError(f"{name}: not a readable workbook ({e})") from e
    header = [str(h).strip() if h is not None else "" for h in (rows[0] if rows else [])]
    titles = {c: c for c in SHEET_COLUMNS} | {column: title for title, column in (headers or {}).items()}
    missing = [titles[c] for c in SHEET_COLUMNS if titles[c] not in header]
    if missing:
        raise WorkbookError(f"{name}: missing required column(s) {', '.join(missing)}")
    where = {c: header.index(titles[c]) for c in SHEET_COLUMNS}
    columns = [[r[i] if i < len(r) else None for r in rows[1:]] for i in where.values()]
    filled = [cells.count(None) < len(cells) for cells in zip(*columns, strict=True)]
    out: dict[str, list | np.ndarray] = {"site_id": [int(m.group(1))] * sum(filled)}
    try:
        for c, cells in zip(where, columns, strict=True):
            cells = compress(cells, filled)
            if c == "day":
                out[c] = [_as_day(v, date1904) for v in cells]
            elif c == "weigh_hour":
                out[c] = [_as_hour(v) for v in cells]
            else:
                out[c] = _as_numbers(list(cells), c in INTEGER_COLUMNS)
    except (TypeError, ValueError) as e:
        raise WorkbookError(f"{name}: unreadable value ({e})") from e
    frame = pd.DataFrame(out, columns=["site_id", *SHEET_COLUMNS])
    for c in INTEGER_COLUMNS:
        frame[c] = frame[c].astype("Int64")
    return frame


def read_workbooks(spark: SparkSession, folder: str, headers: dict[str, str] | None = None) -> DataFrame:
    """One typed daily-log row per sheet row of every ``*.xlsx`` workbook in ``folder``.

    Workbooks with their own headers are read with ``headers``, such as ``{"Trips/Day": "trips"}``.
    Columns that it leaves out go by the log's names.
    """
    ship_package(spark, haulcast)

    def parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield parse_workbook(bytes(content), path.rsplit("/", 1)[-1], headers)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInPandas(parse_files, schema=DAILY_LOG_SCHEMA)
