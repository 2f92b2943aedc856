"""Readers and writers of stored files (every file here is made up for the tests)."""

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.sources import workbooks
from haulcast.sources.site_files import import_site_files
from haulcast.sources.tables import MissingColumnError, conform_schema, read_daily_log
from haulcast.sources.workbooks import WorkbookError, parse_workbook, read_workbooks
from haulcast.schema import DAILY_LOG_SCHEMA

HEADER = ["day", "production_kg", "backlog_kg", "harvesters", "trips", "relay_pct", "rain_mm", "weigh_hour", "kg_per_trip"]


def _xlsx(rows, date1904=False, shared=True, header=HEADER, time_hour=False) -> bytes:
    """A minimal workbook: shared-string header, a date style, and the given rows (None = blank)."""
    strings = list(header)

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, dt.date):
            epoch = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
            return f'<c r="{ref}" s="1"><v>{(v - epoch).days}</v></c>'
        if isinstance(v, str):
            if shared:
                if v not in strings:
                    strings.append(v)
                return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        style = ' s="2"' if time_hour and ref[0] == "H" else ""
        return f'<c r="{ref}"{style}><v>{v}</v></c>'

    cols = "ABCDEFGHIJ"
    body = ['<row r="1">' + "".join(cell(f"{cols[j]}1", h) for j, h in enumerate(header)) + "</row>"]
    for i, r in enumerate(rows, start=2):
        body.append(f'<row r="{i}">' + "".join(cell(f"{cols[j]}{i}", v) for j, v in enumerate(r)) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<workbookPr date1904="{1 if date1904 else 0}"/><sheets><sheet name="a" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Target="worksheets/data.xml"/></Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {ns}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="20"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/worksheets/data.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_workbook_cells_dates_and_blanks():
    data = _xlsx([[dt.date(2026, 3, 5), 1200.5, None, 120, 10, 40.0, 0.0, 1.5, 120.0], [dt.date(2026, 3, 6), None, 0.0, None, 9, None, None, None, None]], date1904=True)
    frame = parse_workbook(data, "42.xlsx")
    assert list(frame["site_id"]) == [42, 42]
    assert list(frame["day"]) == [dt.date(2026, 3, 5), dt.date(2026, 3, 6)]
    assert frame["production_kg"].iloc[0] == 1200.5 and frame["production_kg"].isna().iloc[1]
    assert int(frame["harvesters"].iloc[0]) == 120 and frame["harvesters"].isna().iloc[1]


def test_sheets_are_read_by_column_names_looked_up_once_for_all_rows():
    row = [dt.date(2026, 3, 5), 1200.5, None, 120, 10, 40.0, 0.0, 1.5, 120.0]
    before = workbooks._column_index.cache_info()
    frame = parse_workbook(_xlsx([row, [None] * 9, *[row] * 50]), "42.xlsx")
    after = workbooks._column_index.cache_info()
    assert len(frame) == 51 and after.misses - before.misses <= len(HEADER)
    assert workbooks._column_index("A") == 0 and workbooks._column_index("AB") == 27


def test_workbook_errors_name_the_file():
    with pytest.raises(WorkbookError, match="7.xlsx"):
        parse_workbook(b"not a zip", "7.xlsx")
    broken = _xlsx([], header=HEADER[:-1] + ["load"])
    with pytest.raises(WorkbookError, match="8.xlsx: missing required column"):
        parse_workbook(broken, "8.xlsx")


def test_hours_shown_as_times_and_bad_cells():
    row = [dt.date(2026, 3, 5), 10.0, 1.0, 5, 2, 3.0, 0.0, 0.5625, 5.0]
    frame = parse_workbook(_xlsx([row], time_hour=True), "9.xlsx")
    assert frame["weigh_hour"].tolist() == [13.5] and parse_workbook(_xlsx([row]), "9.xlsx")["weigh_hour"].tolist() == [0.5625]
    with pytest.raises(WorkbookError, match="9.xlsx: unreadable value"):
        parse_workbook(_xlsx([[*row[:3], "many", *row[4:]]]), "9.xlsx")


def test_site_files_become_one_timeline(spark, scratch):
    headers = {"Date": "day", "Fruit (kg)": "production_kg", "Trips/Day": "trips", "Relay %": "relay_pct"}
    own = ["Remarks", *({v: k for k, v in headers.items()}.get(c, c) for c in HEADER)]
    days = [dt.date(2026, 3, d) for d in (5, 6, 7)]
    logged = [[days[0], 1200.5, None, 120, 10, 40.0, 0.0, 1.5, 120.0], [days[1], 0.0, 0.0, 0, 0, None, None, None, None]]
    with open(os.path.join(scratch, "3.xlsx"), "wb") as fh:
        fh.write(_xlsx([["x", *row] for row in [*logged, logged[0]]], header=own))
    entries = [
        {"for day": "2026-03-05", "trips/day": 7},
        {"for day": "2026-03-06", "trips/day": 8, "by": "x"},
        {"for day": "2026-03-06", "trips/day": 9},
        {"for day": "2026-03-07", "trips/day": -1},
        {"for day": None, "trips/day": 5},
        {"for day": "soon"},
    ]
    for site, items in ((3, entries), (4, entries[:1]), (5, [])):
        with open(os.path.join(scratch, f"{site}.json"), "w") as fh:
            json.dump(items, fh)
    fields = {"for day": "day", "trips/day": "trips"}
    got = import_site_files(spark, scratch, headers, fields).select("site_id", "day", "trips", "production_kg", "weigh_hour_adj", "source").collect()
    assert sorted(map(tuple, got)) == [
        (3, days[0], 10, 1200.5, 25.5, "log"),
        (3, days[1], 9, 0.0, 13.5, "entry"),
        (4, days[0], 7, 0.0, 13.5, "entry"),
    ]


def test_read_workbooks_folder(spark, scratch):
    for site, shared in ((3, True), (4, False)):
        with open(os.path.join(scratch, f"{site}.xlsx"), "wb") as fh:
            fh.write(_xlsx([[dt.date(2026, 1, site), 10.0, 1.0, 5, 2, 3.0, 0.0, 12.0, 5.0]], shared=shared))
    got = sorted((r.site_id, r.day, r.harvesters) for r in read_workbooks(spark, scratch).collect())
    assert got == [(3, dt.date(2026, 1, 3), 5), (4, dt.date(2026, 1, 4), 5)]


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, dt.date(2026, 1, 1))], "site_id long, day date")
    with pytest.raises(MissingColumnError, match="production_kg"):
        conform_schema(df, DAILY_LOG_SCHEMA, "daily log")


def test_extra_columns_pass_through(spark, scratch):
    cols = [f.name for f in DAILY_LOG_SCHEMA.fields]
    with_note = T.StructType(DAILY_LOG_SCHEMA.fields + [T.StructField("note", T.StringType())])
    df = spark.createDataFrame([(1, dt.date(2026, 1, 1), *[None] * 8, "x")], with_note)
    df.write.parquet(os.path.join(scratch, "log"))
    got = read_daily_log(spark, os.path.join(scratch, "log"))
    assert got.columns == cols + ["note"]
    assert got.filter(F.col("note") == "x").count() == 1


def test_json_log_without_a_required_column_is_refused(spark, scratch):
    with open(f"{scratch}/log.json", "w") as f:
        f.write(json.dumps({"site_id": 1, "day": "2026-01-01", "production_kg": 1.5}))
    with pytest.raises(MissingColumnError, match="backlog_kg"):
        read_daily_log(spark, f"{scratch}/log.json", "json")


def test_number_columns_read_blanks_texts_and_fractions():
    day = dt.date(2026, 1, 2)
    rows = [[day, 1.5, "7", 3.9, None, " ", "2.5", 6, None], [day, None, 8, "4", 2, 1, None, 6.5, None]]
    frame = parse_workbook(_xlsx(rows), "4.xlsx").astype(object)
    assert frame.where(frame.notna(), None).to_numpy().tolist() == [
        [4, day, 1.5, 7.0, 3, None, None, 2.5, 6.0, None],
        [4, day, None, 8.0, 4, 2, 1.0, None, 6.5, None],
    ]
