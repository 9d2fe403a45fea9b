"""CSV exports read back exactly; landing checks its columns before writing."""

import datetime as dt
import os

import pytest

from churnlens.plans import ingest
from churnlens.sources import csv
from churnlens.sources.tables import SESSIONS_SCHEMA


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up values with separators, quotes, line breaks, blanks and missing-value tokens.
    rows = [
        ("a,b", 1, 1.5), ('say "hi"', 2, None), ("two\nlines", None, 2.0), (" ", 4, 0.0),
        ("", 5, 1.0), (None, 6, 2.0), ("NA", 7, 3.0), ("#N/A", 8, 4.0), ("  padded  ", 9, 5.0), ("Ünïcode", 10, 6.0),
    ]
    schema = "text string, n int, x double"
    path = os.path.join(scratch_dir, "export")
    csv.write_csv(spark.createDataFrame(rows + rows[:2], schema).repartition(3), path)
    back = sorted(csv.read_csv(spark, path, schema).collect(), key=lambda r: r["n"] or 0)
    expected = sorted([(None if t in csv.MISSING_TOKENS else t, n, x) for t, n, x in rows + rows[:2]],
                      key=lambda r: r[1] or 0)
    assert [tuple(r) for r in back] == expected


def test_session_timestamps_survive_any_session_zone(spark, scratch_dir):
    stamp = dt.datetime(2026, 6, 1, 0, 30, 24, 704543)
    rows = [(1, stamp, 3, 2.5, 0, 1, 0), (2, None, None, None, None, None, None)]
    path = os.path.join(scratch_dir, "sessions")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        csv.write_csv(spark.createDataFrame(rows, SESSIONS_SCHEMA), path)
        text = "".join(spark.read.text(path).rdd.map(lambda r: r[0] + "\n").collect())
        assert "2026-06-01T00:30:24.704543Z" in text
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        back = csv.read_sessions_csv(spark, path)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert sorted(back.collect(), key=lambda r: r[0]) == sorted(
            spark.createDataFrame(rows, SESSIONS_SCHEMA).collect(), key=lambda r: r[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_landing_fails_without_writing_when_a_column_is_missing(spark, scratch_dir):
    df = spark.createDataFrame([("c1", 1, 2.0, "2.0")], "customerID string, tenure int, MonthlyCharges double, TotalCharges string")
    path = os.path.join(scratch_dir, "landed")
    with pytest.raises(ingest.MissingColumnsError, match="Churn"):
        ingest.land(df, path, "telco_customers")
    assert not os.path.exists(path)


def test_landing_keeps_every_row(spark, scratch_dir):
    rows = [("c1", 1, 2.0, "2.0", "No")] * 3 + [(None, None, None, None, None)]
    df = spark.createDataFrame(rows, "customerID string, tenure int, MonthlyCharges double, TotalCharges string, Churn string")
    report = ingest.land(df, os.path.join(scratch_dir, "landed"), "telco_customers").first()
    assert (report["table"], report["rows"], report["columns"]) == ("telco_customers", 4, 5)
    assert sorted(spark.read.parquet(os.path.join(scratch_dir, "landed")).collect(), key=str) == sorted(df.collect(), key=str)


def _workbook(path, sheets):
    """A minimal .xlsx with the given sheets (name, sheet XML) and a shared string table."""
    import zipfile

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{entries}</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        book.writestr("xl/sharedStrings.xml",
                      f"<sst {ns}><si><t>customerID</t></si><si><t>c-1</t></si><si><r><t>Month-</t></r><r><t>to-month</t></r></si></sst>")
        for i, (_, xml) in enumerate(sheets):
            book.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{xml}</sheetData></worksheet>")


def test_workbooks_read_first_sheet_with_header(spark, scratch_dir):
    from churnlens.sources.workbooks import read_workbooks

    first = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>tenure</t></is></c><c r="B1" t="s"><v>0</v></c>'
        '<c r="C1" t="inlineStr"><is><t>Contract</t></is></c><c r="D1" t="inlineStr"><is><t>Paperless</t></is></c>'
        '<c r="E1" t="inlineStr"><is><t>extra</t></is></c></row>'
        '<row r="2"><c r="A2"><v>12</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c>'
        '<c r="D2" t="b"><v>1</v></c><c r="E2"><v>9</v></c></row>'
        '<row r="3"><c r="A3"><v>3.0</v></c><c r="C3" t="inlineStr"><is><t xml:space="preserve"> </t></is></c></row>'
        '<row r="4"><c r="B4" t="inlineStr"><is><t>c-3</t></is></c><c r="D4" t="b"><v>0</v></c></row>'
    )
    ignored = '<row r="1"><c r="A1" t="inlineStr"><is><t>tenure</t></is></c></row><row r="2"><c r="A2"><v>99</v></c></row>'
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    _workbook(os.path.join(folder, "a.xlsx"), [("first", first), ("second", ignored)])
    _workbook(os.path.join(folder, "b.xlsx"), [("only", first)])
    schema = "customerID string, tenure int, Contract string, Paperless boolean, missing double"
    rows = read_workbooks(spark, folder, schema).drop("source").collect()
    expected = [("c-1", 12, "Month-to-month", True, None), (None, 3, " ", None, None), ("c-3", None, None, False, None)]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected * 2, key=repr)


def test_workbooks_missing_path_is_an_error(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from churnlens.sources.workbooks import read_workbooks

    with pytest.raises(AnalysisException):
        read_workbooks(spark, os.path.join(scratch_dir, "absent.xlsx"), "a string").count()
