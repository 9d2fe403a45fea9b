"""Spreadsheet workbooks (.xlsx): the first sheet of each file, first row as header.

Spark lists and reads the files (``binaryFile``); each workbook is decoded in
an executor task by ``mapInPandas``, so a folder of many workbooks is read in
parallel and no file passes through the driver. A workbook is a zip of XML
parts: the workbook part names the sheets in order, its relationships part
points at the first sheet's XML, and text cells either index the shared
string table or hold their text inline. Cells are emitted as text and cast to
the declared schema in the JVM afterwards. A path that does not exist is an
error, as is a file that is not a workbook.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_CELL_REF = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node) -> str:
    """All text runs of a string item, joined."""
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet, row by row; empty cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
        if first is None:
            raise ValueError("workbook has no sheets")
        rel_id = first.get(f"{REL}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            table = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in table.iter(f"{MAIN}si")]
        sheet = ElementTree.fromstring(book.read(sheet_path))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{MAIN}row"):
        values: dict[int, str | None] = {}
        for position, cell in enumerate(row.iter(f"{MAIN}c")):
            ref = cell.get("r")
            col = _column_index(ref) if ref else position
            kind = cell.get("t", "n")
            v = cell.find(f"{MAIN}v")
            if kind == "inlineStr":
                inline = cell.find(f"{MAIN}is")
                value = _text(inline) if inline is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind == "e":
                value = None
            else:
                value = v.text
            values[col] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Cast cell text to ``dtype``; whole-number types accept integral decimals such as '12.0'."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        number = text.try_cast("double")
        return F.when(number == F.floor(number), number.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(F.upper(text).isin("TRUE", "1"), F.lit(True)).when(F.upper(text).isin("FALSE", "0"), F.lit(False))
    return text.try_cast(dtype)


def read_workbooks(spark: SparkSession, path: str | list[str], schema: str | T.StructType) -> DataFrame:
    """Rows of the first sheet of every workbook at ``path`` (files, folders or globs), typed by ``schema``.

    Header names are matched exactly; declared columns a sheet lacks are null
    and extra sheet columns are dropped. ``source`` names the file of each row.
    """
    declared = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    names = [f.name for f in declared.fields]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    text_schema = T.StructType([T.StructField("source", T.StringType()),
                                *[T.StructField(n, T.StringType()) for n in names]])

    def decode(batches):
        import pandas as pd

        for pdf in batches:
            for source, content in zip(pdf["path"], pdf["content"]):
                out = []
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [h if h is not None else "" for h in rows[0]]
                position = {h: i for i, h in reversed(list(enumerate(header)))}
                for row in rows[1:]:
                    if not row:
                        continue
                    out.append([source, *[row[position[n]] if n in position and position[n] < len(row) else None
                                          for n in names]])
                yield pd.DataFrame(out, columns=["source", *names])

    text = files.mapInPandas(decode, text_schema)
    return text.select("source", *[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in declared.fields])
