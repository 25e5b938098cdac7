"""Spreadsheet workbooks (.xlsx) as long rows: one row per sheet row.

Workbooks are zip archives of XML parts. Each file is read by Spark's
``binaryFile`` source and parsed inside a task (``mapInPandas``) into
(file, sheet, row_idx, cells) rows, ragged rows padded to the sheet's widest
row. Everything after this reader is ordinary DataFrame work.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKBOOK_ROW_SCHEMA = "file string, sheet string, row_idx int, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def parse_workbook(data: bytes) -> Iterator[tuple[str, int, list[str]]]:
    """(sheet, row_idx, cells) for every row of every sheet, padded per sheet."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    for sheet in book.findall("m:sheets/m:sheet", _NS):
        name = sheet.get("name")
        part = target[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        part = part if part.startswith("xl/") else f"xl/{part}"
        root = ET.fromstring(z.read(part))
        rows: list[tuple[int, list[str]]] = []
        width = 0
        for i, row in enumerate(root.findall("m:sheetData/m:row", _NS)):
            idx = int(row.get("r", i + 1)) - 1
            cells: dict[int, str] = {}
            for pos, c in enumerate(row.findall("m:c", _NS)):
                col = _col_index(c.get("r")) if c.get("r") else pos
                kind = c.get("t")
                if kind == "s":
                    v = c.find("m:v", _NS)
                    value = shared[int(v.text)] if v is not None and v.text else ""
                elif kind == "inlineStr":
                    value = _text(c)
                else:
                    v = c.find("m:v", _NS)
                    value = v.text if v is not None and v.text is not None else ""
                cells[col] = value
            n = max(cells) + 1 if cells else 0
            width = max(width, n)
            rows.append((idx, [cells.get(k, "") for k in range(n)]))
        for idx, cells in rows:
            yield name, idx, cells + [""] * (width - len(cells))


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            for sheet, idx, cells in parse_workbook(bytes(content)):
                out.append((path, sheet, idx, cells))
        yield pd.DataFrame(out, columns=["file", "sheet", "row_idx", "cells"])


def workbook_rows(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """All sheet rows of the workbooks under ``path`` (one task per file batch)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_parse_batches, WORKBOOK_ROW_SCHEMA)


def workbook_name(file_col) -> "F.Column":
    """File stem of a workbook path (e.g. 'ASHP-prod' for '.../ASHP-prod.xlsx')."""
    return F.regexp_extract(file_col, r"([^/]+)\.xlsx$", 1)
