"""Readers: text CSV round trip, tolerant mode, workbook parsing and the classifier."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from plandelta.sources.exports import read_text_csv, write_text_csv


def test_csv_round_trip_all_text(spark):
    # made-up rows for the test: quoted newlines, commas, quotes and empty cells
    rows = [("A1", "line one\nline two", ""), ("B2", 'says "hi", twice', None), ("C3", "plain", "x")]
    df = spark.createDataFrame(rows, "code string, note string, extra string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_text_csv(df, out)
    back = read_text_csv(spark, out, ["code", "note", "extra"])
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("A1", "line one\nline two", None), ("B2", 'says "hi", twice', None), ("C3", "plain", "x")]
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)


def test_csv_tolerant_skips_malformed(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("a,b\n1,2\n3,4,5,6\n7,8\n")
    got = read_text_csv(spark, folder, ["a", "b"], tolerant=True).collect()
    assert sorted((r.a, r.b) for r in got) == [("1", "2"), ("7", "8")]


def _tiny_xlsx(rows: list[list[str]]) -> bytes:
    """A one-sheet workbook with inline strings and one shared string."""
    import io
    import zipfile

    def cell(r: int, c: int, v: str) -> str:
        ref = f"{chr(65 + c)}{r}"
        if v == "shared":
            return f'<c r="{ref}" t="s"><v>0</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    sheet = "".join(f'<row r="{i}">' + "".join(cell(i, c, v) for c, v in enumerate(row) if v) + "</row>"
                    for i, row in enumerate(rows, start=1))
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      '<sheet name="S1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" '
                                                 f'Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>from the table</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_parser_pads_rows(spark):
    from plandelta.sources.workbook import parse_workbook, workbook_rows

    data = _tiny_xlsx([["h1", "h2", "h3"], ["a"], ["", "shared", "c"]])
    rows = list(parse_workbook(data))
    assert rows == [("S1", 0, ["h1", "h2", "h3"]), ("S1", 1, ["a", "", ""]), ("S1", 2, ["", "from the table", "c"])]
    folder = tempfile.mkdtemp(prefix="wb-")
    with open(os.path.join(folder, "X-test.xlsx"), "wb") as fh:
        fh.write(data)
    got = sorted((r.sheet, r.row_idx, list(r.cells)) for r in workbook_rows(spark, folder).collect())
    assert got == [(s, i, c) for s, i, c in rows]


def test_classifier_held_out_accuracy(spark, sf01):
    from plandelta.plans.issue_model import held_out_accuracy, issue_category_classifier
    from plandelta.sources.exports import ExportSet

    scored = issue_category_classifier(ExportSet(spark, sf01).issue_log)
    acc = held_out_accuracy(scored).first()
    assert acc.held_out_rows > 0 and acc.accuracy >= 0.6
    assert scored.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    labels = {r[0] for r in ExportSet(spark, sf01).issue_log.select("rca_group_category").distinct().collect()}
    assert {r.predicted for r in scored.select("predicted").distinct().collect()} <= labels


def test_classifier_keeps_model_and_review_queue(spark, sf01):
    from plandelta.plans.issue_model import REVIEW_CONFIDENCE, issue_category_classifier
    from plandelta.sources.exports import ExportSet

    home = tempfile.mkdtemp(prefix="model-")
    scored = issue_category_classifier(ExportSet(spark, sf01).issue_log, f"{home}/model", f"{home}/review")
    acc = spark.read.parquet(f"{home}/model/held_out_accuracy").first()
    assert acc.held_out_rows > 0 and 0 <= acc.accuracy <= 1
    assert os.path.isdir(f"{home}/model/model/stages")
    queue = spark.read.parquet(f"{home}/review")
    want = scored.where(F.col("rca_group_category").isNull() & (F.col("confidence") < REVIEW_CONFIDENCE))
    assert queue.count() == want.count()
