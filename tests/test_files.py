import io
import zipfile
from collections import Counter

from pyspark.sql import types as T

from feedmerge.sources.delimited import read_delimited, write_delimited

# Made-up values chosen to break naive CSV and XML encodings.
TRICKY = [None, "", " a ", "null", "NA", "line\nbreak", 'quo"te', "back\\slash", "comma,x", "ümlaut",
          "\\N", "  ", "\r\nx", '"', "tab\tx", "_x0041_", "ctl\x01char", "<&>"]
# Values that look like the marker of NULL in delimited files; workbooks cannot hold them.
MARKERS = ["\x00", "\x00\x00", "\x00a"]


def _frame(spark, more=()):
    schema = T.StructType([T.StructField("i", T.StringType()), T.StructField("v", T.StringType())])
    rows = [(str(i), v) for i, v in enumerate([*TRICKY, *more])] + [("dup", "same"), ("dup", "same")]
    return spark.createDataFrame(rows, schema)


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = _frame(spark, MARKERS)
    folder = str(tmp_path / "csv")
    write_delimited(df.repartition(3), folder)
    back = read_delimited(spark, folder, df.schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def _hand_written_workbook() -> bytes:
    # A workbook as a spreadsheet program writes it: shared strings, numbers,
    # booleans and a skipped cell (B3).
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>3</v></c><c r="C2" t="b"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>NA</t></is></c><c r="C3" t="str"><v>null</v></c></row>'
        "</sheetData></worksheet>"
    )
    shared = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        "<si><t>make</t></si><si><t>month</t></si><si><t>flag</t></si><si><r><t>Mer</t></r><r><t>cedes</t></r></si></sst>"
    )
    workbook = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="Other" sheetId="2" r:id="rId2"/><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"/>')
    return buf.getvalue()
