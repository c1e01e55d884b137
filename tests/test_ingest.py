"""File ingestion: play logs bound by header name, and workbooks decoded on executors."""

import io
import os
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
import pytest

from gridcast.jobs import write_ingest
from gridcast.plans.projection import ProjectionRun
from gridcast.sources.workbooks import SEASON_COLUMNS, read_workbooks

HEADER_A = "game_date,play_type,qb_scramble,epa,wpa,rusher_player_name,receiver_player_name,passer_player_name,play_desc"
HEADER_B = "passer_player_name,play_desc,wpa,epa,receiver_player_name,rusher_player_name,qb_scramble,play_type,game_date"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def workbook(sheet_rows, extra_sheet=True):
    """A minimal workbook; the data sheet is listed first."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = f'<sheet name="Data" sheetId="1" r:id="rIdData"/>' + ('<sheet name="Other" sheetId="2" r:id="rIdOther"/>' if extra_sheet else "")
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rIdData" Type="worksheet" Target="worksheets/data.xml"/>'
        '<Relationship Id="rIdOther" Type="worksheet" Target="/xl/worksheets/other.xml"/></Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Name</t></si><si><t xml:space="preserve">  Alex Stone* </t></si><si><t>Year</t></si></sst>')
        z.writestr("xl/worksheets/data.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr("xl/worksheets/other.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Name</t></is></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>Ignore Me</t></is></c></row></sheetData></worksheet>')
    return buffer.getvalue()


def test_workbooks_decode_first_sheet(spark, scratch):
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>FantPos</t></is></c>'
        '<c r="C1" t="s"><v>2</v></c><c r="D1" t="inlineStr"><is><t>PPRPG</t></is></c>'
        '<c r="E1" t="inlineStr"><is><t>Age</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="inlineStr"><is><t> RB</t></is></c>'
        '<c r="C2"><v>2014.0</v></c><c r="E2"><v>25</v></c></row>'
        '<row r="5"><c r="B5" t="inlineStr"><is><t>WR</t></is></c><c r="C5"><v>2015</v></c><c r="D5"><v>12.5</v></c></row>'
    )
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "totals_2014.xlsx"), "wb") as handle:
        handle.write(workbook(rows))
    got = read_workbooks(spark, folder).orderBy("source_row").collect()
    assert [(r["Name"], r["FantPos"], r["Year"], r["PPRPG"], r["Age"], r["source_file"], r["source_row"]) for r in got] == [
        ("Alex Stone*", "RB", 2014, None, 25, "totals_2014.xlsx", 2),
        (None, "WR", 2015, 12.5, None, "totals_2014.xlsx", 5),
    ]


def test_rows_without_numbers_follow_one_another(spark, scratch, monkeypatch):
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    rows = "".join(f"<row>{cell.format(text)}</row>" for text in ["Name", *(f"Player {k}" for k in range(25))])
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "plain.xlsx"), "wb") as handle:
        handle.write(workbook(rows))
    got = read_workbooks(spark, folder).orderBy("source_row").collect()
    assert [(r["Name"], r["source_row"]) for r in got] == [(f"Player {k}", k + 2) for k in range(25)]


def _sheet(table):
    """Rows of a data sheet with one cell per value that is present."""
    rows = []
    for number, values in enumerate([table.columns, *table.itertuples(index=False)], 1):
        cells = "".join(
            f'<c r="{chr(65 + k)}{number}" t="inlineStr"><is><t>{escape(str(v))}</t></is></c>' for k, v in enumerate(values) if not pd.isna(v)
        )
        rows.append(f'<row r="{number}">{cells}</row>')
    return "".join(rows)


def test_ingested_tables_can_be_projected_by_player_id(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{tables}/plays.parquet").write.option("header", True).option("escape", '"').csv(f"{scratch}/logs")
    seasons = spark.read.parquet(f"{tables}/season_totals.parquet").orderBy("source_file", "source_row").toPandas()
    os.makedirs(f"{scratch}/books")
    for name, rows in seasons.groupby("source_file"):
        with open(f"{scratch}/books/{name}", "wb") as handle:
            handle.write(workbook(_sheet(rows[[*SEASON_COLUMNS, "player_id"]])))
    write_ingest(spark, f"{scratch}/logs", f"{scratch}/books", f"{scratch}/tables")
    columns = ["Name", "Year", "player_id", "prev_year_snaps", "prev_year_PPRPG"]
    for position in ("RB", "QB"):
        given, read = (
            ProjectionRun.from_tables(spark, folder, key="id").feature_rows(position).select(*columns).distinct()
            for folder in (tables, f"{scratch}/tables")
        )
        assert given.count() > 0 and given.exceptAll(read).isEmpty() and read.exceptAll(given).isEmpty()
