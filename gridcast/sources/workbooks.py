"""Season-total ingestion: yearly spreadsheet workbooks (.xlsx) into one season table.

Spark has no spreadsheet source, so workbooks are read as binary files and decoded on
the executors with the standard library: an .xlsx file is a zip archive of XML parts.
Only the first sheet of each workbook is read; its first row is the header, and every
later row becomes one output row with the workbook's file name and the row number as
provenance. Shared strings, inline strings, numbers and skipped (sparse) cells are
handled. A workbook cannot be split, so parallelism is across files.

Decoded cells arrive as text and are cast by column name: names and positions lose
surrounding white space, years written as ``2014.0`` become ``2014``, blank cells are
null.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import strip_whitespace

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Season columns the projection jobs use, with the type each is cast to.
SEASON_COLUMNS = {
    "Name": "string",
    "FantPos": "string",
    "Year": "int",
    "PosRank": "int",
    "Age": "int",
    "G": "int",
    "GS": "int",
    "PPRPG": "double",
    "RushingAtt": "int",
    "RushingTD": "int",
    "RushingY_A": "double",
    "ReceivingTgt": "int",
    "ReceivingTD": "int",
    "ReceivingY_R": "double",
    "PassingCmp": "int",
    "PassingAtt": "int",
    "PassingYds": "int",
    "PassingTD": "int",
}
TEXT_COLUMNS = ("Name", "FantPos")
ROWS_PER_BLOCK = 10_000

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = workbook.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    if first is None:
        raise ValueError("workbook has no sheets")
    rel_id = first.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet relationship {rel_id} not found")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{MAIN_NS}t")) for si in root.iter(f"{MAIN_NS}si")]


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN_NS}is")
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))
    value = cell.find(f"{MAIN_NS}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def decode_workbook(content: bytes):
    """Yield (row number, {header: text}) for every data row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = _shared_strings(archive)
        sheet = _first_sheet_path(archive)
        header: dict[int, str] = {}
        number = 0
        with archive.open(sheet) as stream:
            for _, elem in ElementTree.iterparse(stream):
                if elem.tag != f"{MAIN_NS}row":
                    continue
                # A row without a number follows the one before it.
                number = int(elem.get("r") or number + 1)
                cells = {}
                for position, cell in enumerate(elem.iter(f"{MAIN_NS}c")):
                    ref = cell.get("r")
                    col = _column_index(_CELL_REF.match(ref).group(1)) if ref else position
                    cells[col] = _cell_text(cell, strings)
                elem.clear()
                if number == 1:
                    header = {col: (text or "").strip() for col, text in cells.items()}
                    continue
                yield number, {header[c]: v for c, v in cells.items() if c in header}


def _decoder(columns: list[str]):
    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = posixpath.basename(path)
                rows = ([values.get(c) for c in columns] + [name, number] for number, values in decode_workbook(bytes(content)))
                # Blocks bound the memory that decoded rows take, however large the workbook.
                while block := list(islice(rows, ROWS_PER_BLOCK)):
                    yield pd.DataFrame(block, columns=[*columns, "source_file", "source_row"])
    return decode


def read_workbooks(spark: SparkSession, path: str, columns: dict[str, str] = SEASON_COLUMNS) -> DataFrame:
    """Decode every .xlsx file under ``path`` into the season table."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    names = list(columns)
    schema = ", ".join(f"`{c}` string" for c in names) + ", source_file string, source_row int"
    decoded = files.mapInPandas(_decoder(names), schema)
    typed = []
    for name, kind in columns.items():
        value = F.col(f"`{name}`")
        if name in TEXT_COLUMNS:
            value = strip_whitespace(value)
        elif kind in ("int", "long"):
            value = F.trim(value).try_cast("double").cast(kind)
        elif kind != "string":
            value = F.trim(value).try_cast(kind)
        typed.append(value.alias(name))
    return decoded.select(*typed, "source_file", "source_row")
