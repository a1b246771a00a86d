"""Statement files of any container as numbered lines of delimited text.

Files arrive with their bytes: ZIP archives, CSV files and workbooks.  Every
statement inside becomes rows of text lines, so that one parser serves them
all; whatever can't be read becomes a row that says why.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.sources.archives import in_batches, reason_of, text_lines
from quarterbook.sources.workbooks import first_sheet_rows

STATEMENT_COLUMNS = ["path", "member", "line_no", "line", "error"]
STATEMENT_SCHEMA = "path string, member string, line_no int, line string, error string"

# Field delimiters and line ends; a cell that holds one is quoted.
_SPECIAL = set(';,\t|"\r\n')


def _field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if _SPECIAL & set(value) else value


def _statement_lines(name: str, stream) -> Iterator[tuple[int, str]]:
    if name.lower().endswith(".csv"):
        yield from text_lines(stream, errors="strict")
        return
    for row_no, cells in first_sheet_rows(stream):
        yield row_no, ";".join(_field(cells.get(i, "")) for i in range(1, max(cells) + 1))


def _file_lines(path: str, content: bytes) -> Iterator[tuple]:
    """Rows of one landed file; a statement with an error row may have lines before it."""
    kinds = (".csv", ".xlsx")
    if path.lower().endswith(kinds):
        try:
            for line_no, line in _statement_lines(path, io.BytesIO(content)):
                yield path, "", line_no, line, None
        except Exception as error:  # damage takes many forms; the other files still count
            yield path, "", None, None, reason_of(error)
    elif path.lower().endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except Exception as error:
            yield path, "", None, None, reason_of(error)
            return
        for info in archive.infolist():
            if info.is_dir() or not info.filename.lower().endswith(kinds):
                continue
            try:
                with archive.open(info) as member:
                    for line_no, line in _statement_lines(info.filename, member):
                        yield path, info.filename, line_no, line, None
            except Exception as error:
                yield path, info.filename, None, None, reason_of(error)


def statement_lines(files: DataFrame) -> DataFrame:
    """``path, member, line_no, line, error`` of every statement in ``files`` (``path, content``).

    Statements are files ending in ``.csv`` or ``.xlsx`` in any case, alone or
    anywhere in a ``.zip``; ``member`` is the path inside the archive, empty
    outside one.  Text must be UTF-8.  Of a workbook the first sheet counts: a
    row becomes one line of ``;``-separated cells under its own row number.  A
    file or statement that can't be read to its end has one row with a reason in
    ``error``; lines read before that are there too, so leave out the
    statements that have such a row.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            landed = zip(batch["path"], batch["content"], strict=True)
            yield from in_batches((row for f in landed for row in _file_lines(*f)), STATEMENT_COLUMNS)

    return files.select("path", F.col("content").cast("binary")).mapInPandas(read, STATEMENT_SCHEMA)
