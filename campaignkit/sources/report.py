"""Reading the campaign summary report.

The report is exported as CSV files whose header follows a preamble of a fixed
number of arbitrary lines. Fields may be quoted and contain commas, doubled
quotes and newlines, so a file cannot be split: each is parsed whole in one
task, and the read scales with the number of files. A file must fit into one
row, which holds at most 2 GB.

Every file is read by its own header. Only the different header lines reach the
driver, to name the columns of the result.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.sources import files

# Written for an empty unquoted CSV field, so that it reads back as NULL while
# a quoted empty field reads back as ''.
NULL_SENTINEL = "\ue000"
BATCH_RECORDS = 10_000
PREAMBLE_LINES = 5


def csv_options(multi_line: bool = True) -> dict[str, str]:
    """Reader options that keep values exactly as written."""
    return {
        "multiLine": str(multi_line).lower(),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": NULL_SENTINEL,
        "mode": "PERMISSIVE",
        "inferSchema": "false",
    }


def column_names(header: Sequence[str]) -> list[str]:
    """Names of a header's columns, all different: as ``schema.raw_name``; a
    name's later occurrences get '_1', '_2' and so on, a column without a name
    is 'unnamed_' and its 0-based position."""
    names: list[str] = []
    for position, cell in enumerate(header):
        name = schema.raw_name(cell) or f"unnamed_{position}"
        later = 0
        while (chosen := f"{name}_{later}" if later else name) in names:
            later += 1
        names.append(chosen)
    return names


def split_report(content: str, preamble_lines: int = PREAMBLE_LINES) -> tuple[list[str], str]:
    """The header of a report file, which is the line after the preamble
    whatever that says, and the text after it."""
    *_, header, body = [*content.split("\n", preamble_lines + 1), "", ""][:preamble_lines + 2]
    return next(csv.reader([header.rstrip("\r")]), []), body


def _records(file: str, content: str, required: Sequence[str], preamble_lines: int) -> Iterator[tuple[int, dict[str, str | None]]]:
    header, body = split_report(content, preamble_lines)
    if not set(required) <= set(header):
        raise ValueError(f"report file without the expected header: {file}")
    names = column_names(header)
    csv.field_size_limit(2 ** 31 - 1)
    position = 0
    for record in csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL):
        if record:
            position += 1
            if len(record) > len(names):
                raise ValueError(f"record {position} of {file} has {len(record)} fields, its header {len(names)}")
            yield position, dict(zip(names, record))


def read_report(spark: SparkSession, root: str, required: Sequence[str] = tuple(schema.REPORT_HEADERS),
                glob: str = "*.csv", preamble_lines: int = PREAMBLE_LINES) -> DataFrame:
    """Report rows of every CSV file under ``root``, all values as strings.

    Columns: report_file (path relative to ``root``), row_ord (1-based position
    among the file's data records), the required columns in their order, then
    all others by name (see ``column_names``); a column that a file lacks is
    NULL there. An empty unquoted field is NULL and a quoted empty field is ''.
    The header is the line after ``preamble_lines`` lines; a file whose header
    lacks a required name, or with a record wider than its header, fails the
    job."""
    required = list(required)
    root_uri = files.qualified(spark, root).rstrip("/") + "/"
    whole = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("content")))

    def relative(path: str) -> str:
        inside = unquote(path.split(":", 1)[-1]).lstrip("/")
        return inside.removeprefix(unquote(root_uri.split(":", 1)[-1]).lstrip("/"))

    line = F.regexp_extract("content", rf"^(?:[^\n]*\n){{{preamble_lines}}}([^\n]*)", 1)
    headers = [split_report(row.line, 0)[0] for row in whole.select(line.alias("line")).distinct().collect()]
    layouts = [column_names(header) for header in headers if set(required) <= set(header)]
    if not layouts:
        raise ValueError(f"no report file matching {glob} under {root} has a header with columns {required}")
    known = [schema.raw_name(name) for name in required]
    names = known + sorted({name for layout in layouts for name in layout} - set(known))
    columns = pa.schema([("report_file", pa.string()), ("row_ord", pa.int64()), *((name, pa.string()) for name in names)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held, file = [], relative(row["file"])
                for position, values in _records(file, row["content"], required, preamble_lines):
                    held.append({"report_file": file, "row_ord": position} | values)
                    if len(held) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(held, columns)
                        held = []
                yield pa.RecordBatch.from_pylist(held, columns)

    return whole.mapInArrow(rows, ", ".join(["report_file string", "row_ord long", *(f"`{name}` string" for name in names)]))
