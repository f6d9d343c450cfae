"""Split CSV records into cells and parse the cell values.

Spark's CSV reader applies one column order to all files in a read, but each export has its own header and column
count. Records are therefore split into arrays first, and cells are then selected by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions import to_column, reused

# Cell values that are treated as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches the contents of a quoted cell, where quotes are escaped by doubling.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Matches a record up to its line feed. A quote opens a quoted value only at the start of a cell and is literal elsewhere.
# The pattern behaves the same in Java and Python.
CSV_RECORD_PATTERN = rf'(?:[^"\n]++|(?<![^,\n])"{_QUOTED_TEXT}"|(?<=[^,\n])")*+'

# Matches a cell and its comma. The group omits the enclosing quotes if the cell has no others, which is the usual case.
_CELL_PATTERN = rf'(?:"(?=[^"]*+",))?+((?<=")[^"]*+|"{_QUOTED_TEXT}"[^,]*+|[^,]*+)"?,'
_QUOTED_CELL_PATTERN = rf'(?s)^"({_QUOTED_TEXT})"(.*)'


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(cell)


@reused
def split_cells(record: Column | str) -> Column:
    """Split a complete CSV record into an array of unquoted cells."""
    record = to_column(record)
    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1),
        _unquote,
    )
    return F.when(record.contains('"'), unquoted_cells).otherwise(F.split(record, ","))


def extract_header_record(csv_text: Column | str) -> Column:
    """Return the first CSV record, or null if it is missing or has an unterminated quote."""
    without_bom = F.substr(
        csv_text, to_column(csv_text).startswith("\N{BYTE ORDER MARK}").cast("int") + 1
    )
    header_record = F.regexp_extract(
        without_bom, rf"^(?:\r?\n)*+({CSV_RECORD_PATTERN})(?:\n|\z)", 1
    )
    return F.nullif(F.regexp_replace(header_record, r"\r\z", ""), F.lit(""))


@reused
def present(cell: Column | str) -> Column:
    """Return the cell unchanged, or null if it is a missing-value marker."""
    cell = to_column(cell)
    exceeds_marker_length = F.octet_length(cell) > max(map(len, MISSING_MARKERS))
    return F.when(
        exceeds_marker_length
        | ~F.array_contains(F.expr(f"array{MISSING_MARKERS}"), cell),
        cell,
    )


@reused
def parse_station_id(cell: Column | str) -> Column:
    """Parse a station id as a string, undoing the spreadsheet conversion of ``31001`` to ``31001.0``."""
    cell = to_column(cell)
    is_float_formatted = cell.endswith(".0") & cell.rlike(r"^\d+\.0\z")
    return F.when(is_float_formatted, F.substring_index(cell, ".", 1)).otherwise(
        present(cell)
    )


@reused
def parse_coordinate(cell: Column | str) -> Column:
    """Parse a plain decimal number as a double. Return null for anything else."""
    cell = to_column(cell)
    return F.when(cell.rlike(r"^-?\d+(?:\.\d+)?\z"), cell).try_cast("double")
