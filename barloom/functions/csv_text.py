"""Parse CSV text whose schema is not known in advance, which ``from_csv`` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following cell. A quoted cell may contain commas, and escapes quotes by doubling them.
_CELL_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*)'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines."""
    return F.array_remove(F.split(text, r"\r?\n"), "")


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(F.substr(cell, F.lit(2)), '"("?)', "$1")
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, unquoted but not trimmed."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_PATTERN))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into trimmed column names."""
    return F.transform(split_cells(line), lambda name: F.trim(name))
