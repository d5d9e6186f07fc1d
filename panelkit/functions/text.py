"""Full-string regex matching and CSV line parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following cell, either quoted per RFC 4180 or unquoted. The quantifiers
# are possessive so that a long cell needs no backtracking stack.
_COMMA_AND_CELL = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return F.ltrim(text) == ""


def csv_cells(line: Column) -> Column:
    """Split a CSV line of any width into unquoted, untrimmed cells, preserving empty strings."""
    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_CELL))
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def get_non_empty_cell(cells: Column, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or absent."""
    return F.nullif(F.get(cells, index), F.lit(""))


def strip_bom(line: Column) -> Column:
    """Strip the byte-order mark that some editors prepend to the header line."""
    return F.regexp_replace(line, r"\A\uFEFF", "")


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)
