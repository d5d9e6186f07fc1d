"""Expressions that extract metadata from the path of a daily file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.dates import YEAR
from panelkit.functions.text import matches


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def file_folder(path: Column) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def file_stem(path: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def file_date(path: Column) -> Column:
    """Parse the report date from a ``MM-dd-yyyy.csv`` file name; return null for any other name."""
    is_valid_name = matches(
        _byte_slice_from_end(path, 15, 15), rf"/?\d\d-\d\d-{YEAR}\.csv"
    )
    iso_date = F.concat_ws(
        "-", _byte_slice_from_end(path, 8, 4), _byte_slice_from_end(path, 14, 5)
    )
    return F.when(is_valid_name, iso_date.try_cast("date"))


def _byte_slice_from_end(text: Column, offset: int, length: int) -> Column:
    """Slice by bytes, which takes constant time; slicing a string requires counting characters."""
    return F.substring(text.cast("binary"), -offset, length).cast("string")
