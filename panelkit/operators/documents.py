"""Output schemas, conversions and id validation for the delta panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import COUNTS, DATE, INCREMENTS, PANEL_KEY, LOCATION_KEY, TOTALS
from panelkit.functions.ids import DEFAULT_ID_BITS, ID_TYPES, document_id, export_id
from panelkit.storage.scratch import materialize

PANEL_SCHEMA = """
    state string, country string, record_date date, total_confirmed bigint, new_confirmed bigint,
    total_deaths bigint, new_deaths bigint, total_recovered bigint, new_recovered bigint
"""
EXPORT_SCHEMA = """
    state string, country string, recordDate date, totalConfirmed bigint, totalDeaths bigint,
    totalRecovered bigint, id int, newConfirmed bigint, newDeaths bigint, newRecovered bigint
"""
_DOCUMENT_FIELDS = """
    recordDate date, state string, country string, totalConfirmed bigint, newConfirmed bigint,
    totalDeaths bigint, newDeaths bigint, totalRecovered bigint, newRecovered bigint
"""


class DuplicateIdError(ValueError):
    """Raised when two documents share an id, so one would overwrite the other in a keyed store."""


def camel_case(name: str) -> str:
    """Convert a column name to the camelCase consumers use, e.g. ``total_deaths`` to ``totalDeaths``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def rename_to_camel_case(df: DataFrame) -> DataFrame:
    """Rename all columns with `camel_case`, preserving their order."""
    return df.toDF(*map(camel_case, df.columns))


def to_export(panel: DataFrame) -> DataFrame:
    """Convert the panel to the CSV export schema: location, date, totals, 32-bit id and increments."""
    return rename_to_camel_case(
        panel.select(*PANEL_KEY, *TOTALS, export_id().alias("id"), *INCREMENTS)
    )


def to_documents(panel: DataFrame, id_bits: int = DEFAULT_ID_BITS) -> DataFrame:
    """Convert the panel to documents: id, date, location, and a total and increment per measure."""
    counts = [F.col(name).cast("bigint") for name in COUNTS]
    return rename_to_camel_case(
        panel.select(document_id(id_bits).alias("id"), DATE, *LOCATION_KEY, *counts)
    )


def document_schema(id_bits: int = DEFAULT_ID_BITS) -> str:
    """Return the output schema of `to_documents` as a DDL string."""
    return f"id {ID_TYPES[id_bits]}, {_DOCUMENT_FIELDS}"


def validate_unique_ids(documents: DataFrame) -> None:
    """Raise if two documents share an id. Only the ids are shuffled."""
    _raise_on_id_collision(documents.groupBy("id").count().filter(F.col("count") > 1))


def find_documents_to_upsert(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Materialize and return the documents that are new or changed relative to ``stored``.

    Raises if two documents share an id, or one would overwrite a document for another location or date.
    A single join on id detects changes and both collisions, so each side is computed and shuffled once.
    """
    existing = stored.select("id", F.struct(*documents.columns).alias("before"))
    joined = documents.join(existing.hint("merge"), "id", "left")
    key_columns = [camel_case(name) for name in PANEL_KEY]
    has_key_mismatch = F.struct(*key_columns) != F.struct(
        *[f"before.{name}" for name in key_columns]
    )
    is_duplicate = F.count("*").over(Window.partitionBy("id")) > 1
    joined = joined.withColumn(
        "shared", is_duplicate | (F.isnotnull("before") & has_key_mismatch)
    )
    is_changed = ~F.struct(*documents.columns).eqNullSafe(F.col("before"))
    changes = materialize(joined.filter(F.col("shared") | is_changed).drop("before"))
    _raise_on_id_collision(changes.filter("shared"))
    return changes.drop("shared")


def _raise_on_id_collision(collisions: DataFrame) -> None:
    if (duplicate_id := collisions.agg(F.min("id")).first()[0]) is not None:
        raise DuplicateIdError(f"id {duplicate_id} belongs to more than one document")
