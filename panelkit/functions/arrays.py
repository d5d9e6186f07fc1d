"""Array expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted, non-empty array."""
    size = F.size(values)
    return (
        values[F.shiftright(size - 1, 1)].cast("double") + values[F.shiftright(size, 1)]
    ) / 2
