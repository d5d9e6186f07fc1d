"""Brute-force Python reference implementations that compute expected test results."""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from datetime import datetime

from panelkit.columns import MEASURES


def delta_panel(reports: Sequence[dict]) -> list[tuple]:
    """Build the delta panel from valid reports whose locations are already normalized."""
    totals = Counter()
    for row in reports:
        date = datetime.strptime(row["file_path"][-14:-4], "%m-%d-%Y").date()
        key = (row["province_state"], row["country_region"], date)
        for measure in MEASURES:
            totals[*key, measure] += row.get(measure) or 0

    dates = sorted({key[2] for key in totals})
    rows = []
    for location in {key[:2] for key in totals}:
        for prev_date, date in zip([None, *dates], dates):
            counts = []
            for measure in MEASURES:
                total = totals[*location, date, measure]
                counts += [total, total - totals[*location, prev_date, measure]]
            rows.append((*location, date, *counts))
    return rows


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of the graph as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def isotonic_regression(values: Sequence[int]) -> list[float]:
    """Fit each position using the max-min formula over the means of all intervals containing it."""
    size = len(values)
    intervals = [(a, b) for a in range(size) for b in range(a, size)]
    means = {(a, b): sum(values[a : b + 1]) / (b - a + 1) for a, b in intervals}
    return [
        max(min(means[a, b] for b in range(i, size)) for a in range(i + 1))
        for i in range(size)
    ]
