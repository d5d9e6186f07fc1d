"""Tests comparing connected components, fuzzy name matching and hotspot regions to brute force."""

from collections import defaultdict
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelkit.operators.components import connected_components, label_components
from panelkit.operators.dashboard import parse_feed
from panelkit.operators.identity import find_similar_states, cluster_spellings
from panelkit.operators.maps import find_hotspot_regions
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.warehouses import make_feed_row, create_table_df, report


def collect_clusters(node_labels) -> set[frozenset]:
    clusters = defaultdict(set)
    for node, label in node_labels:
        clusters[label].add(node)
    assert all(label in nodes for label, nodes in clusters.items())
    return set(map(frozenset, clusters.values()))


@given(st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=50))
def test_components_are_labelled_with_min_node_id(edges):
    src, dst = np.array(edges, dtype=int).reshape(-1, 2).T
    components = brute_force.components([*edges, *zip(range(40), range(40))])
    expected = {node: min(component) for component in components for node in component}
    assert dict(enumerate(label_components(40, src, dst))) == expected


@pytest.mark.parametrize("edges_per_chunk", [40, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_chunk):
    rng = Random(11)
    edges = [*pairwise(range(-600, 0)), *[(2**62, leaf) for leaf in range(1000, 1500)]]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(150)] * 2
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, (7, 7))), names=["a", "b"])
    )
    node_labels = connected_components(edges_df, edges_per_chunk).collect()
    assert collect_clusters(node_labels) == brute_force.components(edges)


def test_spellings_cluster_transitively_by_coordinates_except_origin(spark):
    def make_report(state, latitude, longitude):
        return report(state, "Aland", 1, latitude=latitude, longitude=longitude)

    linked_rows = [
        make_report(f"Name {n:02}", float(n + step), 1.0)
        for n in range(40)
        for step in (0, 1)
    ]
    unlinked_rows = [make_report("Name 20", 0.0, 0.0), make_report("Nowhere", 0.0, 0.0)]
    unlinked_rows += [make_report(None, None, 1.0), make_report("", 99.0, 1.0)]
    clusters_df = cluster_spellings(
        create_table_df(spark, "daily_reports", linked_rows + unlinked_rows)
    )
    expected_linked = [(f"Name {n:02}", "Name 20", 40) for n in range(40)]
    assert_same_rows(
        clusters_df.select("province_state", "main_state", "cluster_size"),
        [*expected_linked, ("Nowhere", "Nowhere", 1), ("", "", 1)],
    )


def test_find_similar_states_returns_all_pairs_within_edit_distance_one(spark):
    short_names = [
        "".join(chars)
        for length in range(4)
        for chars in product("aAb 😀", repeat=length)
    ]
    long_name = "lake ward " * 40 + "end"
    places = [(name, "Aland") for name in short_names]
    variants = (
        "a",
        long_name,
        long_name[1:],
        long_name[:-1] + "x",
        long_name[:200] + long_name[202:],
    )
    places += [(name, "Borea") for name in variants]

    expected = []
    for (state_a, country_a), (state_b, country_b) in combinations(sorted(places), 2):
        distance = brute_force.edit_distance(
            state_a.strip().lower(), state_b.strip().lower()
        )
        if country_a == country_b and distance <= 1:
            expected.append((country_a, state_a, state_b, distance, 1, 1))
    clean_df = spark.createDataFrame(places, "state string, country string")
    assert_same_rows(find_similar_states(clean_df), expected)


def test_find_similar_states_compares_long_values_without_truncation(spark):
    # Synthetic example of what an unclosed quote could leave in the state field.
    malformed = "".join(Random(6).choices("abcdé", k=200_000))
    names = [
        malformed,
        malformed[:150_000] + malformed[150_001:],
        malformed[:-2] + "xx",
    ]
    clean_df = spark.createDataFrame(
        pa.table({"state": names, "country": ["Aland"] * 3})
    )
    assert_same_rows(
        find_similar_states(clean_df), [("Aland", *sorted(names[:2]), 1, 1, 1)]
    )


def test_hotspot_regions_wrap_at_antimeridian_and_do_not_span_weeks(spark):
    rng = Random(4)
    grid = product(
        (1, 8), (-90, -89, *range(84, 90)), (*range(172, 180), *range(-180, -172))
    )
    cells = [cell for cell in grid if rng.random() < 0.35]
    rows = [
        make_feed_row(
            f"2020-03-{week:02}",
            new="25",
            latitude=f"{lat + 0.5}N",
            longitude=str(lon + 0.5),
        )
        for week, lat, lon in cells * 2 + [(1, 83, 175)]
    ]
    adjacent_pairs = [
        (a, b)
        for a, b in product(cells, cells)
        if a[0] == b[0] and abs(a[1] - b[1]) <= 1 and abs(a[2] - b[2]) in (0, 1, 359)
    ]
    expected = [
        (*cell, *min(region)[1:], len(region), 50.0 * len(region))
        for region in brute_force.components(adjacent_pairs)
        for cell in region
    ]
    feed_df = parse_feed(create_table_df(spark, "dashboard_feed", rows))
    actual = find_hotspot_regions(feed_df).drop("cell_cases").collect()
    assert_same_rows([(row[0].day, *row[1:]) for row in actual], expected)
