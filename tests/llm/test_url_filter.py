"""All hosts and pages in these tests are synthetic."""

import random

import numpy as np
import pytest

from panelkit.llm.queries import URL_RULES
from panelkit.llm.url_filter import filter_urls, extract_host_links, propagate_trust
from tests.comparing import assert_same_rows
from tests.llm.corpora import uses_python_udf, with_conflicting_columns


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id bigint, url string, html string")
    )


def build_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">more</a>' for host in hosts
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://net/es/\n#", "net", "/es/\n", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, ((None, case[0], None) for case in cases)), URL_RULES
    )
    assert_same_rows(
        verdicts_df.drop("trust", "distrust"), ((None, *case[1:]) for case in cases)
    )
    assert not uses_python_udf(verdicts_df)


def test_rule_length_tie_prefers_longer_host(spark):
    verdicts_df = filter_urls(
        create_pages_df(spark, [(1, "x://a.org/b/", "")]),
        {"org/b/": "allow", "a.org/": "block"},
    )
    assert verdicts_df.first().rule == "a.org/"


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        "<p>text</p>" * 50_000
        + build_links_html("B.org", "b.org", "a.org")
        + "<A HREF=//c.org>"
    )
    html += "<a href='/local'><img src='http://d.org/'><a data-href='http://e.org'> http://f.org"
    links_df = extract_host_links(
        create_pages_df(spark, [(1, "http://a.org/", html), (2, None, html)])
    )
    assert_same_rows(links_df, [("a.org", "b.org"), ("a.org", "c.org")])


def test_propagation_solves_pagerank_equations(spark):
    rng = random.Random(0)
    num_hosts = 30
    damping = 0.3
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(70)} | {
        (n, 0) for n in range(1, 20)
    }
    seeds = [("0", False), ("1", True), ("2", True), ("3", False)]
    score_rows = propagate_trust(
        spark.createDataFrame(
            [(str(a), str(b)) for a, b in links], "source string, target string"
        ),
        spark.createDataFrame(seeds, "host string, trusted boolean"),
        damping,
        tolerance=1e-4,
    ).collect()
    adjacency = np.zeros((num_hosts, num_hosts))
    for source, target in links:
        adjacency[target, source] = 1
    for score_col, matrix, seed_hosts in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0, 3]),
    ):
        coefficients = np.eye(num_hosts) - damping * matrix / np.maximum(
            matrix.sum(axis=0), 1
        )
        expected = np.linalg.solve(
            coefficients, (1 - damping) * np.isin(range(num_hosts), seed_hosts)
        )
        scores = {int(row.host): row[score_col] for row in score_rows}
        assert [scores.get(host, 0) for host in range(num_hosts)] == pytest.approx(
            expected, abs=4e-4
        )


def test_hosts_without_matching_rule_are_classified_by_links(spark):
    outlinks = {
        "good.test": ["vouched.org"],
        "bad.test": ["victim.org"],
        "vouched.org": ["bad.test"],
        "farm.org": ["bad.test"],
        "feeder.org": ["farm.org"],
        "victim.org": [],
        "alone.org": [],
    }
    rows = [
        (1, f"http://{host}/", build_links_html(*targets))
        for host, targets in outlinks.items()
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), {"good.test/": "allow", "bad.test/": "block"}
    )
    blocked_df = verdicts_df.filter("verdict = 'block'").select("host")
    assert_same_rows(blocked_df, [("bad.test",), ("farm.org",), ("feeder.org",)])


def get_host_verdicts(spark, outlinks, **options):
    rows = [
        (1, f"http://{host}/", build_links_html(*targets))
        for host, targets in outlinks.items()
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), {"com/": "allow", "bad.test/": "block"}, **options
    )
    return {row.host: (row.verdict, row.distrust) for row in verdicts_df.collect()}


def test_many_unlinked_seeds_do_not_change_verdicts(spark):
    chain = {"bad.test": [], "farm.org": ["bad.test"], "feeder.org": ["farm.org"]}
    verdicts = get_host_verdicts(
        spark, chain | {f"site{n}.com": [] for n in range(3000)}
    )
    assert verdicts["feeder.org"] == ("block", pytest.approx(0.15 * 0.85**2))
    assert {host: verdicts[host] for host in chain} == get_host_verdicts(spark, chain)


def test_small_distrust_contributions_accumulate(spark):
    link_farms = {f"farm{n}.org": ["bad.test"] for n in range(2000)}
    unlinked_seeds = {f"site{n}.com": [] for n in range(2000)}
    verdicts = get_host_verdicts(
        spark, {"bad.test": [], "feeder.org": link_farms} | link_farms | unlinked_seeds
    )
    assert verdicts["feeder.org"] == ("block", pytest.approx(0.15 * 0.85**2))


def test_lower_threshold_propagates_distrust_over_more_hops(spark):
    chain = {
        "bad.test": [],
        "a.org": ["bad.test"],
        "b.org": ["a.org"],
        "c.org": ["b.org"],
    }
    verdicts = get_host_verdicts(spark, chain, min_distrust=1e-7, damping=0.01)
    assert verdicts["c.org"] == ("block", pytest.approx(0.99 * 0.01**3))


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert filter_urls(create_pages_df(spark, []), URL_RULES).isEmpty()
    assert (
        filter_urls(create_pages_df(spark, [(1, "http://a.org/", "")]), {})
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="deny"):
        filter_urls(create_pages_df(spark, []), {"org/": "deny"})
