"""Rule-based URL filtering, falling back to host reputation in the link graph.

Trust is personalised PageRank seeded from trusted hosts, since good sites rarely link to bad ones.
Distrust is seeded from blocked hosts on the reversed graph, since linking to bad sites is suspect.
The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.workspace import workspace
from panelkit.operators.lookups import find_hot_keys, join_lookup
from panelkit.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` maps patterns like ``example.com/en/`` to ``allow`` or ``block``. A rule matches by
    path prefix on its host and all subdomains. The longest pattern takes precedence, with ties
    going to the longer host. A host seeds trust or distrust if the rules allow or block more than
    half of its pages. A page with no matching rule is blocked if its host's distrust exceeds its
    trust and is at least ``min_distrust``, on a scale where an isolated seed scores
    ``1 - damping``. Regardless of graph size, scores are underestimated by at most
    ``tolerance * min_distrust``, or by ``tolerance`` if ``min_distrust`` is not positive.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and
    is allowed. Null or empty HTML has no links, and long HTML is not truncated. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input produces empty output.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must say {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    parsed_urls = pages.select(
        "page_id", _host().alias("host"), _url_part(2).alias("path")
    )
    rule_matches = parsed_urls.select(
        "*", _longest_matching_rule(rules).alias("fit")
    ).select(*parsed_urls.columns, "fit.*")

    abs_tolerance = tolerance * min_distrust if min_distrust > 0 else tolerance
    scores = propagate_trust(
        extract_host_links(pages), _get_seed_hosts(rule_matches), damping, abs_tolerance
    )
    scored = join_lookup(rule_matches, scores, ["host"], "left", stored=True)
    scored = scored.fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from anchor tags, without self-links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    links = pages.select(_host().alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", _lower_ascii(F.col("target")))
    return links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for all hosts reached from the seeds.

    ``seeds`` has ``host`` and a boolean ``trusted``. Each seed starts with a mass of 1. In each
    iteration, a host retains ``1 - damping`` of its incoming mass and splits the rest among its
    neighbours, if any. Both scores propagate in one join until the residual mass is at most
    ``tolerance``, which bounds the error of any score. The residual is summed over all hosts, since
    many small contributions may still reach the same host. The iteration count is at most
    logarithmic in the number of seeds. A high-degree host's incoming mass is aggregated before the
    shuffle, and its own edges are never shuffled.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the walks end only with 0 <= damping < 1 and a positive tolerance"
        )
    forward_edges = links.select(F.lit(True), "source", "target").toDF(
        "trusted", "host", "next"
    )
    edges = forward_edges.union(links.select(F.lit(False), "target", "source"))
    node_key = ["trusted", "host"]

    with workspace(links.sparkSession) as store:
        edges = store(edges)
        degrees = store(edges.groupBy(node_key).count())
        hot_keys = find_hot_keys(degrees, node_key, F.col("count"))
        edges = store(join_lookup(edges, degrees, node_key, stored=True, hot=hot_keys))
        residuals = [
            store(seeds.select(node_key).distinct().withColumn("mass", F.lit(1.0)))
        ]
        while _total_mass(residuals[-1]) > tolerance:
            messages = join_lookup(
                edges, residuals[-1], node_key, stored=True, hot=hot_keys
            )
            messages = messages.groupBy("trusted", F.col("next").alias("host"))
            contribution = F.col("mass") * damping / F.col("count")
            residuals.append(store(messages.agg(F.sum(contribution).alias("mass"))))

        def sum_retained_mass(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("mass")).otherwise(0.0)) * (
                1 - damping
            )

        by_host = reduce(DataFrame.unionByName, residuals).groupBy("host")
        trusted = F.col("trusted")
        return materialize(
            by_host.agg(
                sum_retained_mass(trusted).alias("trust"),
                sum_retained_mass(~trusted).alias("distrust"),
            )
        )


def _total_mass(residual: DataFrame) -> float:
    return residual.agg(F.sum("mass")).first()[0] or 0.0


def _get_seed_hosts(rule_matches: DataFrame) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    trusted = (
        F.when(has_majority(ALLOW), True)
        .when(has_majority(BLOCK), False)
        .alias("trusted")
    )
    return rule_matches.groupBy("host").agg(trusted).dropna()


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def build_rule_struct(pattern: str | None, verdict: str | None) -> Column:
        return F.struct(F.lit(pattern), F.lit(verdict)).cast(
            "struct<rule:string,verdict:string>"
        )

    matches = []
    for pattern in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path = pattern.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(
            _lower_ascii(F.lit(f".{host}"))
        )
        path_matches = F.col("path").startswith(slash + path)
        matches.append(
            F.when(
                host_matches & path_matches, build_rule_struct(pattern, rules[pattern])
            )
        )
    return F.coalesce(*matches, build_rule_struct(None, None))


def _host() -> Column:
    return _lower_ascii(_url_part(1))


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
