"""Entity resolution for location names, by fuzzy matching and by shared coordinates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import LOCATION_KEY, COORDINATE_COLUMNS
from panelkit.functions.geo import is_usable_point
from panelkit.operators.components import connected_components
from panelkit.operators.lookups import join_lookup
from panelkit.storage.scratch import materialize

SPELLING_COLUMNS = ("country_region", "province_state")


def find_similar_states(clean_reports: DataFrame) -> DataFrame:
    """Find state pairs in a country within edit distance 1, ignoring case and surrounding spaces.

    To avoid comparing all pairs, each name is expanded into patterns with one wildcard, which
    either replaces a character or is inserted between two. Names are one substitution or insertion
    apart if and only if they share a pattern, so an equi-join on patterns yields only true matches.
    """
    normalized_state = F.translate(F.trim("state"), ascii_uppercase, ascii_lowercase)
    locations = (
        clean_reports.groupBy(*LOCATION_KEY)
        .agg(F.count("*").alias("rows"))
        .withColumn("folded", normalized_state)
    )
    locations = materialize(
        locations.withColumn("name_id", F.xxhash64("country", "folded"))
    )
    candidates = _find_similar_name_pairs(
        locations.select("name_id", "country", "folded").distinct()
    )

    def select_join_side(suffix: str) -> DataFrame:
        details = F.struct("state", "rows", "country", "folded").alias(suffix)
        return locations.select(F.col("name_id").alias(f"id_{suffix}"), details)

    pairs = candidates.join(select_join_side("a"), "id_a").join(
        select_join_side("b"), "id_b"
    )
    # The join keys are hashes, so compare the actual strings to rule out collisions.
    a, b = F.col("a.folded"), F.col("b.folded")
    is_match = (F.col("a.country") == F.col("b.country")) & _equal_except_at(
        a, b, F.col("index")
    )
    return pairs.filter((F.col("a.state") < F.col("b.state")) & is_match).select(
        "a.country",
        F.col("a.state").alias("state_a"),
        F.col("b.state").alias("state_b"),
        (a != b).cast("int").alias("edits"),
        F.col("a.rows").alias("rows_a"),
        F.col("b.rows").alias("rows_b"),
    )


def _equal_except_at(a: Column, b: Column, index: Column) -> Column:
    """Check in linear time whether two strings differ by at most one edit at ``index``."""
    suffix_length = F.greatest(F.length(a), F.length(b)) - index - 1
    return (
        (F.abs(F.length(a) - F.length(b)) <= 1)
        & (F.left(a, index) == F.left(b, index))
        & (F.right(a, suffix_length) == F.right(b, suffix_length))
    )


def _find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return the ID pairs of names one edit apart, in both orders, with the edit's ``index``.

    Each name is also paired with itself to match spellings that differ only in case or spaces.
    """
    patterns = _hash_wildcard_patterns(names)
    left = patterns.filter("on_character").selectExpr(
        "pattern", "name_id AS id_a", "index"
    )
    right = patterns.selectExpr("pattern", "name_id AS id_b")
    # Force a sort-merge join: the planner's size estimate misses that patterns far outnumber names.
    matches = left.join(right.hint("merge"), "pattern").filter(
        F.col("id_a") != F.col("id_b")
    )
    both_orders = F.array(
        F.struct("id_a", "id_b"),
        F.struct(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b")),
    )
    self_pairs = names.selectExpr("name_id AS id_a", "name_id AS id_b", "0 AS index")
    pairs = matches.select(F.inline(both_orders), "index").unionByName(self_pairs)
    return pairs.groupBy("id_a", "id_b").agg(F.max("index").alias("index"))


def _hash_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Hash the country, prefix and suffix for every wildcard position in each name.

    Characters are hashed with their offset from the start or end and combined with a running XOR,
    so the cost is linear rather than quadratic in the name length.
    """
    # A second hash distinguishes names whose IDs collide.
    prepared = names.select(
        "name_id",
        F.xxhash64("folded", "country").alias("witness"),
        F.xxhash64("country").alias("country_id"),
        F.length("folded").alias("length"),
        F.concat("folded", F.lit("$")).alias("with_end_mark"),
    ).repartition("name_id")
    chars = F.regexp_extract_all("with_end_mark", F.lit("(?s)(.)"))
    char_hashes = prepared.select(
        "*", F.posexplode(chars).alias("index", "letter")
    ).withColumns(
        {
            "from_start": F.xxhash64("letter", "index"),
            "from_end": F.xxhash64("letter", F.col("length") - F.col("index")),
        }
    )

    name_window = Window.partitionBy("name_id", "witness").orderBy("index")
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_xor = F.bit_xor("from_end")
    prefix_suffix_hashes = char_hashes.withColumns(
        {
            "before": F.bit_xor("from_start")
            .over(running_window)
            .bitwiseXOR(F.col("from_start")),
            "after": suffix_xor.over(full_window).bitwiseXOR(
                suffix_xor.over(running_window)
            ),
        }
    )

    # The wildcard replaces a character or is inserted before it. The end marker is never replaced.
    is_substitution = F.col("on_character")
    after_hash = F.col("after")
    wildcards = prefix_suffix_hashes.withColumn(
        "on_character", F.explode(F.lit([True, False]))
    )
    suffix_hash = F.when(is_substitution, after_hash).otherwise(
        after_hash.bitwiseXOR(F.col("from_end"))
    )
    return wildcards.filter(
        ~is_substitution | (F.col("index") < F.col("length"))
    ).select(
        F.xxhash64("country_id", "before", suffix_hash).alias("pattern"),
        "name_id",
        "index",
        is_substitution,
    )


def cluster_spellings(reports: DataFrame) -> DataFrame:
    """Cluster raw spellings by shared coordinates, labelling each cluster with its most frequent.

    Spellings at the same point are linked to a single hub rather than to each other, so the edge
    count is linear in the number of spellings at that point.
    """
    has_usable_point = is_usable_point(*map(F.col, COORDINATE_COLUMNS))
    point_counts = materialize(
        reports.dropna(subset="country_region")
        .fillna("", "province_state")
        .groupBy(
            *SPELLING_COLUMNS,
            *[
                F.when(has_usable_point, F.col(name)).alias(name)
                for name in COORDINATE_COLUMNS
            ],
        )
        .count()
    )
    spellings = point_counts.groupBy(*SPELLING_COLUMNS).agg(
        F.sum("count").alias("report_rows")
    )
    spellings = materialize(
        spellings.withColumn("node", F.monotonically_increasing_id())
    )

    geolocated = point_counts.dropna(subset=COORDINATE_COLUMNS).join(
        spellings, list(SPELLING_COLUMNS)
    )
    node_points = materialize(geolocated.select(*COORDINATE_COLUMNS, "node"))
    hubs = node_points.groupBy(*COORDINATE_COLUMNS).agg(F.min("node").alias("hub"))
    edges = join_lookup(node_points, hubs, COORDINATE_COLUMNS).selectExpr(
        "node AS a", "hub AS b"
    )

    members = spellings.join(connected_components(edges), "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("report_rows"), *SPELLING_COLUMNS)).alias("main"),
        F.count("*").alias("cluster_size"),
    )
    clusters = clusters.select(
        "component",
        F.col("main.country_region").alias("main_country"),
        F.col("main.province_state").alias("main_state"),
        "cluster_size",
    )
    return join_lookup(members, clusters, ["component"]).drop("component", "node")
