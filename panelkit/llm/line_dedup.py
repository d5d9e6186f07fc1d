"""Remove boilerplate lines repeated across a site's pages, using DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.corpus import doc_id, row_struct
from panelkit.llm.workspace import max_file_count, workspace
from panelkit.operators.lookups import find_hot_keys, join_lookup
from panelkit.storage.scratch import materialize

MAX_RATIO = 0.02
MIN_PAGES = 5

_WHITESPACE = " \t\n\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``doc_id``, ``text`` without boilerplate, ``n_lines`` and ``n_dropped`` for each row.

    A line is boilerplate for a host (the column named by ``host``) if it appears on more than
    ``max_ratio`` of the host's pages and on at least ``min_pages`` pages. Without that minimum,
    every line of a small site would be dropped. Lines are split on line feeds and trimmed for
    comparison. Blank lines are kept.

    A line exactly at the ratio is kept. Each line counts once per page, and identical texts on a
    host, including duplicate rows, count as one page, so duplicating a page does not make it
    boilerplate. Null hosts are treated as one site. A null text stays null and has no lines, an
    empty text has one, and runtime is linear in text length. Null ids pass through, other columns
    are ignored, and empty input gives empty output.
    """
    return _remove_boilerplate_lines(docs, doc_id(), host, max_ratio, min_pages)


def strip_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Clean each row's text as in `dedup_lines` and drop rows that contained only boilerplate."""
    stripped = _remove_boilerplate_lines(docs, row_struct(), host, max_ratio, min_pages)
    is_all_boilerplate = (F.col("n_dropped") > 0) & ~F.col("text").rlike(
        f"[^{_WHITESPACE}]"
    )
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return stripped.filter(~is_all_boilerplate).select(updated_row).select("row.*")


def _remove_boilerplate_lines(
    docs: DataFrame,
    passthrough_col: Column,
    host: str,
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    dropped, hot_keys = _find_boilerplate(docs, host, max_ratio, min_pages)
    pages = docs.select(_page_key(host), passthrough_col, "text")
    pages = join_lookup(pages, dropped, ["page"], "left", stored=True, hot=hot_keys)
    pages = pages.withColumn("lines", _split_lines())
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    return pages.select(
        pages.columns[1],
        F.coalesce(cleaned_text, "text").alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _find_boilerplate(
    docs: DataFrame, host: str, max_ratio: float, min_pages: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``dropped`` line positions per ``page`` and hot keys for heavily duplicated pages.

    Only hashes are shuffled, by page or by line, and totals use partial aggregation, so this
    tolerates arbitrary skew by host or line.
    """
    hashed = docs.select(
        _page_key(host), F.transform(_split_lines(), _line_hash).alias("hashes")
    )
    line_key = ["site", "line_hash"]
    max_files = max_file_count(docs)
    with workspace(docs.sparkSession, max_files) as store:
        copy_count = F.count("*").alias("copies")
        pages = store(
            hashed.groupBy("page").agg(F.first("hashes").alias("hashes"), copy_count)
        )
        site_totals = pages.groupBy("page.site").agg(F.count("*").alias("total"))
        page_lines = (
            pages.select("page.site", F.explode(F.array_distinct("hashes")))
            .toDF(*line_key)
            .dropna()
        )
        line_counts = store(
            page_lines.groupBy(line_key).count().filter(F.col("count") >= min_pages)
        )
        line_stats = join_lookup(line_counts, store(site_totals), ["site"], stored=True)
        boilerplate = store(
            line_stats.filter(F.col("count") / F.col("total") > max_ratio).select(
                line_key
            )
        )

        lines = pages.select(
            "page", "page.site", F.posexplode("hashes").alias("at", "line_hash")
        )
        dropped = join_lookup(
            lines.dropna(), boilerplate, line_key, "left_semi", stored=True
        ).groupBy("page")
        dropped = materialize(
            dropped.agg(F.collect_list("at").alias("dropped")).coalesce(max_files)
        )
        return dropped, find_hot_keys(pages, ["page"], F.col("copies"))


def _page_key(host: str) -> Column:
    """Build a page key from the host (in a struct for null-safe joins) and a 96-bit text digest."""
    site = F.struct(F.col(host).cast("string").alias("host")).alias("site")
    digest = F.xxhash64("text").alias("hash"), F.crc32("text").alias("check")
    return F.struct(site, *digest).alias("page")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.when(line.rlike(f"[^{_WHITESPACE}]"), F.xxhash64(trimmed))
