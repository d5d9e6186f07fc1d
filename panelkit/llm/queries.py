"""Full-table queries for each corpus operator, with the signature ``(spark, data_dir)``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.corpus import in_fold, read_table
from panelkit.llm.decontaminate import find_contamination
from panelkit.llm.fingerprints import fingerprint_documents
from panelkit.llm.language import identify_languages, train_dictionaries
from panelkit.llm.line_dedup import MAX_RATIO, MIN_PAGES, dedup_lines
from panelkit.llm.near_dedup import find_near_duplicates
from panelkit.llm.ngram_model import score_documents, train_ngram_model
from panelkit.llm.packing import count_tokens, fill_sequences, pack_documents
from panelkit.llm.pii import find_pii, build_training_snippets, train_tagger
from panelkit.llm.pii_patterns import KINDS
from panelkit.llm.substring_dedup import dedup_substrings
from panelkit.llm.url_filter import ALLOW, BLOCK, filter_urls

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host trust and distrust scores."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it quotes."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the exact matches."""
    docs = read_table(spark, data_dir, "documents")
    tagged_docs = find_pii(docs, train_tagger(build_training_snippets(docs)))
    exact_spans = F.filter("spans", lambda span: ~span.learned)

    def count_exact_spans(kind: str) -> Column:
        return F.array_size(F.filter(exact_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return tagged_docs.select(
        "doc_id",
        *(count_exact_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(exact_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-byte substring deduplication stats and a digest of retained bytes per document."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in many documents from the same source."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH pages AS (SELECT doc_id, [source] AS site, md5(text) AS page, split(text, chr(10)) AS parts
    FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT * EXCLUDE parts, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM pages)),
totals AS (SELECT site, count(DISTINCT [page]) AS total FROM pages GROUP BY site),
boilerplate AS (
    SELECT site, content, true AS dropped FROM lines JOIN totals USING (site) WHERE content <> ''
    GROUP BY site, content, total
    HAVING count(DISTINCT page) >= {MIN_PAGES} AND count(DISTINCT page) / total > {MAX_RATIO}),
stripped AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (site, content) GROUP BY doc_id)
SELECT doc_id, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM pages LEFT JOIN stripped USING (doc_id)
"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each document for estimating weighted similarity."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS parts
    FROM documents),
words AS (
    SELECT doc_id, len(parts) AS n_words, unnest(parts) AS word,
        generate_subscripts(parts, 1) AS word_no
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY word_no <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
held AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to a training sequence and a position within it."""
    return pack_documents(count_tokens(read_table(spark, data_dir, "documents")))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed and padded token ids of all documents, one row per training sequence."""
    return fill_sequences(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out 10% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = train_ngram_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
