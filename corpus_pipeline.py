"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``
and ``benchmark`` tables, and processes the full output of the previous stage. All stages but the
last preserve their input columns, including any extra ones. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py FOLDER TARGET [--tokens]
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.corpus import read_table
from panelkit.llm.decontaminate import drop_contaminated
from panelkit.llm.language import keep_identified, train_dictionaries
from panelkit.llm.line_dedup import strip_boilerplate
from panelkit.llm.near_dedup import drop_near_duplicates
from panelkit.llm.packing import count_tokens, fill_sequences, pack_documents
from panelkit.llm.workspace import run_materialized_steps
from panelkit.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language dictionaries on the labels and keep the confidently identified documents.

    Drops documents with tied scores or a low margin, and those whose text is null, empty or has no
    letters. Unlabeled documents are scored like any other, and duplicate rows get the same result.
    """
    return keep_identified(docs, train_dictionaries(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    A document is dropped only if it is entirely boilerplate. Null and empty texts are unchanged,
    null sources are grouped as one source, and duplicate texts are counted once.
    """
    return strip_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, identical rows are kept once, and texts without words never match.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that quotes a benchmark item anywhere. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the tokens of every row to positions in training sequences.

    A null or empty text is a single end token. Texts over the maximum sequence length are split.
    """
    return pack_documents(count_tokens(docs))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet and reading it back."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_materialized_steps(read_table(spark, sf_dir, "documents"), steps)


def run_to_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return each sequence's padded token ids instead of the packing layout."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES[:-1])
    return run_materialized_steps(
        read_table(spark, sf_dir, "documents"), [*steps, fill_sequences]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("target", help="a new folder for the packed sequences")
    parser.add_argument(
        "--tokens", action="store_true", help="write the token ids themselves"
    )
    arguments = parser.parse_args()
    job = run_to_tokens if arguments.tokens else run
    job(build_session(), arguments.folder).write.parquet(arguments.target)
