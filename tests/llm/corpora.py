"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row page site lines dropped words size start block data count score verdict kept spans "
    "fingerprint n_tokens length host path rule node copy shard first place guest odd.name"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id bigint, text string{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po de fu"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(30):x}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
