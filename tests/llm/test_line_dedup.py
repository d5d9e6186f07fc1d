from collections import Counter

from panelkit.llm.line_dedup import dedup_lines, strip_boilerplate
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, uses_python_udf

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def reference_line_dedup(rows, max_ratio, min_pages):
    pages = {(source, text) for _, text, source in rows}
    pages_per_source = Counter(source for source, _ in pages)
    pages_per_line = Counter()
    for source, text in pages:
        pages_per_line.update(
            {
                (source, line.strip(WHITESPACE_CHARS))
                for line in (text or "").split("\n")
            }
        )
    boilerplate = {
        (source, line)
        for (source, line), count in pages_per_line.items()
        if line and count >= min_pages and count / pages_per_source[source] > max_ratio
    }
    for doc_id, text, source in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if (source, line.strip(WHITESPACE_CHARS)) not in boilerplate
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def test_line_frequency_is_computed_per_source(spark):
    pages_per_source = {"small": 3, "at the ratio": 4, "large": 9}
    rows = [
        (n, f"{n}" + "\nmenu" * (n < 2), source)
        for source in pages_per_source
        for n in range(pages_per_source[source])
    ]
    stripped_df = strip_boilerplate(
        make_documents_with_source(spark, rows), max_ratio=0.5, min_pages=2
    ).filter("doc_id = 0")
    expected = [("small", "0"), ("at the ratio", "0\nmenu"), ("large", "0\nmenu")]
    assert_same_rows(stripped_df["source", "text"], expected)


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (n, f"menu\r\n\nown {n}\n  menu\n", source)
        for n in range(3)
        for source in ("a", None)
    ]
    rows += [(n, f"{long_text}\nend {n}", "long") for n in range(3)]
    rows += [
        (7, None, "a"),
        (8, "", "a"),
        (None, "menu\n", "a"),
        *[(9, "copied page", "a")] * 9,
    ]
    docs_df = make_documents_with_source(spark, rows)
    options = {"max_ratio": 0.3, "min_pages": 3}
    result_df = dedup_lines(docs_df, **options)
    assert_same_rows(result_df, reference_line_dedup(rows, **options))
    assert not uses_python_udf(result_df)
    stripped_df = strip_boilerplate(docs_df, **options)
    assert stripped_df.columns == docs_df.columns
    assert_same_rows(
        stripped_df["doc_id", "text"],
        result_df.dropna(subset="doc_id")["doc_id", "text"],
    )


def test_matches_brute_force_on_sample_data(spark, data_root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    expected = list(
        reference_line_dedup(docs_df["doc_id", "text", "source"].collect(), 0.02, 5)
    )
    assert_same_rows(dedup_lines(docs_df), expected)
    assert any(row[3] for row in expected)


def test_empty_input(spark):
    assert dedup_lines(make_documents_with_source(spark, [])).isEmpty()
