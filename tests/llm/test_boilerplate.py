import pytest
from pyspark.sql import functions as F

from caseloom.llm.boilerplate import remove_boilerplate
from caseloom.llm.jobs import documents_without_boilerplate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    assert_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
SHARED_LINE_ROWS = [
    (1, "Menu\nfirst\n\nOur motto\nMenu", "a"),
    (2, "Our motto\n\n Menu\r\nsecond\ntwo sites", "b"),
    (3, "Menu", None),
    (3, "Menu", None),
    (4, "two sites\n\nOur motto", "a"),
    (None, "Our motto\nMenu", "a"),
]


def test_threshold_counts_distinct_sites_not_occurrences(table):
    cleaned_df = remove_boilerplate(
        table(DOCS_WITH_SOURCE_SCHEMA, *SHARED_LINE_ROWS), min_sites=3
    )
    assert_no_python_udfs(cleaned_df)
    assert_rows_equal(
        cleaned_df.drop("source"),
        [
            *(
                (1, "first\n\nOur motto", 2),
                (2, "Our motto\n\nsecond\ntwo sites", 1),
                (3, "", 1),
                (3, "", 1),
            ),
            *((4, "two sites\n\nOur motto", 0), (None, "Our motto", 1)),
        ],
    )


def test_keep_first_preserves_lines_in_first_document(table):
    cleaned_df = remove_boilerplate(
        table(DOCS_WITH_SOURCE_SCHEMA, *SHARED_LINE_ROWS), min_sites=3, keep_first=True
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "n_removed_lines"),
        [(1, 0), (2, 1), (3, 1), (3, 1), (4, 0), (None, 1)],
    )


@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_threshold_is_exact_with_low_precision_sketches(spark, sketch_bits):
    site_counts = [20, 280, 299, 300, 301, 320, 900]
    lines = F.filter(
        F.lit(site_counts), lambda site_count: site_count > F.col("id")
    ).cast("array<string>")
    docs = spark.range(900).select(
        F.col("id").alias("doc_id"), F.array_join(lines, "\n").alias("text")
    )
    cleaned_df = remove_boilerplate(
        docs, site="doc_id", min_sites=300, sketch_bits=sketch_bits
    )
    assert rows(cleaned_df.filter("doc_id = 0"), "text") == [("20\n280\n299",)]


def test_matches_reference_sql_on_sample_documents(spark, sample_folder):
    actual = documents_without_boilerplate(spark, sample_folder)
    assert_matches_reference_sql(actual, "documents_without_boilerplate", sample_folder)


def test_handles_edge_case_rows_and_conflicting_column_names(table):
    repetitive_rows = [
        (10 + site, "again\n" * 30_000 + f"own {site}", str(site)) for site in range(2)
    ]
    docs = with_conflicting_columns(
        table(
            DOCS_WITH_SOURCE_SCHEMA,
            *((*row, None) for row in EDGE_CASE_ROWS),
            *repetitive_rows,
        ),
        "row",
        "positions",
        "line",
    )
    cleaned_df = remove_boilerplate(docs, min_sites=2)
    assert cleaned_df.columns == [*docs.columns, "n_removed_lines"]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, (10, "own 0"), (11, "own 1")],
    )
    assert remove_boilerplate(table(DOCS_WITH_SOURCE_SCHEMA)).count() == 0
