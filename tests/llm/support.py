"""Synthetic text, edge-case rows and reference SQL assertions for the corpus tests."""

import os
import random
from itertools import accumulate, product
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import caseloom.llm
from tests.support import assert_rows_equal, rows

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go ku la me ni ño pu ra se ti vo wü xa yo ze".split()
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 5) for rank in range(len(_WORDS))))


def prose(seed: object, n_words: int = 120) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(str(seed)).choices(
            _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace the words at ``n_edits`` random positions with random vocabulary words."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(_WORDS)
    return " ".join(words)


LONG_TEXT = prose("long", 60_000)

# Null, empty, blank and very long texts, a duplicate row and a row with a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, prose(5)),
    (5, prose(5)),
    (None, prose(6)),
]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus others likely to cause name collisions or quoting errors."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "_own_0", "_key_0", "a.b")}
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        marker in get_executed_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, folder: str
) -> None:
    """Assert that a result matches the reference SQL query on the columns that the query returns."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(
            (Path(caseloom.llm.__file__).parent / f"{query_name}.sql").read_text()
        ).to_arrow_table()
    assert_rows_equal(actual.select(*expected.column_names), rows(expected))
