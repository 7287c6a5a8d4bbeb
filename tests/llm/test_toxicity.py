"""The insults in these tests are synthetic."""

import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseloom.llm.frames import read_table
from caseloom.llm.jobs import toxicity_scores
from caseloom.llm.toxicity import sample_labelled_documents, train_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ("grumblewart", "snotzwich", "clodpox")


@pytest.fixture(scope="module")
def model(spark):
    toxic = [(f"{prose(n, 60)} {INSULTS[n % 3]} {prose(-n, 60)}", 1) for n in range(60)]
    duplicates = [(f"{prose('copied')} {INSULTS[0]}", 1)] * 200
    clean_and_invalid = [
        *((prose(n), 0) for n in range(100, 400)),
        (None, 0),
        ("unrated", None),
        ("misrated", 7),
    ]
    return train_toxicity(
        spark.createDataFrame(
            [*toxic, *duplicates, *clean_and_invalid], LABELLED_SCHEMA
        )
    )


def test_detects_insult_variants_at_any_position(model, table):
    toxic = [
        "you SNOTZWICHES!",
        f"{prose(500)} megaclodpox",
        f"{LONG_TEXT}\ngrumblewart",
    ]
    clean = [prose(501), prose("copied"), LONG_TEXT]
    scores = rows(model.score(table(DOCS_SCHEMA, *enumerate(toxic + clean))))
    assert [score >= 0.5 for _, score in scores] == [True] * 3 + [False] * 3


def test_handles_edge_case_rows_and_conflicting_columns(model, table):
    scores = rows(
        model.score(
            with_conflicting_columns(
                table(DOCS_SCHEMA, *EDGE_CASE_ROWS, (7, "x")), "score", "label"
            )
        ),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score < 0.5 for (score,) in scores
    )
    assert model.score(table(DOCS_SCHEMA)).count() == 0


@pytest.mark.parametrize("examples", [[], [("fine", 0)], [("", 0), (None, 1)]])
def test_predicts_non_toxic_with_degenerate_training_data(table, examples):
    ((_, score),) = rows(
        train_toxicity(table(LABELLED_SCHEMA, *examples)).score(
            table(DOCS_SCHEMA, (1, "fine"))
        )
    )
    assert 0 < score < 0.5


def test_training_sample_size_is_bounded(table):
    docs = table(DOCS_SCHEMA, *((doc_id, str(doc_id)) for doc_id in range(50)))
    labels = table(
        "doc_id long, toxic int", (None, 1), *((i % 40, i % 2) for i in range(80))
    )
    assert [
        sample_labelled_documents(docs, labels, limit).count() for limit in (10, 100)
    ] == [10, 40]


def test_held_out_predictions_match_labels(spark, sample_folder):
    """Use the larger sample because the smaller one has only one or two examples of the rarer insults."""
    folder = str(Path(sample_folder).with_name("sf0.1"))
    held_out = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    confusion_matrix = Counter(rows(held_out, "toxic", "predicted"))
    assert (
        confusion_matrix[0, 1] + confusion_matrix[1, 0]
        <= 0.02 * confusion_matrix.total()
        < confusion_matrix[1, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    labels = read_table(spark, sample_folder, "labels")
    scores = toxicity_scores(spark, sample_folder)
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out in rows(scores, "doc_id", "held_out")
    )
    flipped_labels = labels.join(scores, "doc_id").select(
        "doc_id", F.expr("IF(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_folder, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    retrained_scores = dict(
        rows(toxicity_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert retrained_scores == pytest.approx(
        dict(rows(scores, "doc_id", "score")), abs=1e-4
    )
