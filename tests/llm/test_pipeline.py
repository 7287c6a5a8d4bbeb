import corpus_pipeline
from caseloom.sources.workspace import checkpoint_to_parquet
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
BANNER = "Subscribe to our letter"


def write_tables(table, folder, docs, trusted_ids, benchmark_texts):
    documents = table(
        DOCUMENTS_SCHEMA,
        *(
            (doc_id, text, f"site{doc_id}", text and len(text) or 0)
            for doc_id, text in docs
        ),
    )
    with_conflicting_columns(documents, "kept", "score", "contaminated").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(
        "doc_id long, quality int", *((doc_id, 1) for doc_id in trusted_ids)
    ).write.parquet(f"{folder}/labels.parquet")
    table("item_id long, text string", *enumerate(benchmark_texts)).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_targeted_documents(spark, table, tmp_path):
    clean = {doc_id: prose(doc_id) for doc_id in range(100, 160)}
    low_quality = {
        doc_id: prose(doc_id).replace(" ", "$$$ ") for doc_id in range(200, 210)
    }
    exact_duplicates = dict.fromkeys(range(300, 312), prose("syndicated"))
    near_duplicate_and_contaminated = {
        400: replace_random_words(clean[100], 0, 1),
        500: f"{prose(500)} {prose('item', 30)}",
    }
    with_banner = {doc_id: f"{BANNER}\n{text}" for doc_id, text in clean.items()}
    input_rows = [
        *EDGE_CASE_ROWS,
        *(
            with_banner
            | low_quality
            | exact_duplicates
            | near_duplicate_and_contaminated
        ).items(),
    ]
    folder = write_tables(
        table, tmp_path, input_rows, range(100, 140), [prose("item", 30)]
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [{1, 2, 3, *low_quality}, set(range(301, 312)), {400}, {500}],
    ):
        filtered = checkpoint_to_parquet(stage(spark, docs, folder))
        assert filtered.schema == docs.schema
        assert rows(filtered, "doc_id") == [
            row for row in rows(docs, "doc_id") if row[0] not in dropped_ids
        ]
        docs = filtered
    assert rows(docs.filter(docs.text.contains(BANNER)), "doc_id") == [(100,)]
    assert docs.filter("n_chars != length(text) OR kept != 'mine'").isEmpty()
    assert set(
        rows(corpus_pipeline.STAGES[-1][1](spark, docs, folder), "doc_id")
    ) == set(rows(docs, "doc_id"))


def test_empty_corpus_produces_no_chunks(spark, table, tmp_path):
    chunks = corpus_pipeline.run(
        spark, write_tables(table, tmp_path, [], [], [prose("item", 30)])
    )
    assert "sequence_id" in chunks.columns and chunks.isEmpty()
