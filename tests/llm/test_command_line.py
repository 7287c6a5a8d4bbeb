from caseloom.llm import __main__ as command_line
from tests.llm.support import DOCS_SCHEMA
from tests.support import rows


def test_jobs_write_complete_results(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    docs = table(DOCS_SCHEMA, (1, "Released under the MIT License"), (2, None))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("*", "IF(doc_id = 1, 'LICENSE', 'a/b.c') AS path").write.parquet(
        str(tmp_path / "files.parquet")
    )

    def run_job(job_name):
        command_line.main([job_name, str(tmp_path), str(tmp_path / job_name)])
        return spark.read.parquet(str(tmp_path / job_name))

    assert rows(run_job("file_licenses"), "doc_id", "license") == [
        (1, "MIT"),
        (2, "MIT"),
    ]
    assert rows(run_job("training_sequences"), "n_tokens", "offsets") == [(7, [0, 6])]
