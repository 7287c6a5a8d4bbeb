from types import SimpleNamespace

import pytest

from caseloom.session import map_concurrently
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.outputs import VersionedOutput, UnfinishedOutputError
from caseloom.sources.workspace import get_shared_folder, new_work_folder
from tests.support import SimulatedFailure, assert_rows_equal


@pytest.fixture
def output(spark, tmp_path):
    return VersionedOutput(spark, str(tmp_path / "output"))


def test_rerun_replaces_current_version(table, output):
    output.store("rows", table("n int", [1], [2]))
    output.store("rows", table("n int", [3]), made="later")
    assert_rows_equal(output.current().read("rows"), [[3]])
    assert output.current().facts == {"made": "later"}


def test_failed_write_is_not_visible_to_readers(table, output):
    def simulate_failed_write():
        with pytest.raises(SimulatedFailure), output.new_version() as version:
            version.write("rows", table("n int", [0]))
            raise SimulatedFailure

    simulate_failed_write()
    with pytest.raises(UnfinishedOutputError):
        output.current()
    output.store("rows", table("n int", [1]))
    simulate_failed_write()
    assert_rows_equal(output.current().read("rows"), [[1]])
    output.store("rows", table("n int", [2]))
    assert_rows_equal(output.read_all("rows"), [[1], [2]])


def test_keyed_table_keeps_latest_row_per_key_across_compactions(table, output):
    keyed_table = KeyedTable(output, ["key"], compact_every=2)
    expected = {}
    for changes in [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"c": 3},
        {"a": None, None: 4},
    ]:
        with output.new_version() as version:
            keyed_table.upsert(version, table("key string, n int", *changes.items()))
        expected |= changes
        assert_rows_equal(keyed_table.read(), expected.items())
    assert not any(
        "v000001" in path or "v000002" in path
        for path in keyed_table.read().inputFiles()
    )


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_work_folder(spark, "x").startswith(spark.sparkContext.getCheckpointDir())
    assert new_work_folder(spark, "x") != new_work_folder(spark, "x")


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []

    def run_job(n_rows):
        if n_rows == 0:
            raise SimulatedFailure
        results.append(spark.range(n_rows).count())

    with pytest.raises(SimulatedFailure):
        map_concurrently(spark, run_job, range(3))
    assert sorted(results) == [1, 2]
