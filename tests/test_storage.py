from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error
from starmill.session import map_concurrently
from starmill.sources.tables import create_local_dataframe
from starmill.storage.published import (
    MAX_PARTS,
    RETAINED_VERSIONS,
    PublishedFolder,
    PublishedTable,
)
from starmill.storage.scratch import (
    IterationState,
    checkpoint_root,
    materialize,
    scratch_scope,
)
from tests.support import collect_multiset, rows


def counts(spark, *records):
    return create_local_dataframe(spark, records, "key string, n bigint")


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.replace(counts(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(3).select(raise_error("stopped").cast("int").alias("n"))
        )
    assert rows(table.read()) == [("a", 1)]
    assert rows(table.replace(counts(spark, ("b", 2)))) == [("b", 2)]


def test_reading_unpublished_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PublishedTable(spark, str(tmp_path / "nothing")).read()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 0, 1, 0, 1):
        PublishedTable(spark, str(tmp_path)).append(
            counts(spark, ("a", batch_id)), batch_id
        )
    assert collect_multiset(PublishedTable(spark, str(tmp_path)).read()) == Counter(
        [("a", 0), ("a", 1)]
    )


def test_appended_parts_are_compacted(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    for batch_id in range(MAX_PARTS + 3):
        table.append(counts(spark, ("a", batch_id)), batch_id)
    assert len(table.current().parts) < MAX_PARTS and table.has_applied(MAX_PARTS + 2)
    assert sorted(n for _, n in rows(table.read())) == list(range(MAX_PARTS + 3))


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    def make_folder(path):
        (tmp_path / path).mkdir()

    (tmp_path / "notes.txt").write_text("kept")
    previous_run_path = PublishedFolder(spark, str(tmp_path)).publish(make_folder)
    output = PublishedFolder(spark, str(tmp_path))
    current_run_paths = [
        output.publish(make_folder) for _ in range(RETAINED_VERSIONS + 2)
    ]
    assert {str(path) for path in tmp_path.glob("data-*")} == {
        previous_run_path,
        *current_run_paths[2:],
    }
    assert (tmp_path / "notes.txt").exists()
    assert output.paths() == current_run_paths[-1:]


def test_materialize_writes_under_checkpoint_root(spark):
    (path,) = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert checkpoint_root(spark).removeprefix("file:") in path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def materialize_range(n):
        (path,) = materialize(spark.range(n).coalesce(1), "numbers").inputFiles()
        return Path(urlparse(path).path)

    unscoped_path = materialize_range(1)
    with scratch_scope(spark):
        scoped_paths = map_concurrently(spark, materialize_range, [2, 3])
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_checkpoint_root_prefers_session_conf():
    context = SimpleNamespace(
        applicationId="app-1", getCheckpointDir=lambda: "file:/elsewhere"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert checkpoint_root(session) == "hdfs:/shared/starmill-app-1"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_state_preserves_results_between_iterations(spark):
    state = IterationState(spark, "doubling")
    numbers = spark.range(1, 3)
    for _ in range(3):
        numbers = state.advance(numbers.selectExpr("id * 2 AS id"))
    assert sorted(rows(numbers)) == [(8,), (16,)]
