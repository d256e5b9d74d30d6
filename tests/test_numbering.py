"""Tests that row indexing and zipping minimize input scans and work with any file layout."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import asc_nulls_last

from starmill.operators.ordering import with_row_index, zip_by_position
from starmill.sources.tables import create_local_dataframe
from starmill.storage import scratch
from tests.support import configured, rows


def count_input_rows(spark, action) -> int:
    """Return the total number of input rows read by the Spark jobs that `action` triggers."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
    )


def test_zip_scans_each_side_only_to_count_sample_sort_and_join(spark):
    left, right = (
        scratch.materialize(spark.range(1000).toDF(name), "side") for name in "ab"
    )
    n_read = count_input_rows(
        spark, lambda: zip_by_position(left, right, ["a"], ["b"]).collect()
    )
    assert n_read == 2 * 4 * 1000


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.files.maxRecordsPerFile": 300},
        {"parquet.block.size": 1024},
        {"parquet.column.statistics.enabled": "false"},
    ],
)
def test_row_index_is_independent_of_parquet_write_settings(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(
        scratch, "checkpoint_root", lambda _: str(tmp_path / "odd name 100%")
    )
    nested_df = spark.range(3000).selectExpr("struct(id, -id AS other) AS record")
    with configured(spark, settings):
        indexed_df = with_row_index(nested_df, ["record.other"]).select(
            "row_idx", "record.id"
        )
        assert sorted(rows(indexed_df)) == [(n + 1, 2999 - n) for n in range(3000)]


def test_zip_handles_nulls_duplicates_and_empty_input(spark):
    letters = create_local_dataframe(
        spark, [("b",), (None,), ("a",), ("b",), (None,)], "letter string"
    )
    numbers = create_local_dataframe(spark, [(2,), (None,), (2,), (1,)], "number int")
    sort_keys = [asc_nulls_last("letter")], ["number"]
    zipped_df = zip_by_position(letters, numbers, *sort_keys)
    assert zipped_df.columns == ["row_idx", "letter", "number"]
    assert sorted(rows(zipped_df)) == [
        (1, "a", None),
        (2, "b", 1),
        (3, "b", 2),
        (4, None, 2),
    ]
    assert rows(zip_by_position(letters, numbers.limit(0), *sort_keys)) == []
