"""Streaming tests with out-of-order micro-batches and failures before and after a batch write."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from starmill.model.recommending import answer_requests, titled
from starmill.model.training import fit_model
from starmill.sources.tables import read_table, stream_table
from starmill.sources.text_files import stream_lines
from starmill.streaming.charts import DailyRatings, TopTitles, TrendingMovies
from starmill.streaming.loading import BlockFileLoader, EventIngest, LatestRatings
from starmill.streaming.sessions import RatingSessions
from tests.support import (
    collect_multiset,
    configured,
    rows,
    query_rows,
    table,
    write_table,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions, since every restart opens one state store per partition."""
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def interrupt_mid_batch(job, stream, after_storing: bool) -> None:
    original_apply = job.apply

    def fail_batch(batch_df, batch_id):
        if after_storing:
            original_apply(batch_df, batch_id)
        raise InterruptedError

    job.apply = fail_batch
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(stream)


def run_with_restarts(spark, tmp_path, data_dir, job_factory, table_name="rating_feed"):
    """Stream a table as three randomly ordered files, injecting failures. Return the final job."""
    records = query_rows(data_dir, f"SELECT * FROM {table_name}")
    random.Random(0).shuffle(records)

    def stream_part(part):
        write_table(
            tmp_path / f"{table_name}.parquet" / f"{part}.parquet",
            table_name,
            records[part::3],
        )
        return stream_table(spark, str(tmp_path), table_name, bytes_per_batch=1)

    interrupt_mid_batch(job_factory(), stream_part(0), after_storing=False)
    job_factory().catch_up(stream_part(0))
    interrupt_mid_batch(job_factory(), stream_part(1), after_storing=True)
    job = job_factory()
    job.catch_up(stream_part(2))
    assert job.table.fact("batch") == 2
    return job


def make_single_use_model_provider(model):
    """Return a provider of the initial model that raises if a restarted job calls it again."""
    return [model].pop


def test_state_is_stored_on_disk_without_changing_session_conf(
    spark, tiny_dir, tmp_path
):
    original_conf = spark.conf.getAll
    DailyRatings(spark, str(tmp_path)).catch_up(
        stream_table(spark, tiny_dir, "rating_feed")
    )
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_late_event_merges_two_sessions(spark, tmp_path):
    start = datetime(2006, 1, 1)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    session_sizes = []
    on_time = [start, start + 2 * gap, start + 3 * gap + epsilon]
    late = [start + gap]
    for part, timestamps in enumerate([on_time, late]):
        events = [
            (10 * part + i, None, 1, 3, ts, ts) for i, ts in enumerate(timestamps)
        ]
        write_table(
            tmp_path / "rating_feed.parquet" / f"{part}.parquet", "rating_feed", events
        )
        stream = stream_table(spark, str(tmp_path), "rating_feed")
        result = RatingSessions(spark, f"{tmp_path}/out").catch_up(stream)
        session_sizes.append(
            [n for (n,) in rows(result.orderBy("started_at").select("n"))]
        )
    assert session_sizes == [[1, 1, 1], [3, 1]]


def test_block_files_are_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    stream = stream_lines(spark, str(input_dir))
    assert rows(BlockFileLoader(spark, output_dir).catch_up(stream)) == []
    (input_dir / "a.txt").write_text("7:\n1,4,2004-02-29\n")
    interrupt_mid_batch(BlockFileLoader(spark, output_dir), stream, after_storing=True)
    (input_dir / "b.txt").write_text("2,9,\n8:\n3,1,\n")
    assert collect_multiset(
        BlockFileLoader(spark, output_dir).catch_up(stream)
    ) == Counter(
        [
            ("a.txt", 7, 1, 4, date(2004, 2, 29)),
            ("b.txt", None, 2, 9, None),
            ("b.txt", 8, 3, 1, None),
        ]
    )
