"""Tests for reading source files. The malformed lines used here are synthetic."""

import gzip
import random
from collections import Counter
from datetime import date

import pytest

from starmill.sources import text_files
from starmill.sources.flat_ratings import (
    export_ratings,
    flatten_block_files,
    read_export,
    read_flat_ratings,
)
from starmill.sources.rating_blocks import read_rating_blocks
from starmill.sources.tables import create_local_dataframe, run_sql
from starmill.sources.titles import read_catalogue, read_titles
from tests.support import (
    NO_BROADCAST_CONF,
    collect_multiset,
    configured,
    get_physical_plan,
    rows,
    table,
)


def generate_block_file(seed: int) -> tuple[list[str], list[tuple]]:
    """Return file lines with widely varying block sizes and each data line's (movie, customer)."""
    rng = random.Random(seed)
    lines, expected = ["1,1,2001-01-01"], [(None, 1)]
    for block_size in [0, 1, 150, 0, 0, 3, 40, 2]:
        movie = rng.randrange(5)
        lines.append(f"{movie}:")
        for _ in range(block_size):
            customer = rng.randrange(10**10)
            lines += [f"{customer},3,2005-01-01", *[""] * (customer % 7 == 0)]
            expected.append((movie, customer))
    return lines, expected


@pytest.mark.parametrize("split_bytes", [61, 700, 2**27])
def test_block_headers_propagate_across_input_splits(spark, tmp_path, split_bytes):
    expected = Counter()
    for seed, (name, newline) in enumerate(
        {"a.txt": "\n", "b c+%41": "\r\n", "c.gz": "\n"}.items()
    ):
        lines, pairs = generate_block_file(seed)
        content = newline.join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
        expected.update((name, *pair) for pair in pairs)
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 5,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, settings):
        parsed = read_rating_blocks(spark, str(tmp_path))
        assert (
            collect_multiset(parsed.select("file_name", "movie_id", "customer_id"))
            == expected
        )


def test_block_header_does_not_leak_between_files_with_same_name(spark, tmp_path):
    for folder, text in {"x": "7:\n1,1,2001-01-01\n", "y": "2,2,2002-02-02\n"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same.txt").write_text(text)
    parsed = read_rating_blocks(spark, str(tmp_path))
    assert collect_multiset(parsed.select("movie_id", "customer_id")) == Counter(
        [(7, 1), (None, 2)]
    )


def test_data_lines_are_never_shuffled(spark, tmp_path):
    (tmp_path / "a.txt").write_text("7:\n1,1,2001-01-01\n")
    plan = get_physical_plan(read_rating_blocks(spark, str(tmp_path)))
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]


def test_raises_when_input_splits_change_between_scans(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\n".join(generate_block_file(0)[0]))
    with configured(spark, NO_BROADCAST_CONF):
        parsed = read_rating_blocks(spark, str(tmp_path)).select("movie_id")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 900}):
        with pytest.raises(Exception, match="changed between two scans"):
            parsed.collect()


def test_restore_files_preserves_line_order_across_part_files(spark, tmp_path):
    lines, expected = generate_block_file(3)
    archive = [("big.txt", line_number, line) for line_number, line in enumerate(lines)]
    random.Random(0).shuffle(archive)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        folder = text_files.restore_files(
            table(spark, "rating_lines", archive), f"{tmp_path}/in"
        )
    part_files = sorted(tmp_path.glob("in/file_name=big.txt/part-*"))
    assert len(part_files) > 1
    assert (
        "".join(part_file.read_text() for part_file in part_files).splitlines() == lines
    )
    parsed = read_rating_blocks(spark, folder)
    assert collect_multiset(parsed.select("movie_id", "customer_id")) == Counter(
        expected
    )


def test_flatten_block_files_overwrites_previous_output(spark, tmp_path):
    source = tmp_path / "a.txt"
    for movie in (7, 8):
        source.write_text(f"{movie}:\n101,4,2004-02-29\n102,x,\n")
        flat_path = flatten_block_files(spark, str(source), str(tmp_path / "flat"))
        assert collect_multiset(read_flat_ratings(spark, flat_path)) == Counter(
            [
                ("a.txt", movie, 101, 4, date(2004, 2, 29)),
                ("a.txt", movie, 102, None, None),
            ]
        )
        full_output = read_flat_ratings(spark, f"{tmp_path}/flat")
        assert collect_multiset(full_output) == collect_multiset(
            read_flat_ratings(spark, flat_path)
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_partitions_by_shard_and_overwrites_previous_output(
    spark, tmp_path, file_format
):
    export_ratings(
        table(spark, "ratings", [(1, 1, 1, None, 9)]), str(tmp_path), file_format
    )
    ratings = [(None, None, None, None, 1), *[(2**40, -1, 10, date(1500, 3, 1), 2)] * 2]
    export_ratings(table(spark, "ratings", ratings), str(tmp_path), file_format)
    exported = read_export(spark, str(tmp_path))
    assert collect_multiset(exported) == Counter(ratings)
    assert {path.split("/")[-2] for path in exported.inputFiles()} == {
        "shard=1",
        "shard=2",
    }


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-8"])
def test_reads_titles_with_given_encoding(spark, tmp_path, encoding):
    path = tmp_path / "titles.csv"
    path.write_bytes("12,1990,Café, Nord\r\n12,NULL,Again\n".encode(encoding))
    first = (12, 1990, "Café, Nord")
    second = (12, None, "Again")
    assert rows(read_titles(spark, str(path), encoding)) == [first, second]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 8}):
        assert rows(read_catalogue(spark, str(path), encoding)) == [first]


def test_run_sql_binds_parameters_to_prevent_injection(spark):
    payload = "x' OR '1'='1"
    names = create_local_dataframe(spark, [("a",), (payload,)], "name string")
    statement = "SELECT * FROM names WHERE name = :name"
    assert rows(run_sql(spark, statement, {"names": names}, {"name": payload})) == [
        (payload,)
    ]
