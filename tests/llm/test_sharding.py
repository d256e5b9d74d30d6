import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from starmill.llm import queries
from starmill.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_index,
    write_shards,
)
from tests.llm.corpus import ROWS_WITH_INVALID_IDS, documents, read_sample_rows
from tests.support import collect_multiset, get_physical_plan, rows


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


def test_fisher_yates_matches_sequential_swaps(spark):
    n = lit([1, 2, 3, 17, 5000])[col("id") % 5]
    seed = col("id")
    swap_indices = transform(
        sequence(lit(0), n - 1), lambda step: swap_index(step, seed)
    )
    for permutation, swaps in rows(
        spark.range(40).select(fisher_yates(n, seed), swap_indices)
    ):
        expected = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            expected[i], expected[j] = expected[j], expected[i]
        assert permutation == expected


def test_permutations_are_uniformly_distributed(spark):
    permutations = spark.range(12_000).select(fisher_yates(lit(4), col("id")))
    counts = Counter(tuple(permutation) for (permutation,) in rows(permutations))
    assert len(counts) == 24 and all(400 < n < 600 for n in counts.values())


@pytest.mark.parametrize(
    "values, n_shards",
    [(ROWS_WITH_INVALID_IDS, 4), (ROWS_WITH_INVALID_IDS, 40), ([], 3)],
)
def test_written_shards_contain_every_row_exactly_once(
    spark, tmp_path, values, n_shards
):
    docs = documents(spark, values)
    stored = write_shards(shuffle_into_shards(docs, n_shards), f"{tmp_path}/shards")
    assert collect_multiset(stored.drop("shard", "slot")) == collect_multiset(
        docs.drop("shard", "slot")
    )
    assert_balanced_and_contiguous(rows(stored.select("shard", "slot")), n_shards)


def test_shuffle_depends_on_seed_but_not_input_partitioning(spark):
    def collect_assignments(n_partitions, seed):
        docs = documents(spark, [(i, "a copy") for i in range(9000)], n_partitions)
        docs = docs.selectExpr("doc_id", "text", "map('cannot be', 'sorted') AS extra")
        sharded = shuffle_into_shards(docs, 7, seed, bucket_bytes=40)
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded))
        return sorted(rows(sharded.select("shard", "slot", "doc_id")))

    baseline = collect_assignments(2, seed=1)
    assert baseline == collect_assignments(5, seed=1) != collect_assignments(2, seed=2)
    assert_balanced_and_contiguous([row[:2] for row in baseline], 7)


@pytest.mark.parametrize("hot_id", [None, 7])
def test_hot_key_rows_are_spread_across_all_shards(spark, hot_id):
    values = [(i, "a text") for i in range(100, 4100)] + [(hot_id, "a repeat")] * 2000

    def collect_assignments(n_partitions):
        sharded = shuffle_into_shards(documents(spark, values, n_partitions), 10)
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded))
        return sorted(rows(sharded.select("shard", "slot", "doc_id", "text")))

    assignments = collect_assignments(2)
    assert assignments == collect_assignments(5)
    assert Counter(row[2:] for row in assignments) == Counter(values)
    assert_balanced_and_contiguous([row[:2] for row in assignments], 10)
    hot_key_counts = Counter(
        shard for shard, _, doc_id, _ in assignments if doc_id == hot_id
    )
    assert len(hot_key_counts) == 10 and max(hot_key_counts.values()) < 260


def test_report_sizes_and_checksums_match_source_texts(spark, tiny_dir):
    report = rows(queries.shard_documents(spark, tiny_dir))
    texts = {
        i: text.encode()
        for i, text in read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    }
    expected = [
        (i, len(text) + 16, zlib.crc32(text), "rows") for i, text in texts.items()
    ]
    assert sorted(row[:4] for row in report) == sorted(expected)
    assert_balanced_and_contiguous([row[4:6] for row in report], 40)
