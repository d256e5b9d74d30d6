"""Tests for joins, row ordering, quantiles and splits with skewed keys and many duplicates."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    raise_error,
    rand,
    spark_partition_id,
)

from starmill.operators.joins import look_up, salted_join
from starmill.operators.ordering import (
    top_n_per_group,
    with_group_rank,
    with_row_index,
    zip_by_position,
)
from starmill.operators.quantiles import compute_exact_quantiles
from starmill.operators.splitting import train_validation_split, with_holdout_flag
from starmill.plans import rows as row_queries
from starmill.sources.tables import create_local_dataframe
from tests.support import (
    NO_BROADCAST_CONF,
    collect_multiset,
    configured,
    get_physical_plan,
    rows,
    is_in_train_split,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
ANY_ID = st.integers(-(2**63), 2**63 - 1)


def largest_partition_share(df) -> float:
    partition_sizes = collect_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, 1, 30).selectExpr(
        "CASE WHEN id % 10 < 5 THEN 1 WHEN id % 10 < 9 THEN NULL ELSE id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    with configured(spark, NO_BROADCAST_CONF):
        salted = salted_join(skewed, lookup, "key", how, min_rows_per_salt=50)
        assert collect_multiset(salted) == collect_multiset(
            skewed.join(lookup, "key", how)
        )


def test_salted_join_distributes_duplicate_rows_and_null_keys(spark, skewed):
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        lookup = spark.range(9).toDF("key")
        salted = salted_join(skewed, lookup, "key", "left", min_rows_per_salt=50)
        assert largest_partition_share(salted) < 0.3


def test_group_rank_matches_row_number_on_skewed_groups(spark):
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "id", "if(id < 2500, 7, id % 5) AS group"
    )
    ranked = with_group_rank(df, "group", [desc("id")])
    window_rank = expr("row_number() OVER (PARTITION BY group ORDER BY id DESC)")
    assert collect_multiset(ranked) == collect_multiset(
        df.withColumn("rank", window_rank)
    )
    with configured(spark, NO_COALESCE_CONF):
        assert collect_multiset(
            with_group_rank(df, "group", [desc("id")])
        ) == collect_multiset(ranked)


def test_precomputed_key_counts_skip_skew_detection_scan(spark, skewed):
    key_counts = create_local_dataframe(
        spark, [(1, 1500), (None, 1200), (9, 1)], "key bigint, count bigint"
    )
    lookup = spark.range(9).toDF("key")
    unreadable = skewed.filter(raise_error("read too early").isNull())
    salted_join(unreadable, lookup, "key", "left", key_counts, min_rows_per_salt=50)
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        salted = salted_join(
            skewed, lookup, "key", "left", key_counts, min_rows_per_salt=50
        )
        assert largest_partition_share(salted) < 0.3


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    small, large = (spark.range(n).toDF("key") for n in (100, 10**9))
    assert "Exchange hashpartitioning" not in get_physical_plan(
        look_up(skewed, small, "key")
    )
    assert "Broadcast" not in get_physical_plan(look_up(skewed, large, "key", "left"))


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(
        top_n_per_group(skewed.withColumn("score", rand(1)), ["key"], ["score"], 3)
    )
    assert "row_number(), 3, Partial" in plan[plan.index("Exchange") :]


def test_row_index_distributes_duplicate_rows_across_partitions(spark, skewed):
    with configured(spark, NO_COALESCE_CONF):
        indexed = with_row_index(skewed, [desc_nulls_last("key")])
        assert largest_partition_share(indexed) < 0.3
    keys = sorted((key for (key,) in rows(skewed)), key=lambda key: -(key or 0))
    assert sorted(rows(indexed)) == list(enumerate(keys, start=1))


def test_zip_by_position_sorts_each_side_independently(spark):
    letters = create_local_dataframe(spark, [("b",), ("a",), ("c",)], "letter string")
    zipped = zip_by_position(letters, spark.range(10), ["letter"], [desc("id")])
    assert sorted(rows(zipped)) == [(1, "a", 9), (2, "b", 8), (3, "c", 7)]
    with pytest.raises(ValueError, match="letter"):
        zip_by_position(letters, letters, ["letter"], ["letter"])


@pytest.mark.parametrize("bins", [16, 2**14])
def test_quantiles_are_exact_for_any_distribution(spark, bins):
    rng = random.Random(1)
    groups = {
        "single": [2.5],
        "ends": [1.0, 5.0],
        "ties": [3.0] * 500 + [1.0, 4.0],
        "smooth": [rng.uniform(1, 5) for _ in range(1002)],
        "narrow": [3 + rng.random() * 1e-9 for _ in range(999)] + [5.0],
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    probs = {"lowest": 0.0, "low": 0.1, "half": 0.5, "high": 0.75, "highest": 1.0}
    df = create_local_dataframe(spark, records, "name string, value double")
    actual = rows(compute_exact_quantiles(df, ["name"], probs, (1, 5), bins))
    assert len(actual) == len(groups)
    for name, n, *quantiles in actual:
        assert n == len(groups[name])
        np.testing.assert_allclose(
            quantiles, np.quantile(groups[name], [*probs.values()]), 1e-15
        )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(ANY_ID, ANY_ID), min_size=20), st.integers(0, 100), st.integers()
)
def test_holdout_flag_matches_reference_for_any_ids_fraction_and_seed(
    spark, pairs, percent, seed
):
    df = create_local_dataframe(spark, pairs, "customer_id bigint, movie_id bigint")
    expected = Counter(
        (*pair, is_in_train_split(*pair, percent, seed)) for pair in pairs
    )
    assert collect_multiset(with_holdout_flag(df, percent / 100, seed)) == expected


def test_validation_set_is_drawn_from_training_split(spark):
    pairs = spark.range(2000).selectExpr("id AS customer_id", "id % 7 AS movie_id")
    train, validation = (set(rows(split)) for split in train_validation_split(pairs))
    assert train == {pair for pair in rows(pairs) if is_in_train_split(*pair, 64)}
    assert (
        validation
        == {pair for pair in rows(pairs) if is_in_train_split(*pair, 80)} - train
    )


def test_random_split_is_complete_unbiased_and_deterministic(spark, awkward_dir):
    split = row_queries.split_ratings_random(spark, awkward_dir)
    enriched = row_queries.enrich_ratings(spark, awkward_dir)
    assert collect_multiset(split.drop("is_train")) == collect_multiset(
        enriched.drop("release_year", "movie_title")
    )
    assert collect_multiset(split) == collect_multiset(
        row_queries.split_ratings_random(spark, awkward_dir)
    )
    for _, n, n_train in rows(
        split.cube("rating").agg(count("*"), count_if("is_train"))
    ):
        assert abs(n_train - 0.8 * n) <= 2 * math.sqrt(n)
