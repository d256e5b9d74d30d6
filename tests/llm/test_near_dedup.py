import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.minhash import HASHES_PER_BATCH, SimilaritySettings, sketch
from starmill.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    query_documents,
    generate_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    collect_multiset,
    configured,
    rows,
)


def brute_force_components(
    values, threshold_percent: int, shingle_size: int
) -> list[tuple]:
    """Compute near-duplicate connected components from all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in values:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[i : i + shingle_size]) for i in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                i: low if label == high else label for i, label in components.items()
            }
    return sorted(
        (i, len(shingles[i]), components[i], i == components[i]) for i in shingles
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize(
    "percent, size, settings", [(85, 3, {}), (80, 5, NO_BROADCAST_CONF)]
)
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, percent, size, settings
):
    rng = random.Random(percent)
    original = generate_words(rng, 120)
    omitted_centre = generate_words(rng, 120)
    chain = [generate_words(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(150)]
    cluster_without_centre = [
        apply_random_edits(rng, omitted_centre, rng.randint(1, 3)) for _ in range(60)
    ]
    numbers = list(map(str, range(100 + size - 1)))
    borderline = [numbers, numbers[100 - percent :], numbers[: percent + size - 2]]
    texts = [
        " ".join(words)
        for words in (*chain, *cluster, *cluster_without_centre, *borderline)
    ]
    texts += [*EDGE_CASE_TEXTS, LONG_TEXT + " more", "ONE", "a b", "A\tB", "b a"]
    values = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with configured(spark, settings):
        similarity = SimilaritySettings(percent / 100, size)
        actual = rows(
            near_duplicate_components(documents(spark, values), similarity, 16)
        )
    assert sorted(actual) == brute_force_components(values, percent, size)


def test_query_matches_reference_sql(spark, small_dir):
    expected = query_documents(small_dir, queries.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_table(
        queries.group_near_duplicates(spark, small_dir).toArrow(), expected
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = " ".join(map(str, range(60)))
    values = [
        (1, text),
        (1, text),
        (2, f"{text} x"),
        (2, f"{text} x"),
        (None, text),
        (3, None),
    ]
    docs = documents(spark, values)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated.select("doc_id")) == Counter(
        [(1,), (1,), (None,), (3,)]
    )
    assert rows(near_duplicate_components(documents(spark, []))) == []


def test_signature_agreement_has_binomial_mean_and_std(spark):
    texts = [
        " ".join(f"{pair}-{i}" for i in range(n))
        for pair in range(600)
        for n in (100, 85)
    ]
    docs = documents(spark, list(enumerate(texts)))
    sketches = docs.select("doc_id", sketch(1, 256)["signature"])
    signatures = np.array([list(signature) for _, signature in sorted(rows(sketches))])
    agreement = (signatures[::2] == signatures[1::2]).mean(1)
    assert agreement.mean() == pytest.approx(0.85, abs=0.005)
    assert agreement.std() == pytest.approx(math.sqrt(0.85 * 0.15 / 256), rel=0.15)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_pruning_keeps_pairs_at_threshold_and_rejects_dissimilar_pairs_early(threshold):
    def probability_below(min_matches, n, p):
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(min_matches)
        )

    similarity = SimilaritySettings(threshold)
    bands, rows_per_band = similarity.banding()
    assert (1 - threshold**rows_per_band) ** bands <= similarity.miss_probability
    steps = [
        (min_matches, HASHES_PER_BATCH * i)
        for i, min_matches in enumerate(similarity.least_matches(), 1)
    ]
    assert (
        sum(probability_below(*step, threshold) for step in steps)
        <= 10 * similarity.miss_probability
    )
    assert probability_below(*steps[1], threshold - 0.45) > 0.9
