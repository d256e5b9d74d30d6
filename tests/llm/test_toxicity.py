import random
import zlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.segments import find_maximal_segments
from starmill.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity
from starmill.llm.toxicity_training import fit_toxicity
from starmill.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    ROWS_WITH_INVALID_IDS,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import collect_multiset, rows

# Nonsense words that stand in for real toxic terms.
TOXIC_WORDS = ["zorg", "Snarf", "wrätch", "quux"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(scores, offset=0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (i, j)
        for j in range(1, len(scores) + 1)
        for i in range(j)
        if sum(scores[i:j]) > 0
    ]
    if not spans:
        return []
    i, j = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = (offset + i, offset + j - 1)
    return [
        *brute_force_maximal_segments(scores[:i], offset),
        best,
        *brute_force_maximal_segments(scores[j:], offset + j),
    ]


@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[s.first], positive_indices[s.last]) for s in segments
    ] == brute_force_maximal_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    texts = [
        generate_words(rng, 100) + rng.choices(TOXIC_WORDS, k=3 * (i % 5 == 0))
        for i in range(400)
    ]
    duplicated_words = [
        "harmless",
        "bystander",
        *generate_words(rng, 150),
        *TOXIC_WORDS,
    ]
    texts += [[*duplicated_words, str(i)] for i in range(200)]
    labels = [(i, int(i % 5 == 0 or i >= 400)) for i in range(600)]
    labels += [(None, 1), (1, None), (2, 7), (0, 1), (10**9, 1)]
    docs = documents(spark, [(i, " ".join(words)) for i, words in enumerate(texts)])
    return fit_toxicity(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))


def test_distant_toxic_passages_are_detected_separately(spark, model):
    text = f"é ZORG, you wrätch and quux! {LONG_TEXT} “snarf” a zorg or quux."
    (result,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    passages = [text[passage.start : passage.end] for passage in result.toxic_passages]
    assert passages == ["ZORG, you wrätch and quux", "snarf” a zorg or quux"]
    assert result.toxicity >= THRESHOLD


def test_keeps_clean_rows_sharing_words_with_duplicated_toxic_text(spark, model):
    clean = [*ROWS_WITH_INVALID_IDS, (70, "harmless bystander " * 5)]
    filtered = drop_toxic(documents(spark, [*clean, (71, "zorg quux snarf")]), model)
    assert collect_multiset(filtered) == collect_multiset(documents(spark, clean))
    assert rows(score_toxicity(documents(spark, []), model)) == []


def test_learns_toxic_words_from_only_three_positive_examples(spark):
    rng = random.Random(5)
    texts = [
        (i, " ".join(generate_words(rng, 100) + TOXIC_WORDS * (i < 3)))
        for i in range(40)
    ]
    labels = create_local_dataframe(
        spark, [(i, int(i < 3)) for i in range(40)], LABELS_SCHEMA
    )
    small_sample_model = fit_toxicity(documents(spark, texts), labels)
    unseen = [
        (i, " ".join(generate_words(rng, 100) + TOXIC_WORDS * 2 * (i == 0)))
        for i in range(30)
    ]
    toxic, *clean = (
        score_toxicity(documents(spark, unseen), small_sample_model)
        .orderBy("doc_id")
        .collect()
    )
    assert toxic.toxic_passages and toxic.toxicity >= THRESHOLD
    assert all(row.toxicity < THRESHOLD for row in clean)


@pytest.mark.parametrize("labels", [[], [(3, 1), (4, 1)]])
def test_model_flags_nothing_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, ROWS_WITH_INVALID_IDS)
    degenerate_model = fit_toxicity(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        0 <= row.toxicity <= 0.5
        for row in score_toxicity(docs, degenerate_model).collect()
    )


def test_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    true_labels = dict(read_sample_rows(small_dir, "labels", "doc_id", "toxic"))
    flipped_labels = [
        (i, 1 - t if zlib.crc32(b"%d" % i) % 3 == 1 else t)
        for i, t in true_labels.items()
    ]
    create_local_dataframe(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    scored = queries.score_toxicity(spark, str(tmp_path)).filter("held_out").collect()
    clean, toxic = (
        [r.predicted for r in scored if true_labels.get(r.doc_id) == t] for t in (0, 1)
    )
    assert sum(clean) <= 0.01 * len(clean) and sum(toxic) >= 0.7 * len(toxic) > 0
