import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm.batches import WordTokenCache, Words, slice_text_batches
from starmill.llm.columns import drop_listed, keep_listed
from starmill.sources.tables import create_local_dataframe
from tests.llm.corpus import documents
from tests.support import NO_BROADCAST_CONF, collect_multiset, configured


@given(st.lists(st.text("ab é\n\U0001f600"), min_size=2))
def test_extracts_words_and_offsets_from_sliced_array(texts):
    words = Words.between_spaces(pa.array(texts)[1:])
    text_indices = words.text_of_word()
    starts = words.code_points(text_indices, words.starts)
    ends = words.code_points(text_indices, words.ends)
    actual = words.vocabulary.take(words.codes).to_pylist()
    assert actual == [word for text in texts[1:] for word in text.split()]
    assert actual == [
        texts[i + 1][start:end] for i, start, end in zip(text_indices, starts, ends)
    ]


def test_slicing_limits_batch_size_without_splitting_texts():
    texts = ["a" * 300_000] * 9 + ["b" * 3_000_000, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts and max(map(len, slices)) == 4


def test_token_cache_eviction_does_not_change_results():
    cache = WordTokenCache(n_slots=13)
    cache_misses = []

    def encode_uncached(uncached_words):
        cache_misses.extend(uncached_words)
        return [np.uint32(word).tobytes() for word in uncached_words]

    for start in range(0, 100, 5):
        words = Words.between_spaces(
            pa.array([" ".join(map(str, range(start, start + 10))), ""])
        )
        token_ids, offsets = cache.encode(words, encode_uncached)
        assert (token_ids.tolist(), offsets.tolist()) == (
            [*range(start, start + 10)],
            [0, 10, 10],
        )
    assert 105 < len(cache_misses) < 200


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_keep_and_drop_listed_match_semi_and_anti_joins(spark, settings):
    ids = [None, -(2**63), -65, -64, -1, 0, 0, 63, 64, 2**63 - 1]
    docs_df = documents(spark, [(i, "text") for i in ids])
    keys_df = create_local_dataframe(
        spark, [(i,) for i in (None, -65, -1, 0, 0, 2**63 - 1)], "doc_id bigint"
    )
    with configured(spark, settings):
        for filter_fn, join_type in ((keep_listed, "semi"), (drop_listed, "anti")):
            assert collect_multiset(
                filter_fn(docs_df, keys_df, ["doc_id"])
            ) == collect_multiset(docs_df.join(keys_df, "doc_id", join_type))
