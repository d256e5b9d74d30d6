import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm import queries
from starmill.llm.packing import DocumentEncoder, assemble_sequences, pack_sequences
from tests.llm.corpus import ROWS_WITH_INVALID_IDS, documents, read_sample_rows
from tests.support import get_physical_plan, rows


def expected_token_ids(vocabulary: str, values) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(vocabulary))
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in values], add_special_tokens=False
    )
    return [
        (i, np.array([*e.ids, 2], "<u4").tobytes())
        for (i, _), e in zip(values, encoded)
    ]


@pytest.fixture(scope="module")
def both_encoders():
    tokenizer_path = queries.get_tokenizer_path("word_bpe_49k.json")
    return [DocumentEncoder(tokenizer_path, 2, by_word) for by_word in (False, True)]


@pytest.mark.parametrize(
    "vocabulary, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_fills_sequences_and_round_trips_documents(spark, vocabulary, by_word):
    encoder = DocumentEncoder(queries.get_tokenizer_path(vocabulary), 2, by_word)
    packed = pack_sequences(documents(spark, ROWS_WITH_INVALID_IDS), encoder, 1000)
    restored, position = [], 0
    for piece in packed.orderBy("sequence_id", "offset").collect():
        assert divmod(position, 1000) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 1000 - piece.offset
        doc_id, ids = restored.pop() if piece.start else (piece.doc_id, b"")
        assert (doc_id, len(ids) // 4) == (piece.doc_id, piece.start)
        restored.append((doc_id, ids + piece.ids))
        position += piece.length
    assert Counter(restored) == Counter(
        expected_token_ids(vocabulary, ROWS_WITH_INVALID_IDS)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(packed)

    sequences = (
        assemble_sequences(packed, 1000, pad_id=7).orderBy("sequence_id").collect()
    )
    padding = np.full(-position % 1000, 7, "<u4").tobytes()
    assert (
        b"".join(s.ids for s in sequences)
        == b"".join(ids for _, ids in restored) + padding
    )
    assert (
        sum(boundary.length for s in sequences for boundary in s.boundaries) == position
    )


@given(
    st.lists(
        st.sampled_from([*"aZ7 .,!'-|<\n\u0301\xa0", "'s", "<|endoftext|>"]) | st.text()
    )
)
def test_encoding_by_word_matches_full_text_encoding(both_encoders, fragments):
    full_text_ids, by_word_ids = (
        encoder.encode(pa.array(["".join(fragments)]))[0] for encoder in both_encoders
    )
    assert full_text_ids.tolist() == by_word_ids.tolist()


@pytest.fixture(scope="module")
def plain_encoder():
    return DocumentEncoder(
        queries.get_tokenizer_path("word_bpe_49k.json"), 2, True, plain_words=True
    )


def test_plain_words_skip_the_full_tokenizer(both_encoders, plain_encoder, monkeypatch):
    words = ["".join(letters) for letters in product("aQzé", repeat=6)] + ["Long" * 200]
    texts = pa.array([" ".join(words), "", "x"])
    fallback_words = []
    encode = plain_encoder._packed_ids
    monkeypatch.setattr(
        plain_encoder,
        "_packed_ids",
        lambda batch: fallback_words.extend(batch) or encode(batch),
    )
    for actual, expected in zip(
        plain_encoder.encode(texts), both_encoders[0].encode(texts)
    ):
        assert actual.tolist() == expected.tolist()
    assert set(fallback_words) == {word for word in words if "é" in word}


@given(
    st.lists(st.sampled_from([*"abZ7 .'\n\u0301", "<|endoftext|>", "</w>"]) | st.text())
)
def test_plain_word_fast_path_matches_full_text_encoding(
    both_encoders, plain_encoder, fragments
):
    text = pa.array(["".join(fragments)])
    assert (
        plain_encoder.encode(text)[0].tolist()
        == both_encoders[0].encode(text)[0].tolist()
    )


def test_report_checksums_match_reference_token_ids(spark, tiny_dir):
    texts = read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    expected = dict(expected_token_ids("word_bpe_49k.json", texts))
    pieces = rows(queries.pack_documents(spark, tiny_dir))
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert checksum == zlib.crc32(
            expected[doc_id][4 * start : 4 * (start + length)]
        )
        assert 4 * doc_tokens == len(expected[doc_id]) and offset + length <= 4096
    assert 4 * sum(piece[2] for piece in pieces) == sum(map(len, expected.values()))


def test_empty_input_returns_no_pieces(spark):
    assert rows(queries.build_packed_pieces(documents(spark, []))) == []
