"""Test the transducers against the SentencePiece library on variants of one published model."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starmill.llm import queries
from starmill.llm.pieces import PieceCodec, decode, encode
from tests.llm.corpus import ROWS_WITH_INVALID_IDS, documents, read_sample_rows
from tests.support import rows

FRAGMENTS = [
    " ",
    " " * 7,
    "the",
    "ing",
    "aaa",
    "\n",
    "\t",
    "<s>",
    "<0x41>",
    "<sep>",
    "▁",
]
FRAGMENTS += ["é", "ﬁ", "　", "\U0001f9ff", "====", "12"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
    "".join
)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. Appending one to a model overrides its settings."""
    n = len(payload)
    return (
        bytes([field_number * 8 + 2, n % 128 + 128, n // 128 % 128 + 128, n // 128**2])
        + payload
    )


def variant(name: str) -> bytes:
    model_proto = Path(queries.get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    if name == "normalising":
        rules = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        user_defined = field(1, b"<sep>") + b"\x18\x04"
        return (
            model_proto
            + field(3, rules + b"\x18\x01\x20\x01\x28\x01")
            + field(1, user_defined)
        )
    if name == "unigram":
        # Use the model's first pieces with synthetic log probabilities and no byte fallback.
        published = SentencePieceProcessor(model_proto=model_proto)
        texts = [
            published.id_to_piece(i) for i in (*range(261, 3000), *range(28705, 28800))
        ]
        pieces = (
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", -3 - i * 37 % 1009 / 128)
            for i, text in enumerate(texts)
        )
        return b"".join(
            field(1, piece) for piece in (field(1, b"<unk>") + b"\x18\x02", *pieces)
        )
    return model_proto


@pytest.fixture(scope="module", params=["published", "normalising", "unigram"])
def both(request, tmp_path_factory):
    path = tmp_path_factory.mktemp("pieces") / "variant.model"
    path.write_bytes(variant(request.param))
    return PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(queries.get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    )


@settings(max_examples=300, deadline=None)
@example(texts=["\u2581\u25810", "", " a"])
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_shortest_path_encoding_matches_sentencepiece(both, texts):
    codec, reference = both
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 400), max_size=12))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, model, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == model.decode(ids)


def test_out_of_vocabulary_ids_decode_as_unknown(codec, model):
    decoded = codec.decode(pa.array([None, [None], [-1], [10**6]])).to_pylist()
    assert decoded == ["", *[model.decode([0])] * 3]


@pytest.mark.parametrize("values", [ROWS_WITH_INVALID_IDS, []])
def test_encode_decode_round_trip(spark, codec, model, values):
    encoded = encode(documents(spark, values), codec)
    actual = rows(decode(encoded, codec).select("text", "ids", "decoded"))
    assert len(actual) == len(values)
    for text, ids, decoded in actual:
        assert (ids, decoded) == (model.encode(text or ""), text or "")


def test_sample_documents_match_sentencepiece_and_round_trip(spark, model, tiny_dir):
    texts = dict(read_sample_rows(tiny_dir, "documents", "doc_id", "text"))
    report = queries.encode_sentence_pieces(spark, tiny_dir).collect()
    assert {row.doc_id: row.ids for row in report} == {
        i: model.encode(t) for i, t in texts.items()
    }
    assert all(row.round_trip for row in report)
