"""SentencePiece encoding and decoding of a corpus, without a shuffle.

The model is compiled once and broadcast. Each worker encodes every distinct word only once and
assembles documents from the cached token ids.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starmill.llm.batches import (
    WordTokenCache,
    lengths_to_offsets,
    from_raw_bytes,
    broadcast_to_workers,
    to_raw_bytes,
    to_struct_array,
    apply_text_udf,
    to_python,
    configure_arrow_batch_size,
)
from starmill.llm.piece_model import Kind, Piece, PieceModel
from starmill.llm.transducer import Lexicon, Normaliser

_ROWS_PER_SLICE = 256


class PieceCodec:
    """Encoder and decoder compiled from a SentencePiece model file."""

    def __init__(self, model_file: str):
        model = PieceModel.read(model_file)
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._memo = WordTokenCache()
        pieces = [*model.pieces, Piece("", 0.0, Kind.UNKNOWN)]
        prefix = " " * (model.adds_prefix or model.squeezes_spaces)
        unprefixed = [
            piece._replace(text=piece.text.removeprefix(prefix)) for piece in pieces
        ]
        self._n_ids = len(model.pieces)
        self._surfaces = pa.array(
            [_surface_bytes(piece, model) for piece in (*pieces, *unprefixed)]
        )
        blank = " " if model.squeezes_spaces else None
        self._is_visible = np.array(
            [p.kind != Kind.CONTROL and p.text != blank for p in pieces]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = self._lexicon.junctions.split(self._normaliser.apply(texts))
        ids, offsets = self._memo.encode(
            words, lambda uncached: list(map(self._lexicon.encode, uncached))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to text.

        Pieces up to and including the first visible one are decoded without the model's space prefix.
        """
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._n_ids), self._n_ids, ids)
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[np.arange(len(ids)) <= np.repeat(first_visible, np.diff(offsets))] += (
            self._n_ids + 1
        )
        data, piece_offsets = to_raw_bytes(self._surfaces.take(ids))
        raw = from_raw_bytes(data, piece_offsets[offsets], pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (text.decode(errors="surrogateescape") for text in to_python(raw))
            return pa.array(
                re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped
            )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))


def encode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, matching SentencePiece's output.

    Null or empty text yields no ids. Rows are processed independently, so duplicates are preserved
    and empty input yields empty output. An existing `ids` column is replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_codec = broadcast_to_workers(docs.sparkSession, codec)
    return docs.withColumn(
        "ids", apply_text_udf(lambda texts: get_codec().encode(texts), "array<int>")
    )


def decode(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `ids`.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    configure_arrow_batch_size(df.sparkSession)
    get_codec = broadcast_to_workers(df.sparkSession, codec)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                yield get_codec().decode(batch[start : start + _ROWS_PER_SLICE])

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Encode and decode in a single pass. `decoded` holds the text as normalised by the model."""
    configure_arrow_batch_size(docs.sparkSession)
    get_codec = broadcast_to_workers(docs.sparkSession, codec)
    result_col = apply_text_udf(
        lambda texts: get_codec().round_trip(texts), "ids array<int>, decoded string"
    )
    return docs.withColumn("ids", result_col).withColumns(
        {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    )


def _surface_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == Kind.BYTE:
        return bytes.fromhex(piece.text[3:5])
    special_surfaces = {Kind.CONTROL: "", Kind.UNKNOWN: model.unknown_surface}
    return special_surfaces.get(piece.kind, piece.text).encode()
