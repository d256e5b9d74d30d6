"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenises each partition and records each document's offset within it. A prefix sum
over the partition totals converts these to offsets in a global token stream, which the second pass
splits at multiples of the sequence length. Tokens are never shuffled.
"""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    rpad,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from starmill.functions.buckets import explode_range
from starmill.llm.batches import (
    WordTokenCache,
    Words,
    from_raw_bytes,
    broadcast_to_workers,
    to_raw_bytes,
    slice_text_batches,
    to_python,
    configure_arrow_batch_size,
)
from starmill.llm.columns import text_or_empty
from starmill.operators.joins import look_up
from starmill.sources.tables import create_local_dataframe
from starmill.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
ID_BYTES = 4

_TEXTS_PER_CALL = 2048
_WORDS_PER_LINE = 256
# Punctuation that ends a word, excluding characters used in special tokens or contractions.
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@'


class DocumentEncoder:
    """Encode documents with a `tokenizers` file, appending an EOS token to each.

    Set `by_word` if the tokenizer discards whitespace and uses no context across whitespace or
    between a letter and the punctuation after it. Each distinct word is then tokenised once and
    cached, which gives the same ids several times faster. Also set `plain_words` if its only
    preprocessing of ASCII alphabetic words is lower-casing and its model uses an end-of-word
    suffix. Those words are then passed directly to the model in batches.
    """

    def __init__(
        self,
        tokenizer_path: str,
        eos_id: int,
        by_word: bool = False,
        plain_words: bool = False,
    ):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = eos_id
        self._memo = WordTokenCache() if by_word else None
        self._plain_words = plain_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the per-text offsets."""
        if self._memo:
            words = Words.between_spaces(texts, _PUNCTUATION)
            encode_uncached = (
                self._packed_words if self._plain_words else self._packed_ids
            )
            ids, offsets = self._memo.encode(words, encode_uncached)
        else:
            packed = pa.array(self._packed_ids(to_python(texts)), pa.large_binary())
            data, byte_offsets = to_raw_bytes(packed)
            ids = data.view(np.uint32)
            offsets = byte_offsets // ID_BYTES
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _bare_model(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._bare_model.get_vocab()
        suffix = self._bare_model.model.end_of_word_suffix
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        return is_word_end

    def _packed_words(self, words: list[str]) -> pa.Array:
        word_array = pa.array(words, pa.string())
        is_alpha = pc.ascii_is_alpha(word_array).to_numpy(zero_copy_only=False)
        alpha_indices = np.flatnonzero(is_alpha)
        other_indices = np.flatnonzero(~is_alpha)
        packed = [
            self._packed_plain(
                to_python(pc.ascii_lower(word_array.take(alpha_indices)))
            ),
            pa.array(
                self._packed_ids(to_python(word_array.take(other_indices))),
                pa.large_binary(),
            ),
        ]
        return pa.concat_arrays(packed).take(
            np.argsort(np.append(alpha_indices, other_indices))
        )

    def _packed_plain(self, words: list[str]) -> pa.Array:
        id_buffer = array("I")
        for start in range(0, len(words), _WORDS_PER_LINE):
            line = " ".join(words[start : start + _WORDS_PER_LINE])
            (encoding,) = self._bare_model.encode_batch_fast(
                [line], add_special_tokens=False
            )
            id_buffer.fromlist(encoding.ids)
        ids = np.array(id_buffer, np.uint32)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return from_raw_bytes(ids, offsets * ID_BYTES, pa.binary()).cast(
            pa.large_binary()
        )

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]


def pack_sequences(
    docs: DataFrame, encoder: DocumentEncoder, seq_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split tokenised documents at sequence boundaries and return one row per segment.

    Reads `doc_id` and `text` and ignores other columns. Returns `doc_id`, `start` (the segment's
    token offset in the document), `length`, `doc_tokens`, `sequence_id`, `offset` (in the sequence)
    and `ids` (little-endian unsigned 32-bit integers). Documents keep their stored order, and every
    sequence except the last is full.

    Null or empty text encodes to just the EOS token. Every row is packed, including those with null
    or duplicate ids. Long texts span multiple sequences, and empty input gives empty output.
    """
    if seq_length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokens = materialize(_tokenise(docs, encoder), "tokens", compression="zstd")
    tokens_with_offsets = look_up(
        tokens, _partition_offsets(tokens), "part"
    ).withColumn("begin", col("part_offset") + col("local_offset"))
    first_seq_id = expr(f"begin div {seq_length}")
    last_seq_id = expr(f"(begin + doc_tokens - 1) div {seq_length}")
    seq_start = col("sequence_id") * seq_length
    segment_start = greatest(seq_start - col("begin"), lit(0))
    n_tokens = (
        least(seq_start + seq_length - col("begin"), col("doc_tokens")) - segment_start
    )
    first_byte = (segment_start * ID_BYTES + 1).cast("int")
    n_bytes = (n_tokens * ID_BYTES).cast("int")
    return tokens_with_offsets.withColumn(
        "sequence_id", explode_range(first_seq_id, last_seq_id)
    ).select(
        "doc_id",
        segment_start.alias("start"),
        n_tokens.alias("length"),
        "doc_tokens",
        "sequence_id",
        (col("begin") + segment_start - seq_start).alias("offset"),
        substring("ids", first_byte, n_bytes).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, seq_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into one row per sequence.

    Returns `sequence_id`, `ids` (padded to `seq_length`) and `boundaries`.
    """
    boundary_cols = ("offset", "doc_id", "start", "length")
    sorted_segments = array_sort(collect_list(struct(*boundary_cols, "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, seq_length * ID_BYTES, padding).alias("ids"),
            transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenise(docs: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    get_encoder = broadcast_to_workers(docs.sparkSession, encoder)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        total_tokens = 0
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "local_offset": total_tokens + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": from_raw_bytes(
                        ids.astype("<u4"), offsets * ID_BYTES, pa.binary()
                    ),
                }
            )
            total_tokens += len(ids)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = (
        "doc_id bigint, part int, local_offset bigint, doc_tokens bigint, ids binary"
    )
    return texts.mapInArrow(tokenise_partition, schema)


def _partition_offsets(tokens: DataFrame) -> DataFrame:
    """Compute the global token offset of each partition.

    Reads only two narrow columns and collects one row per partition.
    """
    totals = sorted(tokens.groupBy("part").sum("doc_tokens").collect())
    offsets = accumulate((total for _, total in totals), initial=0)
    rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    return create_local_dataframe(
        tokens.sparkSession, rows, "part int, part_offset bigint"
    )
