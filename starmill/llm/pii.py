"""PII detection and redaction with a skip-chain conditional random field (CRF).

Regex patterns detect email addresses, IP addresses, card numbers and international phone numbers,
and their matches are never overridden. The CRF adds PII that depends on context: names, credentials,
local phone numbers and mistyped card numbers. Occurrences of a token share potentials, so one
mention with a strong cue labels the others in its document (Sutton and McCallum, "Collective
Segmentation and Labeling of Distant Entities in Information Extraction", 2004).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, length, lit, split, xxhash64

from starmill.functions.buckets import DEFAULT_SEED
from starmill.llm.batches import (
    Words,
    lengths_to_offsets,
    broadcast_to_workers,
    apply_text_udf,
    configure_arrow_batch_size,
)
from starmill.llm.columns import bounded_sample, text_or_empty
from starmill.llm.crf import Field
from starmill.llm.pii_examples import AnnotatedExample, generate_synthetic_examples
from starmill.llm.pii_graph import (
    LABELS,
    TokenGraph,
    init_crf,
    build_graph,
    label_tokens,
)

MAX_TRAINING_LINES = 1000
MIN_CONFIDENCE = 0.5

_N_TRAINING_EXAMPLES = 1000
_TRAINING_STEPS = 60
_MIN_CUE_COUNT = 8
_MIN_CUE_SHARE = 0.33
_SPANS_SCHEMA = "array<struct<kind:string, start:int, end:int, by_pattern:boolean>>"


@dataclass(frozen=True)
class PiiTagger:
    vocabulary: pa.Array
    field: Field

    @classmethod
    def fit(cls, examples: Sequence[AnnotatedExample]) -> "PiiTagger":
        """Train on annotated texts that fit in memory. Pattern matches need no annotation."""
        texts = pa.array([example.text for example in examples], pa.string())
        words = Words.alphanumeric(texts)
        gold_labels = _annotated_labels(words, examples)
        vocabulary = _select_cue_words(words, gold_labels)
        tokens = build_graph(texts, vocabulary)
        labels = np.where(
            tokens.matched_label > 0, tokens.matched_label, gold_labels[tokens.nodes]
        )
        labels *= tokens.graph.allowed_labels[labels, np.arange(len(labels))]
        crf = Field.fit(init_crf(vocabulary), tokens.graph, labels, _TRAINING_STEPS)
        return cls(vocabulary, crf)

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's PII spans in code points, sorted by kind (`LABELS` order), then start."""
        tokens = build_graph(texts, self.vocabulary)
        all_spans = np.concatenate([tokens.matches, self._inferred(tokens)])
        order = np.lexsort(all_spans.T[::-1])
        text_idx, label, start, end = all_spans[order].T
        return tokens.words.lists_per_text(
            text_idx,
            kind=pa.array(LABELS).take(label),
            start=tokens.words.code_points(text_idx, start).astype(np.int32),
            end=tokens.words.code_points(text_idx, end).astype(np.int32),
            by_pattern=order < len(tokens.matches),
        )

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Replace PII spans with placeholders such as `<EMAIL>`. Return null for texts without PII."""
        spans = self.spans(texts)
        results = [None] * len(texts)
        for row in np.flatnonzero(pc.list_value_length(spans)):
            text, parts, cursor = texts[row].as_py(), [], 0
            for span in sorted(spans[row].as_py(), key=lambda span: span["start"]):
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
                cursor = max(cursor, span["end"])
            results[row] = "".join([*parts, text[cursor:]])
        return pa.array(results, pa.string())

    def _inferred(self, tokens: TokenGraph) -> np.ndarray:
        """Return the CRF's spans outside pattern matches, in the format of `tokens.matches`.

        Each span is a run of tokens confidently predicted to have the same label.
        """
        marginals = self.field.marginals(tokens.graph)
        is_accepted = (marginals.max(0) >= MIN_CONFIDENCE) & (tokens.matched_label == 0)
        label = marginals.argmax(0) * is_accepted
        extends_span = np.append(
            tokens.continues & (np.diff(label, prepend=0) == 0), False
        )
        first = np.flatnonzero((label > 0) & ~extends_span[:-1])
        last = np.flatnonzero((label > 0) & ~extends_span[1:])
        starts = tokens.words.starts[tokens.nodes]
        ends = tokens.words.ends[tokens.nodes]
        return np.column_stack(
            [tokens.text[first], label[first], starts[first], ends[last]]
        )


def bootstrap_tagger(
    docs: DataFrame, max_lines: int = MAX_TRAINING_LINES, seed: int = DEFAULT_SEED
) -> PiiTagger:
    """Train a tagger without annotations by injecting synthetic PII into a sample of the corpus.

    The sample is at most `max_lines` complete lines of up to 500 characters, selected by hash. If
    the corpus is empty, the tagger is trained on the synthetic templates only.
    """
    sampled_docs = bounded_sample(docs.select("doc_id", "text"), max_lines)
    lines = sampled_docs.select(
        "doc_id", explode(split(text_or_empty(), "\n")).alias("line")
    )
    sample = (
        lines.filter(length("line").between(1, 500))
        .orderBy(xxhash64(lit(seed), "doc_id", "line"), "line")
        .limit(max_lines)
    )
    return PiiTagger.fit(
        generate_synthetic_examples(
            [row.line for row in sample.collect()], _N_TRAINING_EXAMPLES, seed
        )
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a `pii` column with the `kind`, `start`, `end` and `by_pattern` of every span in `text`.

    The full text is scanned. Offsets are in code points, and ends are exclusive. Pattern spans of
    different kinds may overlap. Null or empty text yields no spans. Rows are processed
    independently, so duplicates are preserved and empty input yields empty output. An existing
    `pii` column is replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_tagger = broadcast_to_workers(docs.sparkSession, tagger)
    return docs.withColumn(
        "pii", apply_text_udf(lambda texts: get_tagger().spans(texts), _SPANS_SCHEMA)
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace PII spans in `text` with placeholders. Nulls and texts without PII are unchanged."""
    configure_arrow_batch_size(docs.sparkSession)
    get_tagger = broadcast_to_workers(docs.sparkSession, tagger)
    redacted = apply_text_udf(lambda texts: get_tagger().redacted(texts), "string")
    return docs.withColumn("text", coalesce(redacted, "text"))


def _annotated_labels(words: Words, examples: Sequence[AnnotatedExample]) -> np.ndarray:
    offsets = lengths_to_offsets([len(example.text) for example in examples])
    spans = [
        (LABELS.index(kind), offset + start, offset + end)
        for offset, example in zip(offsets, examples)
        for kind, start, end in example.spans
    ]
    text_idx = words.text_of_word()
    starts = offsets[text_idx] + words.code_points(text_idx, words.starts)
    ends = offsets[text_idx] + words.code_points(text_idx, words.ends)
    return label_tokens(starts, ends, np.array(spans, np.int64).reshape(-1, 3))


def _select_cue_words(words: Words, labels: np.ndarray) -> pa.Array:
    """Select the non-PII words that frequently occur within three tokens before PII.

    Giving every word its own features would let the model overfit on rare words.
    """
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    non_pii_idx = np.flatnonzero(labels == 0)
    codes = lowercased.indices.to_numpy()[words.codes[non_pii_idx]]
    precedes_pii = np.any(
        [labels.take(non_pii_idx + offset, mode="clip") for offset in (1, 2, 3)], axis=0
    )
    word_counts = np.bincount(codes, minlength=len(lowercased.dictionary))
    cue_counts = np.bincount(codes, precedes_pii, len(word_counts))
    return lowercased.dictionary.filter(
        (cue_counts >= _MIN_CUE_COUNT) & (cue_counts >= _MIN_CUE_SHARE * word_counts)
    )
