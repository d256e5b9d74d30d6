"""Learn token log-odds under a Dirichlet prior and calibrate them on held-out folds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from starmill.functions.buckets import hash_bucket
from starmill.llm.batches import Words, slice_text_batches, configure_arrow_batch_size
from starmill.llm.columns import bounded_sample, text_or_empty
from starmill.llm.minhash import band_keys, sketch
from starmill.llm.toxicity import (
    STEM_LENGTH,
    STEM_MARK,
    Calibration,
    Lexicon,
    ToxicityModel,
)
from starmill.storage.scratch import materialize

MAX_EXAMPLES = 200_000
MAX_ENTRIES = 20_000
N_FOLDS = 4

# The prior adds this many tokens at the pooled frequencies, plus a small pseudocount per word.
PRIOR_TOKENS = 100.0
PRIOR_PER_WORD = 0.25
# Minimum log-odds for an entry. Entries with low document frequency are shrunk, not dropped.
MIN_LOG_ODDS = 2.0

_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(N_FOLDS) for label in ("clean", "toxic")
]
_COPY_BANDS = 6
_COPY_BAND_WIDTH = 4
_COPY_SHINGLE_WORDS = 3
_MAX_SURPRISAL = 60
_LABEL_NOISE = 0.01


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit a model on the full text of at most `max_examples` labelled documents, sampled by hash.

    `labels` has columns `doc_id` and `toxic`. Values other than 0 and 1 are ignored, and a document
    with several labels takes the maximum. The lexicon is capped at roughly `max_entries` entries.
    If either class has no examples, the lexicon is empty and no text scores above 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    examples = _deduplicate_examples(
        materialize(_sample_examples(docs, labels, max_examples), "examples")
    )
    *fold_lexicons, full_lexicon = _build_lexicons(
        materialize(_word_counts(examples), "counts"), max_entries
    )
    return ToxicityModel(
        full_lexicon, _calibrate(_out_of_fold_histogram(examples, fold_lexicons))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts with their label and fold, broadcasting at most `max_examples` labels."""
    toxic = col("toxic").cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    sampled_labels = bounded_sample(valid_labels, max_examples)
    fold = hash_bucket(N_FOLDS, "doc_id").alias("fold")
    texts = docs.select("doc_id", text_or_empty().alias("text"), fold)
    return texts.join(broadcast(sampled_labels), "doc_id")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicates, which would make every word of a much-duplicated text look toxic."""
    signature = sketch(_COPY_SHINGLE_WORDS, _COPY_BANDS * _COPY_BAND_WIDTH)["signature"]
    lsh_keys = explode(band_keys("signature", _COPY_BANDS, _COPY_BAND_WIDTH))
    bucket_min_ids = (
        examples.withColumn("signature", signature)
        .withColumn("bucket", lsh_keys)
        .groupBy("toxic", "bucket")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(col("count") >= _COPY_BANDS)
    )
    return examples.join(
        broadcast(materialize(canonical_ids, "originals")), "doc_id", "semi"
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count documents per word, label and fold. The empty-string row holds the token totals."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.alphanumeric(batch["text"])
            lower = pc.utf8_lower(words.vocabulary).dictionary_encode()
            vocab_size = len(lower.dictionary) + 1
            pair_keys = (
                words.text_of_word() * vocab_size
                + lower.indices.to_numpy()[words.codes]
            )
            text_idx, word_idx = np.divmod(pc.unique(pair_keys).to_numpy(), vocab_size)
            column_idx = (
                2 * batch["fold"].to_numpy().astype(np.int64)
                + batch["toxic"].to_numpy()
            )
            counts = np.bincount(
                column_idx[text_idx] * vocab_size + word_idx,
                minlength=len(_COUNT_COLUMNS) * vocab_size,
            )
            counts = counts.reshape(len(_COUNT_COLUMNS), vocab_size)
            counts[:, -1] = np.bincount(
                column_idx, np.diff(words.bounds), len(_COUNT_COLUMNS)
            )
            vocabulary = pa.concat_arrays([lower.dictionary, pa.array([""])])
            yield pa.record_batch([vocabulary, *counts], ["word", *_COUNT_COLUMNS])

    schema = ", ".join(["word string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    partial_counts = examples.select("text", "toxic", "fold").mapInArrow(
        count_words, schema
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _build_lexicons(counts: DataFrame, max_entries: int) -> list[Lexicon]:
    """Build one lexicon with each fold held out, followed by one from all folds.

    Words too rare to be informative are pooled by stem, which may still be informative. An entry's
    toxic rate is shrunk towards its clean rate by the probability that they differ only by chance.
    """
    totals = counts.filter("word = ''").first() or dict.fromkeys(_COUNT_COLUMNS, 0)

    def sum_training_counts(held_out_fold: int) -> Column:
        fields = [lit(held_out_fold).alias("held")]
        for label in ("toxic", "clean"):
            names = [
                f"{label}_{fold}" for fold in range(N_FOLDS) if fold != held_out_fold
            ]
            fields.append(expr(" + ".join(names)).alias(label))
            fields.append(
                lit(float(sum(totals[name] for name in names))).alias(f"n_{label}")
            )
        return struct(*fields)

    training_counts = counts.filter("word != ''").select(
        "word", inline(array(*map(sum_training_counts, range(N_FOLDS + 1))))
    )
    stem = concat(substring("word", 1, STEM_LENGTH), lit(STEM_MARK))
    log_odds = log(_posterior_rate("toxic") / _posterior_rate("clean"))
    indicates_toxicity = (col("toxic") > 0) & (log_odds >= MIN_LOG_ODDS)
    is_informative = indicates_toxicity & (_prob_rates_differ() >= 0.5)
    shrunk_rate = _posterior_rate("clean") + _prob_rates_differ() * (
        _posterior_rate("toxic") - _posterior_rate("clean")
    )
    entries = (
        training_counts.filter("n_toxic > 0 AND n_clean > 0")
        .withColumn("entry", when(is_informative, col("word")).otherwise(stem))
        .groupBy("held", "n_toxic", "n_clean", "entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(indicates_toxicity)
        .orderBy(_g_statistic().desc(), "entry", "held")
        .limit((N_FOLDS + 1) * max_entries)
        .select("held", "entry", shrunk_rate, _posterior_rate("clean"))
    )
    rates_by_fold: list[dict] = [{} for _ in range(N_FOLDS + 1)]
    for held_out_fold, entry, *class_rates in entries.collect():
        rates_by_fold[held_out_fold][entry] = class_rates
    return [Lexicon.from_rates(rates) for rates in rates_by_fold]


def _pooled_rate() -> Column:
    return try_divide(col("toxic") + col("clean"), col("n_toxic") + col("n_clean"))


def _posterior_rate(label: str) -> Column:
    """Return the posterior mean probability of a word in the given class."""
    prior = PRIOR_TOKENS * _pooled_rate() + PRIOR_PER_WORD
    return (col(label) + prior) / (col(f"n_{label}") + PRIOR_TOKENS)


def _g_statistic() -> Column:
    def class_term(label: str) -> Column:
        ratio = try_divide(label, col(f"n_{label}") * _pooled_rate())
        return coalesce(col(label) * log(ratio), lit(0.0))

    return 2 * (class_term("toxic") + class_term("clean"))


def _prob_rates_differ() -> Column:
    """Approximate the posterior probability that a word's class rates differ (Schwarz's BIC)."""
    odds_against = sqrt(col("n_toxic") + col("n_clean")) * exp(-_g_statistic() / 2)
    return 1 / (1 + odds_against)


def _out_of_fold_histogram(examples: DataFrame, lexicons: list[Lexicon]) -> np.ndarray:
    """Return (label, surprisal, count) rows, scoring each fold with a lexicon fitted without it."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for fold, lexicon in enumerate(lexicons):
                if len(fold_batch := batch.filter(pc.equal(batch["fold"], fold))):
                    surprisal = lexicon.scan(fold_batch["text"]).field("surprise")
                    yield pa.record_batch(
                        {"toxic": fold_batch["toxic"], "surprise": surprisal}
                    )

    scored = examples.mapInArrow(score_batches, "toxic int, surprise double")
    surprisal_bin = F.round(least("surprise", lit(_MAX_SURPRISAL)), 1)
    return np.array(
        sorted(scored.groupBy("toxic", surprisal_bin).count().collect())
    ).reshape(-1, 3)


def _calibrate(histogram: np.ndarray) -> Calibration:
    """Find the MAP curve by grid search, using a weak prior in case the data is inconclusive."""
    labels, _, counts = histogram[histogram[:, 1] == 0].T
    floor = min((labels @ counts + 0.5) / (counts.sum() + 1), 0.5)
    labels, surprisal, counts = histogram[histogram[:, 1] > 0].T
    grid = np.meshgrid(np.arange(0, 30, 0.25), np.geomspace(0.5, 8, 13))
    location, scale = (axis.ravel() for axis in grid)
    gumbel_cdf = np.exp(-np.exp((location - surprisal[:, None]) / scale))
    p_toxic = (floor + (1 - floor) * gumbel_cdf) * (1 - _LABEL_NOISE)
    log_likelihood = counts @ np.log(
        np.where(labels[:, None] == 1, p_toxic, 1 - p_toxic)
    )
    log_prior = -0.5 * ((location - 6) / 3) ** 2 - np.log(scale / 1.5) ** 2
    best = np.argmax(log_likelihood + log_prior)
    return Calibration(float(floor), float(location[best]), float(scale[best]))
