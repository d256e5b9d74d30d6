"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
except the last preserve the columns of `docs`. This module is part of `starmill.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from starmill.llm import exact_dedup, near_dedup, pii, queries, toxicity
from starmill.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on labelled data. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Ignore ASCII case and treat null as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of five-word shingles. Texts with no words are kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for the redacted rows only."""
    nested = docs.select(struct("*").alias("row"), "text")
    redacted = pii.redact_pii(nested, pii.bootstrap_tagger(docs))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        is_changed = col("text") != col("row.text")
        n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids.

    A null text produces only the end-of-text token.
    """
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
