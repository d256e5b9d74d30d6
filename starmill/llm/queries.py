"""Predefined corpus queries. Each takes `(spark, data_dir)` and processes a full table.

Constants ending in `_SQL` hold the equivalent DuckDB queries, and the tests compare the results.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from starmill.llm import (
    exact_dedup,
    extraction,
    licences,
    near_dedup,
    neighbours,
    packing,
    pieces,
    pii,
    sharding,
    toxicity,
)
from starmill.llm.columns import text_or_empty
from starmill.llm.minhash import SimilaritySettings
from starmill.llm.pii_patterns import PATTERN_KINDS
from starmill.llm.toxicity_training import fit_toxicity
from starmill.storage.scratch import materialize, new_scratch_path

END_OF_DOCUMENT = 2
N_SHARDS = 40
QUERY_STRIDE = 100
NEAR_DUPLICATE_SIMILARITY = SimilaritySettings(threshold=0.85, shingle_words=3)

# Phrases whose occurrences are counted in the licence report, keyed by label.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return each piece with its ids and their checksum."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoder = packing.DocumentEncoder(
        tokenizer_path, END_OF_DOCUMENT, by_word=True, plain_words=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_sequences(docs, encoder).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shuffled shards of equal row counts and return a manifest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded = sharding.shuffle_into_shards(docs, N_SHARDS)
    return sharding.write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = materialize(neighbours.build_index(embeddings), "index")
    return neighbours.search(
        index, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def report_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, best score and match positions for the three base phrases."""
    base_notices = [
        licences.LicenceNotice(label, f"{{{phrase}}}")
        for label, phrase in BASE_PHRASES.items()
    ]
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = col("licences")
    base_matches = F.filter(matches, lambda match: match["notice"] < len(base_notices))
    notice_matches = F.filter(
        matches, lambda match: match["notice"] >= len(base_notices)
    )
    return licences.scan_licences(
        docs, [*base_notices, *licences.LICENCE_NOTICES]
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _concat_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _concat_sorted_distinct(matches["label"]).alias("labels"),
        coalesce(array_max(notice_matches["score"]), lit(0.0)).alias("score"),
    )


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring ASCII case."""
    deduplicator = exact_dedup.ExactDeduplicator(
        spark, new_scratch_path(spark, "exact-copies")
    )
    groups = deduplicator.catch_up(
        exact_dedup.stream_documents(spark, f"{data_dir}/documents.parquet")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


_LOWERED_CTE = f"""lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents)"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH {_LOWERED_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_passages",
    )


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = F.filter("pii", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span["kind"] == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.find_pii(docs, pii.bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Documents are linked when the Jaccard similarity of their three-word shingles is at least 0.85.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_components(docs, NEAR_DUPLICATE_SIMILARITY)


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE {_LOWERED_CTE},
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]) AS shingles
    FROM worded),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""


def encode_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    codec = pieces.PieceCodec(get_tokenizer_path("piece_bpe_32k.model"))
    return pieces.round_trip(docs, codec).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_pieces"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _concat_sorted_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")
