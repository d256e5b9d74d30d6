"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

Texts with identical shingle sets are deduplicated first. Each bucket's members are then compared
only with its leader, the most central member, which connects a large cluster of near duplicates in
linear time. A second pass resolves the rest exactly: members outside a bucket's largest component
are compared with the whole bucket. Bucket sizes are never capped, and a candidate pair is skipped
only if it is already connected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from starmill.llm.batches import configure_arrow_batch_size
from starmill.llm.columns import drop_listed, keep_listed, text_or_empty
from starmill.llm.minhash import SimilaritySettings, band_keys, sketch
from starmill.llm.verification import DOCUMENTS_PER_BLOCK, verify_candidate_pairs
from starmill.operators.graph import find_component_roots
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.storage.scratch import materialize

DEFAULT_SIMILARITY = SimilaritySettings()


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilaritySettings = DEFAULT_SIMILARITY,
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`.

    The full text is split on ASCII whitespace, with A to Z lower-cased. Null or blank text has no
    shingles and matches nothing. Rows with a null id also match nothing and are kept. Rows that
    share an id count as one document, but each produces an output row. Other columns are ignored,
    and empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sketch_col = sketch(similarity.shingle_words, similarity.n_hashes()).alias("sketch")
    sketches = texts.select("doc_id", sketch_col).select("doc_id", "sketch.*")
    sketches = materialize(sketches, "sketches")
    unique_sketches = materialize(_deduplicate_shingle_sets(sketches), "sets")
    members = _bucket_members(unique_sketches, similarity)
    candidate_docs = keep_listed(texts, members, ["doc_id"]).distinct()
    candidate_docs = materialize(
        candidate_docs.withColumn("signature", sketch_col["signature"]), "crowd"
    )

    def find_duplicate_edges(groups: DataFrame) -> DataFrame:
        materialized_groups = materialize(groups, "groups")
        return verify_candidate_pairs(
            materialized_groups, candidate_docs, similarity, documents_per_block
        )

    roots = find_component_roots(find_duplicate_edges(_build_leader_groups(members)))
    roots = find_component_roots(
        find_duplicate_edges(_find_unresolved_members(members, roots)).union(roots)
    )

    canonical_ids = materialize_for_broadcast(
        unique_sketches.filter("copies > 1").select(
            "digest", col("doc_id").alias("high")
        )
    )
    node_id = when(col("doc_id").isNotNull(), coalesce("high", "doc_id"))
    nodes = look_up(
        sketches.drop("signature"), canonical_ids, "digest", "left"
    ).withColumn("high", node_id)
    component_id = coalesce("low", "high")
    return look_up(nodes, roots, "high", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the rows with the smallest id in each component, preserving all columns."""
    duplicates = near_duplicate_components(docs, similarity).filter(~col("kept"))
    return drop_listed(docs, duplicates, ["doc_id"])


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _bucket_members(
    unique_sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per member of each non-singleton bucket, with its `size` and `leader`.

    The leader is the member with the largest total bucket size across all bands, which favours the
    original of a widely copied document.
    """
    bucket_keys = posexplode(band_keys("signature", *similarity.banding())).alias(
        "band", "bucket"
    )
    doc_buckets = unique_sketches.select("doc_id", "n_shingles", bucket_keys)
    shared_buckets = (
        doc_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    members = look_up(doc_buckets, materialize(shared_buckets, "buckets"), "bucket")
    members = materialize(members.withColumn("company", total_bucket_size), "members")
    leader = max_by("doc_id", struct("company", "doc_id")).alias("leader")
    leaders = materialize_for_broadcast(members.groupBy("bucket").agg(leader))
    return materialize(look_up(members.drop("company"), leaders, "bucket"), "members")


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Group members by leader across all bands, with the leader as each group's probe."""
    return members.select(
        col("leader").alias("group"),
        "doc_id",
        "n_shingles",
        col("doc_id").alias("component"),
        (col("doc_id") == col("leader")).alias("is_probe"),
        lit(-1).alias("band"),
    ).distinct()


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-leader members of each bucket in which they span multiple components.

    Members outside the bucket's largest component are marked as probes.
    """
    non_leaders = members.filter("size > 2 AND doc_id != leader")
    member_components = look_up(
        non_leaders, roots.withColumnRenamed("high", "doc_id"), "doc_id", "left"
    ).select(
        col("bucket").alias("group"),
        "doc_id",
        "n_shingles",
        coalesce("low", "doc_id").alias("component"),
        "band",
    )
    unresolved_buckets = (
        member_components.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
        )
        .filter("n > 1")
        .select("group", col("largest.component").alias("largest"))
    )
    is_probe = (col("component") != col("largest")).alias("is_probe")
    return look_up(
        member_components, materialize_for_broadcast(unresolved_buckets), "group"
    ).select(*member_components.columns, is_probe)
