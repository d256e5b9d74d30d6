"""Exact deduplication of a stream of Parquet files, using only DataFrame functions.

Keyed on-disk state, which never expires, maps each digest to the id and locator (file and row) of
the first document seen with it. Later documents with the same digest are candidate duplicates. Both
texts are fetched and compared byte by byte, so hash collisions cannot cause false matches. The
state stores no text, so input files must not be moved or deleted.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from starmill.llm.columns import ascii_lower, drop_listed, keep_listed
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.session import default_settings
from starmill.storage.filesystem import Folder
from starmill.storage.published import PublishedTable
from starmill.storage.scratch import materialize, new_scratch_path
from starmill.streaming.job import StreamJob

LOCATOR_COLUMNS = ("file", "row")

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def stream_documents(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, including files added later.

    By default a micro-batch takes all available files, since each batch reopens the state store.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(_DOCUMENT_SCHEMA)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    return reader.parquet(f"{parent}/{{{name}}}")


class ExactDeduplicator(StreamJob):
    """Streaming job that groups documents whose texts are identical after `normalise`.

    Null text is treated as empty, and only `doc_id` and `text` are read. Every row is counted, even
    with a null or duplicate id. Duplicates are pre-aggregated before reaching the state store and
    salted in the join with the original, so groups can be arbitrarily large.
    """

    needs_full_read = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        normalise: Callable[[Column], Column] = ascii_lower,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(output, PublishedTable(spark, f"{output}/documents"))
        self._spark = spark
        self._content = normalise(coalesce("text", lit("")))
        self._digest = digest
        self._arrivals = Folder(spark, f"{output}/arrivals")
        self._originals = _DedupState(spark, f"{output}/state")

    def prepare(self, stream: DataFrame) -> DataFrame:
        digest = self._digest(self._content).alias("digest")
        return stream.select("doc_id", digest, *_locator_columns(stream))

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        """Stage the batch's digests, update the state, and verify candidate duplicates."""
        if self.table.has_applied(batch_id):
            return
        staging_path = self._arrivals.child(self._arrivals.reserve("batch"))
        batch_with_id = batch.withColumn("batch", lit(batch_id).cast("bigint"))
        batch_with_id.write.parquet(staging_path)
        staged_stream = self._spark.readStream.schema(batch_with_id.schema).parquet(
            self._arrivals.child("*")
        )
        with default_settings(self._spark, _UNLOAD_STATE_CONF):
            originals = self._originals.catch_up(staged_stream)
        staged_batch = self._spark.read.schema(batch.schema).parquet(staging_path)
        with_originals = materialize(
            look_up(staged_batch, originals, "digest"), "paired"
        )
        self.table.append(self._verified(with_originals), batch_id)
        self._arrivals.discard_own(keep=set())

    def result(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and locator per document seen.

        The largest id in each group is kept. Null ids sort lowest, and the locator breaks ties.
        """
        docs = self.table.read()
        doc_key = struct("doc_id", *LOCATOR_COLUMNS)
        groups = docs.groupBy("digest", "variant").agg(
            F.max(doc_key).alias("keeper"), count("*").alias("n")
        )
        joined = look_up(
            docs,
            materialize_for_broadcast(groups.filter("n > 1")),
            ["digest", "variant"],
            "left",
        )
        canonical_key = coalesce("keeper", doc_key)
        return joined.select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("n", lit(1)).alias("group_size"),
            (canonical_key == doc_key).alias("kept"),
            "digest",
            *LOCATOR_COLUMNS,
        )

    def _verified(self, with_originals: DataFrame) -> DataFrame:
        """Add `variant`: empty if the text matches its original, else the text prefixed with "="."""
        is_candidate = struct(*LOCATOR_COLUMNS) != col("original")
        candidates = with_originals.filter(is_candidate)
        locators = candidates.select(
            inline(array(struct(*LOCATOR_COLUMNS), "original"))
        )
        texts = materialize(self._fetch(locators), "texts")
        original_texts = texts.select(struct(*LOCATOR_COLUMNS), "content").toDF(
            "original", "was"
        )
        text_pairs = look_up(candidates, original_texts, "original", "left").join(
            texts, [*LOCATOR_COLUMNS], "left"
        )
        variant = (
            when(col("content") == col("was"), "")
            .when(col("content") != col("was"), concat(lit("="), "content"))
            .otherwise(raise_error("An input file has changed since it was first read"))
        )
        columns = ("doc_id", "digest", *LOCATOR_COLUMNS)
        originals = with_originals.filter(~is_candidate).select(
            *columns, lit("").alias("variant")
        )
        return originals.union(text_pairs.select(*columns, variant))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Return the normalised texts at `locators`, reading only the referenced files."""
        files = [
            unquote(file) for (file,) in locators.select("file").distinct().collect()
        ]
        if not files:
            return locators.withColumn("content", lit(""))
        source_docs = self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(*files)
        matched_docs = keep_listed(
            source_docs.select("text", *_locator_columns(source_docs)),
            locators,
            LOCATOR_COLUMNS,
        )
        return matched_docs.select(*LOCATOR_COLUMNS, self._content.alias("content"))


class _DedupState(StreamJob):
    """Streaming state keyed by digest. Its table holds the entries touched by the latest batch.

    Each entry is a minimum ordered by batch id first, so it never changes once created, and
    staging the same rows again after a restart is idempotent.
    """

    output_mode = "update"
    needs_full_read = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output, PublishedTable(spark, f"{output}/touched"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_seen = F.min(struct("batch", "doc_id", *LOCATOR_COLUMNS))
        return stream.groupBy("digest").agg(first_seen.alias("first"))

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        original = struct("first.file", "first.row").alias("original")
        self.table.replace(batch.select("digest", original), batch_id)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` with `ExactDeduplicator`, preserving all columns."""
    spark = docs.sparkSession
    path = _ensure_parquet_path(docs)
    job = ExactDeduplicator(spark, new_scratch_path(spark, "exact-copies"))
    duplicates = job.catch_up(stream_documents(spark, path)).filter(~col("kept"))
    source_docs = spark.read.schema(docs.schema).parquet(path)
    with_locators = source_docs.select(
        struct("*").alias("document"), *_locator_columns(source_docs)
    )
    return drop_listed(with_locators, duplicates, LOCATOR_COLUMNS).select("document.*")


def _locator_columns(scan: DataFrame) -> list[Column]:
    metadata = scan.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _ensure_parquet_path(docs: DataFrame) -> str:
    """Return the source path if `docs` is a plain Parquet scan, else the path of a scratch copy."""
    spark = docs.sparkSession
    files = set(docs.inputFiles())
    is_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if is_scan and files and all(file.endswith(".parquet") for file in files):
        path = unquote(min(files) if len(files) == 1 else min(files).rpartition("/")[0])
        reloaded = spark.read.parquet(path)
        if reloaded.schema == docs.schema and set(reloaded.inputFiles()) == files:
            return path
    path = new_scratch_path(spark, "documents")
    docs.write.parquet(path)
    return path
