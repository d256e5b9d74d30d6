"""Shared logic for streaming jobs: startup, checkpoint recovery and exactly-once output.

Spark replays the last micro-batch on restart. Every table records the last batch id it applied,
so replays are idempotent. This requires the checkpoint and the tables to stay together, which is
why both are stored in the job's output directory.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.model.factors import FactorModel
from starmill.session import default_settings
from starmill.storage.published import PublishedFolder, PublishedTable
from starmill.storage.scratch import cached, scratch_scope

# State grows with the number of events, so keep it on disk and checkpoint only per-batch changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate, every partition preallocates megabytes of disk regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """Base class for streaming queries that write micro-batches to the published table `table`.

    A batch's state is committed only when the batch is read. Subclasses may disable
    `needs_full_read` if they are stateless, or if `apply` always reads the whole batch exactly once.
    """

    output_mode = "append"
    needs_full_read = True

    def __init__(self, output: str, table: PublishedTable):
        self.output = output
        self.table = table

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations: filters, deduplication and running aggregates."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an interval (e.g. '1 minute'), stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output."""
        self.start(stream_df).awaitTermination()
        if not self.table.exists():
            empty_df = stream_df.sparkSession.createDataFrame(
                [], self.prepare(stream_df).schema
            )
            self.apply(empty_df, None)
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            if not self.needs_full_read:
                self.apply(batch_df, batch_id)
                return
            with cached(batch_df):
                batch_df.count()
                self.apply(batch_df, batch_id)


def load_or_init_model(
    spark: SparkSession, output: str, model_factory: Callable[[], FactorModel]
) -> FactorModel:
    """Load the job's saved model. On the first run, create it with `model_factory` and save it."""
    path = f"{output}/model"
    if PublishedFolder(spark, path).exists():
        return FactorModel.load(spark, path)
    return model_factory().save(path)
