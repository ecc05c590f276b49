"""Shared streaming components: the postings source, checkpointing, and idempotent micro-batch writes.

No job uses a watermark. Pages can arrive weeks late and no row may be dropped, so state is retained indefinitely, in
RocksDB on the executors' disks and in the checkpoint rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vacancylens.schemas import RAW_POSTINGS, to_ddl
from vacancylens.session import default_settings
from vacancylens.sources.files import join_path
from vacancylens.sources.versioned import VersionedTable

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_postings(
    spark: SparkSession, folder: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream raw postings from the Parquet files in a folder and its subfolders.

    The folder may be a ``PageIngest`` table, where rows with a null ``pos`` represent skipped files and are dropped.
    """
    options = {
        "maxBytesPerTrigger": max_batch_bytes,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(to_ddl(RAW_POSTINGS))
        .options(**options)
        .parquet(str(folder))
        .dropna(subset="pos")
    )


class StreamingJob(ABC):
    """Base class for jobs that store their output and checkpoint in one folder. Reusing the folder resumes the job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table_path = join_path(folder, "table")
        self.checkpoint_path = join_path(folder, "checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured with the job's sink."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with the arguments of ``DataStreamWriter.trigger``, such as ``processingTime='1 minute'``."""
        writer = self.writer(stream).option("checkpointLocation", self.checkpoint_path)
        # The number of state partitions is fixed on the first run and cannot change, so size it to the cluster.
        partition_conf = {
            "spark.sql.shuffle.partitions": self.spark.sparkContext.defaultParallelism
        }
        with default_settings(self.spark, _STATE_STORE_CONF | partition_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


class LiveTable(StreamingJob):
    """A keyed table that a stream updates after every micro-batch.

    Each micro-batch uses its batch id as the table version. This makes writes idempotent: a batch replayed after a
    failure changes nothing if its version is already committed.
    """

    columns: Mapping[str, str]
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, self.table_path, self.columns, self.key)

    @abstractmethod
    def updates(self, postings: DataFrame) -> DataFrame:
        """Build the job's streaming transformation, which runs in update output mode."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch of ``updates`` as the given table version. Upserts by key by default."""
        self.table.merge(batch_df, version=version)

    def read(self) -> DataFrame:
        return self.table.read()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self.table.next_version():
            self.apply(batch_df, batch_id)
        else:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.save(format="noop", mode="overwrite")
