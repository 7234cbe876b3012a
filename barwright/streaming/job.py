"""Start streaming jobs, manage their checkpoints and await termination."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barwright.session import cached, is_local
from barwright.sources.files import Folder
from barwright.sources.keyed_table import KeyedTable

LIVE_INTERVAL = "10 seconds"

# Use RocksDB to keep state on disk, since state grows without bound when there is no watermark.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Progress:
    """A job's checkpoint folder on shared storage, holding its source offsets and state.

    A `live` job runs until stopped and checkpoints every ten seconds. Otherwise the job processes
    the available input and terminates. Both modes resume from the same folder.
    """

    folder: str
    live: bool = False

    def __truediv__(self, name: str) -> "Progress":
        return replace(self, folder=f"{self.folder}/{name}")

    @property
    def trigger(self) -> dict:
        """Keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": LIVE_INTERVAL} if self.live else {"availableNow": True}
        )

    def state_table(
        self, spark: SparkSession, schema: StructType, key_columns: Sequence[str]
    ) -> KeyedTable:
        """Return the job's state table, stored alongside the offsets it corresponds to."""
        return KeyedTable(
            spark, f"{self.folder}/memory", schema, key_columns, private=True
        )

    def writer_id(self, spark: SparkSession) -> str:
        """Return a persistent ID that distinguishes this job's batches from other writers'."""
        folder = Folder(spark, self.folder)
        if not folder.exists("writer.json"):
            folder.write_json("writer.json", uuid.uuid4().hex[:12])
        return folder.read_json("writer.json")


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and the function that writes each of its micro-batches.

    `write` receives the batch DataFrame and a batch name. It must be idempotent: after a failure,
    the last batch is replayed with the same rows and name.
    """

    stream: DataFrame
    write: Callable[[DataFrame, str], None]
    progress: Progress
    mode: str = "append"

    def start(self) -> StreamingQuery:
        """Start the query from its checkpoint, or from the start of the source, without blocking."""
        spark = self.stream.sparkSession
        writer_id = self.progress.writer_id(spark)
        writer = (
            self.stream.writeStream.outputMode(self.mode)
            .queryName(self.progress.folder)
            .option("checkpointLocation", f"{self.progress.folder}/query")
            .trigger(**self.progress.trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.write(
                    batch_df, _format_batch_name(writer_id, batch_id)
                )
            )
        )
        settings = dict(_STATE_SETTINGS)
        if is_local(spark):
            # Each shuffle partition commits its own state store, and Spark defaults to 200.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _temporary_conf_defaults(spark, settings):
            return writer.start()


def _format_batch_name(writer_id: str, batch_number: int) -> str:
    return f"{writer_id}-{batch_number:012d}"


def parse_batch_number(batch_name: str) -> int:
    """Extract the zero-based batch number from a batch name."""
    return int(batch_name.rpartition("-")[2])


def with_batch_number(batch_name: str, batch_number: int) -> str:
    """Return a batch name with the same writer ID and the given batch number."""
    return _format_batch_name(batch_name.rpartition("-")[0], batch_number)


class BatchState:
    """A small JSON value passed from each batch to the next and persisted across restarts."""

    def __init__(self, spark: SparkSession, progress: Progress, name: str):
        self._folder = Folder(spark, f"{progress.folder}/{name}")

    def before(self, batch_name: str):
        """Return the value saved by the previous batch, or None for the first batch."""
        filename = f"{parse_batch_number(batch_name) - 1}.json"
        return (
            self._folder.read_json(filename) if self._folder.exists(filename) else None
        )

    def save(self, batch_name: str, value) -> None:
        """Save a batch's value. Every batch must call this; a retry keeps the original value."""
        filename = f"{parse_batch_number(batch_name)}.json"
        if not self._folder.exists(filename):
            self._folder.write_json(filename, value)


class OutOfOrderError(ValueError):
    """Raised when a batch contains rows that should have preceded those of an earlier batch."""


def enforce_seq_order(job: StreamingJob) -> StreamingJob:
    """Wrap `job` to fail before writing a batch whose `seq` values do not exceed all earlier ones.

    This can happen when files arrive out of order or a broker topic has multiple partitions. An
    order-dependent job would otherwise silently produce different results. Watermarked bars built
    with `PartitionedBars` do not need this ordering.
    """
    max_seq_state = BatchState(job.stream.sparkSession, job.progress, "reached")

    def write(batch_df: DataFrame, batch_name: str) -> None:
        prev_max_seq = max_seq_state.before(batch_name)
        with cached(batch_df):
            min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
            if None not in (prev_max_seq, min_seq) and min_seq <= prev_max_seq:
                raise OutOfOrderError(
                    f"batch {batch_name} goes back to seq {min_seq} after seq {prev_max_seq}"
                )
            max_seq_state.save(batch_name, prev_max_seq if max_seq is None else max_seq)
            job.write(batch_df, batch_name)

    return replace(job, write=write)


def run(*jobs: StreamingJob) -> list[StreamingQuery]:
    """Run jobs concurrently until all terminate. The first failure stops them all and is raised."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start())
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
    return queries


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    # A query copies the session config on start, so these defaults can be unset right afterwards.
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
