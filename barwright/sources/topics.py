"""Topics of JSON messages, backed by Kafka or by a folder.

Both implementations read and write rows of `seq`, `key` and `value`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barwright.schemas import MESSAGE_SCHEMA, build_schema
from barwright.sources.append_table import AppendTable
from barwright.sources.files import Folder
from barwright.sources.parquet import BATCH_BYTES, repartition_if_small, stream_parquet
from barwright.streaming import commits
from barwright.streaming.job import StreamingJob

_MAX_KAFKA_PARTITIONS = 65_536
_HEADERS_SCHEMA = build_schema(MESSAGE_SCHEMA[:2], commits.COMMIT_LABELS_SCHEMA)


class Topic(Protocol):
    """Common interface for file-backed and broker-backed topics."""

    def create(self) -> None:
        """Ensure that the topic can be subscribed to before anything is published."""

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Publish `messages`. `batch` is the batch ID used to deduplicate retries."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest, with at-least-once delivery."""

    def exactly_once(self, job: StreamingJob) -> StreamingJob:
        """Wrap a `job` over the untransformed `stream` so that it skips redelivered messages."""

    def for_backlog(self, batch_messages: int) -> "Topic":
        """Return this topic configured for a job that processes `batch_messages` at a time."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per batch ID."""

    spark: SparkSession
    path: str
    batch_bytes: int | None = BATCH_BYTES

    def create(self) -> None:
        Folder(self.spark, self.path).create()

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        AppendTable(self.spark, self.path, MESSAGE_SCHEMA).append(messages, batch)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return repartition_if_small(reader.parquet(self.path), self.path)

    def stream(self) -> DataFrame:
        messages = stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, self.batch_bytes
        )
        return repartition_if_small(messages, self.path)

    def exactly_once(self, job: StreamingJob) -> StreamingJob:
        return job

    def for_backlog(self, batch_messages: int) -> "FolderTopic":
        """Read all unprocessed files in one micro-batch, since files are not ordered by `seq`."""
        return replace(self, batch_bytes=None)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on Kafka or a compatible broker; requires the `spark-sql-kafka-0-10` package.

    Records have no Kafka key, which would skew a hot symbol into one task and one partition.
    The sequence number is stored in a header instead, so ordering does not depend on partitioning.

    Spark's Kafka sink is at-least-once: a batch retried after a failure is sent again. Each batch
    therefore ends with a commit marker (a record with a null value), and readers consume the whole
    batch exactly once; see `commits`. A stream reads at most `batch_messages` per micro-batch and
    checkpoints after each one. Messages are read with their `partition` and `arrival` time.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_messages: int = 10_000_000

    def create(self) -> None:
        """Do nothing, since topic creation is left to the broker."""

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        for labelled in commits.add_commit_labels(messages, batch):
            self.send(to_kafka_records(labelled))

    def read(self) -> DataFrame:
        return commits.filter_committed(
            from_kafka_records(self.records(self.spark.read))
        )

    def stream(self) -> DataFrame:
        messages = from_kafka_records(self.records(self.spark.readStream))
        return messages.filter(F.col("total").isNull()).drop(
            *commits.COMMIT_LABELS_SCHEMA.names
        )

    def exactly_once(self, job: StreamingJob) -> StreamingJob:
        return commits.with_read_committed(
            job, from_kafka_records(self.records(self.spark.readStream))
        )

    def for_backlog(self, batch_messages: int) -> "KafkaTopic":
        return replace(self, batch_messages=batch_messages)

    def send(self, records: DataFrame) -> None:
        """Write Kafka records to the broker."""
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load the raw Kafka records, including commit markers and duplicates."""
        return reader.format("kafka").load(**self.read_options())

    def read_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source; `options` override the defaults."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.batch_messages),
            # Spread a backlog over many tasks even when the topic has few partitions.
            "maxRecordsPerPartition": "1000000",
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(labelled: DataFrame) -> DataFrame:
    """Encode values as UTF-8, with `seq`, `key` and the commit labels as headers. Does not shuffle."""
    headers = [
        F.struct(F.lit(name).alias("key"), _encode_utf8(name).alias("value"))
        for name in _HEADERS_SCHEMA.names
    ]
    non_null_headers = F.filter(
        F.array(*headers), lambda header: header["value"].isNotNull()
    )
    return labelled.select(
        _encode_utf8("value").alias("value"), non_null_headers.alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Decode records into messages with `seq`, `key`, commit labels, `partition` and `arrival`.

    The first three come from the headers. A record from an external producer keeps its Kafka key,
    and gets a `seq` that increases with its offset but is unique across partitions.
    """
    fallback_seq = F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")
    return records.select(
        F.coalesce(_get_header("seq").try_cast("long"), fallback_seq).alias("seq"),
        F.coalesce(_get_header("key"), F.col("key").cast("string")).alias("key"),
        F.col("value").cast("string"),
        "partition",
        F.unix_millis("timestamp").alias("arrival"),
        *(
            _get_header(label.name).try_cast(label.dataType).alias(label.name)
            for label in _HEADERS_SCHEMA[2:]
        ),
    )


def _encode_utf8(name: str) -> Column:
    return F.encode(F.col(name).cast("string"), "UTF-8")


def _get_header(name: str) -> Column:
    matches = F.filter("headers", lambda header: header["key"] == name)
    return F.get(matches, 0)["value"].cast("string")
