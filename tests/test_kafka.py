"""Tests for Kafka records as DataFrames, using a file-backed fake broker and synthetic messages."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.schemas import MESSAGE_SCHEMA, TEXT, build_schema
from barwright.sources.append_table import AppendTable
from barwright.sources.keyed_table import KeyedTable
from barwright.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from barwright.streaming import commits
from barwright.streaming.backlog import catch_up
from barwright.streaming.job import StreamingJob, Progress, run
from barwright.streaming.market import TRADE_FEED, Flow
from barwright.streaming.partitions import PartitionedWatermark
from tests.support import (
    assert_same_rows,
    crashing_at,
    make_df,
    physical_plan,
    trade_message,
    to_tuples,
)

KAFKA_RECORD_DDL = (
    "offset long, partition int, headers array<struct<key string, value binary>>, "
    "key binary, value binary, timestamp timestamp"
)


class FileBackedKafkaTopic(KafkaTopic):
    """Fake two-partition topic that appends every sent record to the `servers` directory."""

    def send(self, records: DataFrame) -> None:
        broker_columns = {
            "partition": F.pmod(F.hash("value"), F.lit(2)),
            "timestamp": F.now(),
        }
        broker = AppendTable(
            self.spark, self.servers, StructType.fromDDL(KAFKA_RECORD_DDL)
        )
        broker.append(records.withColumns(broker_columns))

    def records(self, reader) -> DataFrame:
        return (
            reader.schema(KAFKA_RECORD_DDL)
            .option("recursiveFileLookup", True)
            .parquet(self.servers)
        )


@pytest.fixture
def topic(spark, tmp_path) -> FileBackedKafkaTopic:
    return FileBackedKafkaTopic(spark, str(tmp_path / "broker"), "raw_trade")


def messages(spark, *seqs: int) -> DataFrame:
    return make_df(spark, MESSAGE_SCHEMA, map(trade_message, seqs))


def test_publish_preserves_seq_across_partitions_without_shuffle(spark, topic):
    rows = [
        (2**60, "Ö", "[]"),
        (-1, "Ö", '{"a":"ß"}'),
        (-1, "Ö", '{"a":"ß"}'),
        (5, None, None),
    ]
    records_df, marker_df = map(
        to_kafka_records,
        commits.add_commit_labels(make_df(spark, MESSAGE_SCHEMA, rows)),
    )
    assert "Exchange" not in physical_plan(records_df)
    assert {row.value for row in records_df.collect()} == {
        b"[]",
        '{"a":"ß"}'.encode(),
        None,
    }
    assert to_tuples(marker_df.select("value")) == [(None,)]
    topic.publish(make_df(spark, MESSAGE_SCHEMA, rows))
    assert_same_rows(topic.read().select(*MESSAGE_SCHEMA.names), rows)


def test_external_producer_records_are_read_in_order_from_earliest_offset(spark):
    record_metadata = [(7, 0, None), (7, 1, []), (8, 0, [("trace", b"1")])]
    records = [
        (*metadata, "Ö".encode(), '{"a":"ß"}'.encode(), None)
        for metadata in record_metadata
    ]
    received = sorted(
        to_tuples(
            commits.filter_committed(
                from_kafka_records(make_df(spark, KAFKA_RECORD_DDL, records))
            )
        )
    )
    assert [message[1:4] for message in received] == [
        ("Ö", '{"a":"ß"}', partition) for partition in (0, 1, 0)
    ]
    options = (
        KafkaTopic(spark, "broker:9092", "raw_trade").for_backlog(500).read_options()
    )
    assert (
        options["startingOffsets"] == "earliest" and options["subscribe"] == "raw_trade"
    )
    assert (
        options["includeHeaders"] == "true" and options["maxOffsetsPerTrigger"] == "500"
    )


def test_batch_is_read_exactly_once_after_an_attempt_completes(spark, topic, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/read", MESSAGE_SCHEMA)
    progress = Progress(f"{tmp_path}/job")

    def send_and_consume(*dfs: DataFrame) -> list[int]:
        for df in dfs:
            topic.send(to_kafka_records(df))
        run(topic.exactly_once(StreamingJob(topic.stream(), table.append, progress)))
        return sorted(row.seq for row in table.read().collect())

    failed_attempt_df, _ = commits.add_commit_labels(messages(spark, 1, 2, 3), "a")
    retry_df, retry_marker_df = commits.add_commit_labels(messages(spark, 1, 2, 3), "a")
    duplicate_df = retry_df.filter("seq = 1")
    # The retry's commit marker and three records have arrived, but one record is a duplicate.
    assert (
        send_and_consume(
            failed_attempt_df, retry_df.filter("seq < 3"), duplicate_df, retry_marker_df
        )
        == []
    )
    with crashing_at(KeyedTable, "replace", 1):
        send_and_consume(retry_df.filter("seq = 3"))
    assert send_and_consume() == [1, 2, 3]

    topic.publish(messages(spark, 1, 2, 3), "a")
    topic.publish(messages(spark, 3, 4), "b")
    assert send_and_consume(duplicate_df) == [1, 2, 3, 3, 4]
    assert_same_rows(topic.read().select(*MESSAGE_SCHEMA.names), table.read())

    def read_state(name: str) -> list[tuple]:
        state_df = (
            (progress / name)
            .state_table(spark, build_schema(batch=TEXT), ["batch"])
            .read()
        )
        return sorted(to_tuples(state_df))

    assert (read_state("taken"), read_state("waiting")) == ([("a",), ("b",)], [])


def test_batch_partially_dropped_by_broker_is_eventually_consumed(
    spark, topic, tmp_path
):
    records_df, marker_df = commits.add_commit_labels(messages(spark, 1, 2, 3), "old")
    topic.send(to_kafka_records(records_df.filter("seq = 3").unionByName(marker_df)))
    assert to_tuples(topic.read().select("seq")) == [(3,)]

    table = AppendTable(spark, f"{tmp_path}/read", MESSAGE_SCHEMA)
    progress = Progress(f"{tmp_path}/job")
    labeled_stream = from_kafka_records(topic.records(spark.readStream))
    job = commits.with_read_committed(
        StreamingJob(topic.stream(), table.append, progress), labeled_stream, patience=1
    )
    run(job)
    assert table.read().isEmpty()
    topic.publish(messages(spark, 4), "new")
    run(job)
    topic.send(to_kafka_records(records_df.filter("seq = 2")))
    run(job)
    assert sorted(row.seq for row in table.read().collect()) == [2, 3, 4]


def test_all_kafka_jobs_deduplicate_republished_batch(spark, topic, tmp_path):
    for _ in range(2):
        topic.publish(
            messages(spark, 1, 2, 3).union(
                make_df(spark, MESSAGE_SCHEMA, [(4, "A", "?")])
            ),
            "a",
        )
    first_flow, second_flow = (
        replace(Flow.in_folder(spark, TRADE_FEED, f"{tmp_path}/{name}"), topic=topic)
        for name in ("first", "second")
    )
    assert to_tuples(catch_up(first_flow, 3).select("messages", "records")) == [
        (3, 3),
        (1, 0),
    ]
    run(
        first_flow.archive_job(),
        second_flow.partitioned_bar_job(PartitionedWatermark(2)),
    )
    assert first_flow.archive.read().count() == 3
    for flow in (first_flow, second_flow):
        assert flow.bars.read().first().total_qty == 3
        assert flow.undecodable("bars").read().count() == 1
