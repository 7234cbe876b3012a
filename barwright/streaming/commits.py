"""Exactly-once reads of published batches from a topic with at-least-once delivery.

The producer labels every message with its batch ID, its attempt ID and its index in the attempt.
After sending them all, it sends a commit marker with the message count. A reader consumes the
first attempt whose marker and messages have all arrived, and ignores the rest of that batch. Its
state is therefore one row per batch, plus the buffered messages of incomplete attempts.
Unlabelled messages from external producers pass through immediately.
"""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.schemas import LONG, MESSAGE_SCHEMA, TEXT, build_schema
from barwright.session import cached
from barwright.streaming.job import StreamingJob, parse_batch_number

# A commit marker has a null value, and is the only message with a non-null `total`.
COMMIT_LABELS_SCHEMA = build_schema(batch=TEXT, attempt=TEXT, index=LONG, total=LONG)

_DEDUP_KEY = ["attempt", "index"]
# `unfinished` holds the ID of the consumed attempt if some of its messages were still missing.
_CONSUMED_BATCH_SCHEMA = build_schema(batch=TEXT, taken_in=LONG, unfinished=TEXT)


def add_commit_labels(
    messages: DataFrame, batch: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the messages labelled as a new attempt, and the commit marker to send after them."""
    attempt = uuid.uuid4().hex
    id_columns = {"batch": F.lit(batch or attempt), "attempt": F.lit(attempt)}
    # Sort so that a retried task assigns each message the same index as before.
    ordered = messages.select(*MESSAGE_SCHEMA.names).sortWithinPartitions(
        *MESSAGE_SCHEMA.names
    )
    position_columns = {
        "index": F.monotonically_increasing_id(),
        "total": F.lit(None).cast("long"),
    }
    labelled = ordered.withColumns(id_columns | position_columns)
    marker = messages.agg(F.count("*").alias("total")).withColumns(
        id_columns | {"index": F.lit(-1)}
    )
    return labelled, marker.to(build_schema(MESSAGE_SCHEMA, COMMIT_LABELS_SCHEMA))


def filter_committed(messages: DataFrame) -> DataFrame:
    """Filter a static DataFrame to one committed attempt per batch, plus all unlabelled messages."""
    is_external = F.col("attempt").isNull()
    labelled = messages.filter(~is_external)
    return _select_deliverable_messages(
        messages.filter(is_external),
        labelled,
        _find_ready_attempts(labelled, overdue=F.lit(True)),
    )


def with_read_committed(
    job: StreamingJob, messages: DataFrame, patience: int = 360
) -> StreamingJob:
    """Wrap `job` to read a stream of labelled `messages`, filtered as in `filter_committed`.

    The broker may have deleted part of its oldest batches. A committed attempt with no new messages
    for `patience` micro-batches is therefore consumed as is, and any later messages pass through.
    An attempt without a commit marker stays in the `waiting` state table until its batch is resent.
    """
    spark = messages.sparkSession
    pending_schema = build_schema(messages.schema.toNullable(), read_in=LONG)
    pending_table = (job.progress / "waiting").state_table(
        spark, pending_schema, _DEDUP_KEY
    )
    consumed_table = (job.progress / "taken").state_table(
        spark, _CONSUMED_BATCH_SCHEMA, ["batch"]
    )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        if pending_table.has_applied(batch):
            return
        batch_number = F.lit(parse_batch_number(batch))
        attempt = F.col("attempt")
        # Only use state from earlier micro-batches, so that a retry produces the same result.
        already_consumed = consumed_table.read().filter(
            F.col("taken_in") < batch_number
        )
        with cached(
            batch_df.join(already_consumed, "batch", "left").withColumn(
                "read_in", batch_number
            )
        ) as joined:
            passthrough = joined.filter(
                attempt.isNull() | (attempt == F.col("unfinished"))
            )
            new_pending = joined.filter(
                attempt.isNotNull() & F.col("taken_in").isNull()
            )[pending_schema.names]
            pending = new_pending.union(pending_table.read())
            with cached(
                _find_ready_attempts(
                    pending, F.max("read_in") <= batch_number - patience
                )
            ) as ready:
                any_ready = ready.count() > 0
                job.write(
                    _select_deliverable_messages(
                        passthrough[batch_df.columns], pending, ready
                    ),
                    batch,
                )
                if any_ready:
                    consumed_table.upsert(ready.withColumn("taken_in", batch_number))
                    pending_table.replace(
                        pending.join(ready, "batch", "left_anti"), batch=batch
                    )
                else:
                    pending_table.upsert(
                        new_pending.dropDuplicates(_DEDUP_KEY), batch=batch
                    )

    return replace(job, stream=messages, write=write_batch)


def _find_ready_attempts(labelled: DataFrame, overdue: Column) -> DataFrame:
    """Select one committed `attempt` per `batch`: a complete one, or else one that is `overdue`."""
    total = F.col("total")
    committed = labelled.join(
        labelled.filter(total.isNotNull()).select("attempt"), "attempt", "left_semi"
    )
    missing_count = F.max(total) - F.count_distinct(
        F.when(total.isNull(), F.col("index"))
    )
    aggregates = missing_count.alias("missing"), overdue.alias("due")
    attempts = committed.groupBy("batch", "attempt").agg(*aggregates)
    ready = attempts.filter((F.col("missing") == 0) | F.col("due")).groupBy("batch")
    most_complete = ready.agg(F.min(F.struct("missing", "attempt")).alias("best"))
    incomplete_attempt = F.when(F.col("best.missing") > 0, F.col("best.attempt"))
    return most_complete.select(
        "batch", "best.attempt", incomplete_attempt.alias("unfinished")
    )


def _select_deliverable_messages(
    passthrough: DataFrame, labelled: DataFrame, ready: DataFrame
) -> DataFrame:
    deduplicated = labelled.join(ready, "attempt", "left_semi").dropDuplicates(
        _DEDUP_KEY
    )
    combined = passthrough.union(deduplicated[passthrough.columns])
    return combined.filter(F.col("total").isNull()).drop(*COMMIT_LABELS_SCHEMA.names)
