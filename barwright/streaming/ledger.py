"""Audit log of a bar job's input: the number of counted, rejected and late records.

The metrics are computed in the same aggregation as the bars, so they need no extra scan.
Unlike accumulators, they stay exact when tasks are re-executed.
"""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.folds import MergeableAggregate
from barwright.operators.messages import EMPTY_MESSAGE_REASON
from barwright.schemas import DOUBLE, LONG, build_schema
from barwright.sources.append_table import AppendTable
from barwright.streaming.job import Progress, parse_batch_number

# The `reason` for a valid record that arrives after its bar has closed.
LATE_REASON = "late"

_METRIC_COLUMNS = ("messages", "first_seq", "last_seq", "rejected", "late", "counted")
_ENTRY_SCHEMA = build_schema(
    build_schema(number=LONG, written_at=LONG, front_start=LONG),
    **dict.fromkeys(_METRIC_COLUMNS, LONG),
    late_qty=DOUBLE,
    max_lag_ms=LONG,
    newest_ts=LONG,
)


def audit_aggregates() -> dict[str, MergeableAggregate]:
    """Return the audit metric aggregates for validated records.

    Records must have a `reason` and a `front`, the event-time frontier when they arrived.
    """

    def count_if(condition: Column) -> MergeableAggregate:
        return folds.total(F.when(condition, 1).otherwise(0))

    reason = F.col("reason")
    valid_ts = F.when(reason.isNull() | (reason == LATE_REASON), F.col("ts"))
    return {
        "messages": count_if(F.coalesce("position", F.lit(1)) == 1),
        "first_seq": folds.least("seq"),
        "last_seq": folds.greatest("seq"),
        "rejected": count_if(~reason.isin(LATE_REASON, EMPTY_MESSAGE_REASON)),
        "late": count_if(reason == LATE_REASON),
        "counted": count_if(reason.isNull()),
        "late_qty": folds.total(
            F.when(reason == LATE_REASON, F.col("qty")).otherwise(0.0)
        ),
        "max_lag_ms": folds.greatest(F.greatest(F.col("front") - valid_ts, F.lit(0))),
        "newest_ts": folds.greatest(valid_ts),
    }


class AuditLog:
    """Audit metrics with one entry per batch and per minute of the job's event-time frontier."""

    def __init__(self, spark: SparkSession, progress: Progress):
        self._entries = AppendTable(spark, f"{progress.folder}/ledger", _ENTRY_SCHEMA)

    def enter(self, partials_df: DataFrame, batch_name: str) -> None:
        """Merge a batch's partial `audit_aggregates` by `front_start` and append idempotently."""
        batch_metadata = {
            "number": F.lit(parse_batch_number(batch_name)),
            "written_at": F.lit(int(time.time() * 1e3)),
        }
        entries_df = partials_df.groupBy("front_start").agg(
            *folds.build_merge_aggregates(audit_aggregates())
        )
        self._entries.append(entries_df.withColumns(batch_metadata), batch_name)

    def by_batch(self) -> DataFrame:
        """Return the audit metrics for each batch `number`, with its latency as `behind_ms`.

        `behind_ms` is the wall-clock write time minus the batch's latest event time. `max_lag_ms`
        is purely in event time: a record's maximum lag behind the frontier, or 0 with no watermark.
        """
        latency_ms = (F.max("written_at") - F.max("newest_ts")).alias("behind_ms")
        return (
            self._entries.read()
            .groupBy("number")
            .agg(*folds.build_merge_aggregates(audit_aggregates()), latency_ms)
        )

    def by_front(self) -> DataFrame:
        """Return the audit metrics per `front_minute`, which is null until a frontier exists."""
        minute = clock.millis_to_timestamp("front_start").alias("front_minute")
        return (
            self._entries.read()
            .groupBy(minute)
            .agg(*folds.build_merge_aggregates(audit_aggregates()))
        )
