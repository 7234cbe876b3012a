"""Log and persist throughput metrics for every micro-batch of a streaming job.

The metrics come from Spark's own progress events, so they add no overhead. Those events are
asynchronous and a crash can lose the last one; use a bar job's `AuditLog` for exact counts.
"""

import logging
import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from barwright.schemas import LONG, TEXT, build_schema
from barwright.sources.files import Folder
from barwright.streaming.job import StreamingJob, Progress, run

log = logging.getLogger(__name__)

BATCH_METRICS_SCHEMA = build_schema(
    micro_batch=LONG,
    started=TEXT,
    duration_ms=LONG,
    rows_read=LONG,
    first_seq=LONG,
    last_seq=LONG,
    offsets_behind=LONG,
)
_OBSERVATION_NAME = "taken"
_FINAL_PROGRESS_TIMEOUT_SECONDS = 10


def run_monitored(*jobs: StreamingJob) -> None:
    """Run jobs like `run`, recording each job's batch metrics in its checkpoint folder."""
    spark = jobs[0].stream.sparkSession
    listener = _BatchMetricsListener(spark, [job.progress for job in jobs])
    spark.streams.addListener(listener)
    try:
        for _ in run(*map(_with_observed_metrics, jobs)):
            listener.ended.acquire(timeout=_FINAL_PROGRESS_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)


def read_batch_metrics(spark: SparkSession, progress: Progress) -> DataFrame:
    """Return one `BATCH_METRICS_SCHEMA` row per completed micro-batch of a monitored job.

    `rows_read` counts a row once per scan. `offsets_behind` is the consumer lag of the slowest
    broker partition, and is null for a file source.
    """
    folder = _get_metrics_folder(spark, progress)
    folder.create()
    return spark.read.schema(BATCH_METRICS_SCHEMA).json(folder.path)


def _with_observed_metrics(job: StreamingJob) -> StreamingJob:
    if "seq" not in job.stream.columns:
        return job
    seq_bounds = F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    return replace(job, stream=job.stream.observe(_OBSERVATION_NAME, *seq_bounds))


def _get_metrics_folder(spark: SparkSession, progress: Progress) -> Folder:
    return Folder(spark, f"{progress.folder}/pace")


class _BatchMetricsListener(StreamingQueryListener):
    """Receives events for every query in the session and selects monitored ones by query name."""

    def __init__(self, spark: SparkSession, checkpoints: list[Progress]):
        self.ended = threading.Semaphore(0)
        self._folders = {
            progress.folder: _get_metrics_folder(spark, progress)
            for progress in checkpoints
        }
        self._runs = set()

    def onQueryStarted(self, event) -> None:
        if event.name in self._folders:
            self._runs.add(event.runId)

    def onQueryProgress(self, event) -> None:
        query_progress = event.progress
        if (
            query_progress.runId not in self._runs
            or "addBatch" not in query_progress.durationMs
        ):
            return
        observed = query_progress.observedMetrics.get(_OBSERVATION_NAME)
        offset_lags = (
            source.metrics.get("maxOffsetsBehindLatest")
            for source in query_progress.sources
        )
        metrics = {
            "micro_batch": query_progress.batchId,
            "started": query_progress.timestamp,
            "duration_ms": query_progress.batchDuration,
            "rows_read": query_progress.numInputRows,
            **(observed.asDict() if observed else {}),
            "offsets_behind": max(map(int, filter(None, offset_lags)), default=None),
        }
        log.info("%s: %s", query_progress.name, metrics)
        self._folders[query_progress.name].write_json(
            f"{query_progress.batchId:012d}.json", metrics
        )

    def onQueryTerminated(self, event) -> None:
        if event.runId in self._runs:
            self.ended.release()
