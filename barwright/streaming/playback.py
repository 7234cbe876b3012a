"""Replay a stored feed through a streaming job in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barwright.sources.dataset import Dataset
from barwright.sources.replay import Replay
from barwright.streaming.job import StreamingJob, run


def replay_table(
    dataset: Dataset,
    table: str,
    make_job: Callable[[DataFrame], StreamingJob],
    staging_dir: str,
    *,
    stops: int = 0
) -> None:
    """Stream `table` to a job in `seq`-ordered batches, restarting it at least `stops` times.

    A single batch is streamed in place; multiple batches are replayed through `staging_dir`.
    The job is rebuilt on each restart, so only its checkpoint carries over between runs.
    """
    num_batches = max(dataset.batches(table), stops + 1)
    if num_batches == 1:
        run(make_job(dataset.stream(table)))
        return
    replay = Replay(dataset.read(table), staging_dir, num_batches)
    for _ in replay.deliveries():
        run(make_job(replay.stream()))
