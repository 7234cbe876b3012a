"""Process a backlog in `seq` ranges, using a write-ahead log of ranges as the job's offsets.

Spark's file source tracks which files a job has read, but cannot read part of a file and does not
order files by `seq`. The job therefore takes all unread input and splits it into ranges itself.
Each range is logged before it is applied. After a crash the last range is replayed exactly, and
only the remaining messages are split again, using the batch size of the new run.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import folds
from barwright.functions.clock import floor_div
from barwright.operators.series import Series
from barwright.session import materialize
from barwright.sources.files import Folder
from barwright.sources.parquet import read_parquet, repartition_if_small
from barwright.streaming.job import StreamingJob, parse_batch_number, with_batch_number

# Each row group is read by one task. At Parquet's default size, it would hold a gigabyte of JSON.
_ROW_GROUP_BYTES = 1024**2


@dataclass(frozen=True)
class _Range:
    """The `seq` range of batch `number`, from `after` (exclusive) to `through` (inclusive).

    None leaves that side unbounded. Messages with a null `seq` sort first.
    """

    number: int
    after: int | None = None
    through: int | None = None

    def of(self, messages: DataFrame) -> DataFrame:
        if self.after is not None:
            messages = messages.filter(_null_safe_seq() > self.after)
        return (
            messages
            if self.through is None
            else messages.filter(_null_safe_seq() <= self.through)
        )

    def rest(self) -> "_Range":
        return _Range(self.number + 1, self.through)


def with_seq_range_batches(
    job: StreamingJob, batch_messages: int | None = None
) -> StreamingJob:
    """Wrap `job` to split each micro-batch by `seq` into batches of `batch_messages` messages.

    With None, micro-batches are not split. Messages that share a `seq` stay together, even if that
    exceeds the batch size. The size can be changed or unset between runs on the same checkpoint.
    """
    if batch_messages is not None and batch_messages < 1:
        raise ValueError("batch_messages must be positive")
    range_log = Folder(job.stream.sparkSession, f"{job.progress.folder}/ranges")

    def read_last_range(micro_batch_id: int) -> _Range | None:
        filenames = range_log.children(str(micro_batch_id))
        return (
            _Range(**range_log.read_json(f"{micro_batch_id}/{filenames[-1]}"))
            if filenames
            else None
        )

    def write(batch_df: DataFrame, batch_name: str) -> None:
        micro_batch_id = parse_batch_number(batch_name)
        if retry_range := read_last_range(micro_batch_id):
            job.write(
                retry_range.of(batch_df),
                with_batch_number(batch_name, retry_range.number),
            )
            if retry_range.through is None:
                return
            remaining_range = retry_range.rest()
        else:
            prev_range = read_last_range(micro_batch_id - 1)
            remaining_range = _Range(
                prev_range.number + 1 if prev_range else micro_batch_id
            )

        with range_log.draft() as scratch:
            for max_seq, messages in _split_into_ranges(
                remaining_range.of(batch_df), batch_messages, range_log / scratch
            ):
                current_range = replace(remaining_range, through=max_seq)
                range_log.write_json(
                    f"{micro_batch_id}/{current_range.number:012d}.json",
                    asdict(current_range),
                )
                job.write(messages, with_batch_number(batch_name, current_range.number))
                remaining_range = current_range.rest()

    return replace(job, write=write)


def _split_into_ranges(
    messages: DataFrame, size: int | None, scratch: str
) -> Iterator[tuple[int | None, DataFrame]]:
    """Yield each range's maximum `seq` (None for the final range) and its messages.

    Multiple ranges are first staged in `scratch` in one pass, so each scans only its own data.
    """
    if size is not None:
        seq_counts = materialize(
            messages.groupBy(_null_safe_seq().alias("place")).count()
        )
        if (seq_counts.agg(F.sum("count")).first()[0] or 0) > size:
            yield from _sorted_out(messages, _assign_ranges(seq_counts, size), scratch)
            return
    yield None, messages


def _assign_ranges(seq_counts: DataFrame, size: int) -> DataFrame:
    """Assign a `range` ID to each `seq` value (`place`) by cumulative message count."""
    cumulative_df = (
        Series.by_number(seq_counts, [], "place")
        .running({"reached": folds.total("count")})
        .rows
    )
    range_id = floor_div(F.col("reached") - F.col("count"), size)
    return materialize(cumulative_df.select("place", range_id.alias("range")))


def _sorted_out(
    messages: DataFrame, ranges: DataFrame, scratch: str
) -> Iterator[tuple[int | None, DataFrame]]:
    assigned_df = (
        messages.withColumn("place", _null_safe_seq())
        .join(ranges, "place")
        .drop("place")
    )
    writer = assigned_df.hint("rebalance", "range").write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.partitionBy("range").parquet(scratch)
    last_range_id = ranges.agg(F.max("range")).first()[0]
    for range_id, max_seq in (
        ranges.groupBy("range").max("place").orderBy("range").toLocalIterator()
    ):
        path = f"{scratch}/range={range_id}"
        range_df = read_parquet(messages.sparkSession, path, messages.schema)
        yield None if range_id == last_range_id else max_seq, repartition_if_small(
            range_df, path
        )


def _null_safe_seq() -> Column:
    return F.coalesce("seq", F.lit(-(2**62)))
