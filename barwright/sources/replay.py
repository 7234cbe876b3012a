"""Replay recorded rows to a streaming job in arrival order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.sources.files import Folder
from barwright.sources.parquet import stream_parquet

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES, _ROW_GROUP_BYTES = 32, 8 * 1024**2


class Replay:
    """Publishes recorded rows to an input directory in consecutive ranges of the column `by`.

    A stored table's files are unordered, so jobs that depend on arrival order cannot stream it
    directly. Rows with the same `by` value, such as the levels of one snapshot, are always
    published together. The data is split into `parts` partitions with similar row counts.
    """

    def __init__(
        self, source_df: DataFrame, input_dir: str, parts: int = 2, by: str = "seq"
    ):
        self._recording = source_df
        self._inbox = Folder(source_df.sparkSession, input_dir)
        self._inbox.create()
        self._parts = parts
        self._by = F.col(by)

    def stream(self) -> DataFrame:
        """Stream the input directory. All published but unread data forms one micro-batch."""
        spark = self._recording.sparkSession
        schema = self._recording.schema
        return stream_parquet(spark, self._inbox.path, schema, batch_bytes=None)

    def deliveries(self) -> Iterator[int]:
        """Publish one partition per iteration and yield its index. Run the job before advancing.

        The data is partitioned in a single pass, so each iteration only renames a directory.
        """
        boundaries = self._quantiles()
        with self._inbox.draft() as staging_dir:
            partitioned_df = self._recording.withColumn(
                "part", _bisect_part_index(self._by, boundaries)
            )
            writer = partitioned_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            with _concurrent_file_writers(self._recording.sparkSession):
                writer.partitionBy("part").parquet(self._inbox / staging_dir)
            for part_index in range(len(boundaries) + 1):
                if self._inbox.exists(f"{staging_dir}/part={part_index}"):
                    self._inbox.publish(
                        f"{staging_dir}/part={part_index}", f"part={part_index}"
                    )
                yield part_index

    def _quantiles(self) -> list[int]:
        fractions = [i / self._parts for i in range(1, self._parts)]
        quantiles = (
            fractions
            and self._recording.agg(F.percentile_approx(self._by, fractions)).first()[0]
        )
        return quantiles or [0] * len(fractions)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write several partitions at once, buffering a row group for each.

    Otherwise a task first sorts all its rows in memory, where they take tens of times their size
    on disk. It still falls back to sorting the remaining rows after `_OPEN_FILES` partitions.
    """
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_KEY)
    spark.conf.set(_MAX_FILE_WRITERS_KEY, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_value)


def _bisect_part_index(
    value: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the ascending `boundaries` below `value`."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_half = _bisect_part_index(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(value > boundaries[mid], upper_half).otherwise(
        _bisect_part_index(value, boundaries[:mid], offset)
    )
