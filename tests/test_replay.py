"""Test that memory use when partitioning replay data does not grow with the input size."""

from pyspark.sql import functions as F

from barwright.sources.replay import Replay


def test_writes_partitions_without_buffering_rows_for_sort(spark, tmp_path):
    def count_output_files() -> int:
        return len(list(tmp_path.rglob("part=*/*.parquet")))

    def record_file_count(batches):
        yield from batches
        (tmp_path / f"begun-{count_output_files()}").touch()

    # Adjacent rows belong to different partitions. A sort would read every row before writing any.
    seq = (F.col("id") % 2 * 10**7 + F.col("id")).alias("seq")
    df = spark.range(3_000_000, numPartitions=1).select(seq)
    replay = Replay(
        df.mapInArrow(record_file_count, df.schema), str(tmp_path / "inbox")
    )
    row_counts = [
        spark.read.parquet(str(tmp_path / "inbox")).count() for _ in replay.deliveries()
    ]
    assert (tmp_path / "begun-2").exists()
    assert abs(row_counts[0] - 1_500_000) < 1_000 and row_counts[1] == 3_000_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
