"""Streaming sources for raw text frames that have no sequence number or receive timestamp.

Each frame is assigned its micro-batch's start time. Spark checkpoints that timestamp with the
batch's offsets before running it, so a batch replayed after a crash gets the same timestamps.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.series import Series
from barwright.session import cached
from barwright.sources.lines import SPLIT_COLUMNS, file_split_columns, numbered_lines
from barwright.sources.parquet import BATCH_BYTES
from barwright.sources.topics import Topic

# A frame without a `seq` carries a subset of these columns to identify its source position.
ORIGIN_COLUMNS = (*SPLIT_COLUMNS, "offset")


def stream_text_frames(
    spark: SparkSession, folder: str, symbol: str | None = None
) -> DataFrame:
    """Stream the lines of existing and new text files in `folder` as frames.

    If `symbol` is given, every line is a frame for that subscription. Otherwise each line starts
    with its URL-encoded symbol and a tab; other lines pass through unchanged with a null symbol.
    """
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": BATCH_BYTES}
    lines = spark.readStream.options(**options).text(folder)
    if symbol is not None:
        return _to_timestamped_frames(
            lines, F.lit(symbol), F.col("value"), *file_split_columns()
        )
    parts = F.split("value", "\t", 2)
    symbol_col = F.when(F.size(parts) == 2, F.try_url_decode(parts[0]))
    value = F.when(symbol_col.isNotNull(), parts[1]).otherwise(F.col("value"))
    return _to_timestamped_frames(lines, symbol_col, value, *file_split_columns())


def stream_topic_frames(topic: Topic, symbol: str | None = None) -> DataFrame:
    """Stream a topic of raw text as frames. `symbol` defaults to each message's key."""
    symbol_col = F.col("key") if symbol is None else F.lit(symbol)
    offset = F.coalesce("seq", F.lit(0)).alias("offset")
    return _to_timestamped_frames(topic.stream(), symbol_col, F.col("value"), offset)


@contextmanager
def numbered(frames: DataFrame) -> Iterator[DataFrame]:
    """Yield a micro-batch of timestamped frames with a `seq` column in arrival order.

    Arrival order is message order for topics, and line order (oldest file first) for files.
    A batch takes far longer than one millisecond per million rows, so the `seq` ranges of
    consecutive batches do not overlap. The result is valid only inside the `with` block.
    """
    is_topic_source = "offset" in frames.columns
    with (
        _assign_message_seq(frames)
        if is_topic_source
        else numbered_lines(frames, order="time")
    ) as numbered_df:
        yield numbered_df.withColumn(
            "seq", F.col("recv_ts") * 1_000_000 + F.col("line")
        )


@contextmanager
def _assign_message_seq(frames: DataFrame) -> Iterator[DataFrame]:
    with cached(
        frames.withColumn("_row", F.monotonically_increasing_id())
    ) as indexed_df:
        yield Series.balanced(indexed_df, [], ["offset", "_row"], by=F.lit(0)).numbered(
            "line"
        ).rows


def _to_timestamped_frames(
    df: DataFrame, symbol: Column, value: Column, *origin_cols: Column
) -> DataFrame:
    recv_ts = F.unix_millis(F.current_timestamp()).alias("recv_ts")
    return df.select(
        symbol.alias("symbol"), recv_ts, value.alias("value"), *origin_cols
    )
