"""Backfill trade bars from a capture of the raw feed.

A capture has one `symbol=<URL-encoded symbol>` partition per subscription, containing plain or
gzipped text files with one frame per line. It has no sequence numbers or receive timestamps, so
line position is the only record of arrival order. A symbol too long for a directory name is
partitioned by its hash and listed in full under `_symbols`, a directory of text files with one
URL-encoded symbol per line.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.clock import is_valid_epoch_millis
from barwright.operators.bars import ONE_MINUTE, trade_bars
from barwright.operators.frames import validate_trade_frames
from barwright.operators.validation import split
from barwright.schemas import LONG, TEXT, TRADE_SCHEMA, build_schema
from barwright.session import materialize
from barwright.sources.files import Folder
from barwright.sources.keyed_table import UpsertTarget
from barwright.sources.lines import (
    SPLIT_COLUMNS,
    FileOrder,
    file_split_columns,
    numbered_lines,
)

REJECTED_LINE_SCHEMA = build_schema(symbol=TEXT, line=LONG, value=TEXT, reason=TEXT)
LINE_KEY = ("symbol", "line")
LONG_SYMBOLS_DIR = "_symbols"

# File names are limited to 255 bytes, and Spark's writer expands each 3-byte escape to 5 bytes.
_MAX_NAME_LENGTH = 144
_DIGEST_PREFIX = "SHA256-"


def encode_partition_value(symbol: Column) -> Column:
    """Return the `symbol=` partition value for an upper-cased symbol."""
    # Also hash symbols that look like a digest, so that no two symbols share a partition.
    use_url_encoding = (
        F.length(F.url_encode(symbol)) <= _MAX_NAME_LENGTH
    ) & ~symbol.startswith(_DIGEST_PREFIX)
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.upper(F.sha2(symbol, 256)))
    return F.when(use_url_encoding, F.url_encode(symbol)).otherwise(digest)


def read_long_symbols(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read each distinct `symbol` listed under `_symbols`, or return None if there is no list."""
    capture_dir = Folder(spark, folder)
    if not capture_dir.children(LONG_SYMBOLS_DIR):
        return None
    encoded_df = spark.read.text(capture_dir / f"{LONG_SYMBOLS_DIR}/[^_.]*")
    return encoded_df.select(
        _decode_partition_value("value").alias("symbol")
    ).distinct()


def read_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Read each captured line as `value`, with its upper-cased `symbol` and `SPLIT_COLUMNS`."""
    if Folder(spark, folder).children(""):
        lines = spark.read.schema(build_schema(value=TEXT, symbol=TEXT)).text(folder)
    else:
        lines = spark.read.text(folder).withColumn("symbol", F.lit(""))
    return lines.select(
        _decode_partition_value("symbol").alias("symbol"),
        "value",
        *file_split_columns(),
    )


def backfill_from_capture(
    lines: DataFrame,
    table: UpsertTarget,
    quarantine: UpsertTarget,
    bar_size: timedelta = ONE_MINUTE,
    order: FileOrder = "name",
    long_symbols: DataFrame | None = None,
) -> DataFrame:
    """Upsert bars built from `read_capture` output; return them with `open_line` and `close_line`.

    Lines are numbered from 1 across each symbol's files in the given `order`, including empty and
    malformed lines, and the line number breaks ties in trade time. Lines that are not valid trades
    go to `quarantine`, with schema `REJECTED_LINE_SCHEMA` and key `LINE_KEY`. Both writes are
    idempotent. Pass the output of `read_long_symbols` as `long_symbols` to replace digests with
    full symbols in both tables.
    """
    reason = F.coalesce("reason", F.when(~is_valid_epoch_millis("ts"), "ts"))
    raw_text = F.when(reason.isNotNull(), F.col("value")).alias("value")
    validated_df = validate_trade_frames(lines).select(
        *TRADE_SCHEMA.names[1:], *SPLIT_COLUMNS, reason.alias("reason"), raw_text
    )
    with numbered_lines(validated_df, "symbol", order=order) as numbered_df:
        trades, rejected = split(numbered_df, "reason")
        bars = trade_bars(
            trades.withColumnRenamed("line", "seq"), bar_size, end_seqs=True
        )
        if long_symbols is not None:
            bars, rejected = (
                _resolve_long_symbols(df, long_symbols) for df in (bars, rejected)
            )
        bars = materialize(bars)
        for target, df in ((quarantine, rejected), (table, bars)):
            target.create()
            target.upsert(df)
    return bars.withColumnsRenamed({"open_seq": "open_line", "close_seq": "close_line"})


def _decode_partition_value(col_name: str) -> Column:
    # Spark writes an empty symbol to the default partition, which is read back as null.
    return F.upper(F.coalesce(F.try_url_decode(col_name), col_name, F.lit("")))


def _resolve_long_symbols(df: DataFrame, long_symbols: DataFrame) -> DataFrame:
    lookup_df = long_symbols.select(
        encode_partition_value(F.col("symbol")), "symbol"
    ).toDF("symbol", "whole")
    joined_df = df.join(
        lookup_df.filter(F.col("symbol").startswith(_DIGEST_PREFIX)), "symbol", "left"
    )
    return joined_df.withColumn("symbol", F.coalesce("whole", "symbol")).select(
        *df.columns
    )
