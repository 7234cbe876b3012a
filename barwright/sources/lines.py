"""Assign line numbers to text files in file order, regardless of how Spark splits them.

A task reads each split sequentially, so it can number the lines within that split. Each split's
offset is a prefix sum over a table with one row per split. The lines themselves are never sorted.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import cached

FileOrder = Literal["name", "time"]

# File metadata columns that identify the file and split a line was read from.
SPLIT_COLUMNS = ("file_path", "file_modification_time", "file_block_start")

_PAD_WIDTH = 20


def file_split_columns() -> list[Column]:
    """Return the `SPLIT_COLUMNS` from a file source's `_metadata` column."""
    return [F.col("_metadata")[name].alias(name) for name in SPLIT_COLUMNS]


@contextmanager
def numbered_lines(
    lines: DataFrame, *within: str, order: FileOrder = "name"
) -> Iterator[DataFrame]:
    """Yield `lines` with a 1-based `line` column in place of `SPLIT_COLUMNS`.

    Files are ordered by `name` (natural sort), or by modification `time` and then name.
    Numbering restarts for each group of the `within` columns, which must be constant per file.
    `lines` must not have been shuffled since it was read. It is cached for the duration of the
    `with` block, because a second scan might produce different split boundaries.
    """
    if order not in ("name", "time"):
        raise ValueError(f"order must be 'name' or 'time', not {order!r}")
    path_col, mtime_col, start_col = SPLIT_COLUMNS
    time_sort_cols = [mtime_col] if order == "time" else []
    split_window = Window.partitionBy(*within).orderBy(
        *time_sort_cols, _zero_pad_numbers(path_col), path_col, start_col
    )
    with cached(
        lines.withColumn("_row", F.monotonically_increasing_id())
    ) as indexed_df:
        split_aggs = F.min("_row").alias("first"), F.count("*").alias("size")
        splits_df = indexed_df.groupBy(*within, *SPLIT_COLUMNS).agg(*split_aggs)
        offset = F.sum("size").over(split_window) - F.col("size") - F.col("first") + 1
        with cached(
            splits_df.select(path_col, start_col, offset.alias("_shift"))
        ) as offsets_df:
            # Materialize the cache so that Spark knows the table's size and can broadcast it.
            offsets_df.count()
            joined_df = indexed_df.join(offsets_df, [path_col, start_col])
            line_number = F.col("_row") + F.col("_shift")
            yield joined_df.withColumn("line", line_number).drop(
                *SPLIT_COLUMNS, "_row", "_shift"
            )


def _zero_pad_numbers(col_name: str) -> Column:
    padded = F.regexp_replace(col_name, "[0-9]+", "0" * _PAD_WIDTH + "$0")
    return F.regexp_replace(padded, f"0*([0-9]{{{_PAD_WIDTH},}})", "$1")
