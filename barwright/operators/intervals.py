"""Find the minimum value among the intervals that cover a position, without a range join.

A range join produces a row for every position in every interval. Instead, each interval is
decomposed into a few aligned cells with power-of-two widths, as in a segment tree, and each position
looks up the one cell of each width that contains it. This needs only aggregations and equi-joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELL_KEYS = ["_scale", "_cell"]


def find_min_covering_value(
    points: DataFrame, intervals: DataFrame, max_length: int
) -> DataFrame:
    """Return the distinct `points` with the minimum `value` of the `intervals` covering their `position`.

    Each interval is the half-open integer range [`start`, `end`) and is at most `max_length` long.
    Points not covered by any interval are dropped.
    """
    scales = F.explode(F.sequence(F.lit(0), F.lit(max(max_length, 1).bit_length() - 1)))
    first_cell = _cell_index(F.col("start") - 1) + 1
    last_cell = _cell_index(F.col("end")) - 1
    # Only the first and last cell at each scale are needed; wider cells cover the range between them.
    scaled_intervals = intervals.withColumn("_scale", scales).filter(
        first_cell <= last_cell
    )
    cells = scaled_intervals.withColumn(
        "_cell", F.explode(F.array(first_cell, last_cell))
    )
    min_value = F.min("value").alias("value")
    lookups = points.withColumn("_scale", scales).withColumn(
        "_cell", _cell_index(F.col("position"))
    )
    return (
        lookups.join(cells.groupBy(*_CELL_KEYS).agg(min_value), _CELL_KEYS)
        .groupBy(*points.columns)
        .agg(min_value)
    )


def _cell_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("_scale"))
