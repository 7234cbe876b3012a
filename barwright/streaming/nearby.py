"""Pushdown filters that limit a table scan to the rows a batch can affect."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barwright.functions import clock

_MAX_BOUNDING_BOXES = 64


def build_proximity_filter(
    df: DataFrame,
    span_cols: tuple[str, str],
    stored_span_cols: tuple[str, str],
    margin_ms: int,
) -> Column:
    """Build a filter that keeps every stored row within `margin_ms` of a same-symbol row in `df`.

    `span_cols` and `stored_span_cols` name the inclusive start and end columns (in ms) of `df` and
    the stored table. The filter is a union of time and symbol bounding boxes, one per hour that
    `df` covers, or per longer period if there are too many. A row that is a month late therefore
    adds only one small box. On key columns, the filter is pushed down to a keyed table's files
    before their versions are merged.
    """
    boxes = _collect_bounding_boxes(df, span_cols, F.min("symbol"), F.max("symbol"))
    stored_start, stored_end = map(F.col, stored_span_cols)
    predicates = (
        (stored_end >= min_ts - margin_ms)
        & (stored_start <= max_ts + margin_ms)
        & F.col("symbol").between(*symbol_bounds)
        for _, min_ts, max_ts, *symbol_bounds in boxes
    )
    return reduce(operator.or_, predicates, F.lit(False))


def build_window_start_filter(bars_df: DataFrame) -> Column:
    """Build a filter that keeps every stored bar whose `window_start` appears in `bars_df`.

    It does not filter on symbol, because a database's collation may differ from Spark's.
    """
    starts_df = bars_df.select(clock.timestamp_to_millis("window_start").alias("start"))
    predicates = (
        F.col("window_start").between(
            *(clock.millis_to_timestamp(F.lit(bound)) for bound in bounds)
        )
        for _, *bounds in _collect_bounding_boxes(starts_df, ("start", "start"))
    )
    return reduce(operator.or_, predicates, F.lit(False))


def _collect_bounding_boxes(
    df: DataFrame, span_cols: tuple[str, str], *extra_bounds: Column
) -> list[Row]:
    """Collect the minimum start, maximum end and `extra_bounds` for each time bucket in `df`."""
    bounds = F.min(span_cols[0]), F.max(span_cols[1]), *extra_bounds
    bucket_ms, boxes = clock.HOUR, None
    while boxes is None or len(boxes) > _MAX_BOUNDING_BOXES:
        boxes = (
            df.groupBy(clock.floor_div(span_cols[0], bucket_ms))
            .agg(*bounds)
            .take(_MAX_BOUNDING_BOXES + 1)
        )
        bucket_ms *= 16
    return boxes
