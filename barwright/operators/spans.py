"""Gap-based sessionization: group each symbol's events into spans of continuous activity.

A span has a `symbol`, a `first_ts`, a `last_ts` and any number of aggregated measures. A single
event is also a span, so the same merge builds spans from events and extends stored ones.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.functions.folds import MergeableAggregate
from barwright.operators.series import Series

# Maximum number of time buckets (cells) per slice; each bucket is a single row.
_CELLS_PER_SLICE = 2_048


def _time_bound_aggregates() -> dict[str, MergeableAggregate]:
    return {"first_ts": folds.least("ts"), "last_ts": folds.greatest("ts")}


def aggregate_into_spans(
    events: DataFrame, max_gap_ms: int, measures: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Pre-aggregate events into spans too short to contain a gap longer than `max_gap_ms`."""
    time_bucket = clock.floor_div("ts", max_gap_ms + 1).alias("cell")
    return (
        events.groupBy("symbol", time_bucket)
        .agg(*folds.build_row_aggregates({**_time_bound_aggregates(), **measures}))
        .drop("cell")
    )


def merge_spans(
    spans: DataFrame, max_gap_ms: int, measures: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Merge spans that overlap or are at most `max_gap_ms` apart. Reads `spans` several times."""
    merge_aggregates = folds.build_merge_aggregates(
        {**_time_bound_aggregates(), **measures}
    )
    time_bucket = clock.floor_div("first_ts", max_gap_ms + 1).alias("cell")
    bucketed_df = spans.groupBy("symbol", time_bucket).agg(*merge_aggregates)
    series = Series.cut(
        bucketed_df, ["symbol"], ["cell"], by=clock.floor_div("cell", _CELLS_PER_SLICE)
    )
    is_continuation = F.col("first_ts") - F.col("reached") <= max_gap_ms
    span_start_ts = F.when(~is_continuation.eqNullSafe(True), F.col("first_ts"))
    return (
        series.running(before={"reached": folds.greatest("last_ts")})
        .running({"opened": folds.greatest(span_start_ts)})
        .rows.groupBy("symbol", "opened")
        .agg(*merge_aggregates)
        .drop("opened")
    )


def find_inactivity_gaps(spans: DataFrame, max_gap_ms: int) -> DataFrame:
    """Return gaps over `max_gap_ms` between merged spans, or from the last span to feed end."""
    series = Series.cut(
        spans.select("symbol", "first_ts", "last_ts"),
        ["symbol"],
        ["first_ts"],
        by=clock.floor_div("first_ts", (max_gap_ms + 1) * _CELLS_PER_SLICE),
    )
    feed_end_ts = spans.agg(F.max("last_ts")).scalar()
    gaps = series.following(resumed_at="first_ts").rows.select(
        "symbol",
        F.col("last_ts").alias("silent_from"),
        "resumed_at",
        (F.coalesce("resumed_at", feed_end_ts) - F.col("last_ts")).alias("silent_ms"),
    )
    return gaps.filter(F.col("silent_ms") > max_gap_ms)
