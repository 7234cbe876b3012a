"""Jobs that sessionize trades and book updates into tables of activity spans.

A late row can merge two spans, in which case one of them must be deleted. Spark's session windows
cannot emit deletes, and they process each symbol in a single task. These jobs use the table as
state: each batch is merged with nearby stored spans, and the changes are written in one commit.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import folds
from barwright.functions.folds import MergeableAggregate
from barwright.operators.bars import trade_measures, with_open_close_prices
from barwright.operators.spans import merge_spans, aggregate_into_spans
from barwright.operators.validation import (
    filter_positive_events,
    filter_timestamped_events,
)
from barwright.schemas import DOUBLE, LONG, TEXT, TRADE_MARK_SCHEMA, build_schema
from barwright.session import cached
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming.job import StreamingJob, Progress
from barwright.streaming.nearby import build_proximity_filter

BURST_GAP_MS = 2_000
SILENCE_GAP_MS = 120_000

# Both bounds are in the key, so that the filter for spans near a batch is pushed down to the files.
SPAN_KEY = ("last_ts", "symbol", "first_ts")
SPAN_SCHEMA = build_schema(symbol=TEXT, first_ts=LONG, last_ts=LONG)
BURST_SCHEMA = build_schema(
    SPAN_SCHEMA,
    trades=LONG,
    total_qty=DOUBLE,
    turnover=DOUBLE,
    first=TRADE_MARK_SCHEMA,
    last=TRADE_MARK_SCHEMA,
)


def trade_bursts(
    trades: DataFrame,
    table: KeyedTable,
    progress: Progress,
    pause_ms: int = BURST_GAP_MS,
) -> StreamingJob:
    """Maintain a table of trade bursts per symbol, split at gaps longer than `pause_ms`."""
    measures = trade_measures("trades", "total_qty", "turnover", "first", "last")
    return _build_sessionization_job(
        filter_positive_events(trades), table, progress, pause_ms, measures
    )


def read_bursts(table: KeyedTable) -> DataFrame:
    """Read the bursts written by `trade_bursts`, adding their open and close prices."""
    return with_open_close_prices(table.read())


def book_activity(
    levels: DataFrame,
    table: KeyedTable,
    progress: Progress,
    pause_ms: int = SILENCE_GAP_MS,
) -> StreamingJob:
    """Maintain a table of each book's active spans; `find_inactivity_gaps` returns the gaps."""
    return _build_sessionization_job(
        filter_timestamped_events(levels).select("symbol", "ts"),
        table,
        progress,
        pause_ms,
        {},
    )


def _build_sessionization_job(
    events: DataFrame,
    table: KeyedTable,
    progress: Progress,
    pause_ms: int,
    measures: Mapping[str, MergeableAggregate],
) -> StreamingJob:
    measures = {**measures, "changed": folds.greatest(F.lit(True))}

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        if table.has_applied(batch):
            return
        with cached(aggregate_into_spans(batch_df, pause_ms, measures)) as new_spans:
            bounds = ("first_ts", "last_ts")
            stored_spans = table.read().filter(
                build_proximity_filter(new_spans, bounds, bounds, pause_ms)
            )
            combined = new_spans.unionByName(stored_spans, allowMissingColumns=True)
            with cached(merge_spans(combined, pause_ms, measures)) as merged:
                superseded = stored_spans.join(merged, list(SPAN_KEY), "left_anti")
                table.upsert(merged.filter("changed"), deletes=superseded, batch=batch)

    table.create()
    return StreamingJob(events, write_batch, progress)
