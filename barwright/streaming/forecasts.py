"""A job that refreshes each symbol's forecast as live trades extend its history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barwright.functions import clock
from barwright.functions.numbers import all_positive
from barwright.models.forecasting import Forecaster, forecast_ahead, latest_bars
from barwright.operators.validation import filter_positive_events
from barwright.schemas import (
    OHLCV_COLUMNS,
    TEXT,
    TIMESTAMP_NTZ,
    TRADE_MARK_SCHEMA,
    build_schema,
)
from barwright.session import cached
from barwright.sources.keyed_table import UpsertTarget
from barwright.streaming.job import StreamingJob, Progress

FORECAST_KEY = ("symbol", "step")

_CONTEXT_SCHEMA = build_schema(
    symbol=TEXT,
    closes=ArrayType(build_schema(timestamp=TIMESTAMP_NTZ, last=TRADE_MARK_SCHEMA)),
)


def forecast_refresh(
    trades: DataFrame,
    stored_bars: DataFrame,
    table: UpsertTarget,
    progress: Progress,
    forecaster: Forecaster = Forecaster(),
) -> StreamingJob:
    """Recompute a symbol's forecast whenever a trade changes its latest `lookback` closes.

    The closes are seeded from `stored_bars`, whose forecasts are written before this returns. A
    minute with live trades uses the last one as its close. The model receives only closes, as flat
    bars with zero volume. The only state is each symbol's current context window.
    """
    context_state = progress.state_table(
        trades.sparkSession, _CONTEXT_SCHEMA, ["symbol"]
    )

    def build_contexts(closes: DataFrame) -> DataFrame:
        sorted_closes = F.sort_array(
            F.collect_list(F.struct("timestamp", "last"))
        ).alias("closes")
        return (
            latest_bars(closes, forecaster.lookback)
            .groupBy("symbol")
            .agg(sorted_closes)
        )

    def publish(changed_contexts: DataFrame) -> None:
        # Write forecasts first, so that after a failure in between, the contexts still count as changed.
        with cached(changed_contexts):
            flat_ohlcv = {name: F.col("last.price") for name in OHLCV_COLUMNS[:4]} | {
                "volume": F.lit(0.0)
            }
            series = (
                changed_contexts.select("symbol", F.inline("closes"))
                .withColumns(flat_ohlcv)
                .drop("last")
            )
            table.upsert(forecast_ahead(series, forecaster))
            context_state.upsert(changed_contexts)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        minute = clock.millis_to_timestamp(
            clock.floor_to_multiple("ts", clock.MINUTE)
        ).alias("timestamp")
        last_trade = F.max(F.struct(*TRADE_MARK_SCHEMA.names)).alias("last")
        with cached(batch_df.groupBy("symbol", minute).agg(last_trade)) as new_closes:
            stored_contexts = context_state.read().join(new_closes, "symbol", "semi")
            closes = (
                stored_contexts.select("symbol", F.inline("closes"))
                .unionByName(new_closes)
                .groupBy("symbol", "timestamp")
                .agg(F.max("last").alias("last"))
            )
            publish(
                build_contexts(closes).join(
                    stored_contexts, ["symbol", "closes"], "anti"
                )
            )

    table.create()
    if context_state.version == 0:
        # A stored close has a null trade time, so it sorts before any live trade in the same minute.
        null_long = F.lit(None).cast("long")
        close_mark = F.struct(null_long, null_long, "close_price").cast(
            TRADE_MARK_SCHEMA
        )
        stored_closes = stored_bars.filter(all_positive("close_price")).select(
            "symbol", F.col("window_start").alias("timestamp"), close_mark.alias("last")
        )
        publish(build_contexts(stored_closes))
    return StreamingJob(filter_positive_events(trades), write_batch, progress)
