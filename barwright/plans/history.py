"""Maintenance of the stored bar tables: views, compaction, rollups, gaps and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.numbers import finite_or_null
from barwright.operators import history
from barwright.schemas import BAR_KEY, LONG, TRADE_BAR_SCHEMA, build_schema
from barwright.session import materialize, new_scratch_path
from barwright.sources.dataset import Dataset
from barwright.sources.day_table import DateRange, bar_date_column
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming.market import Flow, Market


def _read_bar_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.read("trade_bar_history"), dataset.read("book_bar_history")


def market_bars_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both bar tables into a view of price, volume and liquidity per symbol and minute."""
    return history.build_market_view(*_read_bar_tables(spark, data_dir))


def compact_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update log to the stored bars, keeping the latest version of each bar."""
    dataset = Dataset(spark, data_dir)
    schema = build_schema(TRADE_BAR_SCHEMA, last_seq=LONG, versions=LONG)
    table = KeyedTable(spark, new_scratch_path(spark, "compacted"), schema, BAR_KEY)
    existing_df = dataset.read("trade_bar_history")
    updates_df = dataset.read("trade_bar_updates")
    table.replace(history.apply_bar_upserts(existing_df, updates_df))
    return table.read()


def bar_store_by_day(
    spark: SparkSession,
    data_dir: str,
    backfill_days: DateRange | None = None,
    read_days: DateRange | None = None,
) -> DataFrame:
    """Partition both bar tables by date, backfill from the archives and summarize each day."""
    dataset = Dataset(spark, data_dir)
    market = Market.in_folder(spark, new_scratch_path(spark, "days"))
    summaries = []
    for source, flow, events_table in zip(
        ("trade", "book"), market.flows, ("trade_events", "ob_events")
    ):
        flow.history.upsert(dataset.read(f"{source}_bar_history"))
        backfill_df = materialize(
            flow.feed.bars_on(dataset.read(events_table), backfill_days)
        )
        summary_df = _summarize_day_partitions(
            flow, read_days, backfill_df, flow.history.upsert(backfill_df)
        )
        summaries.append(summary_df.select(F.lit(source).alias("source"), "*"))
    return DataFrame.union(*summaries)


def _summarize_day_partitions(
    flow: Flow, days: DateRange | None, backfill_df: DataFrame, actions: dict[str, str]
) -> DataFrame:
    group_keys = (bar_date_column(), "symbol")
    volume = F.sum(finite_or_null(flow.feed.total_column))
    grouped_bars = flow.history.read(days).groupBy(*group_keys)
    summary_df = grouped_bars.agg(
        F.count("*").alias("bars"),
        F.min("window_start").alias("first_minute"),
        F.max("window_start").alias("last_minute"),
        F.coalesce(volume, F.lit(0.0)).alias("volume"),
    )
    action_by_date = F.str_to_map(
        F.lit(",".join(f"{day}:{action}" for day, action in actions.items()))
    )
    return summary_df.join(
        backfill_df.groupBy(*group_keys).count(), ["day", "symbol"], "left"
    ).select(
        "day",
        "symbol",
        "bars",
        F.coalesce("count", F.lit(0)).alias("backfilled"),
        "first_minute",
        "last_minute",
        "volume",
        F.coalesce(
            action_by_date[F.col("day").cast("string")], F.lit("untouched")
        ).alias("day_action"),
    )


def trade_bars_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored trade bars into five-minute, hourly and daily bars."""
    return history.roll_up_trade_bars(
        Dataset(spark, data_dir).read("trade_bar_history")
    )


def book_bars_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored book bars into hourly bars, with each hour's least liquid minute."""
    return history.roll_up_book_bars(Dataset(spark, data_dir).read("book_bar_history"))


def ohlcv_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid stored bars into OHLCV series for forecasting models."""
    return history.to_ohlcv(Dataset(spark, data_dir).read("trade_bar_history"))


def ohlcv_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing minutes in each symbol's OHLCV series with the previous close."""
    return history.fill_gaps(ohlcv_series(spark, data_dir))


def bar_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each bar table, distinguishing feed outages from inactive symbols."""
    trade_bars, book_bars = _read_bar_tables(spark, data_dir)
    return history.find_coverage_gaps(trade=trade_bars, book=book_bars)


def bar_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that violate data quality rules so they can be rebuilt."""
    return history.audit_bars(*_read_bar_tables(spark, data_dir))
