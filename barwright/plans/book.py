"""Analytics on the archived order book levels."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import book
from barwright.sources.dataset import Dataset


def _read_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("ob_events")


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute best prices, spread and microprice per snapshot, flagging abnormal books."""
    return book.top_of_book(_read_levels(spark, data_dir))


def spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute bars of the mid price and time-weighted spread."""
    return book.spread_bars(_read_levels(spark, data_dir))


def book_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order book depth per symbol, side and level."""
    return book.compute_depth_profile(_read_levels(spark, data_dir))


def book_sweep_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the execution cost of 1,000 and 20,000 notional market orders per snapshot."""
    return book.compute_sweep_cost(_read_levels(spark, data_dir))


def book_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert snapshots to a changelog of levels from which every book can be rebuilt."""
    return book.compute_level_changes(_read_levels(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance per minute from changes at the best bid and ask."""
    return book.order_flow_imbalance(_read_levels(spark, data_dir))


def distinct_quoted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's number of distinct quoted prices per minute, hour and day."""
    return book.estimate_distinct_prices(_read_levels(spark, data_dir))
