"""Validation of decoded trades and book levels, and input filters for the analytics.

Validation checks only types and labels: any timestamp, and zero or negative numbers, pass as they
do on the feed. The analytics use a row only if its time is within the valid timestamp range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.clock import is_valid_epoch_millis
from barwright.functions.numbers import all_finite, first_failed_check, all_positive
from barwright.schemas import ASK, BID, BUY, SELL


class RejectedRowsError(ValueError):
    """Raised in strict mode when a row fails validation."""


def _first_invalid_field(**label_check: Column) -> Column:
    return first_failed_check(
        symbol=F.col("symbol").isNotNull(),
        ts=F.col("ts").isNotNull(),
        price=all_finite("price"),
        qty=all_finite("qty"),
        **label_check,
    )


def check_trades(trades: DataFrame) -> DataFrame:
    """Add an `error` column naming the first missing or invalid field, null for a valid trade."""
    return trades.withColumn(
        "error", _first_invalid_field(side=F.col("side").isin(BUY, SELL))
    )


def check_levels(levels: DataFrame) -> DataFrame:
    """Add an `error` column naming the first missing or invalid field, null for a valid level."""
    return levels.withColumn(
        "error", _first_invalid_field(order_type=F.col("order_type").isin(BID, ASK))
    )


def split(
    checked_df: DataFrame, reason_col: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (`reason_col` is null) and rejected rows, which keep that column.

    With `strict`, any rejected row raises `RejectedRowsError` before anything can be written.
    """
    rejected_df = checked_df.filter(F.col(reason_col).isNotNull())
    if strict and (rejected_row := rejected_df.select("seq", reason_col).first()):
        raise RejectedRowsError(
            f"row {rejected_row['seq']} is rejected: {rejected_row[reason_col]}"
        )
    return checked_df.filter(F.col(reason_col).isNull()).drop(reason_col), rejected_df


def count_validation_outcomes(checked_levels: DataFrame) -> DataFrame:
    """Count levels and snapshots per symbol and outcome (`valid` or the failing field)."""
    outcome = F.coalesce("error", F.lit("valid")).alias("outcome")
    return checked_levels.groupBy("symbol", outcome).agg(
        F.count("*").alias("levels"), F.count_distinct("seq").alias("snapshots")
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol and a valid timestamp."""
    return events.filter(F.col("symbol").isNotNull() & is_valid_epoch_millis("ts"))


def filter_finite_events(events: DataFrame) -> DataFrame:
    """Keep rows eligible for bars: timestamped, with finite price and qty, any sign or label."""
    return filter_timestamped_events(events).filter(all_finite("price", "qty"))


def filter_positive_events(events: DataFrame) -> DataFrame:
    """Keep timestamped rows with positive, finite price and qty, for price and size analytics."""
    return filter_timestamped_events(events).filter(all_positive("price", "qty"))


def filter_resting_levels(levels: DataFrame) -> DataFrame:
    """Keep timestamped bid and ask levels with positive, finite price and qty."""
    return filter_positive_events(levels).filter(F.col("order_type").isin(BID, ASK))
