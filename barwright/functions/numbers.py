"""Validation and arithmetic helpers for prices and quantities."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _within(lower_bound: float, values: tuple[Column | str, ...]) -> Column:
    # Spark orders NaN above infinity, so two comparisons exclude it, and both can be pushed
    # down to the scan.
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return reduce(
        operator.and_,
        [(column > lower_bound) & (column < math.inf) for column in columns],
    )


def all_finite(*values: Column | str) -> Column:
    """Return true where no value is null, NaN or infinite; otherwise false or null."""
    return _within(-math.inf, values)


def all_positive(*values: Column | str) -> Column:
    """Return true where all values are finite and positive; otherwise false or null."""
    return _within(0.0, values)


def is_false_or_null(condition: Column) -> Column:
    """Return true where `condition` is false or null."""
    return ~condition.eqNullSafe(True)


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that fails, or null if all pass."""
    return F.coalesce(
        *[F.when(is_false_or_null(check), name) for name, check in checks.items()]
    )


def finite_or_null(column_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return F.when(all_finite(column_name), F.col(column_name))


def qty_for_labels(label_column: str, *labels: str) -> Column:
    """Return `qty` where `label_column` is one of `labels`, otherwise 0."""
    return F.when(F.col(label_column).isin(*labels), F.col("qty")).otherwise(0.0)


def turnover() -> Column:
    """Return the row's notional value in the quote currency."""
    return F.col("price") * F.col("qty")


def cents() -> Column:
    """Return the row's notional value in whole cents, so sums are exact and order-independent."""
    return F.floor(turnover() * 100)


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate the finite values into a weighted mean, or null if their weights sum to 0."""
    value, weight = (
        F.col(item) if isinstance(item, str) else item for item in (value, weight)
    )
    masked_weight = F.when(all_finite(value), weight)
    return F.try_divide(F.sum(value * masked_weight), F.sum(masked_weight))
