"""Mergeable aggregates, whose partial results are combined by the same aggregate function.

Sum, min and max can be reapplied to their own partial results without approximation, so the
input can be aggregated in slices, micro-batches or both and merged afterwards.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class MergeableAggregate(NamedTuple):
    """An aggregate over `value`, with a null-safe `join` that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    join: Callable[[Column, Column], Column]
    value: Column


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values."""
    return MergeableAggregate(F.sum, _null_safe_add, _column(value))


def product(value: Column | str) -> MergeableAggregate:
    """Return a mergeable product of the non-null values."""
    return MergeableAggregate(
        F.product, lambda a, b: F.coalesce(a * b, a, b), _column(value)
    )


def count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return total(F.lit(1))


def least(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(F.min, F.least, _column(value))


def greatest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(F.max, F.greatest, _column(value))


def build_row_aggregates(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    """Build the expressions that compute each aggregate from raw rows."""
    return [agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]


def build_merge_aggregates(
    aggregates: Mapping[str, MergeableAggregate],
) -> list[Column]:
    """Build the expressions that merge partial results of the same aggregates."""
    return [agg.aggregate(name).alias(name) for name, agg in aggregates.items()]
