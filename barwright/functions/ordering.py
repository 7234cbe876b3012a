"""First and last aggregates ordered by two integer keys, computed without a sort.

Ordering by a struct forces a sort aggregate over all input rows. Packing both keys into one
number preserves the order and allows a hash aggregate, which takes about a third of the time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.numbers import is_false_or_null


@dataclass(frozen=True)
class PackedSortKey:
    """Sort key that orders rows by `major`, which must be in `[0, limit)`, and then by `minor`.

    When `minor` fits in the bits that `major` leaves unused, both are packed into one long. Other
    rows fall back to a slower decimal key, and the two candidates are compared once per group.
    """

    major: Column
    minor: Column
    limit: int

    def first(self, value_column: str) -> Column:
        """Return an aggregate that selects `value_column` from the group's first row."""
        return F.least(*self._winners(value_column, F.min, F.min_by))["value"]

    def last(self, value_column: str) -> Column:
        """Return an aggregate that selects `value_column` from the group's last row."""
        return F.greatest(*self._winners(value_column, F.max, F.max_by))["value"]

    def _winners(
        self, value_column: str, agg_fn: Callable, agg_by_fn: Callable
    ) -> list[Column]:
        minor_bits = 63 - (self.limit - 1).bit_length()
        fits_in_long = self.minor.between(0, 2**minor_bits - 1)
        long_key = F.when(
            fits_in_long, F.shiftleft(self.major.cast("long"), minor_bits) + self.minor
        )
        fallback_key = F.when(
            is_false_or_null(fits_in_long), _decimal_key(self.major, self.minor)
        )

        def build_candidate(key: Column, sort_key: Column) -> Column:
            candidate = F.struct(
                sort_key.alias("place"), agg_by_fn(value_column, key).alias("value")
            )
            return F.when(agg_fn(key).isNotNull(), candidate)

        selected_key = agg_fn(long_key)
        widened_key = _decimal_key(
            F.shiftright(selected_key, minor_bits),
            selected_key.bitwiseAND(2**minor_bits - 1),
        )
        return [
            build_candidate(long_key, widened_key),
            build_candidate(fallback_key, agg_fn(fallback_key)),
        ]


def _decimal_key(major: Column, minor: Column) -> Column:
    # Every long is within 1e19 of zero, so -1e19 sorts nulls first, matching struct ordering.
    minor_decimal = F.coalesce(minor.cast("decimal(20,0)"), F.expr("-1e19BD"))
    return (
        major.cast("decimal(15,0)") * F.expr("100000000000000000000BD") + minor_decimal
    )
