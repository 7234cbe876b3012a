"""Incrementally track a bar table's row count and column sum across upserts."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.sources.keyed_table import UpsertTarget
from barwright.streaming.nearby import build_window_start_filter

# Up to this many bars, one full scan is faster than two filtered scans.
_FEW_BARS = 1_000_000


class BarTotals(NamedTuple):
    """The row count (`bars`) and the sum of one column (`total`) for a set of bars."""

    bars: int
    total: float


class TotalsTrackingTable:
    """An `UpsertTarget` that delegates writes to a bar `table` and tracks its `BarTotals`.

    After an initial full scan, only the time windows affected by an upsert are read, before and
    after the write, so the cost does not grow with table history. This must be the only writer.
    Totals are not persisted: after a failure, they are recomputed with a full scan.
    """

    def __init__(self, table: UpsertTarget, column: str):
        self._table, self._column = table, column
        self._known: BarTotals | None = None

    def stock(self) -> BarTotals:
        """Return the current totals, scanning the table if they are not cached."""
        self._known = self._known or self._counted(F.lit(True))
        return self._known

    def create(self) -> None:
        self._table.create()

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, rows: DataFrame) -> None:
        cached_totals, self._known = self._known, None
        if cached_totals is None or cached_totals.bars <= _FEW_BARS:
            self._table.upsert(rows)
            return
        window_filter = build_window_start_filter(rows)
        totals_before = self._counted(window_filter)
        self._table.upsert(rows)
        # NaN and infinity cannot be subtracted back out of a sum, so they force a full rescan.
        if math.isfinite(totals_before.total):
            field_values = zip(
                cached_totals, totals_before, self._counted(window_filter)
            )
            self._known = BarTotals(
                *(total + (new - old) for total, old, new in field_values)
            )

    def _counted(self, condition: Column) -> BarTotals:
        total = F.coalesce(F.sum(self._column), F.lit(0.0))
        return BarTotals(
            *self._table.read().filter(condition).agg(F.count("*"), total).first()
        )
