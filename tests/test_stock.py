"""Test that table totals updated incrementally on each write match a full-table aggregation."""

import math

import pytest

from barwright.functions import clock
from barwright.schemas import BAR_KEY, DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, build_schema
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming import stock
from barwright.streaming.nearby import build_window_start_filter
from barwright.streaming.stock import TotalsTrackingTable
from tests.support import T0, make_df

BAR_SCHEMA = build_schema(window_start=TIMESTAMP_NTZ, symbol=TEXT, qty=DOUBLE)


def bars(spark, *rows):
    df = make_df(spark, build_schema(start=LONG, symbol=TEXT, qty=DOUBLE), rows)
    return df.withColumn("window_start", clock.millis_to_timestamp("start")).select(
        *BAR_SCHEMA.names
    )


@pytest.fixture
def table(spark, tmp_path, monkeypatch) -> KeyedTable:
    monkeypatch.setattr(stock, "_FEW_BARS", 0)
    history = KeyedTable(spark, str(tmp_path), BAR_SCHEMA, BAR_KEY)
    history.upsert(
        bars(spark, *((T0 + hour * clock.HOUR, "A", 1.0) for hour in range(100)))
    )
    return history


def test_upsert_rescans_only_affected_time_ranges(spark, table, monkeypatch):
    tracked = TotalsTrackingTable(table, "qty")
    scans = []
    original_counted = TotalsTrackingTable._counted
    assert tracked.stock() == (100, 100)
    monkeypatch.setattr(
        TotalsTrackingTable,
        "_counted",
        lambda *args: scans.append(original_counted(*args)) or scans[-1],
    )
    outlier_rows = [
        (ts, "B", None)
        for ts in (-1_001, clock.MAX_TIMESTAMP_MS, -clock.MAX_TIMESTAMP_MS)
    ]
    tracked.upsert(bars(spark, (T0, "A", 5.0), (T0 + 250, "B", 2.0), *outlier_rows))
    tracked.upsert(bars(spark))
    assert tracked.stock() == (104, 106)
    assert [scan.bars for scan in scans] == [1, 5, 0, 0]


def test_total_recovers_after_nan_is_overwritten(spark, table):
    tracked = TotalsTrackingTable(table, "qty")
    tracked.stock()
    tracked.upsert(bars(spark, (T0, "A", math.nan)))
    assert math.isnan(tracked.stock().total)
    tracked.upsert(bars(spark, (T0, "A", 3.0)))
    assert tracked.stock() == (100, 102)


def test_time_filter_is_pushed_down_before_versions_are_merged(spark, table, capsys):
    updates_df = bars(spark, (T0, "A", 5.0))
    table.upsert(updates_df)
    table.read().filter(build_window_start_filter(updates_df)).explain("formatted")
    assert "GreaterThanOrEqual(window_start," in capsys.readouterr().out
