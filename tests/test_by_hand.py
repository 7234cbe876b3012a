"""Edge cases with hand-computed expected results, independent of the reference SQL."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.plans.catalog import discover_plans
from barwright.sources.dataset import TABLE_SCHEMAS
from tests.support import T0, assert_same_rows, minute

DAY_MS = 86_400_000


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks the selected columns."""

    def assert_query_result(
        query: str, columns: str, expected: list[tuple], where: str = "true", **tables
    ):
        for name, rows in tables.items():
            schema = to_arrow_schema(TABLE_SCHEMAS[name])
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        result_df = discover_plans()[query].run(spark, str(tmp_path)).where(where)
        assert_same_rows(result_df.select(*columns.split()), expected)

    return assert_query_result


def make_snapshot(seq: int, offset_ms: int, bids=(), asks=()) -> list[tuple]:
    sides = (("bid", bids), ("ask", asks))
    return [
        (seq, "A", float(p), float(q), side, T0 + offset_ms)
        for side, levels in sides
        for p, q in levels
    ]


def trade(
    seq: int, offset_ms: int, price: float, qty: float = 1, side: str = "buy"
) -> tuple:
    return seq, "A", float(price), float(qty), side, T0 + offset_ms


def bar(
    offset_min: int, close: float, qty: float = 1, symbol: str = "A", opened=None
) -> tuple:
    close, opened, qty = float(close), float(opened or close), float(qty)
    ohlc = opened, max(opened, close), min(opened, close), close
    return minute(offset_min), symbol, *ohlc, qty, close, qty, 0.0


def make_book_bar(
    offset_min: int,
    bid_qty: float,
    ask_qty: float,
    total_qty: float,
    vwap: float | None = 1.0,
) -> tuple:
    return (
        minute(offset_min),
        "A",
        float(bid_qty),
        float(ask_qty),
        float(total_qty),
        0.0,
        vwap,
    )


def test_top_of_book(check):
    levels = make_snapshot(
        1, 0, [(99, 1), (99, 3), (100, 0)], [(101, 1)]
    ) + make_snapshot(2, 0, [(5, 1)])
    levels += make_snapshot(3, 0, [(5, 1)], [(5, 1)]) + make_snapshot(
        4, 0, [(6, 1)], [(5, 1)]
    )
    abnormal = [(2, "one_sided", 1.0, None, None), (3, "locked", 1.0, None, None)]
    expected = [
        (1, "normal", 3.0, 200.0, 100.5),
        *abnormal,
        (4, "crossed", 1.0, None, None),
    ]
    check(
        "top_of_book",
        "seq state bid_qty spread_bps microprice",
        expected,
        ob_events=levels,
    )


def test_quote_is_weighted_until_next_quote_or_window_end(check):
    levels = make_snapshot(1, 30_000, [(90, 1)], [(110, 1)]) + make_snapshot(
        2, 30_000, [(99, 1)], [(101, 1)]
    )
    levels += make_snapshot(3, 40_000, [(9, 1)], [(8, 1)]) + make_snapshot(
        4, 50_000, [(49, 1)], [(51, 1)]
    )
    levels += make_snapshot(5, 90_000, [(99, 1)], [(101, 1)])
    expected = [(3, 100.0, 50.0, 2_000.0, 800 / 3), (1, 100.0, 100.0, 200.0, 200.0)]
    columns = "quotes open_mid close_mid max_spread_bps mean_spread_bps"
    check("spread_bars", columns, expected, ob_events=levels)


def test_depth_profile_averages_each_level_over_snapshots_containing_it(check):
    levels = make_snapshot(1, 0, [(100, 1), (100, 2), (99, 5)]) + make_snapshot(
        2, 0, [(50, 4)]
    )
    expected = [(1, 2, 3.0, 3.0, 0.0), (2, 1, 5.0, 7.0, 100.0)]
    columns = "level snapshots mean_qty mean_cum_qty mean_distance_bps"
    check("book_depth_profile", columns, expected, ob_events=levels)


def test_sweep_partially_fills_last_level_or_exhausts_thin_side(check):
    levels = make_snapshot(1, 0, asks=[(200, 10), (100, 4)])
    expected = [(1_000, 1_000.0, 7.0), (20_000, 2_400.0, 14.0)]
    check(
        "book_sweep_cost", "budget filled_value filled_qty", expected, ob_events=levels
    )


def test_level_changes_are_ordered_by_timestamp_then_seq(check):
    levels = make_snapshot(9, 0, [(10, 1), (9, 1)]) + make_snapshot(
        2, DAY_MS, [(10, 2)]
    )
    levels += make_snapshot(3, DAY_MS, [(10, 2), (10, 1)])
    expected = [(9, 10.0, 1.0, "added"), (9, 9.0, 1.0, "added")]
    expected += [(2, 10.0, 2.0, "changed"), (2, 9.0, 0.0, "removed")]
    check("book_level_changes", "seq price new_qty change", expected, ob_events=levels)


def test_order_flow_with_unchanged_and_rising_prices(check):
    levels = make_snapshot(1, 0, [(10, 1)], [(12, 2)]) + make_snapshot(
        2, 1, [(10, 4)], [(12, 8)]
    )
    levels += make_snapshot(3, 60_000, [(11, 16)], [(13, 32)])
    expected = [(minute(0), 6.0, 9.0), (minute(1), 24.0, 0.0)]
    check(
        "order_flow_imbalance",
        "window_start buy_flow sell_flow",
        expected,
        ob_events=levels,
    )


def test_tick_bars_split_within_a_millisecond_and_keep_partial_bar(check):
    rows = [trade(seq, 0, seq) for seq in range(1, 102)]
    expected = [(1, 100, 1.0, 100.0, 50.5), (2, 1, 101.0, 101.0, 101.0)]
    check(
        "tick_bars",
        "bar_no trades open_price close_price vwap",
        expected,
        trade_events=rows,
    )


def test_turnover_bars_skip_bar_numbers_after_large_trade(check):
    rows = [trade(1, 0, 19_999), trade(2, 1, 40_001), trade(3, 2, 0.019)]
    check(
        "turnover_bars",
        "bar_no trades cents",
        [(1, 2, 6_000_000), (4, 1, 1)],
        trade_events=rows,
    )


def test_session_vwap_resets_at_midnight(check):
    rows = [trade(2, -2, 10, 1, "BUY"), trade(1, -1, 20, 3), trade(3, 0, 5)]
    expected = [(2, date(2023, 12, 31), 0.0, 10.0), (1, date(2023, 12, 31), 3.0, 17.5)]
    expected += [(3, date(2024, 1, 1), 1.0, 5.0)]
    check(
        "session_vwap",
        "seq session_date cum_buy_qty session_vwap",
        expected,
        trade_events=rows,
    )


def test_volume_profile_cumulative_share_reaches_one(check):
    rows = [
        trade(1, 0, 2, 1),
        trade(2, 0, 1, 1, "sell"),
        trade(3, 0, 2, 2),
        trade(4, 0, 3, 0),
    ]
    expected = [(1.0, 1, 0.25, 0.25), (2.0, 2, 0.75, 1.0)]
    check("volume_profile", "price trades share cum_share", expected, trade_events=rows)


def test_taker_order_ties_break_by_timestamp_then_side(check):
    rows = [
        trade(1, 5, 3, 1, "sell"),
        trade(2, 5, 1),
        trade(3, 5, 2),
        trade(4, 1, 3, 1, "sell"),
    ]
    expected = [(1, T0 + 1, "sell", 1), (2, T0 + 5, "buy", 2), (3, T0 + 5, "sell", 1)]
    check(
        "largest_taker_orders", "rank ts side price_levels", expected, trade_events=rows
    )


def test_quote_asof_join_has_inclusive_one_minute_tolerance(check):
    levels = make_snapshot(7, 500, [(1, 1)], [(2, 1)]) + make_snapshot(
        8, 500, [(10, 1)], [(12, 1)]
    )
    rows = [
        trade(1, 499, 11),
        trade(2, 500, 12),
        trade(3, 60_500, 11),
        trade(4, 60_501, 11),
    ]
    expected = [(1, None, None), (2, 8, "ask"), (3, 8, "inside"), (4, None, None)]
    check(
        "trades_with_quotes",
        "seq quote_seq placement",
        expected,
        trade_events=rows,
        ob_events=levels,
    )


def test_markouts_are_negated_for_sells(check):
    levels = make_snapshot(1, 0, [(99, 1)], [(101, 1)]) + make_snapshot(
        2, 5_000, [(100, 1)], [(102, 1)]
    )
    rows = [trade(1, 0, 100, 1, "sell")]
    expected = [(0, 0.0), (5, -100.0), (60, -100.0)]
    check(
        "trade_markouts",
        "horizon_s markout_bps",
        expected,
        trade_events=rows,
        ob_events=levels,
    )


def test_invalid_and_missing_bars_are_forward_filled(check):
    bars = [bar(0, 5, opened=4), bar(1, 0), bar(3, 7)]
    expected = [(4.0, 1.0, 0), (5.0, 0.0, 1), (5.0, 0.0, 2), (7.0, 1.0, 0)]
    check(
        "ohlcv_gap_filled",
        "open volume minutes_stale",
        expected,
        trade_bar_history=bars,
    )


def test_outage_counts_only_minutes_missing_for_all_symbols(check):
    tables = {"trade_bar_history": [bar(0, 1), bar(4, 1), bar(2, math.nan, symbol="B")]}
    tables["book_bar_history"] = [make_book_bar(1, 1, 1, 2)]
    columns = "source gap_start gap_end missing_minutes outage_minutes"
    check(
        "bar_coverage_gaps", columns, [("trade", minute(1), minute(4), 3, 2)], **tables
    )


def test_audit_allows_empty_bar_and_short_circuits_on_missing_value(check):
    book = [
        make_book_bar(0, 0, 0, 0, None),
        make_book_bar(1, -1, 0, 5, None),
        make_book_bar(2, 0, 0, 5),
    ]
    trades = [(minute(3), "A", 2.0, 3.0, 1.0, 2.0, 1.0, 2.0, 1.0, 0.0)]
    expected = [
        (minute(1), "not_finite"),
        (minute(2), "sides_mismatch"),
        (minute(2), "sides_zero"),
    ]
    expected += [(minute(3), "close_repeats_open")]
    tables = {"trade_bar_history": trades, "book_bar_history": book}
    check("bar_table_audit", "window_start rule", expected, **tables)


def test_rollup_vwap_excludes_bars_with_null_vwap(check):
    bars = [
        bar(0, 10, 1),
        bar(4, 20, 3),
        (*bar(2, 90, 6)[:7], None, 6.0, 0.0),
        bar(5, 30, 0),
    ]
    expected = [(3, 20.0, 10.0, 17.5), (1, 30.0, 0.0, None)]
    columns = "bars close_price total_qty vwap"
    check("trade_bars_rollup", columns, expected, "minutes = 5", trade_bar_history=bars)


def test_thinnest_minute_ties_resolve_to_earliest(check):
    bars = [
        make_book_bar(9, 1, 1, 2),
        make_book_bar(3, 2, 0, 2),
        make_book_bar(1, 3, 1, 4),
    ]
    check(
        "book_bars_rollup",
        "imbalance thinnest_minute",
        [(0.5, minute(3))],
        book_bar_history=bars,
    )


def test_drawdown_uses_earliest_peak_and_earliest_trough(check):
    bars = [bar(i, close) for i, close in enumerate([8, 8, 4, 4, 8, 20, 10])]
    bars += [bar(0, 1, symbol="UP"), bar(1, 2, symbol="UP")]
    expected = [(0.5, minute(0), minute(2), minute(4)), (0.0, None, None, None)]
    columns = "drawdown peak_time trough_time recovery_time"
    check("max_drawdown", columns, expected, trade_bar_history=bars)


def test_returns_span_hour_boundaries_but_not_gaps(check):
    bars = [bar(59, 1), bar(60, math.exp(0.3)), bar(61, math.exp(-0.1)), bar(63, 99)]
    columns = "hour_start returns realized_vol downside_vol"
    check(
        "realized_volatility",
        columns,
        [(minute(60), 2, 0.5, 0.4)],
        trade_bar_history=bars,
    )


def test_top_movers_break_ties_by_code_point_and_exclude_flat_symbols(check):
    bars = [bar(0, 2, symbol=name, opened=1) for name in ("b", "Z")] + [
        bar(0, 1, symbol="FLAT")
    ]
    expected = [("up", 1, "Z"), ("up", 2, "b")]
    check(
        "hourly_top_movers", "direction rank symbol", expected, trade_bar_history=bars
    )


def test_bollinger_bands_start_at_twentieth_bar_regardless_of_gaps(check):
    bars = [bar(1_000 * i, 1 + 2 * (i % 2)) for i in range(20)]
    columns = "window_start sma upper_band lower_band"
    expected = [(minute(19_000), 2.0, 4.0, 0.0)]
    check(
        "bollinger_bands", columns, expected, "sma IS NOT NULL", trade_bar_history=bars
    )


def test_rolling_ticker_excludes_bar_exactly_one_day_old(check):
    bars = [bar(0, 9), bar(1_439, 2), bar(1_440, 3)]
    expected = [(1, 9.0, 9.0), (2, 9.0, 9.0), (2, 2.0, 3.0)]
    check(
        "rolling_day_ticker", "bars open_24h high_24h", expected, trade_bar_history=bars
    )


def test_volume_spike_uses_lower_median_as_baseline(check):
    bars = [bar(i, 1, 1 if i < 15 else 2) for i in range(30)] + [
        bar(60, 1, 6),
        bar(61, 1, 10),
    ]
    columns = "window_start reference_bars multiple"
    check("volume_spikes", columns, [(minute(60), 30, 6.0)], trade_bar_history=bars)


def test_breakout_fills_at_next_open_and_liquidates_at_last_close(check):
    closes = [10] * 15 + [11, 12, 9, 9, 13, 15]
    bars = [bar(i, close, opened=close + 1) for i, close in enumerate(closes)]
    first_growth = 0.999**2 * 10 / 13
    second_growth = 0.999**2 * 15 / 16
    expected = [
        (1, minute(16), minute(18), False, first_growth),
        (2, minute(20), minute(20), True, first_growth * second_growth),
    ]
    columns = "trip entry_time exit_time forced equity"
    check("breakout_strategy_backtest", columns, expected, trade_bar_history=bars)
