"""A small synthetic market dataset for edge-case tests, including deliberately malformed payloads.

It covers nulls, NaN, ties, duplicate rows, late rows, multi-day gaps, a midnight boundary, and a
skewed symbol with a third of its trades in a single millisecond. Quantities are multiples of 0.25,
so their sums are exact and can be exactly zero.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.sources.dataset import TABLE_SCHEMAS
from tests.support import T0, minute

SYMBOLS = ["HOT", "HOT", "HOT", "ÖRE", "hot", "HOT ", ""]
START_MS = T0 - 200_000
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "ping",
    '{"result":null,"id":1}',
    '{"T":1',
    "[1,",
]


def _maybe_corrupt_row(
    rng: random.Random, row: tuple, replacements: dict[int, list]
) -> tuple:
    """Return the row, occasionally replacing one field with an edge-case value."""
    if rng.random() > 0.12:
        return row
    index = rng.choice(list(replacements))
    return (*row[:index], rng.choice(replacements[index]), *row[index + 1 :])


def _edge_case_field_values(*labels: str) -> dict[int, list]:
    numbers = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
    return {1: [None], 2: numbers, 3: numbers, 4: [None, "", *labels], 5: [None]}


def _generate_timestamps(
    rng: random.Random, count: int, steps_ms: list[int]
) -> list[int]:
    now, timestamps = START_MS, []
    for _ in range(count):
        now += rng.choice(steps_ms)
        timestamps.append(now - rng.choice([0] * 20 + [4_999, 6_000, 70_000, 200_000]))
    return timestamps


def trades(count: int = 600) -> list[tuple]:
    rng, rows = random.Random(1), []
    for i, ts in enumerate(
        _generate_timestamps(rng, count, [0, 0, 1, 250, 1_000, 2_000, 2_001, 3_000])
    ):
        symbol = rng.choice(SYMBOLS)
        if i % 3 == 0:
            symbol, ts = "HOT", T0 - 1
        price = 1_000 + rng.choice([-4, -1, -0.5, 0, 0, 0.5, 1, 4])
        qty = rng.choice([0.25, 1.0, 1.0, 2.0, 8.0, 64.0])
        row = (7 * i - 50, symbol, float(price), qty, rng.choice(["buy", "sell"]), ts)
        rows.append(
            _maybe_corrupt_row(rng, row, _edge_case_field_values("BUY", "auction"))
        )
    last_seq = rows[-1][0]
    return [
        *rows,
        (last_seq + 1, "NIL", 5.0, 1.0, "buy", T0),
        (last_seq + 2, "NIL", 6.0, -1.0, "buy", T0),
    ]


def levels(snapshots: int = 150) -> list[tuple]:
    rng, rows = random.Random(2), []
    for i, ts in enumerate(
        _generate_timestamps(rng, snapshots, [0, 100, 100, 1_000, 5_000, 15_000])
    ):
        symbol = rng.choice(SYMBOLS)
        for side, sign in (("bid", -1), ("ask", 1)):
            for _ in range(rng.choice([0, 1, 3, 5])):
                price = 1_000.0 + sign * rng.choice([-1, 0, 1, 1, 2, 2, 3, 4])
                qty = rng.choice([0.25, 0.5, 1.0, 16.0])
                row = (3 * i - 9, symbol, price, qty, side, ts + rng.choice([0, 0, 1]))
                rows += [
                    _maybe_corrupt_row(rng, row, _edge_case_field_values("buy", "sell"))
                ] * rng.choice([1, 1, 2])
    return rows


def _serialize_payload(rng: random.Random, payload) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(_MALFORMED_PAYLOADS)
    text = json.dumps(payload).replace("NaN", '"NaN"')
    return text.replace("-Infinity", "null").replace("Infinity", '"n/a"')


def _group_levels_by_snapshot() -> dict[int, list[tuple]]:
    grouped = {}
    for level in levels():
        grouped.setdefault(level[0], []).append(level)
    return grouped


def trade_frames() -> list[tuple]:
    rng, rows = random.Random(3), []
    for i, (seq, symbol, price, qty, side, ts) in enumerate(trades()):
        trade_id = rng.choice([i // 2, i // 2, 70_000 + i, "x", None])
        is_buyer_maker = {"buy": False, "sell": True}.get(side, side)
        payload = {
            "t": trade_id,
            "T": ts,
            "p": str(price),
            "q": qty,
            "m": is_buyer_maker,
            "M": True,
        }
        rows.append(
            (
                seq,
                symbol or "straße",
                START_MS + 900 * i,
                _serialize_payload(rng, payload),
            )
        )
    return rows


def depth_frames() -> list[tuple]:
    rng, rows = random.Random(4), []
    for seq, snapshot in _group_levels_by_snapshot().items():
        payload = {
            f"{side}s": [
                [str(level[2]), level[3]] for level in snapshot if level[4] == side
            ]
            for side in ("bid", "ask")
        }
        if rng.random() < 0.1:
            payload["asks"] = rng.choice(
                [None, {}, [5], [["1"]], [["1", "2", "3"]], [None]]
            )
        rows.append(
            (
                seq,
                snapshot[0][1] or "öre",
                START_MS + 1_300 * seq,
                _serialize_payload(rng, payload),
            )
        )
    return rows


def trade_messages() -> list[tuple]:
    rng = random.Random(5)
    field_names = ("symbol", "price", "qty", "side", "ts")
    return [
        (row[0], _serialize_payload(rng, dict(zip(field_names, row[1:]))))
        for row in trades()
    ]


def book_messages() -> list[tuple]:
    rng = random.Random(6)
    field_names = ("symbol", "price", "qty", "order_type", "ts")
    rows = []
    for seq, snapshot in _group_levels_by_snapshot().items():
        items = [dict(zip(field_names, level[1:])) for level in snapshot]
        malformed_item = rng.choice(
            [None, 5, {**items[0], "symbol": 5}, {**items[0], "ts": "1"}]
        )
        payload = rng.choice([items] * 6 + [[], items[0], [malformed_item, *items]])
        rows.append((seq, _serialize_payload(rng, payload)))
    return rows


def trade_bars() -> list[tuple]:
    rng, rows = random.Random(7), []
    market_moves = [rng.gauss(0, 1) for _ in range(6_000)]
    bar_counts = {
        "HOT": 620,
        "ÖRE": 520,
        "hot": 460,
        "TWIN": 200,
        "FLAT": 130,
        "RISE": 40,
        "ONE": 1,
    }
    for symbol, count in bar_counts.items():
        offset = -count // 2 - 2_000 * (symbol == "ÖRE")
        close = 100.0
        for i in range(count):
            offset += (
                2_000 if symbol == "ÖRE" and i == 90 else rng.choice([1] * 70 + [2, 9])
            )
            move = {"FLAT": 0.0, "RISE": 0.25}.get(
                symbol, market_moves[offset] + rng.gauss(0, 0.7)
            )
            open_price = close
            close = close + round(4 * move) / 8
            buy_qty = rng.choice([0.0, 1.0, 2.5, 3.0])
            sell_qty = rng.choice([0.0, 1.0, 1.5, 90.0])
            high = max(open_price, close) + rng.choice([0, 0.5])
            low = min(open_price, close)
            row = (
                minute(offset),
                symbol,
                open_price,
                high,
                low,
                close,
                buy_qty + sell_qty,
                close,
                buy_qty,
                sell_qty,
            )
            if rng.random() < 0.12 and symbol != "hot":
                row = _maybe_corrupt_row(
                    rng, row, dict.fromkeys(range(2, 10), [None, math.nan, 0.0, -2.0])
                )
            rows.append(row)
    return rows


def book_bars() -> list[tuple]:
    rng, rows = random.Random(8), []
    for window_start, symbol, *_ in [*trade_bars()[::2], (minute(-3), "BOOK_ONLY")]:
        bid_qty = rng.choice([0.0, 1.0, 3.0, 8.0])
        ask_qty = rng.choice([0.0, 1.0, 2.0])
        imbalance = (
            (bid_qty - ask_qty) / (bid_qty + ask_qty) if bid_qty + ask_qty else None
        )
        row = (
            window_start,
            symbol,
            bid_qty,
            ask_qty,
            bid_qty + ask_qty,
            imbalance,
            100.0,
        )
        rows.append(
            _maybe_corrupt_row(
                rng, row, dict.fromkeys(range(2, 7), [None, math.nan, 1.0, -2.0])
            )
        )
    return rows


def trade_bar_writes() -> list[tuple]:
    rng = random.Random(9)
    existing_bars = trade_bars()
    keys = [bar[:2] for bar in existing_bars[:20]] + [(minute(9_000), "NEW")]
    rows = [
        (seq, *rng.choice(keys), *rng.choice(existing_bars)[2:])
        for seq in range(-5, 80)
    ]
    return rows + rows[:10]


def bar_tokens() -> list[tuple]:
    """Return tokens for two model versions. One token has high < low and a negative volume."""
    v2_tokens = [
        (10, 0.0, 0.1, -0.1, 0.0, 0.0),
        (11, 1.0, -1.0, 2.0, 1.0, -9.0),
        (12, *[-1.0] * 5),
    ]
    return [(1, 1, *[5.0] * 5)] + [(token, 2, *bar) for token, *bar in v2_tokens]


def token_weights() -> list[tuple]:
    return [
        (1, 1, 1, 9),
        (10, 1, 11, 3),
        (11, 1, 12, 2),
        (12, 2, 10, -1),
        (10, 512, 12, 7),
    ]


TABLE_BUILDERS = {
    "trade_frames": trade_frames,
    "depth_frames": depth_frames,
    "trade_messages": trade_messages,
    "book_messages": book_messages,
    "trade_events": trades,
    "ob_events": levels,
    "trade_bar_history": trade_bars,
    "book_bar_history": book_bars,
    "trade_bar_updates": trade_bar_writes,
    "bar_tokens": bar_tokens,
    "token_weights": token_weights,
}


def write(output_dir: Path, *, empty: bool = False) -> str:
    """Write every table as Parquet, with its rows in random order."""
    for name, build_rows in TABLE_BUILDERS.items():
        rows = [] if empty else build_rows()
        random.Random(0).shuffle(rows)
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
