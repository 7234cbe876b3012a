"""Tests for frame and message decoding. All payloads are synthetic, and most are deliberately malformed."""

import json

import pytest
from pyspark.sql import functions as F

from barwright.operators import frames, messages, validation
from barwright.schemas import FRAME_SCHEMA, LEVEL_SCHEMA, MESSAGE_SCHEMA, TRADE_SCHEMA
from tests.support import T0, assert_same_rows, make_df, physical_plan, to_tuples

VALID_TRADE_JSON = '{"t":7,"T":1704067200100,"p":"100.0","q":"1.0","m":false,"M":true}'


def make_trade_json(**overrides) -> str:
    fields = {**json.loads(VALID_TRADE_JSON), **overrides}
    return json.dumps({key: value for key, value in fields.items() if value is not ...})


# JSON injection attempts that close an array or object wrapping the frame and open a new one.
INJECTION_SUFFIXES = (
    '],"x":[1',
    '],"whole":true} junk',
    ',{"T":1}]} junk',
    ',null],"x":[1',
    "],[1",
)

TRADE_FRAME_CASES = {
    VALID_TRADE_JSON: None,
    f"  {VALID_TRADE_JSON}\n": None,
    make_trade_json(q="-1", p=0): None,
    make_trade_json(p=1e-7, q="1E3"): None,
    make_trade_json(t="seven", extra={"T": "nested", "list": [1, {}]}): None,
    make_trade_json(t=...): None,
    None: "json",
    "": "json",
    "null": "json",
    "upstream error": "json",
    VALID_TRADE_JSON[:-1]: "json",
    VALID_TRADE_JSON + " tail": "json",
    VALID_TRADE_JSON + VALID_TRADE_JSON: "json",
    f"{VALID_TRADE_JSON},{VALID_TRADE_JSON}": "json",
    VALID_TRADE_JSON + "]}": "json",
    f"[{VALID_TRADE_JSON}]": "json",
    VALID_TRADE_JSON.replace('"', "'"): "json",
    VALID_TRADE_JSON.replace('"100.0"', "NaN"): "json",
    **{VALID_TRADE_JSON + suffix: "json" for suffix in INJECTION_SUFFIXES},
    '{}],"docs":[' + VALID_TRADE_JSON: "json",
    VALID_TRADE_JSON[:-1] + ',"x":1,"x":2}': None,
    VALID_TRADE_JSON[:-1] + ',"x":1,"x":2,"t":"a"}': None,
    '{"p":"bad",' + VALID_TRADE_JSON[1:]: None,
    '{"T":"bad",' + VALID_TRADE_JSON[1:]: None,
    VALID_TRADE_JSON[:-1] + ',"p":"bad"}': "price",
    VALID_TRADE_JSON[:-1] + ',"T":"bad"}': "ts",
    "{}": "ts",
    make_trade_json(T=...): "ts",
    make_trade_json(T="1704067200100"): "ts",
    make_trade_json(T=1704067200100.0): "ts",
    make_trade_json(T=10**30): "ts",
    make_trade_json(T=True, p="bad"): "ts",
    **{
        make_trade_json(p=p): "price"
        for p in ("abc", "", "NaN", "inf", "1d", "0x1p3", "1e999", True)
    },
    make_trade_json(p=[1]): "price",
    make_trade_json(q=None): "qty",
    **{make_trade_json(m=m): "side" for m in (..., None, "true", 1)},
}

DEPTH_FRAME_CASES = {
    '{"bids":[["99","2"],[98,4.5]],"asks":[["101","-1"]],"lastUpdateId":3}': None,
    '{"bids":[],"asks":[]}': None,
    None: "json",
    '{"bids":[],"asks":[]': "json",
    '[{"bids":[],"asks":[]}]': "json",
    **{
        '{"bids":[["1","1"]],"asks":[]}' + suffix: "json"
        for suffix in INJECTION_SUFFIXES
    },
    '{"bids":5,"asks":[],"bids":[]}': None,
    '{"bids":[]}': "missing_side",
    '{"Bids":[],"asks":[]}': "missing_side",
    '{"bids":null,"asks":[5]}': "missing_side",
    '{"bids":"[]","asks":[]}': "missing_side",
    '{"bids":{},"asks":[]}': "missing_side",
    '{"bids":[["x","2"]],"asks":[["1"]]}': "not_a_pair",
    '{"bids":[["1","2","3"]],"asks":[]}': "not_a_pair",
    '{"bids":[null],"asks":[]}': "not_a_pair",
    '{"bids":["[1,2]"],"asks":[]}': "not_a_pair",
    '{"bids":[{"p":1,"q":2}],"asks":[]}': "not_a_pair",
    '{"bids":[["1",null]],"asks":[]}': "not_a_number",
    '{"bids":[],"asks":[["1","2"],["NaN","2"]]}': "not_a_number",
    '{"bids":[[true,[2]]],"asks":[]}': "not_a_number",
}


def make_frames_df(spark, payloads):
    return make_df(
        spark,
        FRAME_SCHEMA,
        [(seq, "straße ", T0, payload) for seq, payload in enumerate(payloads)],
    )


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(seq, None, payload) for seq, payload in enumerate(payloads)],
    )


def test_trade_frame_validation_reports_first_error(spark):
    validated_df = frames.validate_trade_frames(
        make_frames_df(spark, TRADE_FRAME_CASES)
    )
    assert dict(to_tuples(validated_df.select("value", "reason"))) == TRADE_FRAME_CASES


def test_depth_frame_validation_reports_first_error(spark):
    validated_df = frames.validate_depth_frames(
        make_frames_df(spark, DEPTH_FRAME_CASES)
    )
    assert dict(to_tuples(validated_df.select("value", "reason"))) == DEPTH_FRAME_CASES


def test_normalize_trades_uses_subscribed_symbol_and_taker_side(spark):
    payloads = [
        VALID_TRADE_JSON,
        make_trade_json(m=True, t=1.5, p=0.30000000000000004, s="OTHER"),
    ]
    assert to_tuples(frames.normalize_trades(make_frames_df(spark, payloads))) == [
        (0, "STRASSE ", 7, T0 + 100, 100.0, 1.0, "buy"),
        (1, "STRASSE ", None, T0 + 100, 0.30000000000000004, 1.0, "sell"),
    ]


def test_flatten_depth_orders_bids_first_and_uses_receive_time(spark):
    assert to_tuples(
        frames.flatten_depth(make_frames_df(spark, DEPTH_FRAME_CASES))
    ) == [
        (0, 1, "STRASSE ", T0, 99.0, 2.0, "bid"),
        (0, 2, "STRASSE ", T0, 98.0, 4.5, "bid"),
        (0, 3, "STRASSE ", T0, 101.0, -1.0, "ask"),
    ]


def level(**overrides) -> dict:
    return {
        "symbol": "Ö",
        "ts": T0,
        "price": 2,
        "qty": 1e-5,
        "order_type": "bid",
        **overrides,
    }


def test_trade_messages_require_unquoted_numbers_but_not_side(spark):
    cases = {
        json.dumps(level()): None,
        json.dumps(level(side=5)): None,
        json.dumps([level()]): "json",
        **{json.dumps(level()) + suffix: "json" for suffix in INJECTION_SUFFIXES},
        '{"price":"twice",' + json.dumps(level())[1:]: None,
        json.dumps(level(ts=T0 * 10**3)): None,
        json.dumps(level(symbol=5)): "symbol",
        json.dumps(level(ts=str(T0))): "ts",
        json.dumps(level(ts=T0 * 10**6)): "ts",
        json.dumps(level(price="2")): "price",
        json.dumps(level(qty=None)): "qty",
    }
    validated_df = messages.check_trade_messages(make_messages_df(spark, cases))
    assert to_tuples(validated_df.select("reason", "value")) == [
        (reason, payload if reason else None) for payload, reason in cases.items()
    ]


def test_symbol_must_be_json_string_regardless_of_key_escaping(spark):
    remaining_fields = '"ts":1,"price":1,"qty":1}'
    non_strings = (
        f"5 -0 0.10 1E+3 1e999 -1e999 {'9' * 50} true false [] [1] {{}} null".split()
    )
    cases = {
        **{f'{{"\\u0073ymbol" : {value} ,': None for value in non_strings},
        **{
            f'{{"\\u0073ymbol":"{value}",': value
            for value in [*non_strings, "1INCH", ""]
        },
        '{"symbol":"A","symbol":5,': None,
        '{"symbol":5,"symbol":"A",': "A",
        '{"other":{"symbol":5},"symbol":"\\u00d6\\"",': 'Ö"',
        f'{{"symbol":"{"long" * 99}",': "long" * 99,
    }
    expected = [
        (symbol, "symbol" if symbol is None else None) for symbol in cases.values()
    ]
    trades_df = messages.check_trade_messages(
        make_messages_df(spark, [prefix + remaining_fields for prefix in cases])
    )
    levels_df = messages.check_book_messages(
        make_messages_df(spark, [f"[{prefix}{remaining_fields}]" for prefix in cases])
    )
    for validated_df in (trades_df, levels_df):
        assert to_tuples(validated_df.select("symbol", "reason")) == expected
        assert physical_plan(validated_df).count("from_json(") == 1


def test_validation_has_no_range_checks(spark):
    timestamps = [0, -(2**63), T0 * 10**6, None]
    for schema, side, validate in (
        (TRADE_SCHEMA, "buy", validation.check_trades),
        (LEVEL_SCHEMA, "bid", validation.check_levels),
    ):
        df = make_df(spark, schema, [(1, "", -1.0, 0.0, side, ts) for ts in timestamps])
        assert [row.error for row in validate(df).collect()] == [None, None, None, "ts"]


def test_levels_are_validated_individually_and_preserve_position(spark):
    mixed_payload = json.dumps(
        [level(), None, 5, level(price="n/a"), level(order_type="buy")]
    )
    payloads = [mixed_payload, json.dumps(level()), "[]", "[", None]
    validated_df = messages.check_book_messages(make_messages_df(spark, payloads))
    assert to_tuples(validated_df.select("seq", "position", "reason", "value")) == [
        (0, 1, None, None),
        (0, 2, "json", mixed_payload),
        (0, 3, "json", None),
        (0, 4, "price", None),
        (0, 5, None, None),
        (1, 1, None, None),
        (3, None, "json", "["),
        (4, None, "json", None),
    ]
    assert to_tuples(messages.decode_levels(make_messages_df(spark, payloads))) == [
        (0, 1, "Ö", T0, 2.0, 1e-5, "bid"),
        (0, 5, "Ö", T0, 2.0, 1e-5, "buy"),
        (1, 1, "Ö", T0, 2.0, 1e-5, "bid"),
    ]


def test_book_messages_with_injection_suffixes_are_rejected(spark):
    payloads = [
        json.dumps(message) + suffix
        for message in (level(), [level()])
        for suffix in INJECTION_SUFFIXES
    ]
    validated_df = messages.check_book_messages(make_messages_df(spark, payloads))
    assert to_tuples(validated_df.select("reason", "value")) == [
        ("json", payload) for payload in payloads
    ]


def test_encoded_messages_contain_exactly_the_published_fields(spark):
    trades_df = make_df(spark, TRADE_SCHEMA, [(4, 'Ö"', 0.1 + 0.2, 1e-9, "buy", T0)])
    encoded_df = messages.encode_trades(trades_df)
    assert json.loads(encoded_df.first()["value"]) == {
        "symbol": 'Ö"',
        "ts": T0,
        "price": 0.1 + 0.2,
        "qty": 1e-9,
        "side": "buy",
    }
    assert_same_rows(
        messages.decode_trades(encoded_df).select(*TRADE_SCHEMA.names), trades_df
    )

    levels_df = make_df(
        spark,
        LEVEL_SCHEMA,
        [(1, "Ö", 3.0, 1e-5, "ask", T0), (1, "Ö", 2.0, 1e-5, "bid", T0)],
    )
    (snapshot,) = messages.encode_snapshots(levels_df).collect()
    assert json.loads(snapshot["value"]) == [level(), level(price=3, order_type="ask")]


def test_strict_mode_error_identifies_rejected_row(spark):
    validated_df = frames.validate_trade_frames(
        make_frames_df(spark, [VALID_TRADE_JSON, make_trade_json(p="abc")])
    )
    with pytest.raises(validation.RejectedRowsError, match="row 1 is rejected: price"):
        validation.split(validated_df, "reason", strict=True)
    valid_df, _ = validation.split(
        validated_df.filter(F.col("seq") == 0), "reason", strict=True
    )
    assert valid_df.count() == 1


@pytest.mark.parametrize("decode", [frames.normalize_trades, frames.flatten_depth])
def test_filters_do_not_reparse_frames(spark, decode):
    plan = physical_plan(
        decode(make_frames_df(spark, [VALID_TRADE_JSON])).filter("price > 0")
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan
