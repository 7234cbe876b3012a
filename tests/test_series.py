"""Test the sliced series operators against sequential per-key reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from barwright.functions import clock, folds
from barwright.operators.series import SLICE_COLUMN, Series
from barwright.operators.sliding import with_lookback_columns, with_rolling_aggregates
from tests.support import assert_same_rows, make_df

SCHEMA = "key string, at long, seq long, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Sorted rows for three keys. Half of the hot key's rows have the same `at` value."""
    rng = random.Random(0)
    keys = ["hot"] * 300 + ["calm"] * 60 + ["lone"]
    return sorted(
        (
            key,
            0 if key == "hot" and seq % 2 else rng.randrange(-3_000, 3_000),
            seq,
            rng.choice([None, -2.0, 0.25, 1.0, 7.5]),
        )
        for seq, key in enumerate(keys)
    )


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


def non_null_values(group: list[tuple]) -> list[float]:
    return [row[3] for row in group if row[3] is not None]


@pytest.fixture(params=["by time", "by range", "undivided"])
def series(request, spark, rows) -> Series:
    if request.param == "by range":
        request.getfixturevalue("small_slices")
    shuffled_df = make_df(spark, SCHEMA, random.Random(1).sample(rows, len(rows)))
    slice_expr = (
        F.lit(0) if request.param == "undivided" else clock.floor_div("at", 100)
    )
    series = Series.balanced(shuffled_df, ["key"], ["at", "seq"], by=slice_expr)
    assert series.divided == (request.param != "undivided")
    return series


def test_running_aggregates(series, rows):
    result = series.running(
        {"sum": folds.total("value")},
        before={"low": folds.least("value")},
        overall={"size": folds.count()},
    )
    expected = [
        (
            *row,
            (
                sum(non_null_values(group[: index + 1]))
                if non_null_values(group[: index + 1])
                else None
            ),
            min(non_null_values(group[:index]), default=None),
            len(group),
        )
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_same_rows(
        result.rows.select("key", "at", "seq", "value", "sum", "low", "size"), expected
    )


def test_lag_and_lead_preserve_nulls(series, rows):
    result = series.previous(old="value").following(next_seq="seq").rows
    expected = [
        (row[2], prev_row and prev_row[3], next_row and next_row[2])
        for group in group_by_key(rows)
        for prev_row, row, next_row in zip([None, *group], group, [*group[1:], None])
    ]
    assert_same_rows(result.select("seq", "old", "next_seq"), expected)


def test_decayed_sums(series, rows):
    result = series.decayed({"smooth": (F.coalesce("value", F.lit(0.0)), 0.9)}).rows
    expected = [
        (row[2], decayed_sum)
        for group in group_by_key(rows)
        for row, decayed_sum in zip(
            group,
            accumulate((row[3] or 0.0 for row in group), lambda acc, x: 0.9 * acc + x),
        )
    ]
    assert_same_rows(result.select("seq", "smooth"), expected)


def test_skewed_position_is_split_across_slices(spark, rows, small_slices):
    series = Series.balanced(
        make_df(spark, SCHEMA, rows), ["key"], ["at", "seq"], by=F.col("at")
    )
    assert (
        series.sliced.groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )


def test_row_numbers_with_arbitrary_sequence_gaps(spark):
    seqs = [-(2**62), -5, 0, 1, 2**40, 2**63 - 1]
    series = Series.by_number(
        make_df(spark, "seq long", [(n,) for n in seqs]), [], "seq"
    )
    assert_same_rows(series.numbered("place").rows, zip(seqs, range(1, 7)))


def reference_rolling_sums(rows: list[tuple], span: int) -> list[tuple]:
    return [
        (row[2], sum(values) if values else None)
        for group in group_by_key(rows)
        for row in group
        for values in [
            non_null_values([other for other in group if 0 <= row[1] - other[1] < span])
        ]
    ]


@pytest.mark.parametrize("span", [1, 250])
def test_rolling_aggregates(spark, rows, span):
    aggregates = {"sum": folds.total("value")}
    result = with_rolling_aggregates(
        make_df(spark, SCHEMA, rows), ["key"], "at", span, aggregates
    )
    assert_same_rows(result.select("seq", "sum"), reference_rolling_sums(rows, span))


def test_lookback_across_blocks(spark, rows):
    def rolling_sum(window):
        return {"sum": F.sum("value").over(window.rangeBetween(-99, 0))}

    result = with_lookback_columns(
        make_df(spark, SCHEMA, rows), ["key"], "at", 99, rolling_sum
    )
    assert_same_rows(result.select("seq", "sum"), reference_rolling_sums(rows, 100))
