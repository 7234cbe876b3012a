"""Tests that the binned range join matches a brute-force comparison against every interval."""

import random

import pytest

from barwright.operators.intervals import find_min_covering_value
from barwright.schemas import LONG, build_schema
from tests.support import assert_same_rows, make_df

POINT = build_schema(position=LONG)
INTERVAL = build_schema(start=LONG, end=LONG, value=LONG)


@pytest.mark.parametrize("longest", [1, 7, 64])
def test_returns_min_value_of_covering_intervals(spark, longest):
    rng = random.Random(longest)
    positions = range(-200, 200)
    starts = [rng.randrange(-150, 100) for _ in range(40)]
    intervals = [
        (start, start + rng.randint(0, longest), rng.randrange(99)) for start in starts
    ]
    intervals += [(0, longest, -1), (5, 2, -2)]
    covering_values = {
        pos: [value for start, end, value in intervals if start <= pos < end]
        for pos in positions
    }
    points_df = make_df(spark, POINT, [(pos,) for pos in positions])
    actual_df = find_min_covering_value(
        points_df, make_df(spark, INTERVAL, intervals), longest
    )
    assert_same_rows(
        actual_df,
        [(pos, min(values)) for pos, values in covering_values.items() if values],
    )


def test_returns_no_rows_without_intervals(spark):
    assert find_min_covering_value(
        make_df(spark, POINT, [(1,)]), make_df(spark, INTERVAL, []), 0
    ).isEmpty()
