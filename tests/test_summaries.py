"""Test that per-symbol summary joins return the same rows with and without a broadcast."""

import pytest
from pyspark.sql import functions as F

from barwright.operators.summaries import MAX_BROADCAST_BYTES_KEY, SymbolSummary
from barwright.plans import models
from tests.support import assert_same_rows, make_df, physical_plan, to_tuples

ROWS = [("HOT", day) for day in range(40)] * 2 + [("Ö", 0), ("UNKNOWN", 0)]
SUMMARY_ROWS = [("HOT", 1.5), ("Ö", None), ("UNUSED", 3.0)]


def join_summary(spark, how: str):
    summary = SymbolSummary(make_df(spark, "symbol string, value double", SUMMARY_ROWS))
    return summary.add_to(
        make_df(spark, "symbol string, day int", ROWS), F.col("day"), how
    )


def reference_join(how: str) -> list[tuple]:
    values = dict(SUMMARY_ROWS)
    return [(s, day, values.get(s)) for s, day in ROWS if how == "left" or s in values]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_small_summary_is_broadcast(spark, how):
    joined_df = join_summary(spark, how)
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, reference_join(how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_summary_uses_shuffle_join(spark, small_slices, how):
    joined_df = join_summary(spark, how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, reference_join(how))


def test_model_results_are_independent_of_join_strategy(spark, odd_dir, small_slices):
    queries = (models.garch_volatility, models.market_anomaly_scores)
    shuffle_results = [to_tuples(query(spark, odd_dir)) for query in queries]
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)
    for query, expected in zip(queries, shuffle_results):
        assert expected
        assert_same_rows(query(spark, odd_dir), expected)
