"""Tests that sketch-based queries stay within their documented error bounds."""

import pandas as pd
from pyspark.sql import functions as F

from barwright.operators.book import estimate_distinct_prices
from barwright.operators.trades import compute_trade_size_quantiles
from barwright.plans import book, feeds, inputs_sql, trades
from tests.support import T0, assert_same_rows, run_reference_sql, lookup, to_pandas


def assert_quantiles(
    actual: pd.DataFrame, reference: pd.DataFrame, group_cols: list, **quantiles: float
) -> None:
    groups = dict(list(reference.groupby(group_cols).value))
    assert len(actual) == len(groups)
    for row in actual.to_dict("records"):
        values = groups[tuple(row[column] for column in group_cols)]
        assert (row["size"], row["greatest"]) == (len(values), values.max())
        for column, quantile in quantiles.items():
            assert (values == row[column]).any()
            assert (values < row[column]).mean() <= quantile + 0.002
            assert (values <= row[column]).mean() >= quantile - 0.002


def test_trade_size_quantiles(spark, data_dir):
    actual_df = trades.trade_size_quantiles(spark, data_dir)
    select_list = (
        f"symbol, {inputs_sql.DATE_OF_TS} AS session_date, price * qty AS value"
    )
    assert_quantiles(
        to_pandas(actual_df).rename(columns={"trades": "size", "max_size": "greatest"}),
        lookup(data_dir, f"SELECT {select_list} FROM {inputs_sql.POSITIVE_TRADES}"),
        ["symbol", "session_date"],
        p50=0.5,
        p90=0.9,
        p99=0.99,
    )


def test_latency_quantiles(spark, data_dir):
    actual = to_pandas(feeds.feed_latency_quantiles(spark, data_dir))
    latencies = lookup(
        data_dir,
        f"""SELECT date_trunc('minute', epoch_ms(recv_ts)) AS window_start, recv_ts - ts AS value
            FROM {inputs_sql.VALIDATED_TRADE_FRAMES} WHERE ts IS NOT NULL""",
    )
    renamed = actual.rename(columns={"frames": "size", "max_ms": "greatest"})
    assert_quantiles(
        renamed, latencies, ["window_start"], p50_ms=0.5, p95_ms=0.95, p99_ms=0.99
    )
    slow_counts = (latencies.value > 5_000).groupby(latencies.window_start).sum()
    assert actual.set_index("window_start").over_5s.sort_index().equals(slow_counts)


def test_distinct_price_count_is_exact_at_low_cardinality(spark, data_dir):
    reference_sql = f"""
        SELECT minutes, time_bucket(to_minutes(minutes), epoch_ms(ts)) AS window_start, symbol,
               count(*) AS levels, count(DISTINCT price) AS distinct_prices
        FROM (SELECT *, unnest([1, 60, 1440]) AS minutes FROM {inputs_sql.RESTING_LEVELS})
        GROUP BY 1, 2, 3"""
    assert_same_rows(
        book.distinct_quoted_prices(spark, data_dir),
        run_reference_sql(data_dir, reference_sql),
    )


def make_single_symbol_events(spark, num_rows: int):
    """Build events for one symbol over two minutes, with prices from 1 to `num_rows`."""
    return spark.range(num_rows, numPartitions=5).select(
        F.col("id").alias("seq"),
        F.lit("A").alias("symbol"),
        (F.col("id") + 1.0).alias("price"),
        F.lit(1.0).alias("qty"),
        F.lit("bid").alias("order_type"),
        (T0 + F.col("id") % 120_000).alias("ts"),
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    levels_df = make_single_symbol_events(spark, 240_000)
    baseline_df = estimate_distinct_prices(levels_df)
    estimates = to_pandas(baseline_df)
    assert (estimates.distinct_prices / estimates.levels).between(0.95, 1.05).all()
    with_duplicates_df = estimate_distinct_prices(
        levels_df.union(levels_df.repartition(3))
    )
    assert_same_rows(with_duplicates_df.drop("levels"), baseline_df.drop("levels"))


def test_quantiles_are_accurate_for_large_group_across_partitions(spark):
    row = compute_trade_size_quantiles(
        make_single_symbol_events(spark, 300_000)
    ).first()
    for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        assert abs(row[column] / 300_000 - quantile) <= 0.002
