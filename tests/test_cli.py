import pytest
from pyspark.errors import AnalysisException

from barwright.cli import main
from barwright.plans import bars_sql, feeds_sql
from barwright.plans.catalog import discover_plans
from barwright.schemas import BAR_KEY, BOOK_BAR_SCHEMA
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming.market import Market
from tests.support import assert_same_rows, run_reference_sql


def feeds(data_dir: str) -> list[str]:
    return [
        f"--{feed}-frames={data_dir}/{feed}_frames.parquet"
        for feed in ("trade", "depth")
    ]


def test_list_prints_every_query_with_its_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == list(discover_plans())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_output_and_fails_if_path_exists(spark, odd_dir, tmp_path):
    args = ["query", "book_bars_1min", "--data", odd_dir, "--output", f"{tmp_path}/out"]
    main(args)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df, run_reference_sql(odd_dir, bars_sql.BOOK_BARS_1MIN))
    with pytest.raises(Exception, match="already exists"):
        main(args)


def test_individual_jobs_and_market_command_share_checkpoints(spark, odd_dir, tmp_path):
    root_arg = f"--root={tmp_path}/market"
    feed_args = [*feeds(odd_dir), "--symbols", "hot", "öre"]
    main(["ingest", root_arg, *feed_args])
    main(["trade-bars", root_arg])
    main(["compact", root_arg])
    main(["market", root_arg, *feed_args])

    market = Market.in_folder(spark, f"{tmp_path}/market")
    symbol_filter_sql = "(SELECT * FROM ({}) WHERE symbol IN ('HOT', 'ÖRE'))"
    trade_bars_sql = bars_sql.trade_bars(
        symbol_filter_sql.format(feeds_sql.NORMALIZED_TRADES)
    )
    book_bars_sql = bars_sql.book_bars(
        symbol_filter_sql.format(feeds_sql.FLATTENED_DEPTH)
    )
    assert_same_rows(
        market.trades.bars.read(), run_reference_sql(odd_dir, trade_bars_sql)
    )
    assert_same_rows(market.book.bars.read(), run_reference_sql(odd_dir, book_bars_sql))

    predictor_arg = "--predictor=barwright.models.predictors:SeasonalNaive"
    main(
        [
            "forecast",
            root_arg,
            predictor_arg,
            "--lookback=3",
            "--horizon=2",
            f"--output={tmp_path}/forecast",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/forecast").count() == 4
    main(
        [
            "forecast",
            root_arg,
            f"--model={odd_dir}",
            "--lookback=3",
            f"--output={tmp_path}/tokens",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/tokens").count() == 120

    main(["ledger", root_arg, f"--output={tmp_path}/ledger"])
    message_counts = dict(
        spark.read.parquet(f"{tmp_path}/ledger").select("topic", "messages").collect()
    )
    assert message_counts == {
        flow.feed.topic_name: flow.topic.read().count() for flow in market.flows
    }


def test_bar_job_accepts_custom_source_target_and_checkpoint_paths(
    spark, odd_dir, tmp_path
):
    source = f"{odd_dir}/book_messages.parquet"
    target = f"{tmp_path}/elsewhere"
    path_args = [
        f"--source={source}",
        f"--target={target}",
        f"--progress={tmp_path}/position",
    ]
    for _ in range(2):
        main(["book-bars", f"--root={tmp_path}/market", *path_args])

    table = KeyedTable(spark, target, BOOK_BAR_SCHEMA, BAR_KEY)
    assert table.version == 1 and (tmp_path / "position").is_dir()
    assert_same_rows(
        table.read(), run_reference_sql(odd_dir, bars_sql.BOOK_BARS_STREAM)
    )
    assert (
        Market.in_folder(spark, f"{tmp_path}/market")
        .book.undecodable("bars")
        .read()
        .count()
        > 0
    )


def test_backfill_rebuilds_selected_days_from_archive(spark, odd_dir, tmp_path):
    root_arg = f"--root={tmp_path}"
    market = Market.in_folder(spark, str(tmp_path))
    main(["ingest", root_arg, *feeds(odd_dir)])
    main(["archive", root_arg])
    trade_bars_sql = bars_sql.trade_bars(f"({feeds_sql.NORMALIZED_TRADES})")

    main(["backfill", root_arg, "--days", "2024-01-01", "2024-01-31"])
    january_sql = f"FROM ({trade_bars_sql}) WHERE window_start >= '2024-01-01'"
    assert_same_rows(market.trades.bars.read(), run_reference_sql(odd_dir, january_sql))
    assert (
        0
        < market.trades.bars.read().count()
        < run_reference_sql(odd_dir, trade_bars_sql).num_rows
    )

    main(["backfill", root_arg])
    book_bars_sql = bars_sql.book_bars(f"({feeds_sql.FLATTENED_DEPTH})")
    assert_same_rows(
        market.trades.bars.read(), run_reference_sql(odd_dir, trade_bars_sql)
    )
    assert_same_rows(market.book.bars.read(), run_reference_sql(odd_dir, book_bars_sql))

    main(["store-days", root_arg, "--days", "2024-01-01", "2024-01-01"])
    assert_same_rows(
        market.trades.history.read(), run_reference_sql(odd_dir, january_sql)
    )
    main(["backfill", root_arg, "--history", "--days", "2023-12-31", "2023-12-31"])
    assert_same_rows(
        market.trades.history.read(), run_reference_sql(odd_dir, trade_bars_sql)
    )
    with pytest.raises(ValueError, match="divide a day"):
        main(
            [
                "backfill",
                root_arg,
                "--bar-seconds=7",
                "--days",
                "2024-01-01",
                "2024-01-01",
            ]
        )


def test_missing_source_path_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(
            ["trade-bars", f"--root={tmp_path}/market", f"--source={tmp_path}/missing"]
        )
    assert not (tmp_path / "missing").exists()
