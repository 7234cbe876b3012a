"""Test that a day-partitioned table reads and writes only the requested partitions."""

from datetime import date
from pathlib import Path

import pytest

from barwright.plans import history, history_sql
from barwright.schemas import (
    DOUBLE,
    TEXT,
    TIMESTAMP_NTZ,
    TRADE_BAR_SCHEMA,
    build_schema,
)
from barwright.sources.day_table import DayPartitionedTable
from barwright.sources.files import Folder
from barwright.streaming.market import TRADE_FEED, Flow
from tests.support import (
    assert_same_rows,
    crashing_at,
    run_reference_sql,
    make_df,
    minute,
    physical_plan,
)

BAR_SCHEMA = build_schema(window_start=TIMESTAMP_NTZ, symbol=TEXT, total=DOUBLE)
EXISTING_ROWS = [
    (minute(offset), symbol, 1.0) for offset in (-1, 0, 1_439, 1_440) for symbol in "AÖ"
]
UPSERT_ROWS = [(minute(0), "A", None), (minute(5), "B", 2.0), (minute(9_000), "A", 3.0)]
EXPECTED_ROWS = EXISTING_ROWS[:2] + EXISTING_ROWS[3:] + UPSERT_ROWS
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def table(spark, tmp_path) -> DayPartitionedTable:
    table = DayPartitionedTable(spark, str(tmp_path), BAR_SCHEMA)
    assert table.read().isEmpty() and table.upsert(make_df(spark, BAR_SCHEMA, [])) == {}
    table.upsert(make_df(spark, BAR_SCHEMA, EXISTING_ROWS))
    return table


def files(table_dir: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in table_dir.rglob("*.parquet")}


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table, tmp_path
):
    files_before = files(tmp_path)
    snapshot_df = table.read()
    actions = table.upsert(
        make_df(spark, BAR_SCHEMA, UPSERT_ROWS).select(
            "total", "symbol", "window_start"
        )
    )
    assert actions == {"2024-01-01": "rewritten", "2024-01-07": "created"}
    assert files_before.items() <= files(tmp_path).items()
    written_partitions = {
        path.parts[-3] for path in files(tmp_path).keys() - files_before.keys()
    }
    assert written_partitions == {"day=2024-01-01", "day=2024-01-07"}
    assert table.unused_folders() == [f"{tmp_path}/day=2024-01-01/version=000001"]
    assert_same_rows(snapshot_df, EXISTING_ROWS)
    table.upsert(make_df(spark, BAR_SCHEMA, UPSERT_ROWS))
    assert_same_rows(table.read(), EXPECTED_ROWS)


def test_reading_one_day_prunes_other_partitions(table, tmp_path):
    for path in files(tmp_path):
        if "day=2024-01-01" not in path.parts:
            path.write_text("spoilt for the test")
    df = table.read((NEW_YEAR, NEW_YEAR))
    assert "PartitionFilters: [isnotnull(day" in physical_plan(df)
    assert_same_rows(df, EXISTING_ROWS[2:6])


def test_interrupted_upsert_is_atomic_per_partition_and_completes_on_retry(
    spark, table
):
    with pytest.raises(Exception, match="key is null"):
        table.upsert(make_df(spark, BAR_SCHEMA, [*UPSERT_ROWS, (minute(0), None, 1.0)]))
    assert_same_rows(table.read(), EXISTING_ROWS)
    with crashing_at(Folder, "publish", 2):
        table.upsert(make_df(spark, BAR_SCHEMA, UPSERT_ROWS))
    assert_same_rows(table.read(), EXPECTED_ROWS[:-1])
    table.upsert(make_df(spark, BAR_SCHEMA, UPSERT_ROWS))
    assert_same_rows(table.read(), EXPECTED_ROWS)


def test_live_bars_take_precedence_over_history(spark, tmp_path):
    def make_bars(price: float, *minutes: int) -> list[tuple]:
        return [(minute(offset), "A", *[price] * 8) for offset in minutes]

    flow = Flow.in_folder(spark, TRADE_FEED, str(tmp_path))
    flow.history.upsert(make_df(spark, TRADE_BAR_SCHEMA, make_bars(1.0, -1, 0, 1)))
    flow.bars.upsert(make_df(spark, TRADE_BAR_SCHEMA, make_bars(2.0, 1, 1_439, 1_440)))
    assert_same_rows(
        flow.read_bars(), make_bars(1.0, -1, 0) + make_bars(2.0, 1, 1_439, 1_440)
    )
    assert_same_rows(
        flow.read_bars((NEW_YEAR, NEW_YEAR)),
        make_bars(1.0, 0) + make_bars(2.0, 1, 1_439),
    )


def test_backfill_and_read_date_ranges_are_configurable(spark, odd_dir):
    read_range = (date(2023, 12, 31), NEW_YEAR)
    result_df = history.bar_store_by_day(
        spark, odd_dir, (NEW_YEAR, NEW_YEAR), read_range
    )
    backfilled_sql = f"FROM ({history_sql.BAR_STORE_BY_DAY}) WHERE day = '{NEW_YEAR}'"
    assert_same_rows(
        result_df.filter(result_df["day"] == NEW_YEAR),
        run_reference_sql(odd_dir, backfilled_sql),
    )
    other_days_df = result_df.filter(result_df["day"] != NEW_YEAR).select(
        "day", "backfilled", "day_action"
    )
    assert_same_rows(other_days_df.distinct(), [(read_range[0], 0, "untouched")])
