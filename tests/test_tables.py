import math
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barwright import session
from barwright.plans import bars_sql
from barwright.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from barwright.sources import jdbc, keyed_table
from barwright.sources.append_table import AppendTable
from barwright.sources.dataset import Dataset
from barwright.sources.files import Folder
from barwright.sources.jdbc import Database, JdbcTable
from barwright.sources.keyed_table import KeyedTable
from barwright.sources.replay import Replay
from barwright.streaming.job import run
from barwright.streaming.market import BOOK_FEED, TRADE_FEED, Flow
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    minute,
    physical_plan,
    to_tuples,
)

BAR_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ, symbol=TEXT, high=DOUBLE, low=DOUBLE
)
EXISTING_ROWS = [
    (minute(0), "A", 2.0, 1.0),
    (minute(0), "Ö", 4.0, None),
    (minute(90), "A", 6.0, 5.0),
]
UPSERT_ROWS = [(minute(0), "A", None, 0.5), (minute(91), "A", 8.0, 7.0)]


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "bars"), BAR_SCHEMA, BAR_KEY)


@pytest.fixture
def derby(spark, tmp_path) -> Database:
    """Return an embedded, in-memory Derby database. Derby ships with Spark."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(url, "org.apache.derby.jdbc.EmbeddedDriver", connections=3)


@pytest.fixture
def in_database(spark, derby) -> JdbcTable:
    return JdbcTable(spark, derby, "bars", BAR_SCHEMA, BAR_KEY)


@pytest.fixture(params=["keyed", "in_database"])
def target(request):
    table = request.getfixturevalue(request.param)
    table.create()
    return table


def make_failing_df(spark):
    return make_df(spark, BAR_SCHEMA, UPSERT_ROWS).withColumn(
        "high", F.raise_error("disk full").cast("double")
    )


def test_upsert_replaces_whole_rows_by_column_name_and_is_idempotent(spark, target):
    assert target.read().collect() == []
    target.upsert(make_df(spark, BAR_SCHEMA, EXISTING_ROWS))
    target.create()
    for _ in range(2):
        target.upsert(
            make_df(spark, BAR_SCHEMA, UPSERT_ROWS).select(
                "low", "high", "symbol", "window_start"
            )
        )
        assert_same_rows(target.read(), EXISTING_ROWS[1:] + UPSERT_ROWS)
    assert target.read().dtypes == make_df(spark, BAR_SCHEMA, []).dtypes


def test_failed_upsert_leaves_table_unchanged(spark, target):
    target.upsert(make_df(spark, BAR_SCHEMA, EXISTING_ROWS))
    with pytest.raises(Exception, match="disk full"):
        target.upsert(make_failing_df(spark))
    assert_same_rows(target.read(), EXISTING_ROWS)


def test_jdbc_table_deduplicates_staged_rows_and_partitions_reads(spark, in_database):
    in_database.create()
    in_database.upsert(make_df(spark, BAR_SCHEMA, EXISTING_ROWS + EXISTING_ROWS))
    assert "numPartitions=3" in physical_plan(in_database.read())
    assert_same_rows(in_database.read(), EXISTING_ROWS)


def test_backfill_uses_multiple_transactions_and_can_be_retried(
    spark, derby, monkeypatch
):
    schema = build_schema(number=LONG, state=TEXT)
    table = JdbcTable(
        spark, replace(derby, transaction_rows=100), "backfill", schema, ["number"]
    )
    old_df, new_df = (
        spark.range(size).selectExpr("id AS number", f"'{state}' AS state")
        for size, state in ((300, "old"), (500, "new"))
    )
    table.create()
    table.upsert(old_df)
    original_transaction = jdbc._transaction
    applied = []

    def fail_on_third_delete(connection, *statements):
        if statements[0].startswith("DELETE"):
            if len(applied) == 2:
                raise OSError("connection lost")
            applied.append(statements)
        original_transaction(connection, *statements)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(jdbc, "_transaction", fail_on_third_delete)
        table.upsert(new_df)
    partial_result = dict(table.read().collect())
    assert (
        set(partial_result) >= set(range(300))
        and 150 < list(partial_result.values()).count("new") < 250
    )
    table.upsert(new_df)
    assert sorted(table.read().collect()) == new_df.collect()


@pytest.mark.parametrize(
    ("feed", "recording", "sql"),
    [
        (TRADE_FEED, "trade_messages", bars_sql.TRADE_BARS_STREAM),
        (BOOK_FEED, "book_messages", bars_sql.BOOK_BARS_STREAM),
    ],
    ids=["trades", "book"],
)
def test_bar_job_creates_and_updates_jdbc_table(
    spark, sample_dir, tmp_path, derby, feed, recording, sql
):
    table = JdbcTable(spark, derby, feed.table_name, feed.bar_schema, BAR_KEY)
    flow = replace(Flow.in_folder(spark, feed, str(tmp_path)), bars=table)
    replay = Replay(Dataset(spark, sample_dir).read(recording), flow.topic.path)
    for _ in replay.deliveries():
        run(flow.bar_job())
    assert_same_rows(table.read(), run_reference_sql(sample_dir, sql))


def test_postgres_settings_are_read_from_environment():
    # Dummy credentials for this test only.
    settings = {
        "HOST": "db",
        "PORT": "5433",
        "DB": "market",
        "USER": "me",
        "PASSWORD": "not-real",
    }
    database = Database.postgres(
        {f"POSTGRES_{name}": value for name, value in settings.items()}
    )
    assert database.url.startswith("jdbc:postgresql://db:5433/market")
    assert database.spark_options["password"] == "not-real"
    assert "not-real" not in repr(database)


def test_failed_overwrite_leaves_previous_version_readable(spark, keyed):
    keyed.replace(make_df(spark, BAR_SCHEMA, EXISTING_ROWS))
    with pytest.raises(Exception, match="disk full"):
        keyed.replace(make_failing_df(spark))
    assert_same_rows(keyed.read(), EXISTING_ROWS)


def test_upsert_rejects_null_keys(spark, keyed):
    with pytest.raises(Exception, match="key column symbol is null"):
        keyed.upsert(make_df(spark, BAR_SCHEMA, [(minute(0), None, 1.0, 1.0)]))


def test_compaction_preserves_row_actions_and_earlier_versions(spark, keyed):
    keyed.replace(
        make_df(spark, BAR_SCHEMA, [*EXISTING_ROWS, (minute(5), "N", math.nan, 0.0)])
    )
    keyed.upsert(make_df(spark, BAR_SCHEMA, UPSERT_ROWS))
    keyed.compact()
    assert_same_rows(
        keyed.read_with_actions(since=1),
        [
            (*UPSERT_ROWS[0], "updated"),
            (*UPSERT_ROWS[1], "inserted"),
            (*EXISTING_ROWS[1], "kept"),
            (*EXISTING_ROWS[2], "kept"),
            (minute(5), "N", math.nan, 0.0, "kept"),
        ],
    )
    assert keyed.read(version=1).count() == 4
    assert len(keyed.unused_folders()) == 2


def test_auto_compaction_merges_writes_and_preserves_deletes(
    spark, tmp_path, keyed, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_WIDTH", 2)
    keyed.replace(make_df(spark, BAR_SCHEMA, EXISTING_ROWS))
    keyed.upsert(
        make_df(spark, BAR_SCHEMA, []),
        deletes=make_df(spark, BAR_SCHEMA, EXISTING_ROWS[:2]),
        batch="first",
    )
    for step in range(4):
        keyed.upsert(
            make_df(spark, BAR_SCHEMA, [(minute(step % 2), "B", float(step), 0.0)])
        )

    reopened = KeyedTable(spark, str(tmp_path / "bars"), BAR_SCHEMA, BAR_KEY)
    assert (reopened.version, reopened.has_applied("first")) == (6, True)
    assert_same_rows(
        reopened.read(),
        [EXISTING_ROWS[2], (minute(0), "B", 2.0, 0.0), (minute(1), "B", 3.0, 0.0)],
    )
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 3


def test_private_table_removes_only_its_own_stale_directories(spark, tmp_path, keyed):
    keyed.replace(make_df(spark, BAR_SCHEMA, EXISTING_ROWS))
    private_table = KeyedTable(
        spark, str(tmp_path / "bars"), BAR_SCHEMA, BAR_KEY, private=True
    )
    for _ in range(4):
        private_table.replace(make_df(spark, BAR_SCHEMA, UPSERT_ROWS))
    assert len(list((tmp_path / "bars" / "data").iterdir())) == 3
    assert_same_rows(private_table.read(version=1), EXISTING_ROWS)
    assert_same_rows(private_table.read(), UPSERT_ROWS)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_append_is_idempotent_per_batch_id(spark, tmp_path, partition_by):
    schema = build_schema(seq=LONG, day=DATE)
    rows = [(1, date(2024, 1, 1)), (2, date(2024, 1, 2))]
    table = AppendTable(spark, str(tmp_path), schema, partition_by)
    assert table.read().collect() == []
    for batch_id in ("a-0", "a-0", "a-1"):
        table.append(make_df(spark, schema, rows), batch_id)
    assert_same_rows(table.read(), rows * 2)
    assert spark.read.parquet(str(tmp_path)).count() == 4
    expected_dirs = (
        ["day=2024-01-01", "day=2024-01-02"]
        if partition_by
        else ["batch=a-0", "batch=a-1"]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == expected_dirs


def test_existing_file_is_never_overwritten_or_deleted(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("note.json", {"symbol": "Ö"})
    with pytest.raises(FileExistsError):
        folder.write_json("note.json", {})
    folder.discard("note.json")
    assert folder.read_json("note.json") == {"symbol": "Ö"}


def test_replay_delivers_in_seq_order_without_splitting_snapshots(spark, tmp_path):
    source_df = make_df(spark, "seq long", [(seq,) for seq in (9, -3, 4, 4, 0, 4)])
    delivered = [
        sorted(
            seq for (seq,) in to_tuples(spark.read.parquet(str(tmp_path)).select("seq"))
        )
        for _ in Replay(source_df, str(tmp_path), parts=3).deliveries()
    ]
    assert delivered == [[-3, 0], [-3, 0, 4, 4, 4], [-3, 0, 4, 4, 4, 9]]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    first, second = (session.new_scratch_path(spark, "job") for _ in range(2))
    assert first.startswith(checkpoint_dir) and first != second


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
