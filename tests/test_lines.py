"""Tests that text lines keep their arrival order regardless of file splits. Frames are synthetic."""

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pytest

from barwright.cli import main
from barwright.schemas import MESSAGE_SCHEMA
from barwright.sources.capture import backfill_from_capture, read_capture
from barwright.sources.lines import numbered_lines
from barwright.sources.raw_frames import stream_text_frames, stream_topic_frames
from barwright.sources.topics import FolderTopic
from barwright.streaming.job import run
from barwright.streaming.market import TRADE_FEED, Flow
from tests.support import T0, assert_same_rows, make_df, to_tuples

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_splits(spark) -> Iterator[None]:
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "1000")
    yield
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)


def frames(prices, ts: int = T0) -> list[str]:
    """Build trade frames with the same timestamp, so only their position determines their order."""
    return [f'{{"T":{ts},"p":"{price}","q":"1","m":true}}' for price in prices]


def write(path, lines: list[str], newline: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + newline for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def test_line_numbers_are_consecutive_across_files_per_symbol(
    spark, tmp_path, small_splits
):
    lines = [str(i) * (i % 7) for i in range(900)] + ["ö" * 3_000, "", "end"]
    write(tmp_path / "symbol=öre" / "part-2.txt", lines[:500], "\r\n")
    write(tmp_path / "symbol=öre" / "part-9.txt", [])
    write(tmp_path / "symbol=öre" / "part-10.txt.gz", lines[500:600])
    write(tmp_path / "symbol=öre" / "part-11.txt", lines[600:])
    write(tmp_path / "symbol=007" / "only.txt", ["", "x"])
    capture_df = read_capture(spark, str(tmp_path))
    assert capture_df.rdd.getNumPartitions() >= 8
    with numbered_lines(capture_df, "symbol") as numbered_df:
        expected = [
            ("ÖRE", line, line_number) for line_number, line in enumerate(lines, 1)
        ]
        assert_same_rows(numbered_df, [*expected, ("007", "", 1), ("007", "x", 2)])


def test_backfill_quarantines_bad_lines_and_is_idempotent(
    spark, tmp_path, small_splits
):
    out_of_range_frames = frames([5], T0 * 10**6)
    write(
        tmp_path / "in" / "symbol=a" / "1.txt",
        ["ping", *frames(range(1, 201)), "", *out_of_range_frames],
    )
    flow = Flow.in_folder(spark, TRADE_FEED, str(tmp_path))
    main(["backfill-capture", f"--root={tmp_path}", f"--capture={tmp_path}/in"])
    bars_df = backfill_from_capture(
        read_capture(spark, f"{tmp_path}/in"), flow.bars, flow.bad_lines
    )
    open_close_df = bars_df.select(
        "open_line", "open_price", "close_line", "close_price", "total_qty"
    )
    assert to_tuples(open_close_df) == [(2, 1, 201, 200, 200)]
    assert_same_rows(flow.bars.read(), bars_df.drop("open_line", "close_line"))
    expected_bad_lines = [
        ("A", 1, "ping", "json"),
        ("A", 202, "", "json"),
        ("A", 203, *out_of_range_frames, "ts"),
    ]
    assert_same_rows(flow.bad_lines.read(), expected_bad_lines)


def test_backfill_resolves_hashed_long_symbol_in_bars_and_bad_lines(spark, tmp_path):
    symbol = "Ö/\n" * 2_000
    digest = hashlib.sha256(symbol.encode()).hexdigest()
    write(
        tmp_path / "in" / f"symbol=sha256-{digest}" / "1.txt", ["ping", *frames([3, 4])]
    )
    write(tmp_path / "in" / "symbol=a" / "1.txt", frames([5]))
    write(
        tmp_path / "in" / "_symbols" / "1.txt",
        [quote(symbol.lower()), quote(symbol), "a"],
    )
    main(["backfill-capture", f"--root={tmp_path}", f"--capture={tmp_path}/in"])
    flow = Flow.in_folder(spark, TRADE_FEED, str(tmp_path))
    open_close_df = flow.bars.read().select("symbol", "open_price", "close_price")
    assert_same_rows(open_close_df, [(symbol, 3.0, 4.0), ("A", 5.0, 5.0)])
    assert_same_rows(flow.bad_lines.read(), [(symbol, 1, "ping", "json")])


@pytest.mark.parametrize("source", ["files", "topic"])
def test_streaming_ingest_publishes_raw_frames_in_arrival_order(
    spark, tmp_path, small_splits, source
):
    lines = frames(range(1, 301))
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    if source == "files":
        write(tmp_path / "raw" / "9.txt", lines[:200])
        write(tmp_path / "raw" / "10.txt", lines[200:])
    else:
        messages = [(3 * i, "a", line) for i, line in enumerate(lines)]
        raw_topic.publish(make_df(spark, MESSAGE_SCHEMA, reversed(messages)))
    stream = (
        stream_text_frames(spark, raw_topic.path, "a")
        if source == "files"
        else stream_topic_frames(raw_topic)
    )
    flow = Flow.in_folder(spark, TRADE_FEED, str(tmp_path))
    run(flow.ingest_job(stream))
    published_df = (
        TRADE_FEED.bar_kind.check(flow.topic.read())
        .dropDuplicates(["seq"])
        .orderBy("seq")
    )
    assert [row.price for row in published_df.collect()] == list(range(1, 301))
