"""Helpers for building small inputs and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from datetime import datetime, timedelta

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.sources.dataset import TABLE_SCHEMAS
from barwright.streaming.job import StreamingJob, run

# 2024-01-01 00:00:00 UTC.
T0 = 1_704_067_200_000


def minute(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=offset)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view over each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    return database(data_dir).sql(sql).to_arrow_table()


def lookup(data_dir: str, sql: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, sql).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, float | None)]
    approx_key = [
        (
            (2, 0)
            if value is None
            else (1, 0) if math.isnan(value) else (0, float(f"{value:.7g}"))
        )
        for value in row
        if isinstance(value, float | None)
    ]
    return exact_key, approx_key


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return actual == wanted and type(actual) is type(wanted)


def assert_same_rows(actual, wanted) -> None:
    """Assert rows match, ignoring order. Doubles may differ by rounding; null does not equal NaN."""
    if isinstance(actual, DataFrame) and isinstance(wanted, pa.Table):
        assert actual.columns == wanted.column_names
    actual, wanted = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, wanted)
    )
    for row, expected in zip(actual, wanted):
        assert len(row) == len(expected) and all(
            map(_values_match, row, expected)
        ), f"{row} is not {expected}"
    assert len(actual) == len(wanted)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def trade_message(seq: int | None, seconds: float = 0, **fields) -> tuple:
    """Build a synthetic message for a one-unit trade of symbol `A`, `seconds` after `T0`."""
    trade = {
        "symbol": "A",
        "ts": T0 + int(1_000 * seconds),
        "price": 1,
        "qty": 1,
        **fields,
    }
    return seq, "A", json.dumps(trade)


def crash_after_writing(job: StreamingJob) -> None:
    """Fail a micro-batch after the write but before Spark commits it, so it replays on restart."""

    def write_then_fail(batch_df: DataFrame, batch_id: str) -> None:
        job.write(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        run(replace(job, write=write_then_fail))


@contextmanager
def crashing_at(owner: type, method: str, call: int) -> Iterator[None]:
    """Raise in place of the given call (1-based) to `method`, and expect the block to fail."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(method)
        if len(calls) == call:
            raise RuntimeError("power cut")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
