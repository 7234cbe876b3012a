"""Primary-key tables in a relational database, accessed over JDBC."""

import math
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ

# SQLSTATE codes for a missing table in PostgreSQL, Derby and the X/Open standard.
_NO_SUCH_TABLE = ("42P01", "42X05", "42S02")
_SQL_TYPES = {
    TIMESTAMP_NTZ: "TIMESTAMP",
    DATE: "DATE",
    DOUBLE: "DOUBLE PRECISION",
    LONG: "BIGINT",
    INT: "INTEGER",
}
# Number of hash buckets. Staged rows are bucketed by key so they can be applied in even chunks.
_LOTS = 2**30


@dataclass(frozen=True)
class Database:
    """Database connection settings, with limits on concurrent connections and transaction size."""

    url: str
    jdbc_class: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str = "VARCHAR(1024)"
    transaction_rows: int = 1_000_000

    @classmethod
    def postgres(cls, environment: Mapping[str, str] = os.environ) -> "Database":
        """Build from `POSTGRES_HOST`, `_PORT` (default 5432), `_DB`, `_USER` and `_PASSWORD`."""
        address = (
            f"{environment['POSTGRES_HOST']}:{environment.get('POSTGRES_PORT', '5432')}"
        )
        return cls(
            f"jdbc:postgresql://{address}/{environment['POSTGRES_DB']}?reWriteBatchedInserts=true",
            "org.postgresql.Driver",
            {
                "user": environment["POSTGRES_USER"],
                "password": environment["POSTGRES_PASSWORD"],
            },
            text_type="TEXT",
        )

    @property
    def spark_options(self) -> dict[str, str]:
        """Options for Spark's JDBC reader and writer."""
        return {
            **self.credentials,
            "driver": self.jdbc_class,
            "preferTimestampNTZ": "true",
        }

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Open a JDBC connection for statements that Spark's reader and writer cannot execute."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        # The context class loader also sees jars added with --jars or --packages.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        connection = (
            loader.loadClass(self.jdbc_class)
            .newInstance()
            .connect(self.url, properties)
        )
        try:
            yield connection
        finally:
            connection.close()


def _transaction(connection, *statements: str) -> None:
    connection.setAutoCommit(False)
    try:
        for sql in statements:
            statement = connection.createStatement()
            statement.execute(sql)
            statement.close()
    except Py4JJavaError:
        connection.rollback()
        raise
    connection.commit()


def _count_rows(connection, table: str) -> int:
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
        result.next()
        return result.getLong(1)


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


class JdbcTable:
    """A database table with a primary key, written and read by the executors in parallel.

    Spark's JDBC writer only supports inserts, so each upsert loads its own staging table and
    merges it in transactions of about `transaction_rows` rows. This keeps a backfill from filling
    the transaction log. Smaller batches commit atomically, and an existing key is never missing
    for readers. An interrupted upsert can be completed by rerunning it.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: Sequence[str],
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.key = list(key)

    def create(self) -> None:
        """Create the table and its primary key if missing, preserving any existing rows."""
        with self.database.connect(self.spark) as connection:
            try:
                _transaction(connection, f"SELECT 1 FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _NO_SUCH_TABLE:
                    raise
                schema_ddl = (
                    f"{self._columns()}, PRIMARY KEY ({_quote_identifiers(self.key)})"
                )
                _transaction(connection, f"CREATE TABLE {self.name} ({schema_ddl})")

    def upsert(self, rows: DataFrame) -> None:
        """Upsert whole rows, matching columns by name. Keys must be unique within `rows`."""
        staging_table = f"{self.name}_in_{uuid.uuid4().hex[:12]}"
        bucket = (
            F.pmod(F.xxhash64(*self.key), F.lit(_LOTS)).cast("int").alias("staged_lot")
        )
        staged_df = rows.select(*self.schema.names, bucket).repartition(
            self.database.connections
        )
        with self.database.connect(self.spark) as connection:
            schema_ddl = f'{self._columns()}, "staged_lot" INTEGER'
            _transaction(connection, f"CREATE TABLE {staging_table} ({schema_ddl})")
            try:
                staged_df.write.jdbc(
                    self.database.url,
                    staging_table,
                    "append",
                    self.database.spark_options,
                )
                self._apply(connection, staging_table)
            finally:
                _transaction(connection, f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read all rows, in parallel time ranges if the first key column is a timestamp."""
        df = self.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=self._time_ranges(),
            properties={**self.database.spark_options, "fetchsize": "10000"},
        )
        return df.select(*self.schema.names)

    def _apply(self, connection, staging_table: str) -> None:
        columns = _quote_identifiers(self.schema.names)
        join_condition = " AND ".join(
            f'{staging_table}."{name}" = {self.name}."{name}"' for name in self.key
        )
        num_chunks = math.ceil(
            _count_rows(connection, staging_table) / self.database.transaction_rows
        )
        if num_chunks > 1:
            _transaction(
                connection,
                f'CREATE INDEX {staging_table}_lot ON {staging_table} ("staged_lot")',
            )
        for chunk in range(num_chunks):
            start, end = (_LOTS * i // num_chunks for i in (chunk, chunk + 1))
            source = f'{staging_table} WHERE "staged_lot" >= {start} AND "staged_lot" < {end}'
            # Deduplicate with DISTINCT, because a retried task stages its rows again.
            _transaction(
                connection,
                f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {source} AND {join_condition})",
                f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {columns} FROM {source}",
            )

    def _columns(self) -> str:
        sql_types = {**_SQL_TYPES, TEXT: self.database.text_type}
        return ", ".join(
            f'"{column.name}" {sql_types[column.dataType]}'
            + (" NOT NULL" if column.name in self.key else "")
            for column in self.schema
        )

    def _time_ranges(self) -> list[str] | None:
        if self.schema[self.key[0]].dataType != TIMESTAMP_NTZ:
            return None
        ts_col = _quote_identifiers(self.key[:1])
        bounds_query = f"(SELECT MIN({ts_col}) AS oldest, MAX({ts_col}) AS newest FROM {self.name}) ends"
        min_ts, max_ts = self.spark.read.jdbc(
            self.database.url, bounds_query, properties=self.database.spark_options
        ).first()
        num_partitions = self.database.connections
        if min_ts == max_ts or num_partitions < 2:
            return None
        stride = (max_ts - min_ts) / num_partitions
        boundaries = [
            f"'{min_ts + stride * i:%Y-%m-%d %H:%M:%S}'"
            for i in range(1, num_partitions)
        ]
        inner_predicates = [
            f"{ts_col} >= {start} AND {ts_col} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{ts_col} < {boundaries[0]}",
            *inner_predicates,
            f"{ts_col} >= {boundaries[-1]}",
        ]
