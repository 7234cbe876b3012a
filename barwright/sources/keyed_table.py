"""A Parquet table with a primary key, for clusters that have no database or table format."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from barwright.schemas import LONG, build_schema
from barwright.sources.files import Folder

# Tiered compaction: this many delta directories in one tier are merged into one in the next,
# so reads open few directories and each row is rewritten only a logarithmic number of times.
MERGE_WIDTH = 16


class UpsertTarget(Protocol):
    """The interface jobs require of a keyed table, whether backed by files or a database."""

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""

    def upsert(self, rows: DataFrame) -> None:
        """Atomically upsert whole rows, matching columns by name."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    base: str | None = None
    changes: list[tuple[str, int]] = field(default_factory=list)
    batch: str | None = None

    @property
    def folders(self) -> set[str]:
        return {name for name, _ in self.changes} | (
            {self.base} if self.base else set()
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a base plus deltas.

    Each write adds a directory under `data/`, then a numbered file under `commits/` listing the
    active directories. Upsert cost is therefore proportional to the input size, a failed write
    leaves the table unchanged, and files that a reader may be using are never modified.
    Supports one writer at a time. If the writer is also the only reader, set `private` so that
    the instance deletes the directories it wrote once they are two versions out of date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        *,
        private: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._folder = Folder(spark, path)
        self._stored_schema = build_schema(
            schema, _version=LONG, _deleted=BooleanType()
        )
        self._seen = _Commit()
        self._private = private
        self._written: set[str] = set()

    @property
    def version(self) -> int:
        """The latest version, equal to the number of commits so far."""
        return self._latest().version

    def create(self) -> None:
        """Create the table directory if it does not exist, preserving any existing rows."""
        self._folder.create()

    def has_applied(self, batch: str) -> bool:
        """Return whether `batch` is the last committed batch, the only one Spark may replay."""
        return self._latest().batch == batch

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of `version`."""
        commit = self._latest() if version is None else self._commit(version)
        return self._current(commit).select(*self.schema.names)

    def read_with_actions(self, since: int) -> DataFrame:
        """Read current rows, marked `inserted`, `updated` or `kept` relative to version `since`."""
        previous_keys_df = self.read(since).select(
            *self.key, F.lit(True).alias("_known")
        )
        action = (
            F.when(F.col("_version") <= since, "kept")
            .when(F.col("_known"), "updated")
            .otherwise("inserted")
        )
        joined_df = self._current(self._latest()).join(
            previous_keys_df, self.key, "left"
        )
        return joined_df.select(*self.schema.names, action.alias("action"))

    def upsert(
        self,
        rows: DataFrame,
        *,
        deletes: DataFrame | None = None,
        batch: str | None = None,
    ) -> None:
        """Upsert whole rows, matching columns by name, and delete the keys in `deletes`.

        Keys must be unique across `rows` and `deletes` combined.
        """
        last = self._latest()
        delta_df = self._stamp(rows, last)
        if deletes is not None:
            tombstones_df = deletes.select(*self.key).withColumns(
                {
                    "_version": F.lit(last.version + 1).cast("long"),
                    "_deleted": F.lit(True),
                }
            )
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes = [*last.changes, (self._write(delta_df), 0)]
        while (
            len(changes) >= MERGE_WIDTH and changes[-MERGE_WIDTH][1] == changes[-1][1]
        ):
            delta_dirs = [name for name, _ in changes[-MERGE_WIDTH:]]
            changes[-MERGE_WIDTH:] = [
                (self._write(self._newest(delta_dirs)), changes[-1][1] + 1)
            ]
        self._append_commit(last, last.base, changes, batch)

    def replace(self, rows: DataFrame, *, batch: str | None = None) -> None:
        """Overwrite the table with `rows`."""
        last = self._latest()
        self._append_commit(last, self._write(self._stamp(rows, last)), [], batch)

    def compact(self) -> None:
        """Compact all deltas into a new base, clustered by key to enable data skipping."""
        last = self._latest()
        clustered_df = (
            self._current(last)
            .repartitionByRange(*self.key)
            .sortWithinPartitions(*self.key)
        )
        self._append_commit(last, self._write(clustered_df), [], None)

    def unused_folders(self) -> list[str]:
        """Return data directories unused by the current version, for a retention job to delete."""
        active_dirs = self._latest().folders
        data_dirs = (f"data/{name}" for name in self._folder.children("data"))
        return [self._folder / name for name in data_dirs if name not in active_dirs]

    def _stamp(self, rows: DataFrame, last: _Commit) -> DataFrame:
        def require_not_null(name: str) -> Column:
            null_key_error = F.raise_error(f"key column {name} is null")
            return F.coalesce(F.col(name), null_key_error)

        metadata_cols = {
            "_version": F.lit(last.version + 1).cast("long"),
            "_deleted": F.lit(False),
        }
        key_cols = {name: require_not_null(name) for name in self.key}
        return (
            rows.select(*self.schema.names)
            .to(self.schema)
            .withColumns({**key_cols, **metadata_cols})
        )

    def _write(self, rows: DataFrame) -> str:
        data_dir = self._folder.new_name("data/")
        self._written.add(data_dir)
        rows.write.parquet(self._folder / data_dir)
        return data_dir

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        paths = [self._folder / name for name in data_dirs]
        if not paths:
            null_cols = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in self._stored_schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _newest(self, data_dirs: Sequence[str]) -> DataFrame:
        df = self._scan(data_dirs)
        if len(data_dirs) < 2:
            return df
        value_struct = F.struct(*[name for name in df.columns if name not in self.key])
        latest_df = df.groupBy(*self.key).agg(
            F.max_by(value_struct, "_version").alias("_row")
        )
        return latest_df.select(*self.key, "_row.*")

    def _current(self, commit: _Commit) -> DataFrame:
        base_df = self._scan([commit.base] if commit.base else [])
        delta_dirs = [name for name, _ in commit.changes]
        if not delta_dirs:
            return base_df
        upserts_df = self._newest(delta_dirs).filter(~F.col("_deleted"))
        if commit.base is None:
            return upserts_df
        return base_df.join(self._scan(delta_dirs), self.key, "left_anti").unionByName(
            upserts_df
        )

    @staticmethod
    def _commit_name(version: int) -> str:
        return f"commits/{version:012d}.json"

    def _commit(self, version: int) -> _Commit:
        if version == 0:
            return _Commit()
        return _Commit(**self._folder.read_json(self._commit_name(version)))

    def _latest(self) -> _Commit:
        # Versions are consecutive, so exponential search finds the latest without listing files.
        version, step = self._seen.version, 1
        while step:
            if self._folder.exists(self._commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._seen.version:
            self._seen = self._commit(version)
        return self._seen

    def _append_commit(
        self,
        last: _Commit,
        base: str | None,
        changes: list[tuple[str, int]],
        batch: str | None,
    ) -> None:
        commit = _Commit(last.version + 1, base, changes, batch or last.batch)
        self._folder.write_json(self._commit_name(commit.version), asdict(commit))
        self._seen = commit
        stale_dirs = self._written - commit.folders - last.folders
        self._written -= stale_dirs
        if self._private:
            for name in stale_dirs:
                self._folder.discard(name)
