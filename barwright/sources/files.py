"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a shared file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._own: set[str] = set()
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._to_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._to_path(self / name)

    def create(self) -> None:
        self._fs.mkdirs(self._locate(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._locate(""))

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._locate("")).getLength()

    def children(self, name: str) -> list[str]:
        """Return the sorted entries of subdirectory `name`, skipping those hidden from Spark."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._locate(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def read_json(self, name: str):
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content) -> None:
        """Atomically create the JSON file `name`. An existing file is never overwritten."""
        with self.draft() as staging_name:
            stream = self._fs.create(self._locate(staging_name), False)
            try:
                stream.write(bytearray(json.dumps(content).encode()))
            finally:
                stream.close()
            if not self.publish(staging_name, name):
                raise FileExistsError(self / name)

    def publish(self, staging_name: str, name: str) -> bool:
        """Rename `staging_name` to `name`. Return False if `name` already exists."""
        if self.exists(name):
            return False
        target = self._locate(name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._locate(staging_name), target):
            raise OSError(f"cannot rename {self / staging_name} to {self / name}")
        return True

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and track it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete `name` if it came from this instance's `new_name`; otherwise do nothing."""
        if name in self._own:
            self._own.remove(name)
            self._fs.delete(self._locate(name), True)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name. Anything left unpublished is deleted on exit."""
        name = self.new_name("_draft-")
        try:
            yield name
        finally:
            self.discard(name)
