"""File system helpers built on Spark's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import count, takewhile

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_names: set[str] = set()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._resolve(name)) if self.exists(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def hidden_names(self) -> Iterator[str]:
        """Recursively yield the entries that Spark's readers ignore because their names start with ``_`` or ``.``."""
        root_length = len(self.absolute_path())
        for parent_glob in takewhile(
            lambda prefix: self._glob(f"{prefix}*"),
            ("[^_.]*/" * depth for depth in count()),
        ):
            yield from (
                status.getPath().toUri().getPath()[root_length + 1 :]
                for status in self._glob(f"{parent_glob}[_.]*")
            )

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without the URI scheme or authority."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def size_of(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically; return False if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._resolve(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target_path):
            raise OSError(f"could not create {self.path}/{name}")
        return False

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as owned by this instance, which may later delete it."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def remove_own(self, name: str) -> bool:
        """Delete an entry only if it or its direct parent was named by this instance's ``new_name``."""
        parent, _, child = name.rpartition("/")
        is_owned = name in self._own_names or (
            parent in self._own_names and child != ".."
        )
        return is_owned and self._fs.delete(self._resolve(name), True)

    def new_scratch_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self.new_name(f"{prefix}-")
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        temp_path = self.new_scratch_folder(prefix)
        try:
            yield temp_path
        finally:
            self.remove_own(temp_path.rpartition("/")[2])

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
