"""Small-file I/O and directory listings on any Hadoop-compatible filesystem available to Spark."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """File metadata: full ``path``, relative ``name``, modification time (ms) and size (bytes)."""

    path: str
    name: str
    modified: int
    size: int


class Folder:
    """A directory addressed by a Hadoop path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm, self._root = spark._jvm, self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is the same on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of the immediate child files and directories."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def walk(self) -> Iterator[ListedFile]:
        """Recursively yield all files, including hidden and empty ones."""
        pending_dirs = [(self._root, "")] if self._fs.exists(self._root) else []
        while pending_dirs:
            directory, prefix = pending_dirs.pop()
            for status in self._fs.listStatus(directory):
                path = status.getPath().toString()
                relative_path = prefix + path.rpartition("/")[2]
                if status.isDirectory():
                    pending_dirs.append((status.getPath(), f"{relative_path}/"))
                else:
                    yield ListedFile(
                        path,
                        relative_path,
                        status.getModificationTime(),
                        status.getLen(),
                    )

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._fs.isFile(self._root)

    def holds_data(self) -> bool:
        """Return whether there are any entries other than the hidden ones Spark's readers skip."""
        entries = self._fs.listStatusIterator(self._root)
        while entries.hasNext():
            if not is_hidden(entries.next().getPath().getName()):
                return True
        return False

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Atomically create a JSON file; fail if it already exists."""
        staging_name = generate_staging_name()
        stream = self._fs.create(self._child(staging_name), False)
        try:
            stream.write(json.dumps(document, ensure_ascii=False, indent=1).encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory; fail if the target exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")

    def copy_in(self, path: str, name: str) -> str:
        """Copy a file or directory from any filesystem into this directory; return the new path."""
        source = self._hadoop_path(path)
        hadoop_conf = self._fs.getConf()
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source.getFileSystem(hadoop_conf),
            source,
            self._fs,
            self._child(name),
            False,
            hadoop_conf,
        )
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


def generate_staging_name() -> str:
    """Generate a unique name, hidden from readers, for an in-progress write."""
    return f"_draft-{uuid.uuid4().hex}"


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark's readers treat any component of the path as hidden."""
    return any(
        re.match(r"\.|_[^=]*$|_(common_)?metadata", part)
        for part in relative_path.split("/")
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's file readers match the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)
