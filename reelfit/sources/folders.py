"""Output directory operations for any file system that Spark supports."""

import json
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


class IncompleteOutputError(RuntimeError):
    """Raised when an output was never committed or has lost files since the commit."""


class Folder:
    """A directory at `path`. Names are relative to it, and no method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self._files.listStatus(self._at("")) if self.exists("") else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def verified(self, name: str, expected_size: int) -> str:
        """Return the full path of `name` after checking that it still has `expected_size` bytes."""
        if not self.exists(name) or self.size(name) != expected_size:
            raise IncompleteOutputError(f"{self.path}/{name} is not as it was written.")
        return f"{self.path}/{name}"

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        self._files.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise RuntimeError(f"Another job wrote to {self.path} at the same time.")

    def link_files(self, *names: str, into: str) -> bool:
        """Hard-link the files in directories `names` into a new directory; return True on success.

        Requires a local or mounted file system. If file names collide, the last one is used.
        """
        uri = self._files.makeQualified(self._at("")).toUri()
        if uri.getScheme() != "file":
            return False
        root = Path(uri.getPath())
        try:
            files = {
                file.name: file for name in names for file in (root / name).iterdir()
            }
            (root / into).mkdir()
            for name, file in files.items():
                (root / into / name).hardlink_to(file)
        except OSError:
            return False
        return True

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
