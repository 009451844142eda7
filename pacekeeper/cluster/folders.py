"""Directory operations and atomic publishing on any file system that Spark can write to.

Published data is never overwritten or deleted. A job writes to a hidden staging directory and
renames it into place, so readers never see partial output. Like Spark's streaming checkpoints,
this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS_FILE = "_settings.json"


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self._files.exists(self._handle)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names with ``prefix``, excluding hidden entries that Spark skips."""
        if not self.exists():
            return []
        # Fetch the whole listing in one call to avoid a Py4J round trip per entry.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._handle)
        )
        listing = jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(
            name for name in names if name.startswith(prefix) and name[0] not in "_."
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._handle)

    def new_temporary(self, prefix: str) -> TemporaryHadoopDirectory:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        return TemporaryHadoopDirectory(self, prefix)

    @contextmanager
    def draft(self) -> Iterator[HadoopDirectory]:
        """Yield a new hidden staging directory. Anything left in it is deleted on exit."""
        temp_dir = self.new_temporary(".draft")
        staging_dir = temp_dir / "content"
        staging_dir.create()
        try:
            yield staging_dir
        finally:
            temp_dir.discard()

    def move_to(self, target: HadoopDirectory) -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(
        self,
        name: str,
        write_fn: Callable[[HadoopDirectory], None],
        settings: Mapping[str, object] | None = None,
    ) -> HadoopDirectory:
        """Atomically write the subdirectory ``name`` with ``write_fn``, unless already published.

        ``settings``, if given, are saved with the output. If the subdirectory was published with
        different settings, raises ``FileExistsError`` instead of reusing it.
        """
        target = self / name
        if not target.exists():
            with self.draft() as staging_dir:
                write_fn(staging_dir)
                if settings:
                    staging_dir.write_note(_SETTINGS_FILE, json.dumps(settings))
                staging_dir.move_to(target)
        elif (
            settings
            and json.loads(saved_json := target.read_note(_SETTINGS_FILE)) != settings
        ):
            raise FileExistsError(
                f"{target.path} was made with other settings: {saved_json}"
            )
        return target

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to this directory."""
        stream = self._files.create((self / name)._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a text file written by ``write_note``."""
        stream = self._files.open((self / name)._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryHadoopDirectory(HadoopDirectory):
    """A uniquely named directory created on construction. Only this type is ever deleted."""

    def __init__(self, parent: HadoopDirectory, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._handle)

    def discard(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)
