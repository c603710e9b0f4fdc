"""File system utilities for the storage used by the Spark session."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

from haulbook.session import JOB_FOLDER, generate_work_path


class HadoopFolder:
    """A folder accessed through the session's Hadoop file system. For use on the driver only."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(str(path))
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which identifies the same folder on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists, even if it is empty."""
        return self._system.exists(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        statuses = self._system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def globs(self, pattern: str) -> list[str]:
        """Return the paths to pass to a Spark reader for the entries that match ``pattern``.

        The list holds one glob, or is empty if nothing matches, as Spark rejects unmatched globs.
        """
        glob = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.uri) + f"/{pattern}"
        return [glob] if self._system.globStatus(self._to_path(glob)) else []

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(f"/.{uuid.uuid4().hex}.part")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp_path, self._path.suffix(f"/{name}")):
            raise OSError(f"could not create {name} in {self.uri}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._system.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder on shared storage for intermediate tables, and delete it on exit."""
    path = generate_work_path(spark, purpose)
    folder = HadoopFolder(spark, path)
    try:
        yield path
    finally:
        folder._system.delete(folder._path, True)


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate tables created inside the block on exit.

    DataFrames from inside the block may read those tables, so write them out before it ends.
    """
    with scratch_folder(spark, "job") as folder:
        spark.conf.set(JOB_FOLDER, folder)
        try:
            yield
        finally:
            spark.conf.unset(JOB_FOLDER)


def resolve_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :attr:`HadoopFolder.uri` in a Python worker, where the Hadoop API is unavailable."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    # Hadoop leaves a path unencoded, so only the scheme and the authority are parsed as a URI.
    authority, path = re.fullmatch(r"(?s)(//[^/]*|)/?(.*)", location).groups()
    system, root_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    )
    return system, posixpath.join(root_path, path)


@contextmanager
def replace_file(system: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and move it to ``path`` once it is complete.

    Readers never see a partial file, and task retries are idempotent.
    """
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    system.create_dir(folder)
    try:
        with system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            yield stream
        system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            system.delete_file(temp_path)
        raise
