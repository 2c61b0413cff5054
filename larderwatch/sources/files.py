"""Small-file operations on any Spark-accessible file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Join path segments, preserving the URI scheme."""
    return "/".join([folder.rstrip("/"), *segments])


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the immediate subfolders sorted by name, or an empty list if the folder doesn't exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if the path already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(location)


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 text file atomically. See :func:`write_bytes_atomic`."""
    write_bytes_atomic(spark, location, text.encode())


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


class OutputFolderTracker:
    """Generates and tracks output folder paths so that a run cleans up only its own output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._named: set[str] = set()

    def new(self, parent: str) -> str:
        """Generate and track a unique path under ``parent``."""
        folder = join(parent, uuid.uuid4().hex)
        self._named.add(folder)
        return folder

    def remove(self, folder: str) -> bool:
        """Delete the folder if it was generated by :meth:`new`, and return whether it was tracked."""
        if folder not in self._named:
            return False
        file_system, path = _get_filesystem_and_path(self._spark, folder)
        file_system.delete(path, True)
        self._named.discard(folder)
        return True

    def remove_all(self) -> None:
        """Delete every folder generated by :meth:`new`."""
        for folder in list(self._named):
            self.remove(folder)
