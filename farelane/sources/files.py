"""File utilities for any file system Spark is configured to use. Caller-supplied paths are never deleted."""

import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or mounted file system."""
    fs, _ = _locate(spark, path)
    return fs.getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories. An existing file is left unchanged."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directories. The path must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    fs, target_path = _locate(spark, target)
    make_folder(spark, posixpath.dirname(target))
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


class ManagedFolders:
    """Creates and tracks uniquely named subdirectories. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._spark = spark
        self._parent = parent
        self._prefix = prefix
        self._names: set[str] = set()

    def make(self) -> str:
        """Create a new directory and return its name."""
        name = f"{self._prefix}run-{uuid.uuid4().hex}"
        make_folder(self._spark, f"{self._parent}/{name}")
        self._names.add(name)
        return name

    def remove_all_but(self, retained_names: Collection[str] = ()) -> None:
        """Recursively delete the directories created by this instance, except those in ``retained_names``."""
        for name in self._names.difference(retained_names):
            fs, hadoop_path = _locate(self._spark, f"{self._parent}/{name}")
            fs.delete(hadoop_path, True)
            self._names.remove(name)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it recursively on exit."""
    managed_folders = ManagedFolders(spark, parent)
    try:
        yield f"{parent}/{managed_folders.make()}"
    finally:
        managed_folders.remove_all_but()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
