"""Hadoop file system helpers for operations the DataFrame API lacks. They work on any path Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that later jobs resolve it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, "{path,path}". A Py4J call per path is slow for large folders.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a completed file or folder to ``target``. An existing target is never overwritten."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already; is a second writer at work?")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A new folder with a random name until it is published. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The current path. The folder is created on first write."""
        return self._path

    def publish_as(self, target: str) -> None:
        """Rename the completed folder to ``target``."""
        publish(self._spark, self._path, target)
        self._path = target

    def discard(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only ``subpath`` within it."""
        fs, hadoop_path = _get_filesystem_and_path(
            self._spark, f"{self._path}/{subpath}"
        )
        fs.delete(hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a short string to a new file."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
